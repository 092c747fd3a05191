"""Known answers on small hand-built tables: periods, cards, catalog, cart and form saves."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ovenbook.operators import cart, catalog, dashboard, maintenance as m, sales
from tests import golden

AS_OF = "2024-01-03"

# period -> (total_revenue, products_sold, order_count, avg_order_value, top product id, orders by category)
EXPECTED = {
    "today": (D("19.50"), 3, 2, D("11.22"), 1, {"Bakery": 2, "Sweet": 1}),
    "week": (D("28.50"), 4, 3, D("10.93"), 1, {"Bakery": 2, "Sweet": 1}),
    "month": (D("30.50"), 5, 4, D("9.92"), 4, {"Bakery": 2, "Sweet": 2, "General": 1}),
    "strict_month": (D("19.50"), 4, 3, D("9.01"), 1, {"Bakery": 2, "Sweet": 2}),
    "year": (D("31.50"), 4, 4, D("10.21"), 1, {"Sweet": 3, "Bakery": 2}),
}


@pytest.fixture(scope="module")
def shop(spark):
    return {
        "products": golden.products(spark), "categories": golden.categories(spark), "users": golden.users(spark),
        "pos_orders": golden.pos_orders(spark), "order_details": golden.order_details(spark),
    }


@pytest.mark.parametrize("period", list(EXPECTED))
def test_dashboard_cards_per_period(shop, period):
    revenue, products_sold, order_count, avg, top_id, by_category = EXPECTED[period]
    card = dashboard.dashboard_cards(shop["order_details"], shop["pos_orders"], shop["products"], period, AS_OF).first()
    assert card["total_revenue"] == revenue
    assert (card["products_sold"], card["order_count"], card["avg_order_value"]) == (products_sold, order_count, avg)
    assert card["total_revenue_text"] == f"${revenue}"
    assert card["avg_order_value_text"] == f"${avg}"
    top = sales.top_product(shop["order_details"], shop["pos_orders"], shop["products"], period, AS_OF).first()
    assert top["product_id"] == top_id
    assert card["top_product"] == top["name"]
    counted = sales.sales_by_category(shop["order_details"], shop["pos_orders"], shop["products"], shop["categories"], period, AS_OF)
    assert {r["category"]: r["order_count"] for r in counted.collect()} == by_category


def test_all_periods_equal_single_periods(shop):
    every = dashboard.dashboard_all_periods(shop["order_details"], shop["pos_orders"], shop["products"], AS_OF)
    rows = {r["period"]: r for r in every.collect()}
    assert set(rows) == set(EXPECTED)
    for period in EXPECTED:
        single = dashboard.dashboard_cards(shop["order_details"], shop["pos_orders"], shop["products"], period, AS_OF).first()
        assert rows[period].asDict() == {"period": period, **single.asDict()}


def test_today_by_product(shop):
    rows = sales.sales_by_product(shop["order_details"], shop["pos_orders"], shop["products"], "today", AS_OF).collect()
    assert sorted((r["product_id"], r["total_qty"], r["revenue"]) for r in rows) == [
        (1, D("3"), D("7.50")), (3, D("0.5"), D("6.00")), (6, D("2"), D("6.00"))
    ]


def test_empty_period(shop):
    args = (shop["order_details"], shop["pos_orders"], shop["products"], "today", "2030-06-01")
    assert sales.sales_by_product(*args).count() == 0
    assert sales.top_product(*args).count() == 0
    card = dashboard.dashboard_cards(*args).first()
    assert tuple(card) == (D("0"), 0, 0, D("0.00"), "-", "$0.00", "$0.00")
    assert dashboard.avg_order_value(shop["pos_orders"], "today", "2030-06-01").first()[0] == D("0.00")


def test_category_list_with_empty_groups(shop):
    rows = sales.sales_by_category(shop["order_details"], shop["pos_orders"], shop["products"], shop["categories"],
                                   "today", AS_OF, include_empty=True).collect()
    assert {r["category"]: r["order_count"] for r in rows} == {"Bakery": 2, "Sweet": 1, "General": 0, "Drinks": 0}


def ids(df, col="product_id"):
    return [r[col] for r in df.collect()]


def test_catalog_queries(shop):
    p = shop["products"]
    assert sorted(ids(catalog.browse_products(p, "", "ba"))) == [1, 3, 6]
    assert ids(catalog.browse_products(p, "Sweet", "ba")) == [3]
    assert ids(catalog.browse_products(p, "All", "guette")) == []
    assert ids(catalog.browse_products(p, "sweet ", "B_K%")) == [3]
    assert sorted(ids(catalog.browse_users(shop["users"], "", "al"), "user_id")) == [1, 2]
    assert sorted(ids(catalog.search_categories(shop["categories"], "ee"), "category_id")) == [2, 5]
    counts = {r["table_name"]: r["record_count"] for r in catalog.record_counts(p, shop["users"], shop["categories"]).collect()}
    assert counts["categories"] == 5
    sellable = catalog.sellable_products(p).orderBy(F.lower("name"), "product_id")
    assert ids(sellable) == [1, 6, 3, 2, 5]
    searched = catalog.search_sellable(p, " swe ").orderBy(F.lower("name"), "product_id")
    assert ids(searched) == [3, 2]


def test_product_details_labels(shop):
    rows = {r["product_id"]: r for r in catalog.product_details(shop["products"]).collect()}
    assert rows[3]["price_label"] == "Price per KG: $30.00\nPrice per Unit: $12.00"
    assert rows[2]["price_label"] == "Price per KG: $20.00"
    assert rows[1]["price_label"] == "Price per Unit: $2.50"
    assert rows[2]["stock_label"] == "5.00 kg"


def test_product_form_saves(spark, shop):
    changes = golden.product_changes(spark)
    reasons = {r["seq"]: r["reason"] for r in m.validate_products(changes).collect()}
    assert reasons == {
        1: "name_empty", 2: "category_invalid", 3: "price_missing", 4: "stock_missing", 5: "stock_negative",
        6: "number_invalid", 7: None, 8: None, 9: None, 10: None, 11: None, 12: "number_invalid", 13: "number_invalid",
    }
    dupes = {r["seq"]: r["duplicate"] for r in m.flag_duplicate_products(changes, shop["products"]).collect()}
    assert dupes == {7: True, 8: False, 9: True}
    after = {r["product_id"]: r for r in m.apply_product_changes(changes, shop["products"], "2025-01-01 00:00:00").collect()}
    assert set(after) == {1, 2, 3, 4, 5, 6, 7}
    assert (after[7]["name"], after[7]["unit_type"], after[7]["stock_quantity"], after[7]["status"]) == ("Tart", "kg", D("0"), "Available")
    assert (after[3]["name"], after[3]["price_per_kg"], after[3]["price_per_unit"], after[3]["stock_quantity"]) == ("Fudge", None, D("0.00"), D("4"))
    quarantine = {r["seq"]: r["reason"] for r in m.product_quarantine(changes, shop["products"]).collect()}
    assert quarantine[7] == quarantine[9] == "duplicate_name"
    assert len(quarantine) + 3 == changes.count()  # seqs 8, 10 and 11 are accepted


def test_staff_form_saves(spark, shop):
    changes = golden.user_changes(spark)
    reasons = {r["seq"]: r["reason"] for r in m.validate_users(changes).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "credential_missing", 5: "username_empty", 6: "role_invalid",
                       7: "status_invalid", 8: None}
    after = {r["user_id"]: r for r in m.apply_user_changes(changes, shop["users"], "2025-01-01").collect()}
    assert (after[2]["username"], after[2]["credential"], after[2]["status"]) == ("Alan B", "h9", "Active")
    assert (after[4]["username"], after[4]["status"]) == ("carol", "Active")
    assert (after[5]["username"], after[5]["status"]) == ("   ", "Approval")
    assert after[1]["role"] == "Admin" and after[3]["status"] == "Inactive"
