"""Reports on a few rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ovenbook import schemas
from ovenbook.operators import accounting, analysis, baskets, cart, rankings
from ovenbook.plans import jobs, reports
from tests.compare import rows_of
from tests.conftest import data_dir


def typed(spark, schema, columns, rows):
    raw = spark.createDataFrame(rows, columns)
    return raw.select(*((F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))


@pytest.fixture(scope="module")
def shop(spark):
    products = typed(spark, schemas.PRODUCTS, "product_id int, name string, category string, price_per_kg string, price_per_unit string, unit_type string, status string", [
        (1, "Loaf", "Bakery", None, "8.00", "unit", "Available"), (2, "Bun", "bakery ", None, "1.50", "unit", "Available"),
        (3, "Fudge", "Sweet", "10.00", None, "kg", "Available"), (4, "Jam", "General", None, "0.40", "unit", "Discontinued"),
    ])
    day = dt.datetime(2024, 1, 31, 23, 59)
    orders = typed(spark, schemas.POS_ORDERS, "order_id int, order_ts timestamp_ntz, user_id int, total_amount string", [
        (1, day, 7, "11.50"), (2, day, 7, "0.01"), (3, day + dt.timedelta(minutes=1), 8, "-1.15"), (4, day, 9, "1.00"),
    ])
    lines = typed(spark, schemas.ORDER_DETAILS, "order_id int, product_id int, quantity string, price string", [
        (1, 1, "10", "8"), (1, 2, "10", "1.5"), (1, 2, "10", "1.5"), (2, 1, "0", "8"), (2, 3, "1", "4"), (3, 3, "1", "1"), (3, 99, "1", "1"), (77, 1, "1", "1"),
    ])
    return products, orders, lines


def test_pairs_in_orders(shop):
    products, orders, lines = shop
    found = baskets.products_bought_together(lines, orders, products).collect()
    assert sorted((r.product_a, r.product_b, r.pair_orders, r.orders_a, r.orders_b, r.lift) for r in found) == [
        (1, 2, 1, 2, 1, 1.5), (1, 3, 1, 2, 2, 0.75),
    ]


def test_suggestions_for_open_carts(spark, shop):
    products, orders, lines = shop
    clicks = typed(spark, schemas.CART_EVENTS, "cart_id int, seq int, action string, product_id int, quantity string", [
        (5, 1, "add", 2, "1"), (6, 1, "add", 1, "1"), (6, 2, "checkout", None, None), (7, 1, "add", 1, "1"), (7, 2, "add", 2, "1"),
    ])
    # Bun and loaf: 1 - 1 * 2 / 3 orders more than by chance. Loaf and fudge: fewer.
    found = baskets.cart_suggestions(clicks, lines, orders, products).collect()
    assert [(r.cart_id, r.position, r.product_id, r.name, r.because_of, round(r.extra_orders, 9)) for r in found] == [(5, 1, 1, "Loaf", 2, 0.333333333)]


@pytest.mark.parametrize("block", [1, 2, 100])
def test_classes_at_their_limits(shop, block):
    products, orders, lines = shop
    found = sorted(rankings.product_abc_classes(lines, orders, products, block).collect(), key=lambda r: r.revenue_rank)
    # 80 of 100 is not below 80 %, and 95 of 100 is not below 95 %.
    assert [(r.product_id, int(r.revenue), int(r.cumulative_revenue), r.abc_class) for r in found] == [
        (1, 80, 80, "A"), (2, 15, 95, "B"), (3, 5, 100, "C"), (4, 0, 100, "C"),
    ]


def test_cube_counts_an_order_once(shop):
    products, orders, lines = shop
    found = {(r.month_start and r.month_start.month, r.category, r.user_id): (r.order_count, int(r.revenue)) for r in accounting.sales_cube(lines, orders, products).collect()}
    assert found[None, None, None] == (3, 100) and found[1, None, None] == (2, 99) and found[2, "sweet", 8] == (1, 1)
    assert found[None, "bakery", None] == (2, 95) and found[None, "sweet", None] == (2, 5) and found[None, None, 7] == (2, 99)
    assert accounting.sales_cube(lines.limit(0), orders, products).count() == 0


def test_tax_is_rounded_for_each_order(shop):
    found = {r.month_start.month: (r.order_count, r.gross_total, r.net_total, r.tax_total) for r in accounting.monthly_tax_return(shop[1]).collect()}
    # 11.50 = 10.00 + 1.50; 0.01 = 0.01 + 0.00; 1.00 = 0.87 + 0.13
    assert found == {1: (3, Decimal("12.51"), Decimal("10.88"), Decimal("1.63")), 2: (1, Decimal("-1.15"), Decimal("-1.00"), Decimal("-0.15"))}


def test_orders_under_doubtful_accounts(spark, shop):
    users = typed(spark, schemas.USERS, "user_id int, username string, status string, date_added date", [
        (7, "ann", "Active", dt.date(2024, 1, 31)), (8, "bo", " approval", dt.date(2025, 1, 1)),
    ])
    found = {r.order_id: (r.username, r.reason) for r in accounting.unauthorised_orders(shop[1], users).collect()}
    assert found == {3: ("bo", "awaiting_approval"), 4: (None, "no_account")}
    late = users.withColumn("date_added", F.lit("2024-02-01").cast("date")).withColumn("status", F.lit("Active"))
    found = {r.order_id: r.reason for r in accounting.unauthorised_orders(shop[1], late).collect()}
    assert found == {1: "before_account", 2: "before_account", 4: "no_account"}


def test_goods_by_weight_at_their_own_price(spark, shop):
    clicks = typed(spark, schemas.CART_EVENTS, "cart_id int, seq int, action string, product_id int, quantity string", [
        (5, 1, "add", 3, "0.255"), (5, 2, "add", 3, "1.004"), (5, 3, "add", 1, "1"), (5, 4, "checkout", None, None), (5, 5, "add", 3, "2"),
    ])
    assert {r.seq: r.price for r in cart.price_cart_events(clicks, shop[0], "by_unit_type").collect()} == {1: 10, 2: 10, 3: 8, 5: 10}
    (row,) = accounting.till_pricing_shortfall(clicks, shop[0]).collect()
    # Shown as 0.26 + 1.00; the last add is billed unrounded: 1.264 * 10.
    assert (row.product_id, row.quantity, row.till_total, row.due_total, row.shortfall) == (3, Decimal("1.26"), 0, Decimal("12.64"), Decimal("12.64"))
    with pytest.raises(ValueError, match="price mode"):
        cart.price_cart_events(clicks, shop[0], "by_moon")


def test_lists_in_any_order(spark):
    source = data_dir("odd")
    found = reports.sorted_lists(spark, source, users=("date_added", True)).where("list_name = 'users'").collect()
    added = {r.user_id: r.date_added for r in reports.Tables(spark, source).users.collect()}
    order = [r.id for r in sorted(found, key=lambda r: r.position)]
    assert order == sorted(sorted(added), key=lambda i: added[i], reverse=True)
    with pytest.raises(ValueError, match="credential"):
        reports.sorted_lists(spark, source, users=("credential", False))


def test_stock_before_and_after_the_opening(spark, shop):
    def at(month, day, hour=12):
        return dt.datetime(2024, month, day, hour)

    products = shop[0].where("product_id < 3").withColumn("stock_quantity", F.lit(10).cast("decimal(15,3)"))
    times = [at(11, 1), at(11, 20), at(12, 1), at(12, 5, 8), at(12, 5, 12), at(12, 6)]
    orders = typed(spark, schemas.POS_ORDERS, "order_id int, order_ts timestamp_ntz", list(enumerate(times)))
    lines = typed(spark, schemas.ORDER_DETAILS, "order_id int, product_id int, quantity int, price int", [(i, 1, i + 1, 1) for i in range(6)])
    saves = spark.createDataFrame([(1, 1, at(12, 5, 9), 99), (1, 2, at(12, 5, 12), 50), (7, 3, at(12, 2), 8)], "product_id long, seq long, saved_at timestamp_ntz, stock_quantity int")
    found = analysis.stock_movement_ledger(products, lines, orders, saves, "2024-12-01").collect()
    rows = sorted((r.product_id, r.day.isoformat()[5:], int(r.sold_qty), int(r.stock_after)) for r in found)
    # Ten at the start of 1 December, after three were sold; set to 50 at noon of the 5th, as five are sold.
    assert rows == [
        (1, "10-31", 0, 13), (1, "11-01", 1, 12), (1, "11-20", 2, 10), (1, "12-01", 3, 7), (1, "12-05", 9, 45), (1, "12-06", 6, 39),
        (2, "10-31", 0, 10), (7, "12-02", 0, 8),
    ]


@pytest.mark.parametrize("period,months", [("strict_month", {"202412"}), ("month", {"202312", "202412"})])
def test_reports_read_only_the_periods_months(spark, period, months):
    source, history = data_dir("sf0.001"), tempfile.mkdtemp(prefix="history-")
    jobs.load_sales_history(spark, source, target=history)
    for part in Path(history).glob("*/order_month=*"):
        if part.name[-6:] not in months:
            (part / "part-unreadable.parquet").write_text("whoever reads this month fails")
    for report in (reports.sales_by_product, reports.sales_by_category, reports.dashboard_cards, reports.orders_in_period, reports.avg_order_value):
        assert sorted(rows_of(report(spark, source, period, history=history)), key=repr) == sorted(rows_of(report(spark, source, period)), key=repr)
    with pytest.raises(Exception, match="unreadable"):
        reports.total_revenue(spark, source, "year", history=history).collect()
