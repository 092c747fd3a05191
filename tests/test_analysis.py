"""Approximate reports within their error bounds, the forecast against a baseline on held-out
days, and the stock ledger against the stock decrement."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ovenbook.operators import analysis, baskets, sales
from ovenbook.plans import reports
from ovenbook.sources import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def shop(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_forecast_beats_trailing_mean(spark, shop):
    forecast = analysis.demand_forecast(shop.order_details, shop.pos_orders, shop.products)
    december = analysis.daily_product_quantity(shop.order_details, shop.pos_orders, shop.products,
                                               analysis.dt.date(2024, 12, 1), analysis.dt.date(2025, 1, 1))
    recent = analysis.daily_product_quantity(shop.order_details, shop.pos_orders, shop.products,
                                             analysis.dt.date(2024, 11, 3), analysis.dt.date(2024, 12, 1))
    baseline = recent.groupBy("product_id").agg((F.sum("qty") / 28).cast("double").alias("base"))
    scored = (
        forecast.join(december.select("product_id", F.col("day").alias("forecast_date"), "qty"), ["product_id", "forecast_date"], "left")
        .join(baseline, "product_id", "left")
        .select(F.coalesce(F.col("qty").cast("double"), F.lit(0.0)).alias("actual"), "forecast_qty",
                F.coalesce("base", F.lit(0.0)).alias("base"))
    )
    errors = scored.agg(F.avg(F.abs(F.col("actual") - F.col("forecast_qty"))).alias("mae"),
                        F.avg(F.abs(F.col("actual") - F.col("base"))).alias("base_mae"),
                        F.min("forecast_qty").alias("lowest")).first()
    assert errors["lowest"] >= 0
    assert errors["mae"] <= errors["base_mae"]
    assert forecast.select("forecast_date").distinct().count() == 31


def test_approx_category_counts_within_five_percent(spark, shop):
    exact = {r["category"]: r["order_count"] for r in sales.sales_by_category(shop.order_details, shop.pos_orders, shop.products, shop.categories).collect()}
    approx = {r["category"]: r["order_count_estimate"] for r in analysis.approx_category_order_counts(shop.order_details, shop.pos_orders, shop.products, shop.categories).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_daily_products_within_five_percent(spark):
    source = data_dir("sf0.01")
    exact = {r["order_date"]: r["products_sold"] for r in reports.daily_sales_summary(spark, source).collect() if r["products_sold"] > 0}
    approx = {r["order_date"]: r["products_estimate"] for r in reports.approx_daily_distinct_products(spark, source).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_products_bounds(spark, shop):
    lines = sales.sold_lines(shop.order_details, shop.pos_orders, ()).join(shop.products.select("product_id"), "product_id", "left_semi")
    total = lines.count()
    share = {r["product_id"]: r["n"] / total for r in lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    found = {r["product_id"]: r["share_estimate"] for r in analysis.approx_heavy_products(shop.order_details, shop.pos_orders, shop.products).collect()}
    assert {p for p, s in share.items() if s >= 0.01} <= set(found)
    assert not [p for p in found if share[p] < 0.005]
    assert all(abs(found[p] - share[p]) <= 0.1 * share[p] for p in found)


def test_quantiles_hold_their_rank(spark, shop):
    amounts = sorted(r[0] for r in shop.pos_orders.select("total_amount").collect())
    n = len(amounts)
    for row in analysis.approx_order_value_quantiles(shop.pos_orders).collect():
        target = math.ceil(row["q"] * n)
        positions = [i + 1 for i, a in enumerate(amounts) if a == row["value"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_carts_meet_only_partners_that_may_be_suggested(spark):
    carts = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "cart_id long, held long")
    partners = spark.range(1000).selectExpr("id % 2 AS held", "id + 1 AS product_id", "1000 - id AS extra", "1L AS n")
    met = baskets._candidates(carts, partners, 3).groupBy("cart_id", "held").count().collect()
    assert {(r.cart_id, r.held): r["count"] for r in met} == {(1, 0): 4, (1, 1): 4, (2, 0): 3}
