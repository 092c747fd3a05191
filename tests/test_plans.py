"""Physical plans: filters and columns reach the Parquet scan and batch plans stay in the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest

from ovenbook.plans import reports, till
from tests.conftest import data_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_period_range_is_pushed_to_parquet(spark):
    plan = plan_of(reports.sales_by_product(spark, data_dir("sf0.001"), "week", "2024-12-31"))
    assert "GreaterThanOrEqual(order_ts,2024-12-29T00:00)" in plan
    assert "LessThan(order_ts,2025-01-05T00:00)" in plan


def test_only_needed_columns_are_read(spark):
    plan = plan_of(reports.sales_by_category(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    plan = plan_of(reports.avg_order_value(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<order_ts:timestamp_ntz,total_amount:decimal(18,2)>" in plan


@pytest.mark.parametrize("job", [
    reports.sales_by_product, reports.sales_by_category, reports.dashboard_cards, reports.dashboard_all_periods,
    reports.daily_sales_summary, reports.top_products_per_category, reports.demand_forecast,
    till.validate_cart_events, till.merge_cart_lines, till.checkout_sales,
])
def test_batch_plans_run_no_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_lines_scan_is_narrowed_to_the_period_id_range(spark):
    plan = plan_of(reports.sales_by_product(spark, data_dir("sf0.001"), "today", "2024-12-31"))
    scan = [block for block in plan.split("\n\n") if "order_details" in block and "Scan parquet" in block]
    assert scan and "GreaterThanOrEqual(order_id," in scan[0] and "LessThanOrEqual(order_id," in scan[0]


def test_year_blind_month_reads_one_id_range_per_year(spark):
    from ovenbook.operators.sales import order_id_ranges, orders_in_period
    from ovenbook.sources import read_table

    headers = orders_in_period(read_table(spark, data_dir("sf0.01"), "pos_orders"), "month", "2024-12-31")
    ranges = order_id_ranges(headers)
    assert 1 <= len(ranges) <= 3  # December 2023 and December 2024, plus late-synced stragglers
    ids = [r[0] for r in headers.select("order_id").collect()]
    assert all(any(lo <= i <= hi for lo, hi in ranges) for i in ids)


@pytest.mark.parametrize("job", [
    reports.dashboard_cards, reports.category_revenue_share, reports.approx_heavy_products,
    reports.sales_by_category_all, reports.year_over_year_monthly, reports.empty_categories, till.open_carts,
])
def test_batch_plans_have_no_cross_join(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
