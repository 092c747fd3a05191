"""Reports against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ovenbook.operators import accounting, analysis, baskets, catalog, dashboard, history, quality, rankings, sales, shifts
from ovenbook.plans import jobs, reports
from tests.compare import assert_same_rows
from tests.conftest import duck_over

CASES = [
    (reports.orders_in_period, sales.ORDERS_IN_PERIOD_SQL),
    (reports.sales_by_product, sales.SALES_BY_PRODUCT_SQL),
    (reports.sales_by_category, sales.SALES_BY_CATEGORY_SQL),
    (reports.sales_by_category_all, sales.SALES_BY_CATEGORY_ALL_SQL),
    (reports.top_product, sales.TOP_PRODUCT_SQL),
    (reports.total_revenue, dashboard.TOTAL_REVENUE_SQL),
    (reports.products_and_orders_count, dashboard.PRODUCTS_AND_ORDERS_COUNT_SQL),
    (reports.avg_order_value, dashboard.AVG_ORDER_VALUE_SQL),
    (reports.dashboard_cards, dashboard.DASHBOARD_CARDS_SQL),
    (reports.browse_products, catalog.BROWSE_PRODUCTS_SQL),
    (reports.browse_users, catalog.BROWSE_USERS_SQL),
    (reports.search_categories, catalog.SEARCH_CATEGORIES_SQL),
    (reports.list_categories, catalog.LIST_CATEGORIES_SQL),
    (reports.sellable_products, catalog.SELLABLE_PRODUCTS_SQL),
    (reports.search_sellable, catalog.SEARCH_SELLABLE_SQL),
    (reports.lookup_products, catalog.LOOKUP_PRODUCTS_SQL),
    (reports.lookup_users, catalog.LOOKUP_USERS_SQL),
    (reports.lookup_categories, catalog.LOOKUP_CATEGORIES_SQL),
    (reports.product_details, catalog.PRODUCT_DETAILS_SQL),
    (reports.record_counts, catalog.RECORD_COUNTS_SQL),
    (reports.daily_sales_summary, history.DAILY_SALES_SUMMARY_SQL),
    (reports.weekly_category_orders, history.WEEKLY_CATEGORY_ORDERS_SQL),
    (reports.monthly_product_revenue, history.MONTHLY_PRODUCT_REVENUE_SQL),
    (reports.hourly_sales_profile, history.HOURLY_SALES_PROFILE_SQL),
    (reports.cashier_sales_summary, history.CASHIER_SALES_SUMMARY_SQL),
    (reports.year_over_year_monthly, history.YEAR_OVER_YEAR_MONTHLY_SQL),
    (reports.category_revenue_share, history.CATEGORY_REVENUE_SHARE_SQL),
    (reports.top_products_per_category, history.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (reports.top_k_products, history.TOP_K_PRODUCTS_SQL),
    (reports.price_drift, history.PRICE_DRIFT_SQL),
    (reports.basket_size_distribution, history.BASKET_SIZE_DISTRIBUTION_SQL),
    (reports.zero_priced_sales, history.ZERO_PRICED_SALES_SQL),
    (reports.weekday_category_revenue, history.WEEKDAY_CATEGORY_REVENUE_SQL),
    (reports.order_total_reconciliation, quality.ORDER_TOTAL_RECONCILIATION_SQL),
    (reports.orders_without_lines, quality.ORDERS_WITHOUT_LINES_SQL),
    (reports.orphan_order_lines, quality.ORPHAN_ORDER_LINES_SQL),
    (reports.uncategorized_products, quality.UNCATEGORIZED_PRODUCTS_SQL),
    (reports.empty_categories, quality.EMPTY_CATEGORIES_SQL),
    (reports.oversold_products, quality.OVERSOLD_PRODUCTS_SQL),
    (reports.duplicate_product_names, quality.DUPLICATE_PRODUCT_NAMES_SQL),
    (reports.duplicate_usernames, quality.DUPLICATE_USERNAMES_SQL),
    (reports.late_synced_orders, quality.LATE_SYNCED_ORDERS_SQL),
    (reports.cashier_shift_summary, shifts.CASHIER_SHIFT_SUMMARY_SQL),
    (reports.category_price_changes, history.CATEGORY_PRICE_CHANGES_SQL),
    (reports.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (reports.product_abc_classes, rankings.PRODUCT_ABC_CLASSES_SQL),
    (reports.sorted_lists, rankings.SORTED_LISTS_SQL),
    (reports.monthly_tax_return, accounting.MONTHLY_TAX_RETURN_SQL),
    (reports.unauthorised_orders, accounting.UNAUTHORISED_ORDERS_SQL),
    (reports.till_pricing_shortfall, accounting.TILL_PRICING_SHORTFALL_SQL),
    (jobs.sales_cube, accounting.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_parts_of_sold_lines_grow_with_the_lines(spark, monkeypatch):
    lines = spark.range(4000).selectExpr("id div 2 AS order_id", "id AS product_id", "1 AS quantity", "2 AS price")
    headers = spark.range(2000).selectExpr("id AS order_id", "id AS order_ts")
    monkeypatch.setattr(sales, "TASK_LINES", 40)
    sold = sales.sold_lines(lines, headers)
    assert sold.count() == 4000 and sold.rdd.getNumPartitions() == 101


def test_a_best_seller_is_spread_over_tasks_when_lines_meet_a_large_catalog(spark, monkeypatch):
    lines = spark.range(3000).selectExpr(
        "id div 2 AS order_id", "CASE WHEN id % 29 = 0 THEN NULL WHEN id % 3 = 0 THEN 1 ELSE id % 300 END AS product_id",
        "CAST(1 AS DECIMAL(15,3)) AS quantity", "CAST(id % 7 AS DECIMAL(12,2)) AS price",
    )
    headers = spark.range(1400).selectExpr(
        "id AS order_id", "timestampadd(HOUR, id, TIMESTAMP_NTZ'2024-10-01 00:00:00') AS order_ts", "id % 5 AS user_id"
    )
    products = spark.range(280).selectExpr("id AS product_id", "CASE WHEN id % 2 = 0 THEN 'Bread' ELSE 'cake ' END AS category")
    categories = spark.createDataFrame([(1, "bread"), (2, "Cake")], "category_id long, category string")

    def results():
        found = [
            sales.sales_by_category(lines, headers, products, categories, as_of="2024-12-31"),
            sales.sales_by_category(lines, headers, products, categories, as_of="2024-12-31", include_empty=True),
            history.weekly_category_orders(lines, headers, products, categories),
            history.weekday_category_revenue(lines, headers, products, categories),
            accounting.sales_cube(lines, headers, products),
            analysis.approx_daily_distinct_products(lines, headers, products),
            quality.orphan_order_lines(lines, headers, products),
        ]
        return [sorted(map(str, f.collect())) for f in found]

    usual = results()
    monkeypatch.setattr(sales, "TASK_LINES", 40)
    assert results() == usual and all(usual)
    monkeypatch.setattr(sales, "SMALL_CATALOG", 0)
    assert results() == usual
    for keep_orders in (True, False):
        met = sales.with_catalog(lines, products, lines, "left", keep_orders)
        sizes = [r["count"] for r in met.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 3000 and max(sizes) < 250  # the best seller alone has 967 lines
