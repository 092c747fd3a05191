"""Report jobs: read the shop's tables from ``source`` and return one report as a DataFrame.

Each function takes a SparkSession and the folder holding the tables, plus the report's
parameters with the dashboard's defaults (period 'year', as_of 2024-12-31).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.operators import accounting, analysis, baskets, catalog, dashboard, history, quality, rankings, sales, shifts, versions
from ovenbook.sources import Tables, stored_history

AS_OF = "2024-12-31"


def _tables(spark: SparkSession, source: str, history: str | None) -> Tables:
    """The tables of ``source``; with ``history``, orders and lines come from the history that
    ``load_sales_history`` stored there, of which a report reads only its period's months."""
    return Tables(spark, source, **(stored_history(spark, history) if history else {}))


def orders_in_period(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    return sales.orders_in_period(_tables(spark, source, history).pos_orders, period, as_of).drop(sales.MONTH)


def sales_by_product(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    t = _tables(spark, source, history)
    return sales.sales_by_product(t.order_details, t.pos_orders, t.products, period, as_of)


def sales_by_category(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    t = _tables(spark, source, history)
    return sales.sales_by_category(t.order_details, t.pos_orders, t.products, t.categories, period, as_of)


def sales_by_category_all(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    t = _tables(spark, source, history)
    return sales.sales_by_category(t.order_details, t.pos_orders, t.products, t.categories, period, as_of, include_empty=True)


def total_revenue(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    t = _tables(spark, source, history)
    return dashboard.total_revenue(t.order_details, t.pos_orders, t.products, period, as_of)


def products_and_orders_count(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    t = _tables(spark, source, history)
    return dashboard.products_and_orders_count(t.order_details, t.pos_orders, t.products, period, as_of)


def top_product(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    t = _tables(spark, source, history)
    return sales.top_product(t.order_details, t.pos_orders, t.products, period, as_of)


def avg_order_value(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    return dashboard.avg_order_value(_tables(spark, source, history).pos_orders, period, as_of)


def dashboard_cards(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, history: str | None = None) -> DataFrame:
    t = _tables(spark, source, history)
    return dashboard.dashboard_cards(t.order_details, t.pos_orders, t.products, period, as_of)


def dashboard_all_periods(spark: SparkSession, source: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return dashboard.dashboard_all_periods(t.order_details, t.pos_orders, t.products, as_of)


def category_revenue_share(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return history.category_revenue_share(t.order_details, t.pos_orders, t.products, t.categories, period, as_of)


def top_products_per_category(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, k: int = 3) -> DataFrame:
    t = Tables(spark, source)
    return history.top_products_per_category(t.order_details, t.pos_orders, t.products, t.categories, period, as_of, k)


def top_k_products(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    t = Tables(spark, source)
    return history.top_k_products(t.order_details, t.pos_orders, t.products, k)


def daily_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.daily_sales_summary(t.order_details, t.pos_orders, t.products)


def weekly_category_orders(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.weekly_category_orders(t.order_details, t.pos_orders, t.products, t.categories)


def monthly_product_revenue(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.monthly_product_revenue(t.order_details, t.pos_orders, t.products)


def hourly_sales_profile(spark: SparkSession, source: str) -> DataFrame:
    return history.hourly_sales_profile(Tables(spark, source).pos_orders)


def cashier_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.cashier_sales_summary(t.pos_orders, t.users)


def year_over_year_monthly(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.year_over_year_monthly(t.order_details, t.pos_orders, t.products)


def price_drift(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.price_drift(t.order_details, t.pos_orders, t.products)


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.basket_size_distribution(t.pos_orders, t.order_details)


def zero_priced_sales(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.zero_priced_sales(t.order_details, t.pos_orders, t.products)


def order_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return quality.order_total_reconciliation(t.pos_orders, t.order_details)


def orders_without_lines(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return quality.orders_without_lines(t.pos_orders, t.order_details)


def orphan_order_lines(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return quality.orphan_order_lines(t.order_details, t.pos_orders, t.products)


def uncategorized_products(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return quality.uncategorized_products(t.products, t.categories)


def empty_categories(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return quality.empty_categories(t.products, t.categories)


def oversold_products(spark: SparkSession, source: str) -> DataFrame:
    return quality.oversold_products(Tables(spark, source).products)


def duplicate_product_names(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_product_names(Tables(spark, source).products)


def duplicate_usernames(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_usernames(Tables(spark, source).users)


def browse_products(spark: SparkSession, source: str, category: str = "Sweet", prefix: str = "go",
                    sort_by: str = "name", descending: bool = False) -> DataFrame:
    return catalog.browse_products(Tables(spark, source).products, category, prefix, sort_by, descending)


def browse_users(spark: SparkSession, source: str, role: str = "Cashier", prefix: str = "m",
                 sort_by: str = "username", descending: bool = False) -> DataFrame:
    return catalog.browse_users(Tables(spark, source).users, role, prefix, sort_by, descending)


def search_categories(spark: SparkSession, source: str, text: str = "ee", sort_by: str = "category_id",
                      descending: bool = False) -> DataFrame:
    return catalog.search_categories(Tables(spark, source).categories, text, sort_by, descending)


def list_categories(spark: SparkSession, source: str) -> DataFrame:
    return catalog.list_categories(Tables(spark, source).categories)


def sellable_products(spark: SparkSession, source: str) -> DataFrame:
    return catalog.sellable_products(Tables(spark, source).products)


def search_sellable(spark: SparkSession, source: str, text: str = " swe ") -> DataFrame:
    return catalog.search_sellable(Tables(spark, source).products, text)


def lookup_products(spark: SparkSession, source: str) -> DataFrame:
    """Products named by the ids of the product form saves (the ids picked on screen)."""
    t = Tables(spark, source)
    return catalog.lookup(t.products, t.product_changes.select("product_id"), "product_id")


def lookup_users(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return catalog.lookup(t.users, t.user_changes.select("user_id"), "user_id")


def lookup_categories(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return catalog.lookup(t.categories, t.category_changes.select("category_id"), "category_id")


def product_details(spark: SparkSession, source: str) -> DataFrame:
    return catalog.product_details(Tables(spark, source).products)


def record_counts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return catalog.record_counts(t.products, t.users, t.categories)


def approx_category_order_counts(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return analysis.approx_category_order_counts(t.order_details, t.pos_orders, t.products, t.categories, period, as_of)


def approx_daily_distinct_products(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return analysis.approx_daily_distinct_products(t.order_details, t.pos_orders, t.products)


def approx_heavy_products(spark: SparkSession, source: str, min_share: float = 0.01) -> DataFrame:
    t = Tables(spark, source)
    return analysis.approx_heavy_products(t.order_details, t.pos_orders, t.products, min_share)


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return analysis.approx_order_value_quantiles(Tables(spark, source).pos_orders)


def demand_forecast(spark: SparkSession, source: str, horizon_start: str = "2024-12-01") -> DataFrame:
    t = Tables(spark, source)
    return analysis.demand_forecast(t.order_details, t.pos_orders, t.products, horizon_start)


def stock_movement_ledger(spark: SparkSession, source: str, opening_date: str = "2024-12-01") -> DataFrame:
    """Stock after each day, from all sales and the product form's saves at their own times."""
    t = Tables(spark, source)
    saves = versions.timed_saves(t.products, t.product_changes, t.product_change_times)
    return analysis.stock_movement_ledger(t.products, t.order_details, t.pos_orders, saves, opening_date)


def weekday_category_revenue(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.weekday_category_revenue(t.order_details, t.pos_orders, t.products, t.categories)


def reorder_alerts(spark: SparkSession, source: str, snapshot: str = "2024-12-01", horizon_days: int = 7) -> DataFrame:
    t = Tables(spark, source)
    return analysis.reorder_alerts(t.order_details, t.pos_orders, t.products, snapshot, horizon_days)


def late_synced_orders(spark: SparkSession, source: str, min_lag_hours: float = 1.0) -> DataFrame:
    return quality.late_synced_orders(Tables(spark, source).pos_orders, min_lag_hours)


def cashier_shift_summary(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return shifts.cashier_shift_summary(t.cart_events, t.pos_orders)


def category_price_changes(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return history.category_price_changes(t.order_details, t.pos_orders, t.products)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return baskets.products_bought_together(t.order_details, t.pos_orders, t.products)


def cart_suggestions(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    t = Tables(spark, source)
    return baskets.cart_suggestions(t.cart_events, t.order_details, t.pos_orders, t.products, k)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return rankings.product_abc_classes(t.order_details, t.pos_orders, t.products)


def sorted_lists(spark: SparkSession, source: str, products: tuple[str, bool] = ("price_per_unit", True),
                 users: tuple[str, bool] = ("username", False), categories: tuple[str, bool] = ("category", False)) -> DataFrame:
    """The three back-office lists, each in the order of a column and a direction (True: descending)."""
    t = Tables(spark, source)
    lists = {"products": products, "users": users, "categories": categories}
    return reduce(DataFrame.unionByName, (rankings.sorted_list(getattr(t, name), name, *order) for name, order in lists.items()))


def monthly_tax_return(spark: SparkSession, source: str) -> DataFrame:
    return accounting.monthly_tax_return(Tables(spark, source).pos_orders)


def unauthorised_orders(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return accounting.unauthorised_orders(t.pos_orders, t.users)


def till_pricing_shortfall(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return accounting.till_pricing_shortfall(t.cart_events, t.products)
