"""Results where a table is empty, revenue is zero or a stored folder cannot be read."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ovenbook import schemas
from ovenbook.__main__ import _typed
from ovenbook.operators import catalog, history
from ovenbook.plans import jobs
from ovenbook.streaming import orders as order_streams


def test_share_of_zero_revenue_is_null(spark):
    orders = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, 9))], "order_id long, order_ts timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, Decimal(2), Decimal(0))], "order_id long, product_id long, quantity decimal(15,3), price decimal(12,2)")
    products = spark.createDataFrame([(1, "Loaf", "Bakery")], "product_id long, name string, category string")
    categories = spark.createDataFrame([(1, "Bakery")], "category_id long, category string")
    found = history.category_revenue_share(lines, orders, products, categories, "year", "2024-12-31").collect()
    assert [(r.category, r.revenue, r.share) for r in found] == [("Bakery", 0, None)]


def test_empty_table_counts_zero(spark):
    columns = ", ".join(f"{c} string" for c in dict.fromkeys([schemas.KEYS["products"], *schemas.NOT_NULL["products"]]))
    report = jobs.promise_report(spark.createDataFrame([], columns), "products").first()
    assert (report.row_count, report.key_repeats, report.null_violations) == (0, 0, 0)


def test_optional_numbers_from_the_command_line():
    def job(start_id: int | None = None):
        return start_id

    assert _typed(job, "start_id", "500") == 500


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_line_without_header_does_not_widen_later_scans(spark, tmp_path, monkeypatch):
    spans, measure = [], order_streams.id_span
    monkeypatch.setattr(order_streams, "id_span", lambda lines: spans.append(measure(lines)) or spans[-1])
    ingest = order_streams.OrderIngest(spark, str(tmp_path))
    at, one = dt.datetime(2024, 5, 1), Decimal(1)

    def batch(*rows):
        columns = ", ".join(f"{n} {t}" for n, t in [("kind", "string"), *order_streams._TAGGED])
        return spark.createDataFrame(list(rows), columns)

    def line(order):
        return ("line", order, None, None, None, None, 7, one, one)

    def header(order):
        return ("header", order, at, 1, one, "Cash", None, None, None)

    assert ingest.apply(batch(line(1), line(2)), 0).count() == 0
    assert ingest.apply(batch(line(1_000_000), header(1_000_000)), 1).count() == 1
    assert spans[1] == (1_000_000, 1_000_000)
    assert [r.order_id for r in ingest.apply(batch(header(2), line(2)), 2).collect()] == [2]
    assert ingest.apply(batch(line(2)), 3).count() == 0
    assert [r.order_id for r in ingest.quarantine().collect()] == [1]


def test_lists_sort_either_way(spark):
    columns = "product_id long, name string, category string, price_per_unit int, unit_type string, stock_quantity int, status string"
    rows = [(3, "bun", "x", 1, "unit", 1, "Available"), (2, "Bun", "x", 1, "unit", 1, "available "), (1, "Cake", "x", 2, "unit", 1, "Available")]
    products = spark.createDataFrame(rows, columns)

    def ids(found):
        return [r.product_id for r in found.collect()]

    assert ids(catalog.browse_products(products, None, None)) == [2, 3, 1]
    assert ids(catalog.browse_products(products, None, None, "price_per_unit", descending=True)) == [1, 2, 3]
    assert ids(catalog.sellable_products(products)) == [2, 3, 1]
