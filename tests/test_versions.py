"""Product versions, and sales under the version valid at their time."""

from __future__ import annotations

import datetime as dt

from ovenbook import schemas
from ovenbook.operators import versions
from ovenbook.plans import jobs
from ovenbook.sources import read_table
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir, duck_over


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 12, day, hour)


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r) + (None,) * (len(schema) - len(r)) for r in rows], schema)


def test_versions_of_edited_and_new_products(spark):
    products = spark.createDataFrame(
        [(1, "Rye", "Bakery", None, "2.00", "5", "unit", at(1), "Available"), (2, "Fudge", "Sweet", "9.00", None, "5", "kg", at(1), None)],
        "product_id long, name string, category string, price_per_kg string, price_per_unit string, stock_quantity string, unit_type string, date_added timestamp_ntz, status string",
    )
    products = products.select(*(products[f.name].cast(f.dataType) for f in schemas.PRODUCTS))
    changes = spark.createDataFrame([
        (1, 1, "Rye", "Bakery", "", "2.00", "80"),  # only the stock changes
        (2, 1, "Dark rye", "Bakery", "", "2.00", "80"),
        (3, 1, "Dark rye", "General", "", "2.50", "70"),  # at the same time as the save before
        (4, None, "Scone", "Bakery", "", "1.00", "10"),
        (5, 3, "Big scone", "Bakery", "", "1.00", "10"),  # no catalog product has this id
        (6, 1, "", "Bakery", "", "2.00", "80"),  # rejected
        (7, 2, "Toffee", "Sweet", "9.00", "", "5"),  # has no time
        (8, None, "Bun", "Bakery", "", "1.00", "10"),
    ], schemas.PRODUCT_CHANGES)
    times = spark.createDataFrame([(1, at(2)), (2, at(3)), (3, at(3)), (4, at(4)), (5, at(5)), (6, at(6)), (8, at(9))], schemas.PRODUCT_CHANGE_TIMES)
    found = versions.product_versions(products, changes, times)
    rows = sorted((r.product_id, r.version, r.name, r.category, r.valid_from, r.valid_to) for r in found.collect())
    assert rows == [
        (1, 1, "Rye", "Bakery", None, at(3)), (1, 2, "Dark rye", "Bakery", at(3), at(3)), (1, 3, "Dark rye", "General", at(3), None),
        (2, 1, "Fudge", "Sweet", None, None), (3, 1, "Scone", "Bakery", at(4), None), (4, 1, "Bun", "Bakery", at(9), None),
    ]

    orders = frame(spark, schemas.POS_ORDERS, [(1, at(2)), (2, at(3)), (3, at(20)), (4, at(3, 8))])
    lines = spark.createDataFrame([(1, 1, 1, 2), (2, 1, 1, 2), (3, 1, 2, 3), (4, 1, 1, 2), (4, 1, 5, 2), (4, 9, 1, 1), (3, 2, 1, 9)], "order_id long, product_id long, quantity int, price int")
    lines = lines.select(*(lines[f.name].cast(f.dataType) for f in schemas.ORDER_DETAILS))
    sold = versions.sales_by_product_version(lines, orders, products, found)
    # A sale at the very time of an edit belongs to the new version.
    assert sorted((r.product_id, r.version, r.category, r.order_count, int(r.revenue)) for r in sold.collect()) == [
        (1, 1, "Bakery", 2, 14), (1, 3, "General", 2, 8), (2, 1, "Sweet", 1, 9),
    ]


def test_last_versions_equal_the_next_catalog(spark):
    source = data_dir("sf0.001")
    last = jobs.product_version_history(spark, source).where("valid_to is null").select("product_id", *versions.VERSIONED)
    assert sorted(rows_of(last), key=repr) == sorted(rows_of(jobs.apply_product_changes(spark, source), last.columns), key=repr)


def test_sales_by_version_match_sql(spark):
    source = data_dir("odd")
    stored = jobs.product_version_history(spark, source)
    con = duck_over(source)
    con.register("product_versions", stored.toArrow())
    sold = versions.sales_by_product_version(*(read_table(spark, source, n) for n in ("order_details", "pos_orders", "products")), stored)
    assert_same_rows(sold, con, versions.SALES_BY_PRODUCT_VERSION_SQL)
