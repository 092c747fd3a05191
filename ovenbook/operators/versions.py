"""Product versions over time, and sales under the name and category a product had when sold.

The back office overwrites a product's old values. Replaying the form saves at their save times
brings every earlier version back, with the time it was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.operators.maintenance import assign_ids, largest_id, normalize_products
from ovenbook.operators.sales import sold_lines, with_catalog

VERSIONED = ["name", "category", "price_per_kg", "price_per_unit", "unit_type"]


def timed_saves(products: DataFrame, product_changes: DataFrame, change_times: DataFrame) -> DataFrame:
    """Accepted product saves with their time: edits of catalog products, and new products under the
    ids that ``insert_products`` gives them. Saves without a time are left out."""
    saves = normalize_products(product_changes, products)
    fresh = assign_ids(saves.where(F.col("product_id").isNull()).drop("product_id"), "product_id", largest_id(products, "product_id"))
    edits = saves.where(F.col("product_id").isNotNull()).join(products.select("product_id"), "product_id", "left_semi")
    columns = ["product_id", "seq", *VERSIONED, "stock_quantity", "saved_at"]
    return fresh.unionByName(edits).join(change_times.select("seq", "saved_at"), "seq").select(*columns)


def product_versions(products: DataFrame, product_changes: DataFrame, change_times: DataFrame) -> DataFrame:
    """Every version of every product with [``valid_from``, ``valid_to``).

    Catalog products begin with their catalog values, valid since ever (null). New products begin
    at their save. An edit of a catalog product that changes its name, category, prices or unit type
    starts a version; edits that change none, or name other ids, start nothing. Saves without a
    time are ignored. ``valid_to`` is null for the last version; versions that start together are
    all kept, in the order of their saves.
    """
    start = products.select("product_id", F.lit(None).cast("long").alias("seq"), *VERSIONED, F.lit(None).cast("timestamp_ntz").alias("saved_at"))
    saved = timed_saves(products, product_changes, change_times).drop("stock_quantity")

    by_time = Window.partitionBy("product_id").orderBy(F.col("saved_at").asc_nulls_first(), F.col("seq").asc_nulls_first())
    values = F.struct(*VERSIONED)
    compared = start.unionByName(saved).withColumns({"_n": F.row_number().over(by_time), "_before": F.lag(values).over(by_time)})
    changed = compared.where((F.col("_n") == 1) | ~values.eqNullSafe(F.col("_before")))
    return changed.select(
        "product_id", F.row_number().over(by_time).alias("version"), *VERSIONED,
        F.col("saved_at").alias("valid_from"), F.lead("saved_at").over(by_time).alias("valid_to"),
    )


def sales_by_product_version(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per product version, each sale under the version valid at its time.

    A product's versions meet its sales as one row that lists when they began, so the join has as
    many rows as the sales, whatever the number of versions, and no task is left with the whole
    best seller. The version is the last one begun by then. Lines are first added up per order.
    """
    lines = sold_lines(order_details, pos_orders).groupBy("order_id", "order_ts", "product_id").agg(
        F.sum("quantity").alias("qty"), F.sum(F.col("quantity") * F.col("price")).alias("amount")
    )
    begins = F.array_sort(F.collect_list("valid_from"))  # leaves out the null of the first version
    begun = versions.join(products.select("product_id"), "product_id", "left_semi").groupBy("product_id").agg(begins.alias("begins"))
    number = F.size(F.filter("begins", lambda begin: begin <= F.col("order_ts"))) + 1
    totals = with_catalog(lines, begun, order_details, keep_orders=False).groupBy("product_id", number.alias("version")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("qty").cast("decimal(25,3)").alias("total_qty"), F.sum("amount").cast("decimal(38,5)").alias("revenue")
    )
    return totals.join(versions.select("product_id", "version", "name", "category"), ["product_id", "version"]).select(
        "product_id", "version", "name", "category", "order_count", "total_qty", "revenue"
    )


# Reference SQL (DuckDB). It reads a table ``product_versions`` with the rows of ``product_versions``.

SALES_BY_PRODUCT_VERSION_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price, o.order_ts
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id)
SELECT v.product_id, v.version, v.name, v.category, count(DISTINCT l.order_id) AS order_count,
       sum(l.quantity) AS total_qty, sum(l.quantity * l.price) AS revenue
FROM product_versions v JOIN products p ON p.product_id = v.product_id JOIN lines l ON l.product_id = v.product_id
 AND (v.valid_from IS NULL OR v.valid_from <= l.order_ts) AND (v.valid_to IS NULL OR v.valid_to > l.order_ts)
GROUP BY v.product_id, v.version, v.name, v.category
"""
