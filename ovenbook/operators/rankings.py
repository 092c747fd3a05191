"""Reports that need every row's place in one order of the whole table, without one task that holds it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.operators.ordinals import DEFAULT_BLOCK, global_ordinal
from ovenbook.operators.sales import product_totals, sold_lines
from ovenbook.session import materialize

CLASS_LIMITS = (("A", 80), ("B", 95))  # percent of the revenue that ranks before the product
REST = "C"


def product_abc_classes(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every catalog product by revenue, with the running total and its class.

    A product is in class A while the products ranked before it bring under 80% of all revenue, in B
    under 95%, else in C. Ranks come from a range-partitioned ordinal. The running total adds up
    blocks of consecutive ranks and then the blocks before, one row for each ``block`` products.
    """
    totals = product_totals(sold_lines(order_details, pos_orders, header_cols=())).select("product_id", "revenue")
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(38,5)").alias("revenue")
    all_products = products.select("product_id", "name").join(totals, "product_id", "left").select("product_id", "name", revenue)
    ranked = materialize(global_ordinal(all_products, [F.desc("revenue"), F.asc("product_id")], "revenue_rank"))
    ranked = ranked.withColumn("_block", F.floor((F.col("revenue_rank") - 1) / block))

    up_to = Window.partitionBy("_block").orderBy("revenue_rank").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranked.groupBy("_block").agg(F.sum("revenue").alias("_sum"))
    blocks = blocks.select("_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    total = ranked.agg(F.coalesce(F.sum("revenue"), F.lit(0))).first()[0]
    running = ranked.withColumn("_within", F.sum("revenue").over(up_to)).join(blocks, "_block")
    running = running.withColumn("cumulative_revenue", (F.col("_before") + F.col("_within")).cast("decimal(38,5)"))
    before = F.col("cumulative_revenue") - F.col("revenue")
    label = reduce(lambda other, c: F.when(before * 100 < F.lit(total * c[1]), c[0]).otherwise(other), reversed(CLASS_LIMITS), F.lit(REST))
    return running.select("product_id", "name", "revenue", "revenue_rank", "cumulative_revenue", label.alias("abc_class"))


def sorted_list(table: DataFrame, name: str, by: str, descending: bool = False) -> DataFrame:
    """``id`` and ``position`` of every row of ``table`` in the order of column ``by``.

    Texts compare in lower case by code point; nulls come first, or last when descending; equal
    values are in the order of the id, the table's first column. Credentials can't be sorted by.
    """
    if by not in table.columns or by == "credential":
        raise ValueError(f"can't sort {name} by {by!r}")
    value = F.lower(by) if table.schema[by].dataType.simpleString() == "string" else F.col(by)
    rows = table.select(F.col(table.columns[0]).alias("id"), value.alias("_value"))
    order = [F.desc_nulls_last("_value") if descending else F.asc_nulls_first("_value"), F.asc("id")]
    return global_ordinal(rows, order, "position").select(F.lit(name).alias("list_name"), "id", "position")


# Reference SQL (DuckDB).

PRODUCT_ABC_CLASSES_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id),
t AS (
  SELECT p.product_id, p.name, coalesce(sum(l.quantity * l.price), 0) AS revenue
  FROM products p LEFT JOIN lines l ON l.product_id = p.product_id GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS cumulative_revenue, sum(revenue) OVER () AS total
  FROM t WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, name, revenue, revenue_rank, cumulative_revenue,
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

SORTED_LISTS_SQL = """
SELECT 'products' AS list_name, product_id AS id, row_number() OVER (ORDER BY price_per_unit DESC NULLS LAST, product_id) AS position FROM products
UNION ALL
SELECT 'users', user_id, row_number() OVER (ORDER BY lower(username) NULLS FIRST, user_id) FROM users
UNION ALL
SELECT 'categories', category_id, row_number() OVER (ORDER BY lower(category) NULLS FIRST, category_id) FROM categories
"""
