"""Data-quality reports: rows the dashboard silently drops, duplicates and broken totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.money import TAX_RATE, cents
from ovenbook.functions.text import label_key, name_key
from ovenbook.operators.sales import LINE_COLUMNS, by_order, category_groups, with_catalog


def order_total_reconciliation(pos_orders: DataFrame, order_details: DataFrame, tax_rate=TAX_RATE) -> DataFrame:
    """Orders whose stored taxed total differs from the till's total recomputed from their lines."""
    lines, headers = by_order(order_details.select(*LINE_COLUMNS), pos_orders.select("order_id", "total_amount"))
    per_order = lines.distinct().groupBy("order_id").agg(
        F.sum(cents(F.col("quantity") * F.col("price"))).cast("decimal(18,2)").alias("lines_subtotal")
    )
    expected = (F.col("lines_subtotal") + cents(F.col("lines_subtotal") * F.lit(tax_rate))).cast("decimal(18,2)")
    joined = headers.join(per_order, "order_id").withColumn("expected_total", expected)
    return joined.where(F.col("total_amount") != F.col("expected_total")).select(
        "order_id", "total_amount", "lines_subtotal", "expected_total",
        (F.col("total_amount") - F.col("expected_total")).cast("decimal(18,2)").alias("difference"),
    )


def orders_without_lines(pos_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Headers whose order_id appears in no order line."""
    return pos_orders.join(order_details.select("order_id"), "order_id", "left_anti")


def orphan_order_lines(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines whose product is deleted, whose header is missing, or both, with copies."""
    lines, headers = by_order(order_details.select(*LINE_COLUMNS), pos_orders.select("order_id", F.lit(True).alias("_has_order")))
    grouped = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    known = products.select("product_id", F.lit(True).alias("_has_product"))
    with_flags = with_catalog(grouped, known, order_details, "left").join(headers, "order_id", "left")
    no_product = F.col("_has_product").isNull()
    no_order = F.col("_has_order").isNull()
    problem = (
        F.when(no_product & no_order, F.lit("both"))
        .when(no_product, F.lit("product_missing"))
        .when(no_order, F.lit("order_missing"))
    )
    return with_flags.where(no_product | no_order).select(*LINE_COLUMNS, problem.alias("problem"), "copies")


def uncategorized_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category text matches no category row, so category reports drop them."""
    keys = categories.select(label_key("category").alias("_key"))
    return (
        products.withColumn("_key", label_key("category"))
        .join(keys, "_key", "left_anti")
        .select("product_id", "name", "category")
    )


def empty_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category groups that no product belongs to, whatever the product's status."""
    used = products.select(label_key("category").alias("category_key")).distinct()
    return category_groups(categories).join(used, "category_key", "left_anti").select("category", "category_ids")


def oversold_products(products: DataFrame) -> DataFrame:
    """Products whose stock went below zero."""
    return products.where(F.col("stock_quantity") < 0).select("product_id", "name", "stock_quantity", "unit_type")


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names shared by several products once spacing and case are ignored."""
    grouped = products.groupBy(name_key("name", collapse_inner=True).alias("name_key")).agg(
        F.count(F.lit(1)).cast("long").alias("product_count"),
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
    )
    return grouped.where(F.col("product_count") >= 2)


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Usernames shared by several staff accounts once edge spaces and case are ignored."""
    grouped = users.groupBy(name_key("username").alias("name_key")).agg(
        F.count(F.lit(1)).cast("long").alias("user_count"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
    )
    return grouped.where(F.col("user_count") >= 2)


# Reference SQL (DuckDB).

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, quantity, price FROM order_details),
per_order AS (
  SELECT order_id, CAST(sum(round(quantity * price, 2)) AS DECIMAL(18,2)) AS lines_subtotal
  FROM lines GROUP BY order_id),
cmp AS (
  SELECT o.order_id, o.total_amount, p.lines_subtotal,
         CAST(p.lines_subtotal + round(p.lines_subtotal * 0.15, 2) AS DECIMAL(18,2)) AS expected_total
  FROM pos_orders o JOIN per_order p ON p.order_id = o.order_id)
SELECT order_id, total_amount, lines_subtotal, expected_total, total_amount - expected_total AS difference
FROM cmp WHERE total_amount <> expected_total
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM pos_orders o WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = o.order_id)
"""

ORPHAN_ORDER_LINES_SQL = """
WITH g AS (SELECT order_id, product_id, quantity, price, count(*) AS copies
           FROM order_details GROUP BY ALL),
f AS (
  SELECT g.*, EXISTS (SELECT 1 FROM products p WHERE p.product_id = g.product_id) AS has_p,
         EXISTS (SELECT 1 FROM pos_orders o WHERE o.order_id = g.order_id) AS has_o
  FROM g)
SELECT order_id, product_id, quantity, price,
       CASE WHEN NOT has_p AND NOT has_o THEN 'both' WHEN NOT has_p THEN 'product_missing'
            ELSE 'order_missing' END AS problem, copies
FROM f WHERE NOT has_p OR NOT has_o
"""

UNCATEGORIZED_PRODUCTS_SQL = """
SELECT product_id, name, category FROM products p
WHERE NOT EXISTS (SELECT 1 FROM categories c WHERE lower(rtrim(c.category, ' ')) = lower(rtrim(p.category, ' ')))
"""

EMPTY_CATEGORIES_SQL = """
WITH grp AS (
  SELECT lower(rtrim(category, ' ')) AS k, arg_min(category, category_id) AS category,
         list_sort(list(category_id)) AS category_ids
  FROM categories GROUP BY 1)
SELECT category, category_ids FROM grp g
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE lower(rtrim(p.category, ' ')) = g.k)
"""

OVERSOLD_PRODUCTS_SQL = """
SELECT product_id, name, stock_quantity, unit_type FROM products WHERE stock_quantity < 0
"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS name_key,
       count(*) AS product_count, list_sort(list(product_id)) AS product_ids
FROM products GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_USERNAMES_SQL = """
SELECT lower(regexp_replace(username, '^\\s+|\\s+$', '', 'g')) AS name_key,
       count(*) AS user_count, list_sort(list(user_id)) AS user_ids
FROM users GROUP BY 1 HAVING count(*) >= 2
"""


def late_synced_orders(pos_orders: DataFrame, min_lag_hours: float = 1.0, block: int = 1 << 16) -> DataFrame:
    """Headers whose time is at least ``min_lag_hours`` older than the latest time among all
    headers with a smaller order id: orders a till kept offline and synced later, which the
    dashboard counts in their old period.

    The latest earlier time is a running maximum over ``order_id``, computed in blocks of
    ``block`` ids: a window inside each block, and a window over the per-block maxima (one row
    per block), so no task holds more than one block of headers.
    Columns: order_id, order_ts, user_id, latest_earlier_ts, lag_hours.
    """
    from pyspark.sql import Window

    rows = pos_orders.select("order_id", "order_ts", "user_id").withColumn(
        "_blk", F.floor(F.col("order_id") / F.lit(block)).cast("long")
    )
    inside = Window.partitionBy("_blk").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before_in_block", F.max("order_ts").over(inside))
    per_block = rows.groupBy("_blk").agg(F.max("order_ts").alias("_block_max"))
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_blk", F.max("_block_max").over(earlier_blocks).alias("_before_blocks"))
    joined = rows.join(offsets, "_blk")
    latest = F.greatest(F.col("_before_in_block"), F.col("_before_blocks"))

    def micros(ts: str):  # of the wall clock, whatever the session's zone
        seconds = F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
        return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("long")

    lag = (micros("_latest") - micros("order_ts")) / F.lit(3.6e9)
    return (
        joined.withColumn("_latest", latest)
        .where(F.col("_latest").isNotNull())
        .withColumn("lag_hours", lag.cast("double"))
        .where(F.col("lag_hours") >= F.lit(float(min_lag_hours)))
        .select("order_id", "order_ts", "user_id", F.col("_latest").alias("latest_earlier_ts"), "lag_hours")
    )


LATE_SYNCED_ORDERS_SQL = """
WITH r AS (
  SELECT order_id, order_ts, user_id,
         max(order_ts) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_ts
  FROM pos_orders)
SELECT order_id, order_ts, user_id, latest_earlier_ts,
       (epoch_us(latest_earlier_ts) - epoch_us(order_ts)) / 3.6e9 AS lag_hours
FROM r WHERE latest_earlier_ts IS NOT NULL AND (epoch_us(latest_earlier_ts) - epoch_us(order_ts)) / 3.6e9 >= 1.0
"""
