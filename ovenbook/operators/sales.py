"""Sold lines and the dashboard's sales reports.

A *sold line* is an ``order_details`` row, re-sent copies (rows equal in every column) counted
once, whose ``order_id`` has a header in the period. Reports by product also need the product to
exist in the current catalog; lines of deleted products and lines without a header are dropped.
History is reported under each product's *current* name and category.

Plans aggregate lines to one row per product (or per order and product) before they meet the
catalog, so the best seller, which holds a large share of all lines, never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.functions.periods import in_period, order_month_filter
from ovenbook.functions.text import label_key

LINE_COLUMNS = ["order_id", "product_id", "quantity", "price"]
MONTH = "order_month"  # the partition column of a stored history
TASK_LINES = 500_000  # lines that one task sorts and hashes
SMALL_CATALOG = 100_000  # catalog rows, a few megabytes, that every task may hold


def orders_in_period(pos_orders: DataFrame, period: str = "year", as_of=None) -> DataFrame:
    """Order headers whose ``order_ts`` falls in the period; headers without lines included. Of a
    history stored by ``order_month``, only the period's months are read."""
    if MONTH in pos_orders.columns:
        pos_orders = pos_orders.where(order_month_filter(MONTH, period, as_of))
    return pos_orders.where(in_period("order_ts", period, as_of))


def order_id_ranges(headers: DataFrame) -> list[tuple[int, int]]:
    """Disjoint [lo, hi] order-id ranges covering ``headers``, one per calendar month of their
    times, merged where they touch. The aggregation returns at most one row per month."""
    month = F.year("order_ts") * 100 + F.month("order_ts") if "order_ts" in headers.columns else F.lit(0)
    spans = sorted(
        (r["lo"], r["hi"])
        for r in headers.groupBy(month.alias("_m")).agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi")).collect()
        if r["lo"] is not None
    )
    merged: list[tuple[int, int]] = []
    for lo, hi in spans:
        if merged and lo <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
        else:
            merged.append((lo, hi))
    return merged


def within_order_ids(order_details: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines restricted to the order-id ranges of ``headers``.

    Order ids rise with time, so the headers of a period span a few narrow id ranges (one per
    month of the period; the year-blind month period has one per year). Filtering the lines by
    them lets Parquet skip every row group outside the period, although the lines table has no
    time column. Of a history stored by ``order_month``, the lines of the headers' months are read
    instead. The exact join afterwards still decides which lines belong.
    """
    if MONTH in order_details.columns and MONTH in headers.columns:
        months = [r[MONTH] for r in headers.select(MONTH).distinct().collect()]  # one row per month
        return order_details.where(F.col(MONTH).isin(months))
    ranges = order_id_ranges(headers)
    if not ranges:
        return order_details.where(F.lit(False))
    keep = F.lit(False)
    for lo, hi in ranges:
        keep = keep | F.col("order_id").between(lo, hi)
    return order_details.where(keep)


def by_order(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt out by order for a join, in more parts the more ``lines`` there are.

    Order lines compress so well that parts of Spark's usual size hold millions of them, which fill
    gigabytes once a task sorts and hashes them. Counting lines reads no more than the columns that
    they are filtered by. Where they are few, Spark decides on the parts.
    """
    parts = lines.count() // TASK_LINES + 1
    if parts <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition("order_id"), headers
    return lines.repartition(parts, "order_id"), headers.repartition(parts, "order_id")


def in_parts(rows: DataFrame, lines: DataFrame, *keys: str) -> DataFrame:
    """``rows``, which grow with ``lines``, dealt out by ``keys`` for a later step that sorts them.

    As in ``by_order``, there are more parts the more lines there are. No key may hold a large share
    of the rows, as its rows stay together.
    """
    parts = lines.count() // TASK_LINES + 1
    return rows if parts <= lines.sparkSession.sparkContext.defaultParallelism else rows.repartition(parts, *keys)


def with_catalog(rows: DataFrame, catalog: DataFrame, lines: DataFrame, how: str = "inner", keep_orders: bool = True) -> DataFrame:
    """``rows``, which have an ``order_id`` and grow with ``lines``, joined to ``catalog`` by product.

    The best seller holds a large share of all lines, too many for one task to sort. So a small
    catalog goes to every task. With a large one there are more parts the more lines there are, as in
    ``by_order``, and the rows of a product of more than ``TASK_LINES`` lines are spread over several
    parts that each get its catalog rows. The result is then dealt out by order again, unless
    ``keep_orders`` is false.
    """
    parts = lines.count() // TASK_LINES + 1
    if parts <= lines.sparkSession.sparkContext.defaultParallelism:
        return rows.join(catalog, "product_id", how)
    if catalog.count() <= SMALL_CATALOG:
        return rows.join(F.broadcast(catalog), "product_id", how)
    counts = lines.groupBy("product_id").agg(F.ceil(F.count(F.lit(1)) / TASK_LINES).cast("int").alias("_shares"))
    frequent = F.broadcast(counts.where(F.col("_shares") > 1))  # at most one product for each TASK_LINES lines
    shares = F.coalesce("_shares", F.lit(1))
    own = F.when(F.col("product_id").isNull(), parts).otherwise(shares)  # lines without a product match nothing
    spread = rows.join(frequent, "product_id", "left").withColumn("_share", F.pmod(F.xxhash64("order_id"), own).cast("int"))
    copies = catalog.join(frequent, "product_id", "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    keys = ["product_id", "_share"]
    dealt, offered = (side.drop("_shares").repartition(parts, *keys) for side in (spread, copies))
    joined = dealt.join(offered, keys, how).drop("_share")
    return joined.repartition(parts, "order_id") if keep_orders else joined


def sold_lines(order_details: DataFrame, headers: DataFrame, header_cols: tuple[str, ...] = ("order_ts",),
               id_range: bool = False) -> DataFrame:
    """Distinct order lines that have a header among ``headers``, with chosen header columns.

    Lines are dealt out by order (``by_order``); the join and the de-duplication, which groups by a
    superset of ``order_id``, reuse that partitioning instead of shuffling again. With
    ``id_range`` the lines scan is first narrowed to the headers' id range.
    """
    lines = within_order_ids(order_details, headers) if id_range else order_details
    lines, head = by_order(lines.select(*LINE_COLUMNS), headers.select("order_id", *header_cols))
    return lines.join(head, "order_id").distinct()


def product_totals(lines: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Summed quantity and exact revenue (quantity * price, before tax) per product."""
    return lines.groupBy(*group_cols, "product_id").agg(
        F.sum("quantity").alias("total_qty"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
    )


def with_current_name(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the current catalog name; products missing from the catalog drop out."""
    return totals.join(products.select("product_id", "name"), "product_id")


def sales_by_product(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, period: str = "year", as_of=None) -> DataFrame:
    """Quantity sold and revenue before tax per product for a period."""
    lines = sold_lines(order_details, orders_in_period(pos_orders, period, as_of), id_range=True)
    totals = product_totals(lines)
    return with_current_name(totals, products).select("product_id", "name", "total_qty", "revenue")


def category_groups(categories: DataFrame) -> DataFrame:
    """One row per category group: rows equal ignoring case and trailing spaces are one group,
    shown by the spelling of the row with the smallest ``category_id``.

    Columns: ``category_key``, ``category``, ``category_ids`` (ascending).
    """
    return categories.groupBy(label_key("category").alias("category_key")).agg(
        F.min_by("category", "category_id").alias("category"),
        F.sort_array(F.collect_list("category_id")).alias("category_ids"),
    )


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """(product_id, category) for every product whose category text matches a category group.

    Spark broadcasts the category table while it measures it to be small.
    """
    groups = category_groups(categories).select("category_key", "category")
    return (
        products.select("product_id", label_key("category").alias("category_key"))
        .join(groups, "category_key")
        .select("product_id", "category")
    )


def sales_by_category(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, categories: DataFrame, period: str = "year", as_of=None, include_empty: bool = False) -> DataFrame:
    """Distinct orders per category for a period; an order counts once in each category it touches.

    Lines are first reduced to distinct (order, product) pairs inside their ``order_id``
    partitions, then matched to categories; the distinct count runs as a partial aggregation.
    """
    headers = orders_in_period(pos_orders, period, as_of)
    details = within_order_ids(order_details, headers)
    counted = category_order_counts(sold_lines(details, headers, header_cols=()), products, categories, details)
    if not include_empty:
        return counted
    every = category_groups(categories).select("category")
    return every.join(counted, "category", "left").select(
        "category", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count")
    )


def category_order_counts(lines: DataFrame, products: DataFrame, categories: DataFrame, order_details: DataFrame | None = None) -> DataFrame:
    """Distinct orders per category group among sold ``lines``. The ``order_details`` that they were
    selected from are quicker to count."""
    pairs = lines.select("order_id", "product_id").distinct()
    return (
        with_catalog(pairs, product_categories(products, categories), lines if order_details is None else order_details)
        .groupBy("category")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )


def top_product(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, period: str = "year", as_of=None) -> DataFrame:
    """The product with the largest summed quantity; ties go to the smallest product_id."""
    by_product = sales_by_product(order_details, pos_orders, products, period, as_of)
    return by_product.orderBy(F.desc("total_qty"), F.asc("product_id")).limit(1).select("product_id", "name", "total_qty")


def rank_within(df: DataFrame, group_col: str, order: list, k: int, rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Top ``k`` rows per group, ranked 1..k, in two rounds so no task holds a whole group.

    Round one keeps the top ``k`` inside each (group, hash bucket of the row key); round two ranks
    the at most ``k * buckets`` survivors of each group.
    """
    key = df.columns[:1]
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    first = Window.partitionBy(group_col, "_bucket").orderBy(*order)
    survivors = bucketed.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(group_col).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


# Reference SQL (DuckDB, default parameters: period 'year', as_of 2024-12-31), written in the
# shape of the shop's own queries: year() and month() tests, outer joins, no rewrites.

ORDERS_IN_PERIOD_SQL = """
SELECT order_id, order_ts, user_id, total_amount, payment_method
FROM pos_orders WHERE year(order_ts) = 2024
"""

SALES_BY_PRODUCT_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id
  WHERE year(o.order_ts) = 2024)
SELECT p.product_id, p.name, sum(l.quantity) AS total_qty, sum(l.quantity * l.price) AS revenue
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""

SALES_BY_CATEGORY_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id
  WHERE year(o.order_ts) = 2024),
grp AS (
  SELECT lower(rtrim(category, ' ')) AS k, arg_min(category, category_id) AS category
  FROM categories GROUP BY 1)
SELECT g.category, count(DISTINCT l.order_id) AS order_count
FROM lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN grp g ON lower(rtrim(p.category, ' ')) = g.k
WHERE g.category IS NOT NULL
GROUP BY g.category
"""

SALES_BY_CATEGORY_ALL_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id
  WHERE year(o.order_ts) = 2024),
grp AS (
  SELECT lower(rtrim(category, ' ')) AS k, arg_min(category, category_id) AS category
  FROM categories GROUP BY 1),
counted AS (
  SELECT g.k, count(DISTINCT l.order_id) AS n
  FROM lines l JOIN products p ON p.product_id = l.product_id
  JOIN grp g ON lower(rtrim(p.category, ' ')) = g.k
  GROUP BY g.k)
SELECT g.category, coalesce(c.n, 0) AS order_count FROM grp g LEFT JOIN counted c ON c.k = g.k
"""

TOP_PRODUCT_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id
  WHERE year(o.order_ts) = 2024)
SELECT p.product_id, p.name, sum(l.quantity) AS total_qty
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
ORDER BY total_qty DESC, p.product_id ASC
LIMIT 1
"""
