"""Trend reports over the whole order history: by day, week, month, hour, cashier and rank.

Every report aggregates lines per (time bucket, product) before touching the catalog, and reads
only the columns it needs, so the largest table is scanned once with two to four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.functions.money import mean_cents
from ovenbook.functions.periods import week_start
from ovenbook.operators.sales import (
    by_order,
    in_parts,
    product_categories,
    product_totals,
    rank_within,
    sales_by_product,
    sold_lines,
    with_catalog,
    with_current_name,
)


def _known(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose product is in the catalog (semi join on an already aggregated side)."""
    return df.join(products.select("product_id"), "product_id", "left_semi")


def daily_sales_summary(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per calendar day with orders: order count, products sold, revenue, mean order."""
    headers = pos_orders.select("order_id", F.to_date("order_ts").alias("order_date"), "total_amount")
    per_day = headers.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("_amount")
    )
    lines = sold_lines(order_details, headers, header_cols=("order_date",))
    day_product = _known(product_totals(lines, group_cols=("order_date",)), products)
    line_days = day_product.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("products_sold"), F.sum("revenue").alias("total_revenue")
    )
    return per_day.join(line_days, "order_date", "left").select(
        "order_date",
        F.col("order_count").cast("long").alias("order_count"),
        F.coalesce("products_sold", F.lit(0)).cast("long").alias("products_sold"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(38,5)").alias("total_revenue"),
        mean_cents(F.col("_amount"), F.col("order_count")).alias("avg_order_value"),
    )


def weekly_category_orders(order_details, pos_orders, products, categories) -> DataFrame:
    """Distinct orders per category for every Sunday-to-Saturday week of the history."""
    headers = pos_orders.select("order_id", week_start(F.to_date("order_ts")).alias("week_start"))
    lines = sold_lines(order_details, headers, header_cols=("week_start",))
    pairs = lines.select("order_id", "product_id", "week_start").distinct()
    return (
        with_catalog(pairs, product_categories(products, categories), order_details)
        .groupBy("week_start", "category")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )


def monthly_product_revenue(order_details, pos_orders, products) -> DataFrame:
    """Quantity and revenue per product for every calendar month of the history."""
    headers = pos_orders.select("order_id", F.trunc("order_ts", "month").alias("month_start"))
    lines = sold_lines(order_details, headers, header_cols=("month_start",))
    totals = product_totals(lines, group_cols=("month_start",))
    return with_current_name(totals, products).select("month_start", "product_id", "name", "total_qty", "revenue")


def hourly_sales_profile(pos_orders: DataFrame) -> DataFrame:
    """Orders and taxed takings by weekday (1 = Sunday) and hour of day."""
    agg = pos_orders.groupBy(
        F.dayofweek("order_ts").alias("day_of_week"), F.hour("order_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("taxed_total"))
    return agg.select(
        "day_of_week", "hour", F.col("order_count").cast("long").alias("order_count"),
        F.col("taxed_total").cast("decimal(28,2)").alias("taxed_total"),
        mean_cents(F.col("taxed_total"), F.col("order_count")).alias("avg_order_value"),
    )


def cashier_sales_summary(pos_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and takings per cashier id, including ids whose account was deleted."""
    agg = pos_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("taxed_total"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    return agg.join(users.select("user_id", "username"), "user_id", "left").select(
        "user_id", "username", F.col("order_count").cast("long").alias("order_count"),
        F.col("taxed_total").cast("decimal(28,2)").alias("taxed_total"),
        mean_cents(F.col("taxed_total"), F.col("order_count")).alias("avg_order_value"),
        "first_order_ts", "last_order_ts",
    )


def year_over_year_monthly(order_details, pos_orders, products) -> DataFrame:
    """Revenue per (year, month) beside the same month a year earlier, and the growth."""
    headers = pos_orders.select(
        "order_id", F.year("order_ts").alias("year"), F.month("order_ts").alias("month")
    )
    lines = sold_lines(order_details, headers, header_cols=("year", "month"))
    per_product = _known(product_totals(lines, group_cols=("year", "month")), products)
    monthly = per_product.groupBy("year", "month").agg(F.sum("revenue").cast("decimal(38,5)").alias("revenue"))
    prior = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_revenue"))
    joined = monthly.join(prior, ["year", "month"], "left")
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0),
        F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1,
    )
    return joined.select("year", "month", "revenue", "prior_revenue", growth.alias("growth"))


def category_revenue_share(order_details, pos_orders, products, categories, period="year", as_of=None) -> DataFrame:
    """Revenue per category for a period and its share of the period's whole revenue.

    The whole includes products of no category, so shares may sum to less than one.
    Where all lines of the period were sold at a price of zero, the shares are null.
    """
    by_product = sales_by_product(order_details, pos_orders, products, period, as_of)
    per_category = (
        by_product.join(product_categories(products, categories), "product_id", "left")
        .groupBy("category")
        .agg(F.sum("revenue").cast("decimal(38,5)").alias("revenue"))
    )
    # At most one row per category group plus the uncategorized row, so one window holds all.
    whole = F.sum("revenue").over(Window.partitionBy())
    share = F.try_divide(F.col("revenue").cast("double"), whole.cast("double"))
    return per_category.select("category", "revenue", share.alias("share")).where(F.col("category").isNotNull())


def top_products_per_category(order_details, pos_orders, products, categories, period="year", as_of=None, k: int = 3) -> DataFrame:
    """The ``k`` best sellers by quantity in every category; ties go to the smaller product_id."""
    by_product = sales_by_product(order_details, pos_orders, products, period, as_of)
    with_cat = by_product.join(product_categories(products, categories), "product_id").select(
        "product_id", "category", "name", "total_qty"
    )
    ranked = rank_within(with_cat, "category", [F.desc("total_qty"), F.asc("product_id")], k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "name", "total_qty")


def top_k_products(order_details, pos_orders, products, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue over the whole history."""
    lines = sold_lines(order_details, pos_orders, header_cols=())
    ranked = with_current_name(product_totals(lines), products)
    top = ranked.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    order = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "name", "total_qty", "revenue"
    )


def price_drift(order_details, pos_orders, products) -> DataFrame:
    """Products whose latest selling price differs from the till's current unit price."""
    lines = sold_lines(order_details, pos_orders, header_cols=("order_ts",))
    latest = lines.groupBy("product_id").agg(
        F.max_by(F.struct("price", "order_ts"), F.struct("order_ts", "order_id", "price")).alias("_last")
    )
    current = products.select(
        "product_id", "name", F.coalesce("price_per_unit", F.lit(0).cast("decimal(12,2)")).alias("current_price")
    )
    return latest.join(current, "product_id").select(
        "product_id", "name", F.col("_last.price").alias("last_price"), F.col("_last.order_ts").alias("last_ts"),
        "current_price",
    ).where(F.col("last_price") != F.col("current_price"))


def basket_size_distribution(pos_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """How many orders have each number of distinct lines, empty orders included.

    Lines are shuffled by order once, for dropping copies, for counting and for the join."""
    lines, headers = by_order(order_details.select("order_id", "product_id", "quantity", "price"), pos_orders.select("order_id"))
    per_order = lines.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    sized = headers.join(per_order, "order_id", "left").select(
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")
    )
    return sized.groupBy("line_count").agg(F.count(F.lit(1)).cast("long").alias("order_count"))


def zero_priced_sales(order_details, pos_orders, products) -> DataFrame:
    """Products sold at a price of zero, flagged when priced only per kilogram."""
    lines = sold_lines(order_details, pos_orders, header_cols=()).where(F.col("price") == 0)
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"), F.sum("quantity").alias("total_qty")
    )
    catalog = products.select(
        "product_id", "name",
        (F.col("price_per_kg").isNotNull() & F.col("price_per_unit").isNull()).alias("kg_only"),
    )
    return per_product.join(catalog, "product_id").select("product_id", "name", "line_count", "total_qty", "kg_only")


# Reference SQL (DuckDB, default parameters). DuckDB numbers weekdays 0 = Sunday.

_SOLD_ALL = """
lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price, o.order_ts
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id)
"""

DAILY_SALES_SUMMARY_SQL = "WITH" + _SOLD_ALL + """,
days AS (
  SELECT CAST(order_ts AS DATE) AS order_date, count(*) AS n, CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM pos_orders GROUP BY 1),
sold AS (
  SELECT CAST(l.order_ts AS DATE) AS order_date, count(DISTINCT l.product_id) AS products_sold,
         sum(l.quantity * l.price) AS total_revenue
  FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1)
SELECT d.order_date, d.n AS order_count, coalesce(s.products_sold, 0) AS products_sold,
       coalesce(s.total_revenue, 0) AS total_revenue,
       CAST((sign(d.c) * ((2 * abs(d.c) + d.n) // (2 * d.n))) AS DECIMAL(18,2)) / 100 AS avg_order_value
FROM days d LEFT JOIN sold s ON s.order_date = d.order_date
"""

WEEKLY_CATEGORY_ORDERS_SQL = "WITH" + _SOLD_ALL + """,
grp AS (
  SELECT lower(rtrim(category, ' ')) AS k, arg_min(category, category_id) AS category
  FROM categories GROUP BY 1)
SELECT CAST(l.order_ts AS DATE) - CAST(dayofweek(l.order_ts) AS INTEGER) AS week_start, g.category,
       count(DISTINCT l.order_id) AS order_count
FROM lines l JOIN products p ON p.product_id = l.product_id
JOIN grp g ON lower(rtrim(p.category, ' ')) = g.k
GROUP BY 1, 2
"""

MONTHLY_PRODUCT_REVENUE_SQL = "WITH" + _SOLD_ALL + """
SELECT CAST(date_trunc('month', l.order_ts) AS DATE) AS month_start, p.product_id, p.name,
       sum(l.quantity) AS total_qty, sum(l.quantity * l.price) AS revenue
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2, 3
"""

HOURLY_SALES_PROFILE_SQL = """
WITH h AS (
  SELECT dayofweek(order_ts) + 1 AS day_of_week, hour(order_ts) AS hour, count(*) AS n,
         sum(total_amount) AS taxed_total, CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM pos_orders GROUP BY 1, 2)
SELECT day_of_week, hour, n AS order_count, taxed_total,
       CAST((sign(c) * ((2 * abs(c) + n) // (2 * n))) AS DECIMAL(18,2)) / 100 AS avg_order_value
FROM h
"""

CASHIER_SALES_SUMMARY_SQL = """
WITH c AS (
  SELECT user_id, count(*) AS n, sum(total_amount) AS taxed_total,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS cents, min(order_ts) AS first_order_ts,
         max(order_ts) AS last_order_ts
  FROM pos_orders GROUP BY user_id)
SELECT c.user_id, u.username, c.n AS order_count, c.taxed_total,
       CAST((sign(c.cents) * ((2 * abs(c.cents) + c.n) // (2 * c.n))) AS DECIMAL(18,2)) / 100 AS avg_order_value,
       c.first_order_ts, c.last_order_ts
FROM c LEFT JOIN users u ON u.user_id = c.user_id
"""

YEAR_OVER_YEAR_MONTHLY_SQL = "WITH" + _SOLD_ALL + """,
m AS (
  SELECT year(l.order_ts) AS year, month(l.order_ts) AS month, sum(l.quantity * l.price) AS revenue
  FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT a.year, a.month, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id
  WHERE year(o.order_ts) = 2024),
grp AS (
  SELECT lower(rtrim(category, ' ')) AS k, arg_min(category, category_id) AS category
  FROM categories GROUP BY 1),
sold AS (
  SELECT p.product_id, g.category, l.quantity * l.price AS amount
  FROM lines l JOIN products p ON p.product_id = l.product_id
  LEFT JOIN grp g ON lower(rtrim(p.category, ' ')) = g.k)
SELECT category, sum(amount) AS revenue,
       CAST(sum(amount) AS DOUBLE) / CAST((SELECT sum(amount) FROM sold) AS DOUBLE) AS share
FROM sold WHERE category IS NOT NULL GROUP BY category
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id
  WHERE year(o.order_ts) = 2024),
grp AS (
  SELECT lower(rtrim(category, ' ')) AS k, arg_min(category, category_id) AS category
  FROM categories GROUP BY 1),
per_product AS (
  SELECT g.category, p.product_id, p.name, sum(l.quantity) AS total_qty
  FROM lines l JOIN products p ON p.product_id = l.product_id
  JOIN grp g ON lower(rtrim(p.category, ' ')) = g.k
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_qty DESC, product_id) AS rank
  FROM per_product)
SELECT category, rank, product_id, name, total_qty FROM ranked WHERE rank <= 3
"""

TOP_K_PRODUCTS_SQL = "WITH" + _SOLD_ALL + """,
per_product AS (
  SELECT p.product_id, p.name, sum(l.quantity) AS total_qty, sum(l.quantity * l.price) AS revenue
  FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id, name, total_qty, revenue
FROM per_product ORDER BY revenue DESC, product_id LIMIT 10
"""

PRICE_DRIFT_SQL = "WITH" + _SOLD_ALL + """,
latest AS (
  SELECT product_id, price AS last_price, order_ts AS last_ts,
         row_number() OVER (PARTITION BY product_id ORDER BY order_ts DESC, order_id DESC, price DESC) AS r
  FROM lines)
SELECT p.product_id, p.name, l.last_price, l.last_ts, coalesce(p.price_per_unit, 0.00) AS current_price
FROM latest l JOIN products p ON p.product_id = l.product_id
WHERE l.r = 1 AND l.last_price <> coalesce(p.price_per_unit, 0.00)
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, quantity, price FROM order_details),
sized AS (
  SELECT o.order_id, count(l.order_id) AS line_count
  FROM pos_orders o LEFT JOIN lines l ON l.order_id = o.order_id GROUP BY o.order_id)
SELECT line_count, count(*) AS order_count FROM sized GROUP BY line_count
"""

ZERO_PRICED_SALES_SQL = "WITH" + _SOLD_ALL + """
SELECT p.product_id, p.name, count(*) AS line_count, sum(l.quantity) AS total_qty,
       (p.price_per_kg IS NOT NULL AND p.price_per_unit IS NULL) AS kg_only
FROM lines l JOIN products p ON p.product_id = l.product_id
WHERE l.price = 0
GROUP BY p.product_id, p.name, p.price_per_kg, p.price_per_unit
"""


def weekday_category_revenue(order_details, pos_orders, products, categories) -> DataFrame:
    """Revenue and distinct orders per (weekday, category) over the whole history; weekday 1 is
    Sunday. Shows which days each category sells, for baking plans."""
    headers = pos_orders.select("order_id", F.dayofweek("order_ts").alias("day_of_week"))
    lines = sold_lines(order_details, headers, header_cols=("day_of_week",))
    per_order = lines.groupBy("day_of_week", "order_id", "product_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("_rev"))
    with_cat = with_catalog(per_order, product_categories(products, categories), order_details)
    return with_cat.groupBy("day_of_week", "category").agg(
        F.sum("_rev").cast("decimal(38,5)").alias("revenue"), F.count_distinct("order_id").cast("long").alias("order_count")
    )


WEEKDAY_CATEGORY_REVENUE_SQL = "WITH" + _SOLD_ALL + """,
grp AS (
  SELECT lower(rtrim(category, ' ')) AS k, arg_min(category, category_id) AS category
  FROM categories GROUP BY 1)
SELECT dayofweek(l.order_ts) + 1 AS day_of_week, g.category, sum(l.quantity * l.price) AS revenue,
       count(DISTINCT l.order_id) AS order_count
FROM lines l JOIN products p ON p.product_id = l.product_id
JOIN grp g ON lower(rtrim(p.category, ' ')) = g.k
GROUP BY 1, 2
"""


def category_price_changes(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each change of a product's selling price, taking its sold lines by time, order and price.

    Lines are compared inside each day, and a day's first line with the last price of the selling
    day before it, so the best seller's whole history never meets in one task.
    """
    lines = sold_lines(order_details, pos_orders.select("order_id", "order_ts"), header_cols=("order_ts",))
    lines = lines.select("product_id", "order_id", "order_ts", "price", F.to_date("order_ts").alias("day"))
    lines = in_parts(lines, order_details, "product_id", "day")
    order = ["order_ts", "order_id", "price"]
    in_day = Window.partitionBy("product_id", "day").orderBy(*order)
    closing = lines.groupBy("product_id", "day").agg(F.max_by("price", F.struct(*order)).alias("closing"))
    opening = F.lag("closing").over(Window.partitionBy("product_id").orderBy("day"))
    opened = closing.select("product_id", "day", opening.alias("opening"))
    before = F.when(F.col("nth") == 1, F.col("opening")).otherwise(F.col("previous"))
    compared = (
        lines.withColumn("nth", F.row_number().over(in_day)).withColumn("previous", F.lag("price").over(in_day))
        .join(opened, ["product_id", "day"]).withColumn("old_price", before)
    )
    changes = compared.where(F.col("price") != F.col("old_price"))
    known = with_catalog(changes, products.select("product_id", "name", "category"), order_details, keep_orders=False)
    return known.select(
        "product_id", "order_id", F.col("price").alias("new_price"), "old_price",
        (F.col("price") - F.col("old_price")).cast("decimal(13,2)").alias("price_change"),
        F.col("order_ts").alias("changed_at"), "name", "category",
    )


CATEGORY_PRICE_CHANGES_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price, o.order_ts
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id),
c AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY order_ts, order_id, price) AS old_price FROM lines)
SELECT c.product_id, c.order_id, c.price AS new_price, c.old_price, CAST(c.price - c.old_price AS DECIMAL(13,2)) AS price_change,
       c.order_ts AS changed_at, p.name, p.category
FROM c JOIN products p ON p.product_id = c.product_id WHERE c.price <> c.old_price
"""
