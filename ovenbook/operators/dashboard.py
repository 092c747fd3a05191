"""The dashboard's cards: revenue, products sold ("Total Orders"), true order count, average
order value and top product, for one period or for every period at once.

Cards come from a single global aggregation over the union of two row kinds: one row per product
of the period's sales by product and one row per order header. A global aggregation always
yields one row, so an empty period gives zeros and '-' without special cases, and no cross join
is needed to put the two kinds side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.money import mean_cents, money_text
from ovenbook.functions.periods import PERIODS, in_period
from ovenbook.operators.sales import orders_in_period, product_totals, sold_lines, with_current_name

CARD_COLUMNS = [
    "total_revenue",
    "products_sold",
    "order_count",
    "avg_order_value",
    "top_product",
    "total_revenue_text",
    "avg_order_value_text",
]


def card_rows(by_product: DataFrame, headers: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    product_rows = by_product.select(
        *group_cols,
        F.lit(True).alias("_is_product"),
        "product_id",
        "name",
        "total_qty",
        "revenue",
        F.lit(None).cast("decimal(18,2)").alias("total_amount"),
    )
    header_rows = headers.select(
        *group_cols,
        F.lit(False).alias("_is_product"),
        F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("decimal(25,3)").alias("total_qty"),
        F.lit(None).cast("decimal(38,5)").alias("revenue"),
        "total_amount",
    )
    return product_rows.unionByName(header_rows)


def cards_from_rows(rows: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    top_order = F.when(F.col("_is_product"), F.struct(F.col("total_qty"), -F.col("product_id")))
    aggregated = (rows.groupBy(*group_cols) if group_cols else rows).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,5)").alias("total_revenue"),
        F.count_if(F.col("_is_product")).alias("products_sold"),
        F.count_if(~F.col("_is_product")).alias("order_count"),
        F.sum("total_amount").alias("_amount"),
        F.max_by(F.col("name"), top_order).alias("_top"),
    )
    avg = F.coalesce(mean_cents(F.col("_amount"), F.col("order_count")), F.lit(0).cast("decimal(18,2)"))
    return aggregated.select(
        *group_cols,
        "total_revenue",
        F.col("products_sold").cast("long").alias("products_sold"),
        F.col("order_count").cast("long").alias("order_count"),
        avg.alias("avg_order_value"),
        F.coalesce(F.col("_top"), F.lit("-")).alias("top_product"),
        money_text(F.col("total_revenue")).alias("total_revenue_text"),
        money_text(avg).alias("avg_order_value_text"),
    )


def dashboard_cards(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, period: str = "year", as_of=None) -> DataFrame:
    """One row with the four cards and their display text for one period."""
    headers = orders_in_period(pos_orders, period, as_of)
    lines = sold_lines(order_details, headers, header_cols=(), id_range=True)
    by_product = with_current_name(product_totals(lines), products)
    return cards_from_rows(card_rows(by_product, headers))


def total_revenue(order_details, pos_orders, products, period="year", as_of=None) -> DataFrame:
    """Revenue before tax of all sold lines of known products in the period; 0 when none."""
    return dashboard_cards(order_details, pos_orders, products, period, as_of).select("total_revenue")


def products_and_orders_count(order_details, pos_orders, products, period="year", as_of=None) -> DataFrame:
    """Distinct products sold (the card labelled Total Orders) beside the true order count."""
    return dashboard_cards(order_details, pos_orders, products, period, as_of).select("products_sold", "order_count")


def avg_order_value(pos_orders: DataFrame, period: str = "year", as_of=None) -> DataFrame:
    """Mean taxed total of the period's headers, lines or not, rounded half up; 0.00 when empty."""
    headers = orders_in_period(pos_orders, period, as_of)
    agg = headers.agg(F.sum("total_amount").alias("_amount"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        F.coalesce(mean_cents(F.col("_amount"), F.col("_n")), F.lit(0).cast("decimal(18,2)")).alias("avg_order_value")
    )


def dashboard_all_periods(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """The cards of all five periods for one date, from one scan and one join of the lines.

    Each header is tagged with the periods it belongs to; headers in none are filtered out at the
    scan. Lines join the tagged headers once, are summed per (set of periods, product) and only
    then fanned out per period, so the five card rows cost about one period's work.
    """
    conditions = {p: in_period("order_ts", p, as_of) for p in PERIODS}
    tags = F.filter(F.array(*[F.when(c, F.lit(p)) for p, c in conditions.items()]), lambda x: x.isNotNull())
    headers = pos_orders.where(reduce(lambda a, b: a | b, conditions.values())).withColumn("periods", tags)

    lines = sold_lines(order_details, headers, header_cols=("periods",), id_range=True)
    # Pre-aggregate per (set of periods, product) before fanning out: a product has only a few
    # distinct period sets, so the fan-out and its shuffle see a few rows per product, not every line.
    per_tags = lines.groupBy("periods", "product_id").agg(
        F.sum("quantity").alias("_qty"), F.sum(F.col("quantity") * F.col("price")).alias("_rev")
    )
    fanned = per_tags.select(F.explode("periods").alias("period"), "product_id", "_qty", "_rev")
    totals = fanned.groupBy("period", "product_id").agg(
        F.sum("_qty").cast("decimal(25,3)").alias("total_qty"), F.sum("_rev").cast("decimal(38,5)").alias("revenue")
    )
    by_product = with_current_name(totals, products)
    header_rows = headers.select(F.explode("periods").alias("period"), "total_amount")

    seeds = pos_orders.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period"),
        F.lit(None).cast("boolean").alias("_is_product"),
        F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("decimal(25,3)").alias("total_qty"),
        F.lit(None).cast("decimal(38,5)").alias("revenue"),
        F.lit(None).cast("decimal(18,2)").alias("total_amount"),
    )
    rows = card_rows(by_product, header_rows, group_cols=("period",)).unionByName(seeds)
    cards = cards_from_rows(rows, group_cols=("period",))
    return cards.select("period", *CARD_COLUMNS)


# Reference SQL (DuckDB, default parameters: period 'year', as_of 2024-12-31). Means are taken
# in whole cents: sign(c) * ((2 * |c| + n) // (2 * n)) rounds half away from zero exactly.

_SOLD_2024 = """
lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id
  WHERE year(o.order_ts) = 2024),
by_product AS (
  SELECT p.product_id, p.name, sum(l.quantity) AS total_qty, sum(l.quantity * l.price) AS revenue
  FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY p.product_id, p.name),
hdr AS (
  SELECT count(*) AS n, CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM pos_orders WHERE year(order_ts) = 2024)
"""

TOTAL_REVENUE_SQL = "WITH" + _SOLD_2024 + """
SELECT coalesce(sum(revenue), 0) AS total_revenue FROM by_product
"""

PRODUCTS_AND_ORDERS_COUNT_SQL = "WITH" + _SOLD_2024 + """
SELECT (SELECT count(*) FROM by_product) AS products_sold, (SELECT n FROM hdr) AS order_count
"""

AVG_ORDER_VALUE_SQL = """
WITH hdr AS (
  SELECT count(*) AS n, CAST(sum(total_amount) * 100 AS HUGEINT) AS c
  FROM pos_orders WHERE year(order_ts) = 2024)
SELECT CASE WHEN n = 0 THEN 0.00
            ELSE CAST((sign(c) * ((2 * abs(c) + n) // (2 * n))) AS DECIMAL(18,2)) / 100 END AS avg_order_value
FROM hdr
"""

DASHBOARD_CARDS_SQL = "WITH" + _SOLD_2024 + """,
cards AS (
  SELECT coalesce((SELECT sum(revenue) FROM by_product), 0) AS total_revenue,
         (SELECT count(*) FROM by_product) AS products_sold,
         (SELECT n FROM hdr) AS order_count,
         (SELECT CASE WHEN n = 0 THEN 0.00
                      ELSE CAST((sign(c) * ((2 * abs(c) + n) // (2 * n))) AS DECIMAL(18,2)) / 100 END FROM hdr) AS avg_order_value,
         coalesce((SELECT name FROM by_product ORDER BY total_qty DESC, product_id LIMIT 1), '-') AS top_product)
SELECT total_revenue, products_sold, order_count, CAST(avg_order_value AS DECIMAL(18,2)) AS avg_order_value,
       top_product,
       '$' || CAST(round(total_revenue, 2) AS DECIMAL(38,2)) AS total_revenue_text,
       '$' || CAST(CAST(avg_order_value AS DECIMAL(18,2)) AS VARCHAR) AS avg_order_value_text
FROM cards
"""

DASHBOARD_ALL_PERIODS_SQL = """
WITH p(period) AS (VALUES ('today'), ('week'), ('month'), ('strict_month'), ('year')),
hp AS (
  SELECT p.period, o.* FROM pos_orders o JOIN p ON CASE p.period
      WHEN 'today' THEN CAST(o.order_ts AS DATE) = DATE '2024-12-31'
      WHEN 'week' THEN o.order_ts >= TIMESTAMP '2024-12-29 00:00:00' AND o.order_ts < TIMESTAMP '2025-01-05 00:00:00'
      WHEN 'month' THEN month(o.order_ts) = 12
      WHEN 'strict_month' THEN year(o.order_ts) = 2024 AND month(o.order_ts) = 12
      ELSE year(o.order_ts) = 2024 END),
lines AS (
  SELECT DISTINCT h.period, d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN hp h ON h.order_id = d.order_id),
bp AS (
  SELECT l.period, p.product_id, p.name, sum(l.quantity) AS total_qty, sum(l.quantity * l.price) AS revenue
  FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY l.period, p.product_id, p.name),
hdr AS (
  SELECT p.period, count(h.order_id) AS n, CAST(coalesce(sum(h.total_amount), 0) * 100 AS HUGEINT) AS c
  FROM p LEFT JOIN hp h ON h.period = p.period GROUP BY p.period),
top AS (SELECT period, name FROM bp QUALIFY row_number() OVER (PARTITION BY period ORDER BY total_qty DESC, product_id) = 1),
agg AS (
  SELECT p.period, coalesce(sum(bp.revenue), 0) AS total_revenue, count(bp.product_id) AS products_sold
  FROM p LEFT JOIN bp ON bp.period = p.period GROUP BY p.period),
cards AS (
  SELECT a.period, a.total_revenue, a.products_sold, h.n AS order_count,
         CAST(CASE WHEN h.n = 0 THEN 0.00
                   ELSE CAST((sign(h.c) * ((2 * abs(h.c) + h.n) // (2 * h.n))) AS DECIMAL(18,2)) / 100 END AS DECIMAL(18,2)) AS avg_order_value,
         coalesce(t.name, '-') AS top_product
  FROM agg a JOIN hdr h ON h.period = a.period LEFT JOIN top t ON t.period = a.period)
SELECT period, total_revenue, products_sold, order_count, avg_order_value, top_product,
       '$' || CAST(round(total_revenue, 2) AS DECIMAL(38,2)) AS total_revenue_text,
       '$' || CAST(avg_order_value AS VARCHAR) AS avg_order_value_text
FROM cards
"""
