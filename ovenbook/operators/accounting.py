"""Reports for the books: the sales cube, the tax return, orders under doubtful accounts, and takings
lost because the till never reads the price per kilogram."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.money import cents
from ovenbook.functions.text import label_key, ws_trim
from ovenbook.operators.cart import CART_REPLAY_CTES, cart_quantities, catalog_price, checked_events, surviving_adds
from ovenbook.operators.sales import sold_lines, with_catalog

NET_SHARE = "1.15"  # a taxed total is this many times its net amount


def sales_cube(order_details: DataFrame, pos_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, quantity and revenue by month, category and cashier, with every subtotal (null = all).

    Lines are added up to one row per order and category. An order has one month and one cashier, so
    it counts once for each such row in totals by category, and once for its first category in the
    others. All distinct counts are therefore plain sums over the finest totals, and the eight
    subtotals never read the lines.
    """
    lines = sold_lines(order_details, pos_orders, header_cols=("order_ts", "user_id"))
    known = with_catalog(lines, products.select("product_id", label_key("category").alias("category")), order_details)
    month = F.trunc("order_ts", "month").alias("month_start")
    rows = known.groupBy("order_id", month, "category", "user_id").agg(
        F.sum("quantity").alias("qty"), F.sum(F.col("quantity") * F.col("price")).alias("amount")
    )
    firsts = rows.groupBy("order_id").agg(F.min("category").alias("first"))
    finest = rows.join(firsts, "order_id").groupBy("month_start", "category", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("category") == F.col("first")).alias("orders"),
        F.sum("qty").alias("qty"), F.sum("amount").alias("amount"),
    )
    whole = F.grouping("category") == 1
    return finest.cube("month_start", "category", "user_id").agg(
        F.when(whole, F.sum("orders")).otherwise(F.sum("rows")).alias("order_count"),
        F.sum("qty").cast("decimal(25,3)").alias("total_qty"), F.sum("amount").cast("decimal(38,5)").alias("revenue"),
    ).where(F.col("order_count").isNotNull())  # without any line, the grand total has no row


def monthly_tax_return(pos_orders: DataFrame) -> DataFrame:
    """Taxed takings per month, split into net sales and tax. Each order is rounded on its own."""
    # Six decimals are enough: a 115th part of a cent is never that close to half a cent.
    net = cents(F.col("total_amount") / F.lit(NET_SHARE).cast("decimal(3,2)"))
    orders = pos_orders.select(F.trunc("order_ts", "month").alias("month_start"), "total_amount", net.alias("net"))
    return orders.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(28,2)").alias("gross_total"),
        F.sum("net").cast("decimal(28,2)").alias("net_total"), F.sum(F.col("total_amount") - F.col("net")).cast("decimal(28,2)").alias("tax_total"),
    )


def unauthorised_orders(pos_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders under an account that is missing, awaits approval or was added on a later day."""
    accounts = users.select("user_id", "username", "status", "date_added", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("_known").isNull(), "no_account")
        .when(F.lower(ws_trim("status")) == "approval", "awaiting_approval")
        .when(F.to_date("order_ts") < F.col("date_added"), "before_account")
    )
    checked = pos_orders.join(accounts, "user_id", "left").withColumn("reason", reason)
    return checked.where(F.col("reason").isNotNull()).select("order_id", "order_ts", "user_id", "username", "total_amount", "reason")


def till_pricing_shortfall(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, what the sold cart lines should have cost with the price that belongs to the
    product's unit (``price_mode`` 'by_unit_type'), beside what the till charged."""
    lines = cart_quantities(surviving_adds(checked_events(events, products))).where(F.col("checkout_seq").isNotNull())
    due = products.select("product_id", F.coalesce(catalog_price("by_unit_type"), F.lit(0)).cast("decimal(12,2)").alias("due_price"))
    priced = lines.join(due, "product_id")
    totals = priced.groupBy("product_id").agg(
        F.max("name").alias("name"), F.sum("quantity").cast("decimal(25,2)").alias("quantity"),
        F.sum(cents(F.col("billed") * F.col("price"))).cast("decimal(28,2)").alias("till_total"),
        F.sum(cents(F.col("billed") * F.col("due_price"))).cast("decimal(28,2)").alias("due_total"),
    )
    shortfall = (F.col("due_total") - F.col("till_total")).cast("decimal(28,2)")
    return totals.withColumn("shortfall", shortfall).where("shortfall <> 0").select(
        "product_id", "name", "quantity", "till_total", "due_total", "shortfall"
    )


# Reference SQL (DuckDB).

TILL_PRICING_SHORTFALL_SQL = "WITH" + CART_REPLAY_CTES + """,
due AS (
  SELECT g.product_id, g.name, g.quantity, g.quantity - round(g.last_q, 2) + g.last_q AS billed, g.price,
         CASE WHEN p.unit_type = 'kg' AND p.price_per_kg IS NOT NULL THEN p.price_per_kg ELSE g.price END AS due_price
  FROM grouped g JOIN products p ON p.product_id = g.product_id WHERE g.checkout_seq IS NOT NULL),
t AS (
  SELECT product_id, max(name) AS name, sum(quantity) AS quantity, sum(CAST(round(billed * price, 2) AS DECIMAL(18,2))) AS till_total,
         sum(CAST(round(billed * due_price, 2) AS DECIMAL(18,2))) AS due_total
  FROM due GROUP BY product_id)
SELECT *, due_total - till_total AS shortfall FROM t WHERE due_total <> till_total
"""

SALES_CUBE_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price, o.order_ts, o.user_id
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id),
l AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start, lower(rtrim(p.category, ' ')) AS category, user_id, order_id, quantity, price
  FROM lines JOIN products p ON p.product_id = lines.product_id)
SELECT month_start, category, user_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS total_qty, sum(quantity * price) AS revenue
FROM l GROUP BY CUBE (month_start, category, user_id) HAVING count(*) > 0
"""

MONTHLY_TAX_RETURN_SQL = """
WITH o AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start, total_amount,
         CAST(sign(total_amount) * ((40 * CAST(abs(total_amount) * 100 AS HUGEINT) + 23) // 46) AS DECIMAL(28,2)) / 100 AS net
  FROM pos_orders)
SELECT month_start, count(*) AS order_count, sum(total_amount) AS gross_total, CAST(sum(CAST(net AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS net_total,
       CAST(sum(total_amount - CAST(net AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS tax_total
FROM o GROUP BY 1
"""

UNAUTHORISED_ORDERS_SQL = """
SELECT * FROM (
  SELECT o.order_id, o.order_ts, o.user_id, u.username, o.total_amount,
         CASE WHEN u.user_id IS NULL THEN 'no_account' WHEN lower(trim(u.status)) = 'approval' THEN 'awaiting_approval'
              WHEN CAST(o.order_ts AS DATE) < u.date_added THEN 'before_account' END AS reason
  FROM pos_orders o LEFT JOIN users u ON u.user_id = o.user_id)
WHERE reason IS NOT NULL
"""
