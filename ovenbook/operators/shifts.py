"""Who worked when: the tills' clicks and the takings, per cashier and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.operators.cart import distinct_events


def cashier_shift_summary(events: DataFrame, pos_orders: DataFrame) -> DataFrame:
    """Per cashier and date: first and last click, clicks, checkouts, orders and taxed takings.

    A date with clicks or orders alone has a row too. A till that changes hands counts for both
    cashiers, and work past midnight counts on each date.
    """
    checkout = F.lower(F.trim("action")) == "checkout"
    clicks = distinct_events(events).groupBy("user_id", F.to_date("ts").alias("work_date")).agg(
        F.min("ts").alias("first_click_ts"), F.max("ts").alias("last_click_ts"),
        F.count(F.lit(1)).alias("clicks"), F.count_if(checkout).alias("checkouts"),
    )
    takings = pos_orders.groupBy("user_id", F.to_date("order_ts").alias("work_date")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("taxed_takings")
    )
    # A union keeps rows without a cashier together, which a join on a null id would not.
    both = clicks.unionByName(takings, allowMissingColumns=True).groupBy("user_id", "work_date")
    zero = F.lit(0)
    return both.agg(
        F.min("first_click_ts").alias("first_click_ts"), F.max("last_click_ts").alias("last_click_ts"),
        *(F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in ("clicks", "checkouts", "order_count")),
        F.coalesce(F.sum("taxed_takings"), zero).cast("decimal(28,2)").alias("taxed_takings"),
    )


# Reference SQL (DuckDB).

CASHIER_SHIFT_SUMMARY_SQL = """
WITH c AS (
  SELECT user_id, CAST(ts AS DATE) AS work_date, min(ts) AS first_click_ts, max(ts) AS last_click_ts, count(*) AS clicks,
         count(*) FILTER (WHERE lower(trim(action)) = 'checkout') AS checkouts
  FROM (SELECT DISTINCT * FROM cart_events) GROUP BY ALL),
o AS (
  SELECT user_id, CAST(order_ts AS DATE) AS work_date, count(*) AS order_count, sum(total_amount) AS taxed_takings
  FROM pos_orders GROUP BY ALL)
SELECT coalesce(c.user_id, o.user_id) AS user_id, coalesce(c.work_date, o.work_date) AS work_date, first_click_ts, last_click_ts,
       coalesce(clicks, 0) AS clicks, coalesce(checkouts, 0) AS checkouts, coalesce(order_count, 0) AS order_count,
       CAST(coalesce(taxed_takings, 0) AS DECIMAL(28,2)) AS taxed_takings
FROM c FULL JOIN o ON c.user_id IS NOT DISTINCT FROM o.user_id AND c.work_date IS NOT DISTINCT FROM o.work_date
"""
