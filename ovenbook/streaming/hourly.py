"""Orders and taxed takings per clock hour, kept current as headers stream in.

A streaming aggregation keyed by the hour keeps the running totals in Spark's checkpointed
state (one row per hour, so the state grows with the calendar, not with the orders). There is
no watermark: a header arriving days late still updates its own hour. Each micro-batch emits
only the hours it changed (update mode), and the target keeps one version per batch: the
previous version with those hours replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenbook.sources import read_stream
from ovenbook.streaming.common import DRAIN_TRIGGER
from ovenbook.streaming.store import Snapshots


def hourly_totals(headers: DataFrame) -> DataFrame:
    # Built from its parts: truncating would pass through the session's zone, where an hour can be missing.
    ts, zero = F.col("order_ts"), F.lit(0)
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero)
    return headers.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("order_count"), F.sum("total_amount").cast("decimal(28,2)").alias("taxed_total")
    )


def start_hourly_revenue(spark: SparkSession, headers_path: str, root: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    target = Snapshots(spark, f"{root.rstrip('/')}/hourly_revenue")

    def upsert(changed: DataFrame, batch_id: int) -> None:
        previous = target.latest(before=batch_id)
        if previous is None:
            merged = changed
        else:
            merged = previous.join(changed.select("hour_start"), "hour_start", "left_anti").unionByName(changed)
        target.write(merged, batch_id)

    headers = read_stream(spark, headers_path, "pos_orders", max_files_per_trigger)
    return (
        hourly_totals(headers).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(**(trigger or DRAIN_TRIGGER))
        .start()
    )


def hourly_revenue_of(spark: SparkSession, root: str) -> DataFrame:
    rows = Snapshots(spark, f"{root.rstrip('/')}/hourly_revenue").latest()
    if rows is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, order_count long, taxed_total decimal(28,2)")
    return rows.select("hour_start", "order_count", "taxed_total")


# Reference SQL (DuckDB): the final result over the whole stream.

HOURLY_REVENUE_SQL = """
SELECT date_trunc('hour', order_ts) AS hour_start, count(*) AS order_count, sum(total_amount) AS taxed_total
FROM pos_orders GROUP BY 1
"""
