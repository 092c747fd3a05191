"""Current stock levels from order and form streams.

Orders are stored as in the order ingest, which finds each line's header and leaves out copies. What a
micro-batch newly sold is added up per product and time, and form saves and their times are kept
as they came. After each micro-batch the levels of the products it touched are worked out again
from these sums, so late rows count at their own time. If form saves arrived, all levels are: a
late save can change which names are taken, and so the ids of products added after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenbook import schemas
from ovenbook.operators.stock import stock_levels
from ovenbook.operators.versions import timed_saves
from ovenbook.sources import read_stream
from ovenbook.streaming.common import LIVE_TRIGGER, stream_source
from ovenbook.streaming.orders import OrderIngest, order_stream
from ovenbook.streaming.store import BatchLog, Snapshots

FORM_TABLES = ["product_changes", "product_change_times"]
SOLD = "product_id long, order_ts timestamp_ntz, quantity decimal(25,3)"


class StockLevels:
    """Stock since the day ``opening``, whose stock ``products`` holds, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, opening: str):
        root = root.rstrip("/")
        self.spark, self.products, self.opening = spark, products, opening
        self.orders = OrderIngest(spark, f"{root}/history")
        self.sold = BatchLog(spark, f"{root}/sold")
        self.forms = {name: BatchLog(spark, f"{root}/{name}") for name in FORM_TABLES}
        self.levels = Snapshots(spark, f"{root}/levels")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and publish the levels after it."""
        lines = self.orders.apply(batch, batch_id)
        recent = lines.where(F.col("order_ts") >= F.lit(f"{self.opening} 00:00:00").cast("timestamp_ntz"))
        self.sold.write(recent.groupBy("product_id", "order_ts").agg(F.sum("quantity").cast("decimal(25,3)").alias("quantity")), batch_id)
        for name, log in self.forms.items():
            log.write(batch.where(F.col("kind") == name).select(f"{name}.*"), batch_id)

        products, published = self.products, self.levels.latest(before=batch_id)
        sold = self._rows(self.sold, SOLD, batch_id)
        saves = timed_saves(products, *(self._rows(log, schemas.TABLES[name], batch_id).distinct() for name, log in self.forms.items()))
        if published is None or not batch.where(F.col("kind").isin(FORM_TABLES)).isEmpty():
            self.levels.write(stock_levels(products, sold, saves, self.opening), batch_id)
            return
        touched = recent.select("product_id").distinct()
        products, sold, saves = (df.join(touched, "product_id", "left_semi") for df in (products, sold, saves))
        again = stock_levels(products, sold, saves, self.opening)
        self.levels.write(published.join(again, "product_id", "left_anti").unionByName(again), batch_id)

    def _rows(self, log: BatchLog, schema, batch_id: int) -> DataFrame:
        """All rows of a log up to a micro-batch."""
        rows = log.before(batch_id + 1)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def current(self) -> DataFrame:
        """The levels published last; before the first micro-batch, those of the opening."""
        latest = self.levels.latest()
        if latest is not None:
            return latest
        saves = timed_saves(self.products, *(self.spark.createDataFrame([], schemas.TABLES[name]) for name in FORM_TABLES))
        return stock_levels(self.products, self.spark.createDataFrame([], SOLD), saves, self.opening)


def start_stock_levels(spark: SparkSession, source: str, products: DataFrame, root: str, opening: str = "2024-12-01",
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep stock levels current from the order and form tables that arrive under ``source``."""
    state = StockLevels(spark, root, products, opening)
    stream = order_stream(spark, stream_source(source, "pos_orders"), stream_source(source, "order_details"), max_files_per_trigger)
    for name in FORM_TABLES:
        rows = read_stream(spark, stream_source(source, name), name, max_files_per_trigger)
        stream = stream.unionByName(rows.select(F.lit(name).alias("kind"), F.struct("*").alias(name)), allowMissingColumns=True)
    return (
        stream.writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )
