"""Product form saves applied continuously, keeping the catalog snapshot current.

Each micro-batch validates its saves, checks new names against the names the catalog started
with plus every insert accepted so far, applies edits to products of the starting catalog (the
ids a form can name), appends new products after the largest id so far, and stores the next
catalog as a new version. Applied in ``seq`` order, the final catalog equals the batch job over
the whole change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenbook.functions.text import name_key
from ovenbook.operators import maintenance as m
from ovenbook.sources import read_stream
from ovenbook.streaming.common import DRAIN_TRIGGER
from ovenbook.streaming.store import BatchLog, Snapshots


class CatalogState:
    def __init__(self, spark: SparkSession, root: str, starting: DataFrame):
        root = root.rstrip("/")
        self.spark, self.starting = spark, starting
        self.catalog = Snapshots(spark, f"{root}/products")
        self.names = Snapshots(spark, f"{root}/names")
        self.quarantine = BatchLog(spark, f"{root}/quarantine")

    def apply(self, changes: DataFrame, batch_id: int, now: str) -> None:
        current = self.catalog.latest(before=batch_id)
        current = self.starting.select(*m.PRODUCT_COLUMNS) if current is None else current
        names = self.names.latest(before=batch_id)
        if names is None:
            names = self.starting.select(name_key("name").alias("_key")).distinct()

        checked = m.validate_products(changes)
        inserts = checked.where(F.col("reason").isNull() & F.col("product_id").isNull()).withColumn("_key", name_key("name"))
        first = inserts.groupBy("_key").agg(F.min("seq").alias("_first"))
        flagged = inserts.join(first, "_key").join(names.withColumn("_known", F.lit(True)), "_key", "left")
        dupes = flagged.where(F.col("_known").isNotNull() | (F.col("seq") > F.col("_first"))).select("seq")

        rejected = checked.where(F.col("reason").isNotNull()).select("seq", "reason").unionByName(
            dupes.select("seq", F.lit("duplicate_name").alias("reason"))
        )
        self.quarantine.write(rejected, batch_id)

        accepted = changes.join(rejected.select("seq"), "seq", "left_anti")
        normalized = m.normalize_products(accepted, self.starting.limit(0))
        edits = normalized.join(self.starting.select("product_id"), "product_id", "left_semi")
        added = m.new_products(normalized, m.largest_id(current, "product_id"), now)
        next_catalog = m.apply_product_edits(current, edits).unionByName(added)
        self.catalog.write(next_catalog, batch_id)
        self.names.write(names.unionByName(added.select(name_key("name").alias("_key"))).distinct(), batch_id)

    def current(self) -> DataFrame:
        latest = self.catalog.latest()
        return self.starting.select(*m.PRODUCT_COLUMNS) if latest is None else latest.select(*m.PRODUCT_COLUMNS)


def start_product_changes_stream(spark: SparkSession, changes_path: str, starting: DataFrame, root: str,
                                 now: str = "2025-01-01 00:00:00", trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    state = CatalogState(spark, root, starting)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id, now)

    changes = read_stream(spark, changes_path, "product_changes", max_files_per_trigger)
    return (
        changes.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(**(trigger or DRAIN_TRIGGER))
        .start()
    )
