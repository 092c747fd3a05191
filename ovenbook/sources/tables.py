"""Scan the shop's tables under their declared schemas.

A table lives at ``<source>/<name>.parquet`` (a file or a folder of files). Reading with the
declared schema keeps types stable across files and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ovenbook import schemas


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table under its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(source, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of one table, read as a file stream under its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stored_history(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Headers and lines of an order history stored under ``root``, partitioned by ``order_month``."""
    month = T.StructField("order_month", T.IntegerType())
    lines = [*schemas.ORDER_DETAILS.fields, schemas.POS_ORDERS["order_ts"], schemas.POS_ORDERS["user_id"], month]
    headers = [*schemas.POS_ORDERS.fields, month]
    return {
        name: spark.read.schema(T.StructType(fields)).parquet(f"{root.rstrip('/')}/{name}")
        for name, fields in (("pos_orders", headers), ("order_details", lines))
    }


class Tables:
    """The shop's tables under one source folder, each read lazily on first use.

    Any table may be overridden by passing a DataFrame, which is how tests and streaming
    micro-batches feed their own rows through the same operators.
    """

    def __init__(self, spark: SparkSession, source: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.source = source
        self._frames = frames

    def _get(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.source is None:
            raise KeyError(f"no source folder and no DataFrame given for {name}")
        return read_table(self.spark, self.source, name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.source, **merged)

    @cached_property
    def products(self) -> DataFrame:
        return self._get("products")

    @cached_property
    def categories(self) -> DataFrame:
        return self._get("categories")

    @cached_property
    def users(self) -> DataFrame:
        return self._get("users")

    @cached_property
    def pos_orders(self) -> DataFrame:
        return self._get("pos_orders")

    @cached_property
    def order_details(self) -> DataFrame:
        return self._get("order_details")

    @cached_property
    def cart_events(self) -> DataFrame:
        return self._get("cart_events")

    @cached_property
    def product_changes(self) -> DataFrame:
        return self._get("product_changes")

    @cached_property
    def product_change_times(self) -> DataFrame:
        return self._get("product_change_times")

    @cached_property
    def user_changes(self) -> DataFrame:
        return self._get("user_changes")

    @cached_property
    def category_changes(self) -> DataFrame:
        return self._get("category_changes")
