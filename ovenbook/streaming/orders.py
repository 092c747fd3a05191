"""Order history arriving continuously: ingest, running sales by product, live dashboard.

Headers and lines arrive as two file streams, read as one stream of tagged rows so that both
sides of every micro-batch are handled together. Each micro-batch:

1. stores its headers under their ``order_month``;
2. matches the lines still waiting for a header against the batch's headers, and the batch's
   lines against the stored headers, de-duplicates them against the lines already stored (a re-sent copy may arrive many
   batches after its original) and stores the new ones under their ``order_month``;
3. keeps the lines still lacking a header as the pending set (the quarantine, if the stream
   ends before their header arrives);
4. hands the newly stored lines to the job's consumer (running totals or dashboard refresh).

The stored headers and lines are scanned only within a few narrow ranges around the order ids of the
batch's lines, which Parquet statistics prune well because ids rise with time. No streaming state grows with
the history: everything lives in the batch-keyed tables, and a replayed batch rewrites them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenbook import schemas
from ovenbook.functions.money import mean_cents, money_text
from ovenbook.functions.periods import in_period, order_month_filter
from ovenbook.operators import sales
from ovenbook.operators.sales import LINE_COLUMNS
from ovenbook.sources import Tables, read_stream
from ovenbook.streaming.common import DRAIN_TRIGGER, LIVE_TRIGGER
from ovenbook.streaming.store import BatchLog, Snapshots

STORED_LINE_COLUMNS = ["order_id", "product_id", "quantity", "price", "order_ts", "user_id", "order_month"]
_TAGGED = [
    ("order_id", "long"), ("order_ts", "timestamp_ntz"), ("user_id", "long"), ("total_amount", "decimal(18,2)"),
    ("payment_method", "string"), ("product_id", "long"), ("quantity", "decimal(15,3)"), ("price", "decimal(12,2)"),
]


def _tag(df: DataFrame, kind: str) -> DataFrame:
    cols = [F.lit(kind).alias("kind")]
    for name, dtype in _TAGGED:
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def order_stream(spark: SparkSession, headers_path: str, lines_path: str, max_files_per_trigger: int | None = None,
                 ticks: bool = False) -> DataFrame:
    """Headers and lines as one stream of rows tagged ``header`` or ``line``.

    With ``ticks`` the stream also has one row tagged ``tick`` at every trigger, so a micro-batch
    runs even when no order has arrived."""
    headers = read_stream(spark, headers_path, "pos_orders", max_files_per_trigger)
    lines = read_stream(spark, lines_path, "order_details", max_files_per_trigger)
    orders = _tag(headers, "header").unionByName(_tag(lines, "line"))
    if not ticks:
        return orders
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return orders.unionByName(_tag(clock.select("value"), "tick"))


def id_span(lines: DataFrame) -> tuple[int, int] | None:
    """The smallest and largest order id among ``lines``; None without any."""
    low, high = lines.agg(F.min("order_id"), F.max("order_id")).first()
    return None if low is None else (low, high)


def near_ids(lines: DataFrame, pieces: int = 64) -> Column | None:
    """A filter for the order ids around those of ``lines``; None without any.

    The span of their ids is cut into ``pieces``, of which the driver gets the least and greatest
    id. So a re-sent old line adds a narrow range, and not all ids between it and today's."""
    span = id_span(lines)
    if span is None:
        return None
    low, high = span
    piece = F.floor((F.col("order_id") - low) * pieces / (high - low + 1))
    ranges = lines.groupBy(piece.alias("piece")).agg(F.min("order_id"), F.max("order_id")).collect()
    return reduce(Column.__or__, (F.col("order_id").between(r[1], r[2]) for r in ranges))


class OrderIngest:
    """The stores of the order-history ingest under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.headers = BatchLog(spark, f"{self.root}/pos_orders", "order_month")
        self.lines = BatchLog(spark, f"{self.root}/order_details", "order_month")
        self.pending = Snapshots(spark, f"{self.root}/pending")

    def stored_headers(self, before: int | None = None) -> DataFrame | None:
        return self.headers.before(before)

    def stored_lines(self, before: int | None = None) -> DataFrame | None:
        rows = self.lines.before(before)
        return None if rows is None else rows.select(*STORED_LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        rows = self.pending.latest()
        if rows is None:
            return self.spark.createDataFrame([], schemas.ORDER_DETAILS)
        return rows.select(*LINE_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store one micro-batch; returns the lines it newly stored."""
        spark = self.spark
        if batch.where(F.col("kind") != "tick").isEmpty():
            return spark.createDataFrame([], self._line_schema())
        new_headers = batch.where(F.col("kind") == "header").select(
            "order_id", "order_ts", "user_id", "total_amount", "payment_method",
            (F.year("order_ts") * 100 + F.month("order_ts")).cast("int").alias("order_month"),
        )
        self.headers.write(new_headers, batch_id)

        header_columns = ["order_id", "order_ts", "user_id", "order_month"]
        arrived = batch.where(F.col("kind") == "line").select(*LINE_COLUMNS).distinct()
        arriving = new_headers.select(*header_columns)
        in_range, headers = near_ids(arrived), self.stored_headers(before=batch_id + 1)
        known, earlier = arriving, None
        if in_range is not None and headers is not None:
            known, earlier = headers.where(in_range).select(*header_columns), self.stored_lines(before=batch_id)
        fresh = arrived.join(known, "order_id")
        if earlier is not None:
            fresh = fresh.join(earlier.where(in_range).select(*LINE_COLUMNS), LINE_COLUMNS, "left_anti")
        unmatched = arrived.join(known, "order_id", "left_anti")
        # A waiting line has no stored header, so only this batch's headers can release it.
        waiting = self.pending.latest(before=batch_id)
        if waiting is not None:
            waiting = waiting.select(*LINE_COLUMNS)
            fresh = fresh.unionByName(waiting.join(arriving, "order_id")).distinct()
            unmatched = unmatched.unionByName(waiting.join(arriving, "order_id", "left_anti")).distinct()
        self.lines.write(fresh.select(*STORED_LINE_COLUMNS), batch_id)
        self.pending.write(unmatched, batch_id)
        stored = self.lines.of(batch_id)
        if stored is None:
            return spark.createDataFrame([], self._line_schema())
        return stored.select(*STORED_LINE_COLUMNS)

    def _line_schema(self) -> str:
        return ("order_id long, product_id long, quantity decimal(15,3), price decimal(12,2), "
                "order_ts timestamp_ntz, user_id long, order_month int")


def start_order_ingest(spark: SparkSession, headers_path: str, lines_path: str, root: str,
                       consumer: Callable[[DataFrame, int], None] | None = None,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       ticks: bool = False) -> StreamingQuery:
    """Start the continuous order-history ingest into ``root``; ``consumer`` receives the lines
    each micro-batch stored. With ``ticks`` it is called at every trigger, without new lines too."""
    ingest = OrderIngest(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = ingest.apply(batch, batch_id)
        if consumer is not None:
            consumer(stored, batch_id)

    stream = order_stream(spark, headers_path, lines_path, max_files_per_trigger, ticks)
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(**(trigger or DRAIN_TRIGGER))
        .start()
    )


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    return OrderIngest(spark, root).stored_lines()


# Running sales by product ---------------------------------------------------------------------

class ProductTotals:
    """All-time quantity and revenue per product, updated by each batch's newly stored lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.totals = spark, Snapshots(spark, f"{root.rstrip('/')}/product_totals")

    def add(self, stored_lines: DataFrame, batch_id: int) -> None:
        delta = sales.product_totals(stored_lines)
        previous = self.totals.latest(before=batch_id)
        merged = delta if previous is None else previous.unionByName(delta)
        totals = merged.groupBy("product_id").agg(
            F.sum("total_qty").cast("decimal(25,3)").alias("total_qty"), F.sum("revenue").cast("decimal(38,5)").alias("revenue")
        )
        self.totals.write(totals, batch_id)

    def current(self, products: DataFrame) -> DataFrame:
        totals = self.totals.latest()
        if totals is None:
            totals = self.spark.createDataFrame([], "product_id long, total_qty decimal(25,3), revenue decimal(38,5)")
        return sales.with_current_name(totals, products).select("product_id", "name", "total_qty", "revenue")


# Live dashboard --------------------------------------------------------------------------------

class LiveDashboard:
    """The dashboard of one period, kept up to date incrementally from the ingest's stores.

    State after each micro-batch (all batch-versioned, so a replayed batch rebuilds its own):

    * ``state_products``  quantity and revenue per product among the period's sold lines;
    * ``state_headers``   order count and taxed takings of the period's headers (one row);
    * ``state_pairs``     distinct (category, order) pairs of the period, appended per batch,
                          and ``state_category_counts``, their count per category.

    A micro-batch reads only the lines and headers it stored itself. The state is rebuilt from
    the stored history, reading only the period's months, when the period's dates change (a
    dashboard following the clock rolls over at midnight) or when the catalog's category
    mapping changes, since history is reported under current categories. A rebuild starts a new
    generation of pairs; older generations are ignored. Names are joined when the outputs are
    written, so a renamed product shows its new name at once.
    """

    def __init__(self, spark: SparkSession, root: str, dims_source: str, period: str, as_of=None):
        root = root.rstrip("/")
        self.spark, self.dims_source, self.period, self.as_of = spark, dims_source, period, as_of
        self.ingest = OrderIngest(spark, f"{root}/history")
        board = f"{root}/dashboard"
        self.products = Snapshots(spark, f"{board}/state_products")
        self.headers = Snapshots(spark, f"{board}/state_headers")
        self.pairs = BatchLog(spark, f"{board}/state_pairs")
        self.counts = Snapshots(spark, f"{board}/state_category_counts")
        self.key = Snapshots(spark, f"{board}/state_key")
        self.cards = Snapshots(spark, f"{board}/cards")
        self.by_product = Snapshots(spark, f"{board}/sales_by_product")
        self.by_category = Snapshots(spark, f"{board}/sales_by_category")

    def _day(self):
        return self.as_of if self.as_of is not None else dt.date.today()

    def _key(self, mapping: DataFrame, day) -> dict:
        row = mapping.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("product_id", "category")).alias("h")).first()
        return {"period": self.period, "day": str(day), "n": int(row["n"]), "h": None if row["h"] is None else int(row["h"])}

    def _in_period(self, rows: DataFrame | None, day) -> DataFrame | None:
        if rows is None:
            return None
        return rows.where(order_month_filter("order_month", self.period, day)).where(in_period("order_ts", self.period, day))

    def update(self, batch_id: int) -> None:
        spark, day = self.spark, self._day()
        dims = Tables(spark, self.dims_source)
        mapping = sales.product_categories(dims.products, dims.categories)
        key = self._key(mapping, day)
        previous = self.key.latest(before=batch_id)
        previous = None if previous is None else previous.first().asDict()
        incremental = previous is not None and {k: previous[k] for k in key} == key
        generation = previous["generation"] if incremental else batch_id

        if incremental:
            lines = self._in_period(self.ingest.lines.of(batch_id), day)
            headers = self._in_period(self.ingest.headers.of(batch_id), day)
            earlier = self.pairs.before(batch_id)
            earlier = None if earlier is None else earlier.where(F.col("generation") == generation).drop("generation")
            bases = (self.products.latest(before=batch_id), self.headers.latest(before=batch_id),
                     self.counts.latest(before=batch_id))
        else:
            lines = self._in_period(self.ingest.stored_lines(), day)
            headers = self._in_period(self.ingest.stored_headers(), day)
            earlier, bases = None, (None, None, None)

        delta = sales.product_totals(lines) if lines is not None else spark.createDataFrame(
            [], "product_id long, total_qty decimal(25,3), revenue decimal(38,5)")
        totals = delta if bases[0] is None else bases[0].unionByName(delta)
        self.products.write(totals.groupBy("product_id").agg(
            F.sum("total_qty").cast("decimal(25,3)").alias("total_qty"),
            F.sum("revenue").cast("decimal(38,5)").alias("revenue"),
        ), batch_id)

        head = spark.createDataFrame([(0, None)], "n long, amount decimal(28,2)")
        if headers is not None:
            head = head.unionByName(headers.agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
        if bases[1] is not None:
            head = head.unionByName(bases[1])
        self.headers.write(head.agg(F.sum("n").cast("long").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount")), batch_id)

        pairs = spark.createDataFrame([], "category string, order_id long")
        if lines is not None:
            pairs = lines.select("order_id", "product_id").join(mapping, "product_id").select("category", "order_id").distinct()
            around = near_ids(lines)
            if earlier is not None and around is not None:
                pairs = pairs.join(earlier.where(around), ["category", "order_id"], "left_anti")
        self.pairs.write(pairs.withColumn("generation", F.lit(generation).cast("long")), batch_id)
        added = self.pairs.of(batch_id)
        counts = spark.createDataFrame([], "category string, order_count long")
        if added is not None:
            counts = counts.unionByName(added.groupBy("category").agg(F.count(F.lit(1)).alias("order_count")))
        if bases[2] is not None:
            counts = counts.unionByName(bases[2])
        self.counts.write(counts.groupBy("category").agg(F.sum("order_count").cast("long").alias("order_count")), batch_id)

        self.key.write(spark.createDataFrame([{**key, "generation": generation}],
                                             "period string, day string, n long, h long, generation long"), batch_id)
        self._publish(dims, batch_id)

    def _publish(self, dims: Tables, batch_id: int) -> None:
        totals = self.products.latest(before=batch_id + 1)
        by_product = sales.with_current_name(totals, dims.products).select("product_id", "name", "total_qty", "revenue")
        self.by_product.write(by_product, batch_id)
        self.by_category.write(self.counts.latest(before=batch_id + 1).where(F.col("order_count") > 0), batch_id)
        self.cards.write(self._cards(by_product, self.headers.latest(before=batch_id + 1)), batch_id)

    @staticmethod
    def _cards(by_product: DataFrame, head: DataFrame) -> DataFrame:
        """The card row from the per-product totals and the one-row header totals."""
        totals = head.first()
        product_side = by_product.agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,5)").alias("total_revenue"),
            F.count(F.lit(1)).cast("long").alias("products_sold"),
            F.max_by("name", F.struct("total_qty", -F.col("product_id"))).alias("_top"),
        )
        joined = product_side.withColumn("n", F.lit(int(totals["n"] or 0)).cast("long")).withColumn(
            "amount", F.lit(totals["amount"]).cast("decimal(28,2)"))
        avg = F.coalesce(mean_cents(F.col("amount"), F.col("n")), F.lit(0).cast("decimal(18,2)"))
        return joined.select(
            "total_revenue", "products_sold", F.col("n").alias("order_count"), avg.alias("avg_order_value"),
            F.coalesce("_top", F.lit("-")).alias("top_product"),
            money_text(F.col("total_revenue")).alias("total_revenue_text"), money_text(avg).alias("avg_order_value_text"),
        ).coalesce(1)


def start_live_dashboard(spark: SparkSession, headers_path: str, lines_path: str, dims_source: str, root: str,
                         period: str = "year", as_of=None, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the dashboard's cards, sales by product and orders by category current as orders
    arrive, refreshing every 30 seconds by default, whether or not orders came. ``as_of`` None
    follows the clock. Products
    and categories are re-read at each refresh, so history shows under current names; late
    orders count in their own period."""
    live = LiveDashboard(spark, root, dims_source, period, as_of)

    def refresh(_stored: DataFrame, batch_id: int) -> None:
        live.update(batch_id)

    return start_order_ingest(spark, headers_path, lines_path, f"{root.rstrip('/')}/history", refresh,
                              trigger or LIVE_TRIGGER, max_files_per_trigger, ticks=True)


def dashboard_cards_of(spark: SparkSession, root: str) -> DataFrame:
    return Snapshots(spark, f"{root.rstrip('/')}/dashboard/cards").latest()


def dashboard_tables_of(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(sales by product, orders by category) of the last refresh."""
    root = root.rstrip("/")
    return (Snapshots(spark, f"{root}/dashboard/sales_by_product").latest(),
            Snapshots(spark, f"{root}/dashboard/sales_by_category").latest())


# Reference SQL (DuckDB): all-time sales by product, the final result of the running totals.

ALL_TIME_SALES_BY_PRODUCT_SQL = """
WITH lines AS (
  SELECT DISTINCT d.order_id, d.product_id, d.quantity, d.price
  FROM order_details d JOIN pos_orders o ON o.order_id = d.order_id)
SELECT p.product_id, p.name, sum(l.quantity) AS total_qty, sum(l.quantity * l.price) AS revenue
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
"""
