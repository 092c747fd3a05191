"""Whole jobs that store their results: dashboard refresh, till checkout, order-history load,
back-office maintenance and catalog snapshots.

Every job writes under a ``target`` folder (by default a fresh folder under the session's
``spark.checkpoint.dir``) and returns its main result read back from storage. Writes overwrite
folders whose names are fixed by the input, so a rerun over the same input replaces its own
output instead of adding a second copy. Dimension tables are always written to a new path,
never over the path they were read from.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook import schemas
from ovenbook.operators import accounting, dashboard, maintenance as m, orders, sales, versions
from ovenbook.operators.sales import orders_in_period, product_totals, sold_lines, with_current_name
from ovenbook.session import checkpoint_root, materialize, new_work_dir
from ovenbook.sources import Tables, write_table
from ovenbook.sources.sinks import snapshot_path
from ovenbook.sources.tables import table_path
from ovenbook.streaming.store import read_if_written

AS_OF = "2024-12-31"


def _target(spark: SparkSession, target: str | None, job: str) -> str:
    return (target or new_work_dir(spark, job)).rstrip("/")


def _write_ordered(df: DataFrame, path: str, order_cols: list[str], partition_by: list[str] | None = None) -> str:
    """Write with range partitioning on the partition and key columns: each task writes one
    contiguous range, so a busy month is split over several files instead of one task."""
    cols = (partition_by or []) + order_cols
    return write_table(df.repartitionByRange(*cols), path, partition_by=partition_by)


# Dashboard -----------------------------------------------------------------------------------

def refresh_dashboard(t: Tables, period: str, as_of, target: str) -> DataFrame:
    """Compute the card row, sales by product and orders by category for one period and store
    all three under ``target``. The period's lines (and their id ranges) are worked out once;
    the per-product totals are computed once and shared by the cards and the product table."""
    headers = orders_in_period(t.pos_orders, period, as_of)
    details = sales.within_order_ids(t.order_details, headers)
    lines = sold_lines(details, headers, header_cols=())
    by_product = materialize(with_current_name(product_totals(lines), t.products))
    cards = dashboard.cards_from_rows(dashboard.card_rows(by_product, headers))
    by_category = sales.category_order_counts(lines, t.products, t.categories, details)
    write_table(by_product.select("product_id", "name", "total_qty", "revenue"), f"{target}/sales_by_product")
    write_table(by_category, f"{target}/sales_by_category")
    write_table(cards.coalesce(1), f"{target}/cards")
    return t.spark.read.parquet(f"{target}/cards")


def dashboard_refresh(spark: SparkSession, source: str, period: str = "year", as_of=AS_OF, target: str | None = None) -> DataFrame:
    """The dashboard job: cards, sales by product and orders by category written to ``target``;
    returns the stored card row."""
    return refresh_dashboard(Tables(spark, source), period, as_of, _target(spark, target, "dashboard"))


# Checkout ------------------------------------------------------------------------------------

def published_checkouts(spark: SparkSession, target: str) -> list[dict]:
    """The published runs under ``target``, in order: folder, tax rate and first order id asked for."""
    rows = read_if_written(spark, f"{target.rstrip('/')}/published")
    if rows is None:
        return []
    found = [r.asDict() for r in rows.orderBy("published_at", "run").collect()]  # one row per run
    return [{**r, "folder": f"{target.rstrip('/')}/runs/{r['run']}"} for r in found]


def read_checkouts(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """``sales``, ``pos_orders``, ``order_details`` or ``quarantine`` of all published runs; None
    before the first. What an unfinished run has written is never read."""
    runs = [r["folder"] for r in published_checkouts(spark, target)]
    return spark.read.parquet(*(f"{run}/{table}" for run in runs)) if runs else None


def unsold_clicks(events: DataFrame, sales: DataFrame | None) -> DataFrame:
    """Clicks after the last sold checkout of their cart, which is where its next sale begins."""
    if sales is None:
        return events
    sold = sales.groupBy("cart_id").agg(F.max("checkout_seq").alias("_sold"))
    return events.join(sold, "cart_id", "left").where(F.col("_sold").isNull() | (F.col("seq") > F.col("_sold"))).drop("_sold")


def checkout_batch(spark: SparkSession, source: str, start_id: int | None = None, tax_rate: str = "0.15",
                   target: str | None = None) -> DataFrame:
    """The till job over a click log; returns all sales of the log, one nested row per order.

    Writes rejected clicks with their reason (``quarantine``); one nested row per order
    (``sales``), the record from which everything else is derived; order headers and lines in the
    shop's layout (``pos_orders``, ``order_details``); and a new products snapshot with stock
    reduced by all sales of the log (``products``).

    Each attempt writes to a folder of its own under ``target``, and one row in ``published``,
    written last, makes all of it visible to ``read_checkouts`` at once. A checkout is sold once: a
    rerun reads only the clicks after each cart's last sale, so a log that has grown adds its new
    sales and one that has not adds nothing. A click that arrives after its checkout was sold comes
    too late. Without ``target`` the results of one ``source`` always have the same folder under
    ``spark.checkpoint.dir``. Another ``tax_rate`` or ``start_id`` than the stored sales have needs
    another ``target``; a ValueError says so.
    """
    t = Tables(spark, source)
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    root = (target or f"{checkpoint_root(spark)}/checkout/{name}").rstrip("/")
    asked = {"tax_rate": str(Decimal(tax_rate).normalize()), "start_id": start_id}
    earlier = published_checkouts(spark, root)
    for run in earlier:
        if {k: run[k] for k in asked} != asked:
            raise ValueError(f"{root} holds sales made with tax rate {run['tax_rate']} and first order id {run['start_id']}; choose another target")
    sold = read_checkouts(spark, root, "sales")
    clicks = unsold_clicks(t.cart_events, sold)

    first_id = orders.next_order_id(t.pos_orders) if start_id is None else start_id
    if sold is not None:
        first_id = max(first_id, orders.next_order_id(sold))
    checked, lines, numbered = orders.checkout_parts(clicks, t.products, first_id, tax_rate)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "cart_id", "seq", "ts", "user_id", "action", "product_id", "quantity", "reason"
    )
    if sold is not None:  # clicks of carts still open were read before
        rejected = rejected.join(read_checkouts(spark, root, "quarantine"), ["cart_id", "seq"], "left_anti")
        if numbered.isEmpty() and rejected.isEmpty():
            return _stored_sales(spark, earlier)

    run = uuid.uuid4().hex
    out = f"{root}/runs/{run}"
    write_table(rejected, f"{out}/quarantine")
    _write_ordered(orders.nest_sales(lines, numbered), f"{out}/sales", ["order_id"])
    stored = spark.read.schema(schemas.SALES).parquet(f"{out}/sales")
    _write_ordered(orders.sales_headers(stored), f"{out}/pos_orders", ["order_id"])
    _write_ordered(orders.sales_details(stored), f"{out}/order_details", ["order_id", "product_id"])
    every = _stored_sales(spark, [*earlier, {"folder": out}])
    write_table(orders.decrement_stock_by_sales(t.products, every), f"{out}/products")
    published = spark.range(1).select(
        F.lit(run).alias("run"), F.lit(asked["tax_rate"]).alias("tax_rate"), F.lit(start_id).cast("long").alias("start_id"),
        F.current_timestamp().alias("published_at"),
    )
    published.write.mode("append").parquet(f"{root}/published")
    return every


def _stored_sales(spark: SparkSession, runs: list[dict]) -> DataFrame:
    return spark.read.schema(schemas.SALES).parquet(*(f"{run['folder']}/sales" for run in runs))


# Order history -------------------------------------------------------------------------------

def with_order_month(df: DataFrame, ts_col: str = "order_ts") -> DataFrame:
    return df.withColumn("order_month", (F.year(ts_col) * 100 + F.month(ts_col)).cast("int"))


def sales_history(pos_orders: DataFrame, order_details: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(headers, stored lines, orphan lines) of the history load.

    Lines are de-duplicated and matched to their header in one shuffle on ``order_id``; lines
    whose header is missing are kept aside, each distinct row once.
    """
    headers = with_order_month(pos_orders)
    lines, dealt = sales.by_order(order_details.select(*sales.LINE_COLUMNS), headers.select("order_id", "order_ts", "user_id", "order_month"))
    lines = lines.distinct()
    matched = lines.join(dealt, "order_id")
    orphans = lines.join(dealt.select("order_id"), "order_id", "left_anti")
    stored = matched.select("order_id", "product_id", "quantity", "price", "order_ts", "user_id", "order_month")
    return headers, stored, orphans


def load_sales_history(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Ingest order history: drop re-sent line copies, quarantine lines without a header, store
    headers and lines partitioned by ``order_month``; returns the stored lines."""
    t = Tables(spark, source)
    root = _target(spark, target, "history")
    headers, stored, orphans = sales_history(t.pos_orders, t.order_details)
    _write_ordered(headers, f"{root}/pos_orders", ["order_id"], partition_by=["order_month"])
    _write_ordered(stored, f"{root}/order_details", ["order_id", "product_id"], partition_by=["order_month"])
    write_table(orphans, f"{root}/quarantine")
    return spark.read.parquet(f"{root}/order_details").select(
        "order_id", "product_id", "quantity", "price", "order_ts", "user_id", "order_month"
    )


def sales_cube(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store sales by month, category and cashier with every subtotal; returns the stored cube."""
    t = Tables(spark, source)
    path = f"{_target(spark, target, 'sales_cube')}/sales_cube"
    write_table(accounting.sales_cube(t.order_details, t.pos_orders, t.products), path)
    return spark.read.parquet(path)


def product_version_history(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store every version of every product with the time it was valid; returns the stored versions."""
    t = Tables(spark, source)
    path = f"{_target(spark, target, 'product_versions')}/product_versions"
    write_table(versions.product_versions(t.products, t.product_changes, t.product_change_times), path)
    return spark.read.parquet(path)


def sales_by_product_version(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Sales under the name and category each product had when sold. Stores the versions first."""
    t = Tables(spark, source)
    return versions.sales_by_product_version(t.order_details, t.pos_orders, t.products, product_version_history(spark, source, target))


# Back-office maintenance ---------------------------------------------------------------------

def apply_product_changes(spark: SparkSession, source: str, now: str = "2025-01-01 00:00:00", target: str | None = None) -> DataFrame:
    """Validate a product change set, quarantine rejects, store the next catalog at a new path."""
    t = Tables(spark, source)
    root = _target(spark, target, "product_changes")
    write_table(m.product_quarantine(t.product_changes, t.products), f"{root}/quarantine")
    catalog = f"{root}/products"
    if catalog == table_path(source, "products"):
        raise ValueError("the next catalog must not overwrite the catalog being read")
    write_table(m.apply_product_changes(t.product_changes, t.products, now), catalog)
    return spark.read.schema(schemas.PRODUCTS).parquet(catalog)


def apply_user_changes(spark: SparkSession, source: str, today: str = "2025-01-01", target: str | None = None) -> DataFrame:
    """Validate staff saves, quarantine rejects (seq and reason only; credentials are never
    written there), store the next users table at a new path."""
    t = Tables(spark, source)
    root = _target(spark, target, "user_changes")
    write_table(m.user_quarantine(t.user_changes), f"{root}/quarantine")
    write_table(m.apply_user_changes(t.user_changes, t.users, today), f"{root}/users")
    return spark.read.schema(schemas.USERS).parquet(f"{root}/users")


def apply_category_changes(spark: SparkSession, source: str, today: str = "2025-01-01", target: str | None = None) -> DataFrame:
    """Insert and rename categories from form saves; quarantine empty names; store the next
    categories table. Products are not relabelled (see ``relabel_products``)."""
    t = Tables(spark, source)
    root = _target(spark, target, "category_changes")
    write_table(m.category_quarantine(t.category_changes), f"{root}/quarantine")
    write_table(m.apply_category_changes(t.category_changes, t.categories, today), f"{root}/categories")
    return spark.read.schema(schemas.CATEGORIES).parquet(f"{root}/categories")


def delete_products(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Delete the products marked 'Discontinued' and store the next catalog at a new path."""
    products = Tables(spark, source).products
    root = _target(spark, target, "delete_products")
    write_table(m.delete_products(products, products.where(F.col("status") == "Discontinued")), f"{root}/products")
    return spark.read.schema(schemas.PRODUCTS).parquet(f"{root}/products")


def delete_users(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Delete the accounts marked 'Inactive' and store the next users table at a new path."""
    users = Tables(spark, source).users
    root = _target(spark, target, "delete_users")
    write_table(m.delete_users(users, users.where(F.col("status") == "Inactive")), f"{root}/users")
    return spark.read.schema(schemas.USERS).parquet(f"{root}/users")


def delete_categories(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Delete categories repeating the name of a smaller id; store the next table at a new path."""
    categories = Tables(spark, source).categories
    root = _target(spark, target, "delete_categories")
    write_table(m.delete_categories(categories, m.repeated_categories(categories)), f"{root}/categories")
    return spark.read.schema(schemas.CATEGORIES).parquet(f"{root}/categories")


# Catalog snapshot ----------------------------------------------------------------------------

def promise_report(df: DataFrame, table: str) -> DataFrame:
    """Row count, rows whose key repeats, and rows breaking a never-null promise, in one pass
    plus one aggregation by key."""
    key = schemas.KEYS[table]
    nulls = F.lit(False)
    for col in schemas.NOT_NULL[table]:
        nulls = nulls | F.col(col).isNull()
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(nulls).alias("_nulls"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)), F.lit(0)).cast("long").alias("key_repeats"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_violations"),
    ).select(F.lit(table).alias("table_name"), "row_count", "key_repeats", "null_violations")


def load_catalog_snapshot(spark: SparkSession, source: str, snapshot_date: str | None = None, target: str | None = None) -> DataFrame:
    """Read products, users and categories under their declared schemas, report how well they
    keep their promises, and store each, unchanged, as the snapshot of ``snapshot_date``."""
    t = Tables(spark, source)
    root = _target(spark, target, "catalog")
    day = snapshot_date or dt.date.today().isoformat()
    reports = []
    for name in ("products", "users", "categories"):
        df = getattr(t, name)
        path = snapshot_path(root, name, day)
        if path.rstrip("/") == table_path(source, name):
            raise ValueError("a snapshot must not overwrite the table being read")
        write_table(df, path)
        stored = spark.read.schema(schemas.TABLES[name]).parquet(path)
        reports.append(promise_report(stored, name))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# Reference SQL (DuckDB).

LOAD_SALES_HISTORY_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id, quantity, price FROM order_details)
SELECT l.order_id, l.product_id, l.quantity, l.price, o.order_ts, o.user_id,
       CAST(year(o.order_ts) * 100 + month(o.order_ts) AS INTEGER) AS order_month
FROM lines l JOIN pos_orders o ON o.order_id = l.order_id
"""

LOAD_CATALOG_SNAPSHOT_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products GROUP BY product_id HAVING count(*) > 1)) AS key_repeats,
       count(*) FILTER (WHERE product_id IS NULL OR name IS NULL OR category IS NULL OR stock_quantity IS NULL
                        OR unit_type IS NULL OR date_added IS NULL) AS null_violations
FROM products
UNION ALL
SELECT 'users', count(*),
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM users GROUP BY user_id HAVING count(*) > 1)),
       count(*) FILTER (WHERE user_id IS NULL OR username IS NULL OR credential IS NULL OR role IS NULL
                        OR status IS NULL OR date_added IS NULL)
FROM users
UNION ALL
SELECT 'categories', count(*),
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM categories GROUP BY category_id HAVING count(*) > 1)),
       count(*) FILTER (WHERE category_id IS NULL OR category IS NULL OR date_added IS NULL)
FROM categories
"""
