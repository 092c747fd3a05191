"""Jobs that store results: reruns add nothing, derived tables agree, inputs are never overwritten."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ovenbook import schemas
from ovenbook.plans import jobs
from ovenbook.sources import read_table
from tests.compare import rows_of
from tests.conftest import data_dir


@pytest.fixture()
def target():
    return tempfile.mkdtemp(prefix="job-test-")


def test_checkout_batch_outputs_agree_and_rerun_is_idempotent(spark, target):
    source = data_dir("sf0.001")
    first = jobs.checkout_batch(spark, source, target=target).count()
    again = jobs.checkout_batch(spark, source, target=target)
    assert again.count() == first
    (run,) = (r["folder"] for r in jobs.published_checkouts(spark, target))
    sales = spark.read.schema(schemas.SALES).parquet(f"{run}/sales")
    headers = spark.read.parquet(f"{run}/pos_orders")
    details = spark.read.parquet(f"{run}/order_details")
    assert headers.count() == sales.count() == first
    assert details.count() == sales.select(F.explode("lines")).count()
    line_sums = sales.select("subtotal", F.aggregate("lines", F.lit(0).cast("decimal(38,2)"), lambda acc, l: acc + l["line_total"]).alias("s"))
    assert line_sums.where("subtotal <> s").count() == 0
    products = read_table(spark, source, "products")
    stock = spark.read.parquet(f"{run}/products")
    sold = details.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    check = products.join(stock.select("product_id", F.col("stock_quantity").alias("after")), "product_id").join(sold, "product_id", "left")
    assert check.where(F.col("stock_quantity") - F.coalesce("q", F.lit(0)) != F.col("after")).count() == 0
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert quarantine.where("reason IS NULL").count() == 0
    assert jobs.read_checkouts(spark, target, "pos_orders").count() == first


def test_failed_checkout_shows_nothing(spark, target, monkeypatch):
    source = data_dir("sf0.001")

    def fail(*_):
        raise RuntimeError("lost between two writes")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.orders, "sales_details", fail)
        with pytest.raises(RuntimeError):
            jobs.checkout_batch(spark, source, target=target)
    assert jobs.read_checkouts(spark, target, "pos_orders") is None
    stored = jobs.checkout_batch(spark, source, target=target)
    assert jobs.read_checkouts(spark, target, "pos_orders").count() == stored.count()


def test_clicks_are_sold_once_after_their_orders_joined_the_history(spark, target):
    source = tempfile.mkdtemp(prefix="job-src-")
    for name in ("products", "cart_events", "pos_orders"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{source}/{name}.parquet")
    first = sorted(r["order_id"] for r in jobs.checkout_batch(spark, source, target=target).collect())
    jobs.read_checkouts(spark, target, "pos_orders").write.mode("append").parquet(f"{source}/pos_orders.parquet")
    again = sorted(r["order_id"] for r in jobs.checkout_batch(spark, source, target=target).collect())
    assert again == first == sorted(r["order_id"] for r in jobs.read_checkouts(spark, target, "pos_orders").collect())


def test_a_grown_click_log_sells_only_its_new_checkouts(spark, target):
    source = tempfile.mkdtemp(prefix="job-src-")
    for name in ("products", "pos_orders"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{source}/{name}.parquet")
    clicks = read_table(spark, data_dir("sf0.001"), "cart_events")
    middle = clicks.groupBy("cart_id").agg(F.expr("percentile_approx(seq, 0.5)").alias("half"))
    halves = clicks.join(middle, "cart_id").withColumn("early", F.col("seq") <= F.col("half")).persist()
    halves.where("early").select(clicks.columns).write.parquet(f"{source}/cart_events.parquet")
    first = {(r.cart_id, r.checkout_seq): r for r in jobs.checkout_batch(spark, source, target=target).collect()}
    halves.where("not early").select(clicks.columns).write.mode("append").parquet(f"{source}/cart_events.parquet")
    grown = {(r.cart_id, r.checkout_seq): r for r in jobs.checkout_batch(spark, source, target=target).collect()}
    assert 0 < len(first) < len(grown) and {k: grown[k] for k in first} == first
    assert len(jobs.published_checkouts(spark, target)) == 2
    at_once = jobs.checkout_batch(spark, source, target=f"{target}/at-once").collect()
    assert {(r.cart_id, r.checkout_seq): (r.total_amount, r.lines) for r in at_once} == {k: (r.total_amount, r.lines) for k, r in grown.items()}
    assert len({r.order_id for r in grown.values()}) == len(grown)
    last, whole = (jobs.published_checkouts(spark, t)[-1]["folder"] for t in (target, f"{target}/at-once"))
    assert sorted(rows_of(spark.read.parquet(f"{last}/products")), key=repr) == sorted(rows_of(spark.read.parquet(f"{whole}/products")), key=repr)
    rejected = [sorted(rows_of(jobs.read_checkouts(spark, t, "quarantine")), key=repr) for t in (target, f"{target}/at-once")]
    assert rejected[0] == rejected[1]
    assert jobs.checkout_batch(spark, source, target=target).count() == len(grown) and len(jobs.published_checkouts(spark, target)) == 2
    with pytest.raises(ValueError, match="another target"):
        jobs.checkout_batch(spark, source, tax_rate="0.2", target=target)


def test_checkouts_of_one_source_have_one_folder(spark):
    source = tempfile.mkdtemp(prefix="job-src-")
    for name in ("products", "cart_events", "pos_orders"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{source}/{name}.parquet")
    files = [sorted(jobs.checkout_batch(spark, source).inputFiles()) for _ in range(2)]
    assert files[0] == files[1]


def test_sales_history_rerun_adds_no_row(spark, target):
    source = data_dir("sf0.001")
    first = jobs.load_sales_history(spark, source, target=target).count()
    assert jobs.load_sales_history(spark, source, target=target).count() == first
    assert any(d.startswith("order_month=") for d in os.listdir(f"{target}/order_details"))
    headers = spark.read.parquet(f"{target}/pos_orders")
    assert headers.count() == read_table(spark, source, "pos_orders").count()


def test_catalog_snapshot_equals_input(spark, target):
    source = data_dir("odd")
    report = {r["table_name"]: r for r in jobs.load_catalog_snapshot(spark, source, "2025-01-01", target=target).collect()}
    for name in ("products", "users", "categories"):
        stored = spark.read.schema(schemas.TABLES[name]).parquet(f"{target}/{name}/snapshot_date=2025-01-01")
        original = read_table(spark, source, name)
        assert sorted(rows_of(stored), key=repr) == sorted(rows_of(original), key=repr)
        assert report[name]["row_count"] == original.count()


def test_next_catalog_never_overwrites_its_input(spark):
    source = tempfile.mkdtemp(prefix="job-src-")
    for name in ("products", "product_changes"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{source}/{name}.parquet")
    before = sorted(rows_of(read_table(spark, source, "products")), key=repr)
    after = jobs.apply_product_changes(spark, source, target=source)
    assert sorted(rows_of(read_table(spark, source, "products")), key=repr) == before
    assert after.count() >= len(before)


def test_product_changes_rerun_gives_same_ids(spark, target):
    source = data_dir("sf0.001")
    first = sorted(rows_of(jobs.apply_product_changes(spark, source, target=f"{target}/a")), key=repr)
    second = sorted(rows_of(jobs.apply_product_changes(spark, source, target=f"{target}/b")), key=repr)
    assert first == second
    quarantine = spark.read.parquet(f"{target}/a/quarantine")
    changes = read_table(spark, source, "product_changes").count()
    accepted = changes - quarantine.count()
    assert accepted >= 0 and quarantine.select("seq").distinct().count() == quarantine.count()
