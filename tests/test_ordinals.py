"""Running counts and global ordinals against a brute-force count."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ovenbook.operators.ordinals import global_ordinal, running_count


def test_running_count_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for key in range(4):
        seqs = rnd.sample(range(1, 400), 120 if key == 0 else 15)  # one hot key, gaps in seq
        rows += [(key, s, rnd.random() < 0.3) for s in seqs]
    df = spark.createDataFrame(rows, "k long, seq long, flag boolean").repartition(7)
    got = {(r["k"], r["seq"]): r["n"] for r in running_count(df, ["k"], "seq", F.col("flag"), "n", block=8).collect()}
    expected = {(k, s): sum(1 for k2, s2, f in rows if k2 == k and s2 < s and f) for k, s, _ in rows}
    assert got == expected


def test_running_count_without_keys(spark):
    df = spark.createDataFrame([(s,) for s in [5, 1, 9, 30, 17, 2]], "seq long")
    got = sorted((r["seq"], r["n"]) for r in running_count(df, [], "seq", F.lit(True), "n", block=4).collect())
    assert got == [(1, 0), (2, 1), (5, 2), (9, 3), (17, 4), (30, 5)]


def test_global_ordinal_is_dense_and_ordered(spark):
    rnd = random.Random(9)
    rows = [(rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(11)
    got = sorted((r["a"], r["b"], r["n"]) for r in global_ordinal(df, ["a", "b"], "n", partitions=6).collect())
    assert [n for _, _, n in got] == list(range(1, len(rows) + 1))


def test_late_synced_orders_match_brute_force(spark):
    import datetime as dt

    from ovenbook import schemas
    from ovenbook.operators.quality import late_synced_orders

    rnd = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for order_id in range(1, 400):
        ts = start + dt.timedelta(hours=order_id)
        if rnd.random() < 0.1:
            ts -= dt.timedelta(hours=rnd.choice([0.5, 2, 30]))  # made-up offline sync delays
        rows.append((order_id, ts, 1, None, "Cash"))
    df = spark.createDataFrame(rows, schemas.POS_ORDERS)
    got = {r["order_id"] for r in late_synced_orders(df, 1.0, block=16).collect()}
    expected = set()
    latest = None
    for order_id, ts, *_ in rows:
        if latest is not None and (latest - ts).total_seconds() / 3600 >= 1.0:
            expected.add(order_id)
        latest = ts if latest is None else max(latest, ts)
    assert got == expected and expected
