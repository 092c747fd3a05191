"""Stock levels against a plain replay, and the stream against the batch job and the ledger."""

from __future__ import annotations

import datetime as dt
import random
import shutil
import tempfile
from ovenbook.operators.stock import stock_levels
from ovenbook.sources import Tables, read_table
from tests.test_streams import split

OPENING = dt.datetime(2024, 12, 1)


def replayed(stock: dict, sold: list, saves: list) -> dict:
    """Levels and times of running out, going through each product's times one by one."""
    found = {}
    for product in {*stock, *(s[0] for s in saves if s[2] >= OPENING)}:
        changes = [(at, seq, level) for p, seq, at, level in saves if p == product and at >= OPENING]
        sales = [(at, n) for p, at, n in sold if p == product and at >= OPENING and product in stock]
        level, since = stock.get(product), None
        times = {at for at, *_ in changes} | {at for at, _ in sales} | ({OPENING} if product in stock else set())
        for time in sorted(times):
            level = max(((seq, new) for at, seq, new in changes if at == time), default=(0, level))[1]
            level -= sum(n for at, n in sales if at == time)
            since = None if level > 0 else since or time
        found[product] = (level, since)
    return found


def test_levels_match_a_replay(spark):
    rng = random.Random(5)
    for _ in range(3):
        def time():
            return OPENING + dt.timedelta(hours=6 * rng.randrange(-4, 24))

        stock = {p: rng.randrange(-2, 12) for p in range(20)}
        # Made-up sales, some of them returned goods, of known and unknown products.
        sold = [(rng.randrange(24), time(), rng.choice([-3, 0, 1, 2, 3])) for _ in range(150)]
        saves = [(rng.randrange(26), seq, time(), rng.randrange(8)) for seq in range(1, 40)]
        found = stock_levels(
            spark.createDataFrame(list(stock.items()), "product_id long, stock_quantity int"),
            spark.createDataFrame(sold, "product_id long, order_ts timestamp_ntz, quantity int"),
            spark.createDataFrame(saves, "product_id long, seq long, saved_at timestamp_ntz, stock_quantity int"),
        )
        assert {r.product_id: (int(r.stock_quantity), r.out_since) for r in found.collect()} == replayed(stock, sold, saves)
