"""The Spark replay of the till equals a click-by-click model of the cart."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from ovenbook import schemas
from ovenbook.operators import cart, ordinals
from ovenbook.sources import read_table
from tests import cart_model, golden
from tests.conftest import data_dir


def spark_replay(events_df, products_df):
    lines = cart.merge_cart_lines(events_df, products_df).collect()
    sales, open_lines = {}, {}
    for row in lines:
        item = (row["line_no"], row["product_id"], row["quantity"], row["price"], row["line_total"])
        if row["checkout_seq"] is None:
            open_lines.setdefault(row["cart_id"], []).append(item)
        else:
            sales.setdefault((row["cart_id"], row["checkout_seq"]), []).append(item)
    return ({k: sorted(v) for k, v in sales.items()}, {k: sorted(v) for k, v in open_lines.items()})


def catalog_of(products_df):
    return {
        r["product_id"]: {"status": r["status"], "category": r["category"], "price_per_unit": r["price_per_unit"], "name": r["name"]}
        for r in products_df.collect()
    }


def generated_log(seed: int, carts: int, clicks: int):
    """Random clicks over the golden catalog, with stray actions, bad quantities, copies and a
    hot cart holding most of the clicks (all made up for the test)."""
    rnd = random.Random(seed)
    actions = ["add"] * 6 + ["remove", "clear", "checkout", "checkout", " Add ", "void", "CHECKOUT"]
    quantities = [D("1"), D("2"), D("0.126"), D("2.124"), D("0.05"), D("0"), D("-1"), D("1000"), D("1.5"), None]
    rows, seqs = [], {}
    start = dt.datetime(2024, 3, 1)
    for _ in range(clicks):
        cart_id = 1 if rnd.random() < 0.6 else rnd.randint(2, carts)
        seqs[cart_id] = seqs.get(cart_id, 0) + 1
        action = rnd.choice(actions)
        product = rnd.choice([1, 2, 3, 4, 5, 6, 99, None]) if action.strip().lower() in {"add", "remove"} else None
        quantity = rnd.choice(quantities) if action.strip().lower() == "add" else None
        rows.append((cart_id, seqs[cart_id], start + dt.timedelta(seconds=len(rows)), 2, action, product, quantity))
    rows += rnd.sample(rows, k=len(rows) // 20)  # replayed copies
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_model_across_blocks(spark, monkeypatch, seed):
    monkeypatch.setattr(ordinals, "DEFAULT_BLOCK", 4)  # many blocks per cart
    products = golden.products(spark)
    rows = generated_log(seed, carts=5, clicks=400)
    events = spark.createDataFrame(rows, schemas.CART_EVENTS)
    dicts = [dict(zip(schemas.CART_EVENTS.fieldNames(), r)) for r in rows]
    assert spark_replay(events, products) == cart_model.replay(dicts, catalog_of(products))


def test_replay_equals_model_on_sample_log(spark):
    folder = data_dir("sf0.001")
    products = read_table(spark, folder, "products")
    events = read_table(spark, folder, "cart_events")
    dicts = [r.asDict() for r in events.collect()]
    assert spark_replay(events, products) == cart_model.replay(dicts, catalog_of(products))


def test_repartitioning_changes_nothing(spark):
    products = golden.products(spark)
    events = spark.createDataFrame(generated_log(7, carts=4, clicks=200), schemas.CART_EVENTS)
    assert spark_replay(events, products) == spark_replay(events.repartition(13), products)


def test_valid_plus_rejected_equals_input(spark):
    folder = data_dir("sf0.001")
    events = read_table(spark, folder, "cart_events")
    checked = cart.validate_cart_events(events, read_table(spark, folder, "products"))
    distinct = events.select("cart_id", "seq").distinct().count()
    assert checked.count() == distinct
    assert checked.where("reason IS NULL").count() + checked.where("reason IS NOT NULL").count() == distinct


@pytest.mark.parametrize("seed", [4, 5])
def test_cart_outcomes_equal_model(spark, seed):
    products = golden.products(spark)
    rows = generated_log(seed, carts=4, clicks=300)
    events = spark.createDataFrame(rows, schemas.CART_EVENTS)
    dicts = [dict(zip(schemas.CART_EVENTS.fieldNames(), r)) for r in rows]
    got = {
        r["cart_id"]: [r["sales"], r["empty_checkouts"], r["abandoned_carts"], r["empty_clears"], r["abandoned_value"], r["open_lines"]]
        for r in cart.cart_outcomes_by_till(events, products).collect()
    }
    assert got == cart_model.outcomes(dicts, catalog_of(products))
