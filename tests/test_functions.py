"""Shared expressions: exact half-up means, Sunday weeks and period bounds."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ovenbook.functions.money import mean_cents, money_text
from ovenbook.functions.periods import in_period, period_bounds, week_start, week_start_of


def expected_mean(cents: list[int]) -> Decimal:
    total = Decimal(sum(cents)) / 100
    exact = total / len(cents)
    return exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact) if exact else Decimal("0.00")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40))
def test_mean_cents_rounds_half_away_from_zero(spark, cents):
    df = spark.createDataFrame([(Decimal(c) / 100,) for c in cents], "amount decimal(18,2)")
    got = df.agg(mean_cents(F.sum("amount"), F.count(F.lit(1)))).first()[0]
    assert got == expected_mean(cents)


def test_mean_of_half_cents_and_money_text(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.02"),)], "amount decimal(18,2)")
    row = df.agg(mean_cents(F.sum("amount"), F.count(F.lit(1))).alias("m")).select("m", money_text(F.col("m")).alias("t")).first()
    assert (row["m"], row["t"]) == (Decimal("0.02"), "$0.02")
    big = spark.range(1).select(money_text(F.lit(Decimal("1234567.505"))).alias("t")).first()["t"]
    assert big == "$1234567.51"


def test_weeks_run_sunday_to_saturday_across_new_year(spark):
    assert week_start_of(dt.date(2024, 1, 3)) == dt.date(2023, 12, 31)
    assert week_start_of(dt.date(2023, 12, 31)) == dt.date(2023, 12, 31)
    assert period_bounds("week", "2024-01-03") == (dt.date(2023, 12, 31), dt.date(2024, 1, 7))
    days = [dt.date(2023, 12, 30) + dt.timedelta(days=i) for i in range(10)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", week_start("d").alias("w")).collect()}
    assert got == {d: week_start_of(d) for d in days}


def test_period_rules(spark):
    t = dt.datetime
    rows = [(t(2024, 1, 3, 0, 0), ), (t(2024, 1, 3, 23, 59, 59),), (t(2023, 12, 31, 10),), (t(2024, 1, 7),),
            (t(2023, 1, 15),), (t(2024, 2, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")

    def kept(period):
        return sorted(r["ts"] for r in df.where(in_period("ts", period, "2024-01-03")).collect())

    assert kept("today") == [t(2024, 1, 3), t(2024, 1, 3, 23, 59, 59)]
    assert kept("week") == [t(2023, 12, 31, 10), t(2024, 1, 3), t(2024, 1, 3, 23, 59, 59)]
    assert kept("month") == [t(2023, 1, 15), t(2024, 1, 3), t(2024, 1, 3, 23, 59, 59), t(2024, 1, 7)]
    assert kept("strict_month") == [t(2024, 1, 3), t(2024, 1, 3, 23, 59, 59), t(2024, 1, 7)]
    assert kept("year") == [t(2024, 1, 3), t(2024, 1, 3, 23, 59, 59), t(2024, 1, 7), t(2024, 2, 1)]
