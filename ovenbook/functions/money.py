"""Money expressions: cents rounding, display text and exact means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_RATE = Decimal("0.15")  # the till's sales tax rate


def cents(col: Column, precision: int = 18) -> Column:
    """Round half up to two decimals and type the result as decimal(precision, 2)."""
    return F.round(col, 2).cast(f"decimal({precision},2)")


def money_text(col: Column) -> Column:
    """'$' followed by the amount rounded half up to cents, without thousands separators."""
    return F.concat(F.lit("$"), F.round(col, 2).cast("decimal(38,2)").cast("string"))


def two_decimals_text(col: Column) -> Column:
    """The number rounded half up to two decimals, as plain text."""
    return F.round(col, 2).cast("decimal(38,2)").cast("string")


def mean_cents(total: Column, count: Column) -> Column:
    """total / count rounded half up (away from zero) to cents; null when count is 0.

    Computed as floor((2 * |cents| + n) / (2 * n)) on whole numbers. The division runs on
    decimal(24,0) / decimal(20,0), whose result keeps 14 decimals, so the floor is exact for any
    count below 10^14; plain decimal division would keep only 6 decimals.
    """
    whole_cents = (F.abs(total) * 100).cast("decimal(22,0)")
    n = count.cast("decimal(20,0)")
    numerator = (whole_cents * 2 + n).cast("decimal(24,0)")
    rounded = F.floor(numerator / (n * 2).cast("decimal(20,0)"))
    return F.when(count > 0, (F.signum(total) * rounded / 100).cast("decimal(18,2)"))
