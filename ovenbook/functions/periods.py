"""Reporting periods of the dashboard, relative to an explicit ``as_of`` date.

Periods and their rule for an order time ``ts``:

* ``today``        the date of ``ts`` is ``as_of``
* ``week``         ``ts`` lies in the Sunday-to-Saturday week holding ``as_of``; a week spanning
                   New Year stays whole
* ``month``        ``ts`` has the month number of ``as_of`` in any year (the dashboard's rule)
* ``strict_month`` ``ts`` has the year and month of ``as_of``
* ``year``         ``ts`` has the year of ``as_of``

Orders after ``as_of`` inside the period count too. Every period but ``month`` is a half-open
range of literal timestamps, so Parquet row groups and ``order_month`` partitions are pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("today", "week", "month", "strict_month", "year")
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def week_start_of(day: dt.date) -> dt.date:
    """The Sunday on or before ``day``."""
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def period_bounds(period: str, as_of: dt.date | str | None) -> tuple[dt.date, dt.date] | None:
    """[start, end) dates of a period, or None for the year-blind ``month``."""
    day = as_date(as_of)
    if period == "today":
        return day, day + dt.timedelta(days=1)
    if period == "week":
        start = week_start_of(day)
        return start, start + dt.timedelta(days=7)
    if period == "strict_month":
        start = day.replace(day=1)
        end = (start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1))
        return start, end
    if period == "year":
        return day.replace(month=1, day=1), day.replace(year=day.year + 1, month=1, day=1)
    if period == "month":
        return None
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def ts_literal(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_period(ts: Column | str, period: str, as_of: dt.date | str | None) -> Column:
    """Predicate on an order time column for one period."""
    col = F.col(ts) if isinstance(ts, str) else ts
    bounds = period_bounds(period, as_of)
    if bounds is None:
        return F.month(col) == as_date(as_of).month
    start, end = bounds
    return (col >= ts_literal(start)) & (col < ts_literal(end))


def month_key(day: dt.date) -> int:
    return day.year * 100 + day.month


def order_month_filter(month_col: Column | str, period: str, as_of: dt.date | str | None) -> Column:
    """Predicate on an ``order_month`` (yyyyMM) partition column matching ``in_period``.

    It selects whole months around the period, so it prunes partitions and the exact
    ``in_period`` test still runs on the rows.
    """
    col = F.col(month_col) if isinstance(month_col, str) else month_col
    bounds = period_bounds(period, as_of)
    if bounds is None:
        return (col % 100) == as_date(as_of).month
    start, end = bounds
    last = end - dt.timedelta(days=1)
    return (col >= month_key(start)) & (col <= month_key(last))


def week_start(date_col: Column | str) -> Column:
    """Sunday on or before a date column (Spark's own week functions start on Monday)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_sub(d, F.dayofweek(d) - 1)
