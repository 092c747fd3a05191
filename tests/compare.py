"""Compare a Spark result with reference rows as multisets, by column name."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        value = Decimal(f"{value:.12g}")
    if isinstance(value, Decimal):
        value = value.normalize()
        if value == value.to_integral_value():
            return int(value)
        return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql):
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    actual = rows_of(df, cols)
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}"
