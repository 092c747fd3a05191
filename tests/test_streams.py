"""Streams over inputs split into several files equal the batch jobs, also after a restart."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from ovenbook.plans import jobs
from ovenbook.sources import read_table
from ovenbook.streaming import orders as order_streams
from tests.compare import rows_of

PIECES = 4


def split(table_file: str, folder: str, pieces: int, sort_by: list[str] | None = None, first: int | None = None) -> None:
    """Write a table as ``pieces`` files, optionally only the first ``first`` of them."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_file)
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in sort_by]))
    size = -(-table.num_rows // pieces)
    for i in range(pieces if first is None else first):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def same(a, b):
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b, a.columns), key=repr)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_an_old_line_does_not_widen_the_read(spark):
    lines = spark.createDataFrame([(7,), *((i,) for i in range(100_000, 100_050))], "order_id long")
    assert spark.range(200_000).withColumnRenamed("id", "order_id").where(order_streams.near_ids(lines)).count() == 51
    assert order_streams.near_ids(lines.limit(0)) is None
