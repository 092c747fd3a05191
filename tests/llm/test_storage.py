"""Stored tables are removed only when nothing reads them any more."""

from __future__ import annotations

from pathlib import Path

from ovenbook.llm.storage import remove_tables, stored, tables_so_far


def test_tables_in_use_stay(spark):
    before = len(tables_so_far())
    first, second = stored(spark.range(3), "a"), stored(spark.range(5), "b")
    folders = tables_so_far()[before:]
    remove_tables([*folders, "/somewhere/else"], first.filter("id > 0"))
    assert [Path(f).exists() for f in folders] == [True, False] and tables_so_far()[before:] == folders[:1]
    assert first.count() == 3 and second.sparkSession is spark
