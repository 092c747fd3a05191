"""Declared-schema reads and the database column maps."""

from __future__ import annotations

from ovenbook import schemas
from ovenbook.sources import read_table
from ovenbook.sources.jdbc import DATABASE_TABLES
from tests.conftest import data_dir


def test_tables_read_under_declared_schemas(spark):
    for name, schema in schemas.TABLES.items():
        assert read_table(spark, data_dir("sf0.001"), name).schema == schema


def test_database_maps_cover_every_column():
    for name, (_, columns) in DATABASE_TABLES.items():
        assert list(columns) == schemas.TABLES[name].fieldNames()
