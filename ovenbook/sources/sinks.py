"""Writing results: fact tables partitioned by order month, dimension snapshots to new paths.

Parquet has no in-place update, so a changed dimension is always written to a new folder and
never over the folder it was read from. Writes that may be retried overwrite a folder whose name
is fixed by the run (a batch id or a date), which makes a retry harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def write_table(df: DataFrame, target: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``target``; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def snapshot_path(root: str, table: str, as_of: dt.date | str) -> str:
    """Path of a dated snapshot: ``<root>/<table>/snapshot_date=<yyyy-mm-dd>``."""
    return f"{root.rstrip('/')}/{table}/snapshot_date={as_of}"


def write_snapshot(df: DataFrame, root: str, table: str, as_of: dt.date | str, read_from: str | None = None) -> str:
    """Store a dimension table as the snapshot of ``as_of``, refusing to overwrite its own input."""
    target = snapshot_path(root, table, as_of)
    if read_from is not None and target.rstrip("/") == read_from.rstrip("/"):
        raise ValueError(f"refusing to overwrite the snapshot being read: {target}")
    return write_table(df, target)
