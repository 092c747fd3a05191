"""Tables that a job writes once to the shared folder and then reads several times."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ovenbook.session import new_work_dir

_own = threading.local()  # a job removes tables of its own thread only


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and go on from the written copy.

    Later steps then agree on generated row numbers, nothing is computed twice, and a lost
    executor costs only the tasks it was running.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(f"{folder}/table")
    tables_so_far().append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes what a query shuffled as soon as it ends.

    Otherwise those files stay until the driver collects garbage, and a job of many steps fills the disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def tables_so_far() -> list[str]:
    """The folders of all tables that ``stored`` has written in this thread and that are still there."""
    if not hasattr(_own, "folders"):
        _own.folders = []
    return _own.folders


def remove_tables(folders: list[str], *in_use: DataFrame) -> None:
    """Remove tables that ``stored`` wrote, but for those that the frames ``in_use`` still read."""
    files = "\n".join(file for df in in_use for file in df.inputFiles())
    spark = in_use[0].sparkSession
    for folder in folders:
        if folder in tables_so_far() and folder.rsplit("/", 1)[1] not in files:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            tables_so_far().remove(folder)
