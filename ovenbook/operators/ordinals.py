"""Running counts and dense ordinals that never put one hot group into a single task.

A window partitioned by a cart (or a single global window) would hand a whole cart, or the
whole table, to one task. Both helpers here bound the rows any task holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_count(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    flag: Column,
    out_col: str,
    block: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the number of rows with ``flag`` true and a smaller ``order_col`` in the
    same ``keys`` group.

    ``order_col`` must be a whole number, unique within a group (a click sequence, for example).
    Rows are cut into blocks of ``block`` consecutive values. One window pass over each
    (group, block) counts the flags before every row inside its block and the block's total;
    a second window over the per-block totals, one row per block, gives each block's offset.
    No window ever holds more than ``block`` rows, or one row per block of a group, however
    large one group grows. The windowed rows are checkpointed once, so the offsets and the rows
    they are added to come from a single evaluation of ``df``.
    """
    from ovenbook.session import materialize

    block = block or DEFAULT_BLOCK
    flagged = F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("long")
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    in_block = Window.partitionBy(*keys, "_blk")
    rows = (
        df.withColumn("_blk", blk)
        .withColumn("_flag", flagged)
        .withColumn("_within", F.coalesce(F.sum("_flag").over(in_block.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_block_total", F.sum("_flag").over(in_block))
    )
    rows = materialize(rows)

    per_block = rows.select(*keys, "_blk", "_block_total").distinct()
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*keys, "_blk", F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_offset"))
    return (
        rows.join(offsets, [*keys, "_blk"])
        .withColumn(out_col, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_blk", "_flag", "_within", "_block_total", "_offset")
    )


def global_ordinal(df: DataFrame, order_cols: list[str], out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... in the total order of ``order_cols`` (which must be unique).

    Rows are range-partitioned on the order and sorted inside each partition; each row's place
    inside its partition comes from ``monotonically_increasing_id`` (partition index in the high
    bits). The per-partition row counts, one row per partition, give each partition's offset.
    Only that small offset table is broadcast, and no task holds more than one range.

    The indexed rows are checkpointed to the shared checkpoint folder: the counts and the rows
    must come from the same range partitioning, and two evaluations of a range exchange may draw
    different bounds. The checkpoint also keeps the ids stable for every later use.
    """
    from ovenbook.session import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    indexed = materialize(indexed)
    ranged = indexed.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )
