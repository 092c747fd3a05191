"""Place documents in shards by descending a tree of regions, racks and shards with weighted draws.

At each level every child draws a number from a hash of the key and the child, divided by the
child's weight, and the smallest draw wins. A child's share of the keys is its share of the weight,
and a change of weights moves keys only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.llm.storage import stored

BASE_SHARDS = 16
SHARDS_A_RACK = 4
RACKS_A_REGION = 2

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def shard_tree(shards: int) -> Tree:
    """A tree for so many shards of equal weight.

    The first 16 share regions of two racks of four. Each further shard is a region of its own, so
    all other subtrees keep their weights and the new shard takes keys only into itself.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_A_RACK if shard < BASE_SHARDS else shard
        region = rack // RACKS_A_REGION if shard < BASE_SHARDS else shard
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key. Equal keys share a shard; a null key is placed like an empty one."""
    key = F.coalesce(key.cast("string"), F.lit(""))
    regions = {region: sum(sum(rack.values()) for rack in racks.values()) for region, racks in tree.items()}
    racks = {region: {rack: sum(shards.values()) for rack, shards in below.items()} for region, below in tree.items()}
    region = _draw(key, regions)
    rack = _chosen(region, {name: _draw(key, below) for name, below in racks.items()})
    return _chosen(rack, {name: _draw(key, shards) for below in tree.values() for name, shards in below.items()})


def _draw(key: Column, weights: dict) -> Column:
    """The child with the smallest exponential draw; one child needs none."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = []
    for child, weight in weights.items():
        # 52 bits of the hash, as a number above 0 and below 1
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(child))), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        draws.append(F.struct((-F.log(chance) / F.lit(float(weight))).alias("draw"), F.lit(child).alias("child")))
    return F.least(*draws)["child"]


def _chosen(parent: Column, by_parent: dict[str, Column]) -> Column:
    """What was drawn below the parent that was drawn."""
    found = F
    for name, drawn in by_parent.items():
        found = found.when(parent == name, drawn)
    return found


def assign_shards(docs: DataFrame, shards: int = BASE_SHARDS, id_column: str = "doc_id", shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """Add the shard of each row and its slot there: 0, 1, 2 ... by id, without gaps.

    Slots come from a sort in ranges over all tasks, with one count for each range and shard, so no
    task holds a whole shard. Rows that repeat an id share a shard and have slots of their own; null
    ids come first. ``docs`` is stored on the way, so give only the columns that are needed. Columns
    that already have the names of the new ones are replaced.
    """
    placed = docs.select(*(docs[c] for c in docs.columns if c != slot_column)).withColumn(shard_column, shard_of(docs[id_column], shard_tree(shards)))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(
        placed.select(F.struct("*").alias("doc"), F.col(shard_column).alias("shard"), F.col(id_column).alias("id"))
        .repartitionByRange(tasks, "shard", "id", F.xxhash64("doc"))
        .sortWithinPartitions("shard", "id")
        .select("doc", "shard", F.monotonically_increasing_id().alias("place")),
        "shards",
    )
    part = F.shiftright("place", 33)
    ranges = ordered.groupBy("shard", part.alias("part")).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("shard", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    return (
        ordered.withColumn("part", part).join(ranges, ["shard", "part"])
        .select("doc.*", (F.col("place") - F.col("first") + F.col("before")).alias(slot_column))
    )
