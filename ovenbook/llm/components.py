"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it can reach over the links ``a, b``; roots have no row.

    Alternates two steps until nothing moves: every node ties its larger neighbours to its least
    neighbour, then every node ties its smaller neighbours to the least of them. Each step keeps the
    components and at most the number of links, and the chains between nodes shrink to stars in a
    number of steps that grows with the logarithm of the graph. Links are written to the shared
    folder at each step and joined by sorting: they may outgrow the driver, which a broadcast would fill.
    Nulls and links of a node to itself are ignored.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = stored(_tie_smaller(_tie_larger(edges)), "links")
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the least node around it."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    ties = edges.withColumnRenamed("node", "larger").join(least.withColumnRenamed("node", "root").hint("merge"), "root", "left")
    return ties.select(F.col("larger").alias("node"), F.coalesce("least", "root").alias("root")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the least of these."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least.hint("merge"), "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
