"""Near duplicates by SimHash: 64-bit fingerprints of word shingles that differ in a few bits.

Two fingerprints at most two bits apart, cut into two segments, have one segment where they differ
by one bit at most. So every segment is indexed once for each of its bits with that bit deleted;
near fingerprints share such a variant, are found by an equality join, and are then verified.

Large groups of near copies can crowd one variant. Their fingerprints take another exact way that
needs no pairs: fingerprints at most two bits apart have a common centre that is one bit at most
from each, and all fingerprints around one centre (65 at most) are linked to the least of them.

Tables of fingerprints grow with the documents. Files of them look small to Spark and fill gigabytes
once they are hashed for a broadcast, so they are joined by sorting, which needs nothing of the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ovenbook.llm.components import connected_components
from ovenbook.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENT_BITS = 32
CROWD = 64


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept``.

    Documents are in one component when a chain of fingerprints, each at most two bits from the
    next, joins them; ``component_id`` is the smallest id in it (a null id sorts last) and exactly
    one of its rows is kept. Null and empty texts have fingerprint zero and are linked like others.
    """
    rows = _fingerprinted(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")), shingle).drop("text")
    rows = stored(rows, "fingerprints")
    return rows.join(_components(rows).hint("merge"), "fp").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that ``near_groups`` keeps, with all their columns unchanged."""
    nested = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    rows = stored(_fingerprinted(nested, shingle).drop("text"), "fingerprints")
    keepers = _components(rows.select("row", "id", "fp")).select(F.col("first.row").alias("row"))
    return rows.join(keepers.hint("merge"), "row", "left_semi").select("doc.*")


def _fingerprinted(docs: DataFrame, shingle: int) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumns({"row": F.monotonically_increasing_id(), "fp": fingerprints("text")})


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number: bit b is set if it is set in over half of
    the hashes of the text's shingles, repeats included. Without words it is zero."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _components(rows: DataFrame) -> DataFrame:
    """``fp`` and ``first``, the first row (by id, then row number) of its whole component."""
    groups = rows.groupBy("fp").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"))
    groups = stored(groups, "fingerprint-groups")
    roots = connected_components(links(groups.select("fp"))).withColumnRenamed("node", "fp")
    rooted = groups.join(roots.hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rooted.select("fp", "root").join(firsts.hint("merge"), "root").select("fp", "first")


def links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` at most two bits apart."""
    variants = stored(_shared_variants(fingerprints), "variants")
    few, crowded = variants.filter(F.col("members") <= CROWD), variants.filter(F.col("members") > CROWD)
    left, right = few.select("variant", F.col("fp").alias("a")), few.select("variant", F.col("fp").alias("b"))
    pairs = left.join(right.hint("merge"), "variant").filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    around = (
        crowded.select("fp").distinct()
        .select("fp", F.explode(F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(_bit(i))) for i in range(64)))).alias("centre"))
        .groupBy("centre").agg(F.collect_list("fp").alias("near"))
        .filter(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    )
    return pairs.select("a", "b").union(around)


def _shared_variants(fingerprints: DataFrame) -> DataFrame:
    """Every ``fp`` under those variants (segment, deleted bit, the segment's other bits) that it
    may share with a near fingerprint, with the variant's number of members.

    Members that agree in the deleted bit have equal segments and so meet under all its variants;
    they are compared under the first one alone.
    """
    indexed = fingerprints.select("fp", F.explode(F.array(*(_variant(i) for i in range(64)))).alias("v")).select("fp", "v.*")
    members = indexed.groupBy("variant").agg(F.count("*").alias("members"), F.sum("bit").alias("ones"))
    first = F.shiftright("variant", SEGMENT_BITS) % SEGMENT_BITS == 0
    both = (F.col("ones") > 0) & (F.col("ones") < F.col("members"))
    shared = members.filter((F.col("members") > 1) & (first | both)).select("variant", "members")
    return indexed.select("fp", "variant").join(shared.hint("merge"), "variant")


def _variant(position: int) -> Column:
    """The variant that deletes one bit: its position above the bits of its segment."""
    segment, bit = divmod(position, SEGMENT_BITS)
    value = F.shiftrightunsigned("fp", segment * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    rest = value.bitwiseAND(F.lit(((1 << SEGMENT_BITS) - 1) ^ (1 << bit)))
    return F.struct(
        rest.bitwiseOR(F.lit(position << SEGMENT_BITS)).alias("variant"),
        F.shiftright(value, bit).bitwiseAND(F.lit(1)).alias("bit"),
    )


def _bit(position: int) -> int:
    """A single bit as a signed 64-bit number."""
    return 1 << position if position < 63 else -(1 << 63)
