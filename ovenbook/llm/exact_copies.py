"""Exact duplicates through an extendible-hash index kept on shared files.

Keys that occur once need no more work. The texts that share a key go into the index, whose directory
of ``2 ** depth`` key prefixes points to buckets; a bucket with too many bytes is split on the next bit
of its keys, which doubles the directory when its depth is used up. Each bucket has one owner task,
which reads its entries in key order, chains the different texts that share a 64-bit key and tells
them apart by comparing the texts themselves.

Copies that meet in one Arrow batch are folded into a single entry before anything is shuffled, so
a text that fills a third of the table reaches its owner once per batch and not once per document.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.storage import stored
from ovenbook.llm.tokens import small_batches

BUCKET_BYTES = 32 << 20
MAX_DEPTH = 20


def normalized(text: Column) -> Column:
    """The compared form of a text: each run of ASCII white space is one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id is kept; among rows that repeat that id, exactly
    one. A null id sorts after all others. Null and empty texts are equal. No other column matters.
    """
    rows, decided = _index(docs, id_column, text_column, bucket_bytes)
    copied = F.col("keep_row").isNotNull()
    return rows.join(decided, "row", "left").select(
        F.col("id").alias(id_column), F.when(copied, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (~copied | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns unchanged."""
    rows, decided = _index(docs, id_column, text_column, bucket_bytes)
    return rows.join(decided.filter("row <> keep_row").select("row"), "row", "left_anti").select("doc.*")


def _index(docs: DataFrame, id_column: str, text_column: str, bucket_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The stored rows, each with its document, and what the buckets' owners decided on those that
    share a key. Documents never leave the JVM; only texts that share a key go to Python."""
    text = normalized(docs[text_column])
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_column].alias("id"), F.xxhash64(text).alias("key"),
        F.sha2(text, 256).alias("text_sha256"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
    ), "documents")
    shared = rows.groupBy("key").count().filter("count > 1").select("key")
    texts = rows.select("row", "id", "key", F.col("doc")[text_column].alias("text")).join(shared, "key", "left_semi")
    id_type = rows.schema["id"].dataType.simpleString()
    folded = texts.select("row", "id", "key", normalized(F.col("text")).alias("norm")).mapInArrow(
        _fold_batch, f"row long, id {id_type}, key long, bytes long, lead long, copies long, norm string"
    )
    entries = stored(folded, "copies")

    distinct = entries.filter("row = lead")
    depth, directory = _directory(distinct, bucket_bytes)
    pointers = stored(docs.sparkSession.createDataFrame(list(enumerate(directory)), "prefix long, bucket int"), "directory")
    owned = (
        distinct.withColumn("prefix", F.shiftrightunsigned("key", 64 - depth))
        .join(pointers, "prefix")
        .repartitionById(1 + max(directory), F.col("bucket"))
        .sortWithinPartitions("key", F.col("id").asc_nulls_last(), "row")
        .select("key", "id", "row", "copies", "norm")
    )
    slots = owned.mapInArrow(_own_bucket, f"lead long, keep_row long, keep_id {id_type}, group_size long")
    return rows, entries.select("row", "lead").join(slots, "lead").drop("lead")


def _fold_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each row to the first of its batch's equal texts, by id and then row number. Only that
    first row holds the text."""
    for batch in small_batches(batches):
        ids = pa.table({"id": batch["id"], "row": batch["row"]})
        order = pc.sort_indices(ids, sort_keys=[("id", "ascending"), ("row", "ascending")]).to_numpy()
        texts = batch["norm"].dictionary_encode().indices.to_numpy()[order]
        _, first, member, copies = np.unique(texts, return_index=True, return_inverse=True, return_counts=True)
        place = np.arange(len(order))
        lead = np.empty_like(place)
        lead[order] = order[first][member]
        size = np.zeros_like(place)
        size[order[first]] = copies
        rows = batch["row"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [
                batch["row"], batch["id"], batch["key"],
                pc.binary_length(batch["norm"]).cast(pa.int64()),
                pa.array(rows[lead]), pa.array(size),
                batch["norm"].take(pa.array(place, mask=lead != place)),
            ],
            ["row", "id", "key", "bytes", "lead", "copies", "norm"],
        )


def _directory(distinct: DataFrame, bucket_bytes: int) -> tuple[int, list[int]]:
    """The depth, and the bucket of every key prefix of that many bits.

    The index starts as one bucket. Overfull buckets are split on their next bit, and the directory
    is doubled whenever one of them already has the full depth, until all fit or hold one key alone.
    The driver gets the sizes of overfull buckets' halves, never one number per document.
    """
    total, low, high = distinct.agg(F.sum("bytes"), F.min("key"), F.max("key")).first()
    depth, buckets, overfull = 1, [], [0] if (total or 0) > bucket_bytes and low != high else []
    if not overfull:
        return depth, [0, 0]
    while overfull:  # all of ``depth - 1`` bits
        half = F.shiftrightunsigned("key", 64 - depth)
        known = distinct if depth == 1 else distinct.filter(F.shiftright(half, 1).isin(overfull))
        sizes = {r.half: r for r in known.groupBy(half.alias("half")).agg(F.sum("bytes").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        halves = [2 * prefix + bit for prefix in overfull for bit in (0, 1)]
        overfull = [h for h in halves if h in sizes and sizes[h].bytes > bucket_bytes and sizes[h].low != sizes[h].high and depth < MAX_DEPTH]
        buckets += [(h, depth) for h in halves if h not in overfull]
        depth += bool(overfull)
    directory = [0] * 2**depth
    for number, (prefix, bits) in enumerate(sorted(buckets, key=lambda b: b[0] << (depth - b[1]))):
        spread = depth - bits
        directory[prefix << spread : (prefix + 1) << spread] = [number] * (1 << spread)
    return depth, directory


@dataclass
class _Slot:
    """One distinct text of a bucket. Its first entry is the row to keep, as entries come sorted."""

    text: str
    keep_id: object
    keep_row: int
    leads: array = field(default_factory=lambda: array("q"))
    size: int = 0


def _own_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts that share a key; only one key's chain of texts is held at a time."""
    chain: list[_Slot] = []
    current = None
    id_type = pa.null()
    for batch in batches:
        id_type = batch["id"].type
        done: list[_Slot] = []
        for key, keep_id, row, copies, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current:
                done += chain
                chain, current = [], key
            slot = next((s for s in chain if s.text == text), None)
            if slot is None:
                chain.append(slot := _Slot(text, keep_id, row))
            slot.leads.append(row)
            slot.size += copies
        yield _decided(done, id_type)
    if chain:
        yield _decided(chain, id_type)


def _decided(slots: list[_Slot], id_type: pa.DataType) -> pa.RecordBatch:
    times = [len(s.leads) for s in slots]
    spread = pa.array(np.repeat(np.arange(len(slots)), times))
    leads = np.concatenate([np.frombuffer(s.leads, np.int64) for s in slots]) if slots else np.empty(0, np.int64)
    own = [
        pa.array([s.keep_row for s in slots], pa.int64()),
        pa.array([s.keep_id for s in slots], id_type),
        pa.array([s.size for s in slots], pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(leads), *(column.take(spread) for column in own)], ["lead", "keep_row", "keep_id", "group_size"]
    )
