"""Pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. The histogram of piece lengths, which has one count
for each length up to the limit whatever the corpus, goes to the driver; ``configurations`` decides
there which lengths share a sequence. Every piece then finds its own place from its length and its
number among the pieces of that length, so no task ever holds a sequence or a common length whole.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.llm.byte_tokens import byte_encoding
from ovenbook.llm.configurations import configurations
from ovenbook.llm.storage import stored
from ovenbook.llm.tokens import small_batches

SEQUENCE_TOKENS = 2048
PIECE = "piece long, start long, length long, ids binary, ids_crc32 long, task int, nth long"


def pack_whole_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, limit: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row per piece: the document's id, ``piece`` (from 0), ``start`` (tokens before it in its
    document), ``length``, ``ids`` (little-endian unsigned 32-bit), ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there, without gaps).

    A document is its token ids and then ``end_id``; a null or empty text has that id alone. A
    document over ``limit`` tokens is cut into full sequences after a first piece with the rest.
    Rows are packed one by one, so repeated ids do no harm, and no other column matters. Numbers of
    sequences are unique but have gaps for lengths that do not occur.
    """
    pieces = stored(_pieces(docs, tokenizer, end_id, limit, id_column, text_column), "pieces")
    counts = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "lengths")
    histogram = np.zeros(limit + 1, np.int64)
    for length, number in counts.groupBy("length").agg(F.sum("pieces")).collect():
        histogram[length] = number
    place = _places(configurations(histogram))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("id").alias(id_column), "piece", "start", "length", "ids", "ids_crc32", "place.*")


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, limit: int, id_column: str, text_column: str) -> DataFrame:
    """Every document's pieces. ``nth`` numbers the pieces of one length that one ``task`` made."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, seen = byte_encoding(tokenizer), TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for batch in small_batches(batches):
            rows = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.array([*encoding.encode(text, allowed_special="all"), end_id], "<u4")
                first = len(ids) % limit or limit
                for piece, end in enumerate(range(first, len(ids) + 1, limit)):
                    start = max(0, end - limit) if piece else 0
                    part = ids[start:end].tobytes()
                    rows.append((row, piece, start, end - start, part, zlib.crc32(part), task, seen[end - start]))
                    seen[end - start] += 1
            owner, *columns = zip(*rows, strict=True)
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.int64(), pa.int32(), pa.int64()]
            names = ["id", *(f.split()[0] for f in PIECE.split(", "))]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owner)), *map(pa.array, columns, kinds)], names)

    named = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    return named.mapInArrow(cut, f"id {named.schema['id'].dataType.simpleString()}, {PIECE}")


def _places(used: list[tuple[tuple[int, ...], int]]):
    """A function from a length and a number among the pieces of that length to their place.

    A configuration used k times is k sequences in a row. The pieces of one length take its places
    there one after another, then those of the next configuration that holds the length.
    """
    slots, taken, sequence = [], defaultdict(int), 0
    for lengths, times in used:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            slots.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    length, first, each, sequence_id, offset = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    starts = np.searchsorted(length, np.arange(length.max(initial=0) + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        slot = np.empty(len(lengths), np.int64)
        for own, rows in lengths.groupby(lengths).indices.items():
            low, high = starts[own], starts[own + 1]
            slot[rows] = low + np.searchsorted(first[low:high], numbers.to_numpy()[rows], side="right") - 1
        nth = numbers.to_numpy() - first[slot]
        return pd.DataFrame({"sequence_id": sequence_id[slot] + nth // each[slot], "offset": offset[slot] + nth % each[slot] * lengths.to_numpy()})

    return place
