"""Pack tokenized examples into training sequences under several limits at once.

Each sequence has a limit on tokens, on segments and on loss-bearing tokens. Of the examples that
wait, the next one placed is the one whose needs have the largest dot product with the room left,
both as shares of the limits. When none fits whole, an example is cut to fill the room exactly.

Every task packs its own rows, so nothing is shuffled and at most one sequence a task is left with
padding that the segment and loss limits don't force.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.tokens import small_batches
from ovenbook.llm.word_tokens import word_encoder

END_ID = 1
WAITING = 256


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """``id``, ``ids`` (little-endian unsigned 32-bit token ids, then ``end_id``) and ``loss``, the
    number of loss-bearing tokens: all of them. A null text is empty and has the end id alone.

    ``tokenizer`` is a tokenizer file whose tokens never hold white space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in small_batches(batches):
            words = pc.ascii_split_whitespace(batch["text"])
            tokens = encoder.encode(words.flatten())
            cuts = (words.offsets.to_numpy() - words.offsets[0].as_py()).tolist()
            ids = [b"".join(tokens[a:b]) + end for a, b in zip(cuts, cuts[1:], strict=False)]
            loss = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(ids, pa.binary()), loss], ["id", "ids", "loss"])

    named = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    return named.mapInArrow(encode, f"id {named.schema['id'].dataType.simpleString()}, ids binary, loss long")


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack rows of ``id``, ``ids`` and ``loss``; the loss-bearing tokens are an example's last.

    Returns a row per piece: ``id``, ``start`` (in its example), ``length``, ``ids``, ``tokens`` (of
    the whole example), ``sequence_id`` and ``offset`` (in its sequence, without gaps). Every token
    is in exactly one piece. Rows are never compared, so repeated ids do no harm. An example without
    tokens has no piece; a null ``loss`` means none.
    """
    id_type = examples.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, kind = _Packer(limits, TaskContext.get().partitionId() << 33), pa.null()
        for batch in small_batches(batches):
            for example in zip(*(batch[c].to_pylist() for c in ("id", "ids", "loss")), strict=True):
                packer.add(*example)
            kind = batch["id"].type
            yield packer.packed(kind)
        if packer.waiting:
            packer.finish()
            yield packer.packed(kind)

    return examples.select("id", "ids", "loss").mapInArrow(
        pack, f"id {id_type}, start long, length long, ids binary, tokens long, sequence_id long, offset long"
    )


class _Packer:
    """Fills one sequence at a time from the examples that wait."""

    def __init__(self, limits: Limits, first_id: int):
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.next_id = first_id
        self.waiting: list[tuple] = []  # id, ids, start of what is left, loss-bearing tokens
        self.needs = np.zeros((0, 3), int)
        self.pieces: list[tuple] = []

    def add(self, key: object, ids: bytes | None, loss: int | None) -> None:
        if ids:
            self._wait([(key, ids, 0, min(loss or 0, len(ids) // 4))])
        while len(self.waiting) >= WAITING:
            self._fill()

    def finish(self) -> None:
        while self.waiting:
            self._fill()

    def packed(self, id_type: pa.DataType) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*self.pieces, strict=True)) or [()] * len(kinds)
        self.pieces = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "start", "length", "ids", "tokens", "sequence_id", "offset"]
        )

    def _wait(self, examples: list[tuple]) -> None:
        self.waiting += examples
        left = [len(ids) // 4 - start for _, ids, start, _ in examples]
        self.needs = np.vstack([self.needs, [(n, 1, min(n, e[3])) for n, e in zip(left, examples, strict=True)]])

    def _fill(self) -> None:
        """Close one sequence: whole examples first, then one cut to the room that is left."""
        room, offset = self.full.copy(), 0
        while self.waiting and room[0] and room[1]:
            score = (self.needs / self.full) @ (room / self.full)
            fits = (self.needs <= room).all(axis=1)
            best = int(np.argmax(np.where(fits, score, -1) if fits.any() else score))
            key, ids, start, loss = self.waiting.pop(best)
            need = self.needs[best]
            self.needs = np.delete(self.needs, best, axis=0)
            free = need[0] - need[2]  # tokens before the loss-bearing ones
            length = int(min(need[0], room[0], free + room[2]))
            if length:
                self.pieces.append((key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, self.next_id, offset))
                room -= [length, 1, max(0, length - free)]
                offset += length
            if length < need[0]:
                self._wait([(key, ids, start + length, loss)])
                break
        self.next_id += 1
