"""Encoding text with a public tokenizer file, remembering the pieces that come again."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

BATCH_ROWS = 1000
REMEMBERED = 1_000_000  # about 170 MB
TOGETHER = 2000


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``BATCH_ROWS`` at most, which bounds a task's memory.

    Arrow keeps freed memory for itself, also in a Python process that waits for its next task. It is
    given back after each batch.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)
            pa.default_memory_pool().release_unused()


@cache
def shared_encoder(path: str, separator: str = " ", places: bool = False) -> PieceEncoder:
    """This process's encoder for a tokenizer. Spark gives a Python process one task after another, so
    a task finds the pieces of earlier tasks already encoded."""
    return PieceEncoder(path, separator, places)


class PieceEncoder:
    """Encodes pieces of text that no token crosses, each distinct piece once.

    Words repeat so often that this is many times faster than encoding whole texts, and gives the
    same tokens. Up to ``remembered`` pieces are kept for later batches; then it starts afresh.

    ``encode`` gives, for every piece, unsigned 32-bit numbers as little-endian bytes: the token ids,
    or with ``places`` the characters at which its tokens start. New pieces are encoded together with
    a ``separator`` between them, white space that joins no piece; pieces of white space go alone.
    """

    remembered = REMEMBERED

    def __init__(self, path: str, separator: str = " ", places: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = separator
        self.places = places
        self.known: dict[str, bytes] = {}

    def encode(self, pieces: pa.StringArray) -> list[bytes]:
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.remembered:
            self.known = {}
        new = [p for p in distinct if p not in self.known]
        blank = [p for p in new if p.isspace()]
        self._learn(blank, 1)
        self._learn([p for p in new if not p.isspace()], TOGETHER)
        tokens = [self.known[p] for p in distinct]
        return [tokens[i] for i in coded.indices.to_numpy().tolist()]

    def _learn(self, pieces: list[str], together: int) -> None:
        for at in range(0, len(pieces), together):
            some = pieces[at : at + together]
            found = self.tokenizer.encode(self.separator.join(some), add_special_tokens=False)
            lengths = np.fromiter(map(len, some), np.int64, len(some))
            first = np.cumsum(lengths + 1) - lengths - 1
            starts = np.fromiter((o[0] for o in found.offsets), np.int64, len(found))
            piece = np.searchsorted(first, starts, side="right") - 1
            inside = starts - first[piece]
            own = inside < lengths[piece]  # the rest are tokens of separators
            values = (inside if self.places else np.array(found.ids, np.int64))[own].astype("<u4").tobytes()
            cuts = (4 * np.searchsorted(piece[own], np.arange(len(some) + 1))).tolist()
            self.known.update((p, values[a:b]) for p, a, b in zip(some, cuts, cuts[1:], strict=False))
