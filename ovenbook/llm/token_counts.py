"""Count the tokens of each section of a document, encoding the whole document once.

Every token has a span of characters. The spans are joined with those of the sections, and a token
that crosses a boundary counts for the section where it starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ovenbook.llm.tokens import shared_encoder, small_batches

# The split pattern of the byte-level vocabularies; no token crosses its pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Cuts a text into pieces. The vocabulary's added tokens, such as an end of text, are found before
    all else, so each is a piece and the text between them is split as if it stood alone."""
    pieces = regex.compile(PIECES)
    added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    if not added:
        return pieces.findall
    whole = regex.compile("(" + "|".join(map(regex.escape, added)) + ")")

    def split(text: str) -> list[str]:
        parts = whole.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else pieces.findall(part))]

    return split


def count_section_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row per line of every text: the document's id, ``section`` (from 0), ``start`` and ``chars``
    (its span of characters, with the line end) and ``tokens``.

    The tokens of a document's sections add up to those of its whole text. ``tokenizer`` is a
    byte-level tokenizer file. A null or empty text is one empty section. Rows are counted one by
    one, so repeated ids are counted again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, separator="\n", places=True)
        split = _splitter(encoder.tokenizer)
        for batch in small_batches(batches):
            texts = batch["text"].to_pylist()
            pieces = pa.array([p for t in texts for p in split(t)], pa.string())
            found = encoder.encode(pieces)
            places = np.frombuffer(b"".join(found), "<u4").astype(np.int64)
            counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
            chars = pc.utf8_length(pieces).to_numpy()
            token_starts = np.repeat(np.cumsum(chars) - chars, counts) + places
            # All texts of the batch lie end to end, and so do their sections.
            text_ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            line_ends = np.flatnonzero(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") == ord("\n")) + 1
            text_starts = np.concatenate([[0], text_ends[:-1]]).astype(np.int64)
            inner = np.setdiff1d(line_ends, text_ends)
            starts = np.concatenate([text_starts, inner])
            owner = np.concatenate([np.arange(len(texts)), np.searchsorted(text_ends, inner, side="right")])
            order = np.lexsort((starts, owner))
            starts, owner = starts[order], owner[order]
            ends = np.concatenate([starts[1:], text_ends[-1:]])
            tokens = np.bincount(np.searchsorted(starts, token_starts, side="right") - 1, minlength=len(starts))
            first = np.searchsorted(owner, np.arange(len(texts)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner)), *map(pa.array, (np.arange(len(starts)) - first[owner], starts - text_starts[owner], ends - starts, tokens))],
                ["id", "section", "start", "chars", "tokens"],
            )

    named = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    id_type = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(count, f"id {id_type}, section long, start long, chars long, tokens long").withColumnRenamed("id", id_column)
