"""Whole packing: every token has one place, and few sequences are used."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ovenbook.llm.byte_tokens import byte_encoding
from ovenbook.llm.configurations import configurations
from ovenbook.llm.whole_packing import pack_whole_documents

SCHEMA = "doc_id long, text string, id string, length int, task string, place int"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("times", [1, 10**7])
@pytest.mark.parametrize("spread", [3, 40, 600])
def test_configurations_hold_every_length(times, spread):
    rng = np.random.default_rng(spread)
    lengths = np.minimum(rng.gamma(2, spread, 3000).astype(int) + 1, 512)
    counts = np.bincount(lengths, minlength=513) * times
    held, sequences = np.zeros(513, np.int64), 0
    for used, number in configurations(counts):
        assert sum(used) <= 512 and number > 0
        np.add.at(held, list(used), number)
        sequences += number
    assert (held == counts).all()
    # Lengths over half a sequence can't share one.
    least = max((counts * np.arange(513)).sum() / 512, counts[257:].sum())
    assert sequences <= 1.02 * least + 1
    assert configurations(np.zeros(513)) == []


def test_packing_round_trip(spark):
    texts = ["", None, "one two", "one two", "The baker's 12 loaves!\n\n  " * 900, "é<|endoftext|>日本" * 40, "x" * 5000]
    texts += ["many words " * n for n in range(300)]
    docs = spark.createDataFrame([(i // 2, t, "x", 0, "y", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = pack_whole_documents(docs, path("byte_bpe_50k.json"), end_id=7, limit=256).toPandas()
    whole = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = []
    for i, t in enumerate(texts):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 7]
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        expected += [(i // 2, n, a, np.array(ids[a:b], "<u4").tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted(zip(found.doc_id, found.piece, found.start, map(bytes, found.ids), strict=True)) == sorted(expected)
    assert [zlib.crc32(i) for i in found.ids] == found.ids_crc32.tolist()
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 256 and own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert found.sequence_id.nunique() <= 1.02 * found.length.sum() / 256 + 1
    assert pack_whole_documents(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_encoding(path("word_bpe_49k.json"))
