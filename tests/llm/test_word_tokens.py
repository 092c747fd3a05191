import os
from types import SimpleNamespace

import pyarrow as pa

from ovenbook.llm import tokens
from ovenbook.llm.tokens import PieceEncoder
from ovenbook.llm.word_tokens import word_encoder

# Words made up for the test: contractions, digits, accents, other scripts and the vocabulary's own marks.
WORDS = [
    "Bread", "don't", "IT'S", "--'s", "x2024.50", "crème", "ÇA!", "İz", "ΑΣ", "面包", "é", "a×b", "</w>", "<|endoftext|>", "a<|endoftext|>b", "z" * 300,
]


def test_words_get_the_ids_of_the_tokenizer_and_few_need_its_library(monkeypatch):
    path, left = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), []
    expected = PieceEncoder(path).encode(pa.array(WORDS))
    learn = PieceEncoder._learn
    monkeypatch.setattr(PieceEncoder, "_learn", lambda self, pieces, together: left.extend(pieces) or learn(self, pieces, together))
    assert word_encoder(path).encode(pa.array(WORDS)) == expected
    assert left == ["İz", "ΑΣ", "面包", "é", "a×b", "<|endoftext|>", "a<|endoftext|>b", "z" * 300]


def test_freed_memory_is_given_back_after_each_batch(monkeypatch):
    released = []
    batch = pa.RecordBatch.from_pydict({"id": list(range(2500))})
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    sizes = [(b.num_rows, len(released)) for b in tokens.small_batches(iter([batch]))]
    assert sizes == [(1000, 0), (1000, 1), (500, 2)] and len(released) == 3
