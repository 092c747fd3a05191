"""Spelling variants against all pairs of words."""

from __future__ import annotations

import numpy as np

from ovenbook.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_variants_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("abcé"), rng.integers(6, 10))) for _ in range(400)}
    # Far over the limit of one chunk: all share their ending.
    words |= {"".join(rng.choice(list("abcdefghij"), 5)) + "ation" for _ in range(300)}
    counts = {w: int(5 * 10 ** rng.integers(5)) for w in sorted(words)}
    found = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for a in words:
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 5 * counts[a] else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {
        w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words
    }


def test_words_of_texts(spark):
    schema = "text string, word string, n int"
    rows = [("Éclair éclair ÉclAIR sévère-Bakery's", "x", 1), (None, "x", 1), ("", "x", 1), ("bakery " * 50_000, "x", 1), ("short", "x", 1)]
    found = {r.word: r.n for r in spelling.count_words(spark.createDataFrame(rows, schema), min_count=1).collect()}
    assert found == {"Éclair": 2, "éclair": 1, "sévère": 1, "bakery": 50_001}
    assert spelling.variant_groups(spelling.count_words(spark.createDataFrame([], schema))).count() == 0
