"""The whole pipeline on a small corpus in which it is known what should go."""

from __future__ import annotations

import tempfile

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_what_it_should(spark):
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("bread", "oven", "flour", "salt", "town", "street") for b in ("s", "ed", "ing", "er", "y", "ful")]

    def prose(n):
        # No phrase is common to all: texts made of the same shingles would rightly count as near copies.
        return " ".join(f"{' '.join(rng.choice(words, 7))}, {' '.join(rng.choice(words, 6))}.".capitalize() for _ in range(n))

    texts = {i: prose(12) for i in range(150)}
    texts |= {i: f"BUY{i} NOW!!! $$$ " * 30 for i in range(150, 200)}  # made-up junk
    item = prose(2)
    texts |= {200: texts[3], 201: texts[4].replace(" ", "  ", 5), 202: texts[5][0].lower() + texts[5][1:], 203: prose(6) + " " + item + " " + prose(6), 204: None, 205: ""}
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(packed.doc_id) - {204, 205}  # whether texts without words are good is not known here
    assert (sorted(kept - set(range(150))), sorted(set(range(150)) - kept)) == ([], [])
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    whole = packed.groupby("doc_id")
    assert (whole.length.sum() == whole.tokens.first()).all()
