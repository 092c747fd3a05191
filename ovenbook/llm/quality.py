"""Score documents for quality with a Bradley-Terry model of preference pairs.

A document labelled good is preferred to one labelled bad. The chance of that preference is the
logistic function of the difference of their scores, so the weights of the score come from logistic
loss on differences of features. A quantile of the scores then parts good from bad: as many of the
labelled documents lie below it as are labelled bad.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.storage import stored
from ovenbook.operators.ordinals import global_ordinal

BLOCK_ROWS = 10_000
PAIRS = 10
PENALTY = 1e-3
SEED = 7


@dataclass(frozen=True)
class QualityModel:
    """The weight of each feature, and the weighted sum that parts good from bad."""

    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for better texts; 0.5 is the threshold."""
        raw = np.clip(features @ self.weights - self.threshold, -40, 40)
        return 1 / (1 + np.exp(-raw))


def features(text: str | None) -> list[float]:
    """What a text looks like: the shares of kinds of characters, and how varied its words are."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    signs = counts[33:127].sum() - upper - lower - digits
    words = text.split()
    n = max(1, len(words))
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        upper / max(1, upper + lower),
        digits / max(1, len(text)),
        np.sqrt(signs / max(1, len(text))),
        np.sqrt((signs - counts[44] - counts[46]) / n),  # signs other than commas and full stops
        np.sqrt(repeated / n),
        len(set(words)) / n**0.9,
        min(len(text) / n, 50) / 10,
        sum(len(w) < 4 for w in words) / n,
        counts[10] / n,
        np.log1p(len(words)) / 10,
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Learn from all ``labels`` (an id and 1 for good or 0 for bad) and the texts they belong to.

    Labelled documents are dealt into blocks by a hash of the id. Each block pairs every document with
    others of the other label, and the driver adds up the blocks' slopes, never one number per document.
    Null labels and ids are ignored. An id counts once, however often it is repeated: with its lowest
    label, and the features that come first in order. Unless both labels occur, every text scores 0.5.
    """
    known = labels.select(labels[id_column].alias("id"), labels[label_column].alias("label")).dropna().groupBy("id").agg(F.min("label").alias("label"))
    described = F.pandas_udf(lambda t: pd.Series([features(x) for x in t]), "array<double>")
    # Features are made before the join, which then moves no texts.
    found = docs.select(docs[id_column].alias("id"), described(docs[text_column]).alias("x")).groupBy("id").agg(F.min("x").alias("x"))
    rows = stored(found.join(known, "id").select("id", (F.col("label") > 0).alias("good"), "x"), "quality-features")
    good, bad = rows.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not good or not bad:
        return QualityModel(np.zeros(len(features(""))), 0.0)
    count = 1 + min((good + bad) // BLOCK_ROWS, min(good, bad) // 20)  # so that each block has both labels
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).groupBy("block")
    weights = _fit(stored(blocks.applyInPandas(_block, "block long, good binary, bad binary"), "quality-blocks"))

    raw = F.pandas_udf(lambda x: pd.Series(np.stack(x) @ weights), "double")
    ranked = global_ordinal(rows.select("id", raw("x").alias("raw")), ["raw", "id"], "place")
    return QualityModel(weights, float(np.mean([r.raw for r in ranked.filter(F.col("place").isin(bad, bad + 1)).collect()])))


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    """A block's features in the order of the ids, as bytes."""
    rows = rows.sort_values("id")
    parts = [b"".join(np.asarray(x, float).tobytes() for x in rows.x[rows.good == good]) for good in (True, False)]
    return pd.DataFrame([[rows.block.iloc[0], *parts]], columns=["block", "good", "bad"])


def _fit(blocks: DataFrame) -> np.ndarray:
    """The weights of least mean logistic loss on the differences of all blocks' pairs."""
    size = len(features(""))

    def added(numbers: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def read(part: bytes) -> np.ndarray:
            return np.frombuffer(part, float).reshape(-1, size)

        @F.pandas_udf("array<double>")
        def of_block(block: pd.Series, good: pd.Series, bad: pd.Series) -> pd.Series:
            return pd.Series([numbers(k, read(g), read(b)) for k, g, b in zip(block, good, bad, strict=True)])

        found = blocks.select("block", of_block("block", "good", "bad").alias("numbers")).collect()  # a few hundred numbers a block
        return np.sum([r.numbers for r in sorted(found, key=lambda r: r.block)], axis=0)

    def moments(_: int, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        x = np.concatenate([good, bad])
        return np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)])

    n, *sums = added(moments)
    mean, square = np.reshape(sums, (2, size)) / n
    spread = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-9
    weights = np.zeros(size)
    for _ in range(30):  # Newton's method

        def slopes(block: int, good: np.ndarray, bad: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = _differences(block, good, bad) / spread
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
            return np.concatenate([[len(x)], x.T @ (chance - 1), ((x.T * (chance * (1 - chance))) @ x).ravel()])

        pairs, *sums = added(slopes)
        slope = np.array(sums[:size]) / pairs + PENALTY * weights
        bend = np.reshape(sums[size:], (size, size)) / pairs + PENALTY * np.eye(size)
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights / spread


def _differences(block: int, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Good less bad for ``PAIRS`` pairs a document, in which every document of the block occurs."""
    if not len(good) or not len(bad):
        return np.empty((0, good.shape[1]))
    rng, pairs = np.random.default_rng([SEED, block]), PAIRS * (len(good) + len(bad))
    a, b = (np.concatenate([rng.permutation(len(x)) for _ in range(-(-pairs // len(x)))])[:pairs] for x in (good, bad))
    return good[a] - bad[b]


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the quality of every whole text, from 0 to 1; null texts are scored as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([features(t) for t in texts]).reshape(len(texts), -1)), dtype=float)

    return docs.withColumn(score_column, score(docs[text_column]))
