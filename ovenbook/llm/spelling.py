"""Group spelling variants: common words that differ by one character from a far more common one.

Two words one edit apart keep one half of either word whole. So each word contributes two chunks,
its first and last characters (half its length), and also, to meet words as long as itself or one
shorter, its grams of such sizes near the chunks' places. An equality join of chunks and grams, at
most one place apart, finds every pair, and the edit distance decides.

A common word part, such as an ending, can crowd one chunk. Its words are joined once more by what
lies outside the chunk, whole or without one of its characters. That is equal for two words one edit
apart and for few others, so the pairs grow with the number of words and not with its square.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.storage import stored
from ovenbook.llm.tokens import small_batches

MIN_LENGTH = 6
MIN_COUNT = 5
MORE_COMMON = 5
CROWD = 32
REMEMBERED = 500_000  # about 60 MB


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``min_length`` characters and
    ``min_count`` occurrences or more.

    A word is a run of the letters A-Z and those from U+00C0 to U+00FF; only A-Z are lower-cased.
    Null texts have none, repeated rows count again, and no other column matters. A task keeps its
    counts together until they are many, so common words are added up before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}"), Counter()
        for batch in small_batches(batches):
            for text in batch["text"].to_pylist():
                found.update(words.findall(text.encode().lower().decode()))  # bytes: only A-Z change
            if len(found) > REMEMBERED:
                yield _counted(found)
                found = Counter()
        yield _counted(found)

    counted = docs.select(docs[text_column].alias("text")).filter("text is not null").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _counted(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def variant_groups(words: DataFrame) -> DataFrame:
    """For each row of ``word`` and ``n``: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the words one inserted, deleted or replaced character away. ``form`` is the
    most common of them (of equals the first in code-point order) if it is at least five times as
    common as the word, else null. ``root`` follows the forms to the last. Words must be distinct
    and have two characters or more.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words.select("word")).join(words.withColumnsRenamed({"word": "b", "n": "b_n"}), "b")
    best = pairs.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    common = -F.col("best.less") >= MORE_COMMON * F.col("n")
    found = words.join(best, F.col("word") == F.col("a"), "left").select(
        "word", F.when(common, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Every round doubles the steps taken, and each step
    leads to a word five times as common, so there are few rounds."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if forms.filter("next is not null").isEmpty():
            return forms.drop("next")
        forms = forms.drop("next")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of distinct words one edit apart, each in both orders."""
    signatures = stored(words.select("word", F.explode(_signatures(F.col("word"))).alias("s")).select("word", "s.*"), "signatures")
    groups = signatures.groupBy("key").agg(F.count_if("chunk").alias("chunks"), F.count_if(~F.col("chunk")).alias("grams"))
    shared = signatures.join(groups.filter("chunks > 0 and grams > 0"), "key")
    few = (F.col("chunks") <= CROWD) & (F.col("grams") <= CROWD)
    rest = F.concat(F.substring("word", F.lit(1), F.col("at")), F.substring("word", F.col("at") + F.col("size") + 1, F.length("word")))
    crowded = shared.filter(~few).withColumn("rest", rest).select("word", "chunk", F.explode(_shortened(F.col("rest"))).alias("part"), "key")
    crowded = crowded.select("word", "chunk", F.xxhash64("key", "part").alias("key"))
    found = _joined(shared.filter(few)).union(_joined(crowded)).distinct()
    return found.union(found.select("b", "a"))


def _joined(signatures: DataFrame) -> DataFrame:
    """Pairs of words whose chunk and gram are equal and that are one edit apart, the shorter one first."""
    a = signatures.filter("chunk").select("key", F.col("word").alias("a"))
    b = signatures.filter("not chunk").select("key", F.col("word").alias("b"))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return a.join(b, "key").filter(ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def _signatures(word: Column) -> Column:
    """A word's chunks, and its grams for the chunks of words of its own length and one less. ``at`` is
    where a part of ``size`` characters starts; ``key`` also holds the other word's length and chunk."""
    found = []
    for less in (0, 1):
        other = F.length(word) - less
        size = F.floor(other / 2).cast("int")
        for last, chunk_at in enumerate((F.lit(0), other - size)):
            for shift in (-1, 0, 1) if last else (0, 1):
                at = chunk_at + shift
                key = F.xxhash64(other, F.lit(last), F.substring(word, at + 1, size))
                part = [at.alias("at"), size.alias("size"), key.alias("key")]
                found.append(F.when(at + size <= F.length(word), F.struct(F.lit(False).alias("chunk"), *part)))
                if not less and not shift:
                    found.append(F.struct(F.lit(True).alias("chunk"), *part))
    return F.array_compact(F.array(*found))


def _shortened(rest: Column) -> Column:
    """A string and all that is left of it without one character."""
    cut = F.transform(F.sequence(F.lit(1), F.length(rest)), lambda i: F.concat(F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, F.length(rest))))
    return F.array_distinct(F.concat(F.array(rest), cut))
