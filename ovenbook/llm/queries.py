"""Jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``conversations``.

Each takes a session and the folder and returns one row per document, piece or section.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.llm import (
    chat, conversation_repair, decontamination, exact_copies, ngram_trie, packing, quality, repeated_lines, sharding, simhash, spelling,
    token_counts, whole_packing,
)


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: Column, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1`` for each id."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048, with a checksum for each piece."""
    tokens = packing.encode_documents(_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack_examples(tokens).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def count_line_tokens(spark: SparkSession, source: str) -> DataFrame:
    """The tokens of every line of every document."""
    return token_counts.count_section_tokens(_table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json"))


def score_document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels; the rest is held out."""
    docs, labels = _table(spark, source, "documents"), _table(spark, source, "labels")
    model = quality.fit_quality(docs, labels.filter(_fold(F.col("doc_id"), 3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the copy of its text that is kept."""
    return exact_copies.find_copies(_table(spark, source, "documents"))


def find_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its component of near copies."""
    return simhash.near_groups(_table(spark, source, "documents"))


def find_benchmark_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the words it shares with benchmark items, and a digest of their ids."""
    found = decontamination.find_overlaps(_table(spark, source, "documents"), _table(spark, source, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def place_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's shard of 16 and slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, source, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    grown = sharding.shard_of(F.col("doc_id"), sharding.shard_tree(sharding.BASE_SHARDS + 1))
    return sharding.assign_shards(sized).withColumn("grown_shard", grown)


def digest_examples(turns: DataFrame) -> DataFrame:
    """Format conversations and read every one back from its examples, with digests of its turns and
    of its trainable text."""
    found = chat.summarize_examples(chat.format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars",
    )


def find_line_copies(spark: SparkSession, source: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or but for up to three words."""
    return repeated_lines.find_repeated_lines(_table(spark, source, "documents"))


def score_texts(spark: SparkSession, source: str) -> DataFrame:
    """Every document's probability under a word-pair model; a seventh of the ids is held out."""
    docs, held_out = _table(spark, source, "documents"), _fold(F.col("doc_id"), 7) == 2
    model = ngram_trie.train(docs.filter(~held_out))
    return ngram_trie.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def pack_few_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's tokens in as few sequences of 2048 as possible, cutting only longer documents."""
    packed = whole_packing.pack_whole_documents(_table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "sequence_id", "offset")


def digest_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations and return, for each distinct ``conv_id`` of ``conversations``, what was wrong with it, the
    cheapest edits and a digest of the result. A conversation without turns has nothing wrong."""
    placed, repairs = conversation_repair.plan_repairs(turns)
    repaired = conversation_repair.apply_repairs(placed, repairs)
    lines = repaired.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    # Turns stream through the digest in order, so not even a very long conversation is held whole.
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").drop("step")
    digests = ordered.mapInArrow(_digest_lines, f"repaired {lines.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    known = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = known.join(repairs, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("id").eqNullSafe(F.col("repaired")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, joined by line ends; the lines come in order."""
    current, digest, kind = None, None, pa.null()
    for batch in batches:
        kind, done = batch["conv_id"].type, []
        for key, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if digest is None or key != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _digests(done, kind)
    if digest:
        yield _digests([(current, digest.hexdigest())], kind)


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*done, strict=True) if done else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], ["repaired", "repaired_sha256"])


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every common word of ``docs`` with the more common word that it is a variant of."""
    return spelling.variant_groups(spelling.count_words(docs))
