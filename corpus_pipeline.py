"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes the session, the documents that the stage before it kept, and the folder of the
other tables. All but the last return the columns of ``documents`` unchanged. Null texts count as
empty, rows that repeat an id are separate documents, and empty tables stay empty.

A stage stores tables on its way, which its result reads. They are removed when the next stage starts
from the written result, so that the disk never holds those of two stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.llm import decontamination, exact_copies, packing, quality, simhash
from ovenbook.llm.queries import tokenizer_file
from ovenbook.llm.storage import remove_tables, tables_so_far
from ovenbook.session import new_work_dir


_finished: list[str] = []


def stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Removes the tables of the stage before, unless ``docs`` still reads them."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_tables(_finished, docs)
        before = len(tables_so_far())
        result = work(spark, docs, sf_dir)
        _finished[:] = [*(f for f in _finished if f in tables_so_far()), *tables_so_far()[before:]]
        return result

    return run_stage


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below 0.5. It learns from all labels."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    nested = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs["text"].alias("text"))
    return quality.score_quality(nested, model).filter("score >= 0.5").select("doc.*")


@stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of near copies."""
    return simhash.drop_near_copies(docs)


@stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences of 2048."""
    tokens = packing.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack_examples(tokens).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is stored as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_work_dir(spark, "corpus")
    for step, (_, work) in enumerate(STAGES):
        work(spark, docs, sf_dir).write.parquet(f"{root}/{step}")
        docs = spark.read.parquet(f"{root}/{step}")
    return docs
