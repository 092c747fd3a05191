"""Format conversations as training examples, one for every assistant turn.

An example holds all turns up to and including one assistant turn, and only that reply is trainable.
Turns after the last reply are kept in one more example, which trains nothing.

Turns are written as ``<|im_start|>role``, a line end, the text and ``<|im_end|>``. A text can hold
these marks itself, so every run of bars after a ``<`` gets one more bar, which no mark has; taking
one bar away restores the text. Line ends in a role are written as a mark of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
REPLY = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", "<$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)\|", "<$1")


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Rows of the conversation's id, ``example`` (from 0), ``text``, ``loss_start`` and
    ``loss_length``: the characters of the trainable reply, counted from 0.

    Turns are in the order of their number, then role and text; null numbers come first. A null role
    or text is empty. Repeated turns are turns like others, and null ids are one conversation.
    """
    written = turns.select(
        turns[id_column].alias("id"), turns[turn_column].alias("turn"),
        F.coalesce(turns[role_column], F.lit("")).alias("role"), F.coalesce(turns[text_column], F.lit("")).alias("text"),
    )
    talks = written.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    numbered = talks.select("id", "turns", F.posexplode("turns").alias("at", "last"))
    final = F.col("at") == F.size("turns") - 1
    kept = numbered.filter((F.col("last.role") == REPLY) | final)
    head = F.concat(F.array_join(F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(_head(t), escape(t["text"]), F.lit(END))), ""), _head(F.col("last")))
    reply = escape(F.col("last.text"))
    return kept.select("id", "at", (F.col("last.role") == REPLY).alias("trains"), head.alias("head"), reply.alias("reply")).select(
        F.col("id").alias(id_column),
        F.col("at").alias("example"),
        F.concat("head", "reply", F.lit(END)).alias("text"),
        F.length("head").cast("long").alias("loss_start"),
        F.when(F.col("trains"), F.length("reply")).otherwise(0).cast("long").alias("loss_length"),
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))


def read_turns(text: Column) -> Column:
    """The turns written in an example: an array of ``role`` and ``text``."""
    parts = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
            unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>$", 1)).alias("text"),
        ),
    )


def read_reply(example: DataFrame) -> Column:
    """The trainable text of an example, as it was before escaping."""
    return unescape(F.substring(example["text"], example["loss_start"].cast("int") + 1, example["loss_length"].cast("int")))


def summarize_examples(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What can be read back for each conversation: ``turns``, ``replies`` (all trainable text in
    order) and ``formatted_chars`` (over all its examples)."""
    read = examples.select(examples[id_column].alias("id"), "example", "text", read_reply(examples).alias("reply"))
    whole = read.groupBy("id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "").alias("replies"),
        F.max_by("text", "example").alias("text"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return whole.select(F.col("id").alias(id_column), read_turns(F.col("text")).alias("turns"), "replies", "formatted_chars")
