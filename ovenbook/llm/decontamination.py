"""Find benchmark passages inside documents by a prefix-filtered join on rare words.

An item is cut into windows of ten consecutive words, and a document is contaminated where a whole
window occurs in it. Containment must be complete, so the prefix that has to match is one word: the
window's rarest in the corpus. Only documents holding such a word at a place where the window fits
are compared, word by word, with the item laid over them at that place.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.storage import stored

WINDOW_WORDS = 10
# Everything in ASCII but digits and lower-case letters parts words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXT = ["key", "n_words"]


def _plain(text: Column) -> Column:
    """The words of a text in lower case, joined by single spaces; only ASCII letters change case."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.trim(F.regexp_replace(lower, BREAKS, " "))


def _with_words(df: DataFrame, text: Column) -> DataFrame:
    """Add ``plain``, its number of words, and a key that equal word sequences share."""
    df = df.withColumn("plain", _plain(text))
    n_words = F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.translate("plain", " ", "")) + 1)
    return df.withColumns({"n_words": n_words, "key": F.xxhash64("plain")})


def find_overlaps(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside any occurring window),
    ``items`` (sorted ids, as strings, of the items with occurring windows) and ``contaminated``.

    An item of fewer words than ``window`` is one window; one without words matches nothing. Null
    texts have no words. Repeated items count once, and an item without an id is not listed.
    """
    rows = _with_words(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")), F.col("text")).drop("text")
    rows = stored(rows, "document-words")
    hits = _hits(rows, items.select(items[item_column].alias("id"), items[item_text_column].alias("text")), window)
    return rows.drop("plain").join(hits, TEXT, "left").select(
        F.col("id").alias(id_column),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text", window: int = WINDOW_WORDS,
) -> DataFrame:
    """The rows of ``docs`` in which no window of any item occurs, with all their columns."""
    rows = stored(_with_words(docs.select(docs[text_column].alias("text")), F.col("text")).drop("text"), "document-words")
    hits = _hits(rows, items.select(items[item_column].alias("id"), items[item_text_column].alias("text")), window)
    nested = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    keyed = _with_words(nested, F.col("doc")[text_column]).drop("plain")
    return keyed.join(stored(hits.select(*TEXT), "contaminated"), TEXT, "left_anti").select("doc.*")


def _hits(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``n_hit`` and ``items`` of every word sequence (``key``, ``n_words``) with a hit."""
    items = _with_words(items, F.col("text")).filter("n_words > 0").dropDuplicates(["id", "plain"])
    items = stored(
        items.select(
            "id", F.xxhash64("id", "plain").alias("item"), F.split("plain", " ").alias("words"),
            F.least(F.col("n_words"), F.lit(window)).alias("width"),
        ),
        "item-words",
    )
    anchors = stored(_anchors(rows, items), "anchors")
    placed = (
        rows.select(*TEXT, F.posexplode(F.split("plain", " ")).alias("pos", "word"))
        .join(anchors, "word")
        .withColumn("start", F.col("pos") - F.col("place"))
        .filter("start + last >= 0 and start + first + width <= n_words")
        .select(*TEXT, "item", "start").distinct()
    )
    candidates = placed.join(items, "item").groupBy(*TEXT).agg(F.collect_list(F.struct("id", "start", "words", "width")).alias("laid"))
    # A text is split by a generator: the optimizer would move a plain split into the comparison of
    # each window, and so split the text anew for every one.
    split = F.explode(F.array(F.split("plain", " "))).alias("doc_words")
    compared = rows.select(*TEXT, "plain").join(stored(candidates, "candidates"), TEXT).select(*TEXT, "laid", split)
    found = compared.select(*TEXT, F.flatten(F.transform("laid", lambda item: _windows(F.col("doc_words"), item))).alias("found"))
    return found.dropDuplicates(TEXT).filter(F.size("found") > 0).select(
        *TEXT,
        F.size(F.array_distinct(F.flatten(F.transform("found", lambda w: F.sequence(w["at"], w["at"] + w["width"] - 1))))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter(F.transform("found", lambda w: w["id"].cast("string")), lambda i: i.isNotNull()))).alias("items"),
    )


def _anchors(rows: DataFrame, items: DataFrame) -> DataFrame:
    """The rarest word of every window: its ``place`` in the item, and the ``first`` and ``last``
    start of the windows it stands for. Windows with a word that no document has are left out."""
    windows = (
        items.select("item", "words", "width", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias("window"))
        .select("item", "width", "window", F.posexplode(F.slice("words", F.col("window") + 1, F.col("width"))).alias("offset", "word"))
    )
    vocabulary = stored(windows.select("word").distinct(), "item-vocabulary")
    counts = rows.select(F.explode(F.split("plain", " ")).alias("word")).join(vocabulary, "word").groupBy("word").count()
    rarest = (
        windows.join(counts, "word").groupBy("item", "width", "window")
        .agg(F.count("*").alias("known"), F.min(F.struct("count", "word", (F.col("window") + F.col("offset")).alias("place"))).alias("anchor"))
        .filter("known = width")
    )
    return rarest.groupBy("anchor.word", "item", "anchor.place", "width").agg(F.min("window").alias("first"), F.max("window").alias("last"))


def _windows(words: Column, item: Column) -> Column:
    """Where the windows of an item laid over a document at ``start`` are equal to its words."""
    starts = F.sequence(F.lit(0), F.size(item["words"]) - item["width"])
    same = F.filter(
        starts,
        lambda w: (item["start"] + w >= 0) & (F.slice(words, item["start"] + w + 1, item["width"]) == F.slice(item["words"], w + 1, item["width"])),
    )
    return F.transform(same, lambda w: F.struct(item["id"].alias("id"), (item["start"] + w).alias("at"), item["width"].alias("width")))
