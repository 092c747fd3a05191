"""Drop lines that repeat an earlier line exactly or with a few words added, removed or replaced.

One word may differ for every five words of the longer line, up to a bound.

Lines are cut into one part more than words may differ, so that two similar lines share a whole part,
moved by no more words than were changed between it and the line's nearer end. Most lines share no part
with any other and are left out of all later steps, which loses nothing. Only the texts of the others
are moved.

For one word, each of the others has a neighbourhood: its words with any one of them deleted, as hashed
keys. Two lines differ by a replaced word if they are equal after deleting the word at the same place, and
by an added word if one is equal to the other after a deletion. Groups of similar lines are compared with
their earliest member alone, so their links grow with the number of lines and not with its square.

For more words, lines that share a part are compared as a whole: first with the earliest line that has it,
and then with the others before the earliest similar line found so far.

A line goes only for an earlier one that stays. So lines whose earliest similar line goes itself are
compared again with those that are left, until every line is decided.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.llm.storage import remove_tables, shuffles_removed, stored, tables_so_far

MIN_WORDS = 5
MAX_EDITS = 3
LINE = ["line", "words"]
NEIGHBOUR = [*LINE, "first"]


def _plain(raw: Column) -> Column:
    """A line with one space for each run of white space and none at its ends. Most lines are so already."""
    uneven = reduce(or_, (F.contains(raw, F.lit(space)) for space in ("  ", "\t", "\v", "\f", "\r")))
    return F.trim(F.when(uneven, F.regexp_replace(raw, r"[\x20\x09-\x0D]+", " ")).otherwise(raw))


def _lines(docs: DataFrame, min_words: int, max_edits: int) -> DataFrame:
    """Each line with words: where it stands, a digest that equal lines share, its length and its parts."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "raw")).select("id", "at", _plain(F.col("raw")).alias("plain"))
    return lines.filter("plain <> ''").select(
        "id", "at", F.unhex(F.md5("plain")).alias("digest"),
        (F.length("plain") - F.length(F.replace("plain", F.lit(" "))) + 1).alias("words"),
        _parts(F.split("plain", " "), min_words, max_edits).alias("parts"),
    )


def find_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, max_edits: int = MAX_EDITS) -> DataFrame:
    """A row per dropped line: its document's id and ``at`` (from 0), and ``keep_id`` and ``keep_at``,
    the earliest line that it repeats.

    Lines are in the order of id, nulls last, and of their place. Runs of white space count as one
    space. Of two lines, one word may differ for every ``min_words`` words of the longer one, and
    ``max_edits`` (1 or more) at most; shorter lines repeat only equal ones. ``keep_id`` and ``keep_at``
    name a line that stays. Lines without words always stay. Rows that repeat an id are one
    document: a line at the same place in them is the same line.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    with shuffles_removed(docs.sparkSession):
        lines = stored(_lines(texts, min_words, max_edits), "lines")
        place = F.struct(F.col("id").isNull().alias("no_id"), "id", "at").alias("first")
        distinct = lines.groupBy("digest", "words").agg(F.min(F.struct(place, "parts")).alias("own")).select("digest", "words", "own.*")
        # All later tables name a line by its number, which compresses, unlike the digest.
        distinct = stored(distinct.withColumn("line", F.monotonically_increasing_id()), "distinct-lines")
        near = _lines_to_drop(texts, distinct, min_words, max_edits)
    repeated = distinct.select("digest", *NEIGHBOUR).join(near, LINE, "left").select("digest", "words", F.coalesce("near", "first").alias("keep"))
    return lines.select("digest", "words", "id", "at").join(repeated, ["digest", "words"]).filter(
        ~(F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("at") == F.col("keep.at")))
    ).select(F.col("id").alias(id_column), "at", F.col("keep.id").alias("keep_id"), F.col("keep.at").alias("keep_at"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without the lines that ``find_repeated_lines`` names; all other columns unchanged.

    Every row stays, with an empty text if all its lines go. Null texts stay null.
    """
    found = find_repeated_lines(docs, id_column, text_column, min_words, max_edits)
    gone = found.groupBy(F.col(id_column).alias("id")).agg(F.collect_set("at").alias("gone"))
    nested = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[id_column].alias("own"))
    kept = F.filter(F.split(F.col("doc")[text_column], "\n"), lambda _, at: ~F.array_contains("gone", at))
    text = F.when(F.col("gone").isNull(), F.col("doc")[text_column]).otherwise(F.array_join(kept, "\n"))
    joined = nested.join(gone, F.col("own").eqNullSafe(F.col("id")), "left")
    return joined.select(*(text.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns))


def _lines_to_drop(docs: DataFrame, distinct: DataFrame, min_words: int, max_edits: int) -> DataFrame:
    """The ``near`` place of an earlier similar line that stays, for each distinct line that has one.

    A line stays if no line before it is similar, or if all of those go. In each round the earliest
    undecided line is decided, and most others are; later rounds see only lines that share a part
    with one that is undecided.
    """
    parts = _shared_parts(distinct)
    texts = stored(_texts(docs, distinct.join(parts.select("line").distinct(), "line", "left_semi")), "similar-texts")
    dropped = None
    while True:
        before = len(tables_so_far())
        near = _similar_lines(texts, parts, min_words, max_edits)
        found = stored(texts.select(*NEIGHBOUR).join(near, LINE), "links")
        going = stored(found.join(found.select(F.col("first").alias("near")), "near", "left_anti").select(*LINE, "near"), "dropped-lines")
        dropped = going if dropped is None else dropped.union(going)
        undecided = found.join(going, LINE, "left_anti").select("line")
        if undecided.isEmpty():
            remove_tables(tables_so_far()[before:], dropped)
            return dropped
        left = parts.join(going, "line", "left_anti")
        theirs = left.join(undecided, "line", "left_semi").select("part").distinct()
        parts = stored(left.join(theirs, "part", "left_semi").select(*parts.columns), "undecided-parts")
        texts = stored(texts.join(parts.select("line").distinct(), "line", "left_semi"), "undecided-lines")
        remove_tables(tables_so_far()[before:], dropped, parts, texts)


def _shared_parts(distinct: DataFrame) -> DataFrame:
    """``line`` and ``part`` for all parts that several lines have. Most lines share none.

    Parts are counted alone, which moves the fewest bytes.
    """
    held = distinct.select("line", F.explode("parts").alias("part"))
    shared = stored(held.groupBy("part").agg(F.count("*").alias("lines")).filter("lines > 1").select("part"), "shared-parts")
    return stored(held.join(shared, "part").select("line", "part"), "lines-of-parts")


def _texts(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The ``distinct`` lines with their texts, read again from their documents.

    So the texts of all other lines are never moved. Besides a line's words there are the same words
    as characters, and 64 bits of which a changed word changes two at most.
    """
    wanted = distinct.groupBy(F.col("first.id").alias("own")).agg(F.collect_list(F.struct("digest", *NEIGHBOUR)).alias("wanted"))
    held = docs.join(wanted, F.col("id").eqNullSafe(F.col("own"))).select("wanted", F.split("text", "\n").alias("raw"))
    lines = held.select("raw", F.explode("wanted").alias("line")).select("line.*", _plain(F.get("raw", F.col("line.first.at"))).alias("plain"))
    # Rows that repeat an id may have other texts at the same place, or the same one again.
    lines = lines.filter(F.unhex(F.md5("plain")) == F.col("digest")).groupBy(*NEIGHBOUR).agg(F.first("plain").alias("plain"))
    words = F.split("plain", " ")
    bits = F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(w))))
    return lines.select(*NEIGHBOUR, "plain", bits.alias("bits"), *(_as_characters(words, part).alias(f"text{part}") for part in range(2)))


def _parts(words: Column, min_words: int, max_edits: int) -> Column:
    """Keys of parts, of which two lines share one if they differ by as many words as they may.

    For ``edits`` words there are ``edits + 1`` parts, counted from the line's nearer end. If every
    part before the i-th is changed, but by i words in all, the i-th is whole and has moved by i words at
    most. It is i words longer than its keys, which start at each of its first i + 1 words. Lengths
    follow the shorter line of a pair, so a line has keys for itself and for shorter partners. They are
    rounded down, so that both are mostly the same. A line has keys for as many edits as it may
    differ by from any partner.
    """
    def keys(text: Column, edits: int) -> Column:
        n = F.size(text)
        sides = [(False, (edits + 1) // 2), (True, edits // 2 + 1)]
        cuts = [(last, i, i * (i - 1) // 2 + moved) for last, count in sides for i in range(count) for moved in range(i + 1)]
        spare = sum(i for _, count in sides for i in range(count))

        def size(n: Column) -> Column:
            whole = F.greatest(F.floor((n - spare) / (edits + 1)).cast("int"), F.lit(0))
            return whole - whole % F.when(whole < 4, 1).when(whole < 8, 2).otherwise(4)

        def key(size: Column, last: bool, i: int, skipped: int) -> Column:
            before = size * i + skipped
            start = F.greatest(n - before - size + 1, F.lit(1)) if last else before + 1
            return F.xxhash64(F.lit(edits), F.lit(last), F.lit(i), size, F.slice(text, start, size))

        sizes = F.array_distinct(F.array(size(n), size(F.greatest(n - edits, F.lit(edits * (min_words - 1))))))
        found = F.flatten(F.transform(sizes, lambda size: F.array(*(key(size, *cut) for cut in cuts))))
        applies = n >= edits * (min_words - 1)
        if edits < max_edits:
            applies &= n < (edits + 1) * min_words
        return F.when(applies, found).otherwise(F.array().cast("array<bigint>"))

    # As an array's only element, the words are split once and not again for each key.
    every = F.transform(F.array(words), lambda text: F.concat(*(keys(text, edits) for edits in range(1, max_edits + 1))))
    return F.array_distinct(every[0])


def _near_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """The ``near`` place of an earlier line one word away, for each line that has one."""
    keys = _neighbourhoods(texts)
    met = keys.groupBy("key").agg(F.count("*").alias("lines")).filter("lines > 1").select("key")
    keys = stored(keys.join(stored(met, "shared-keys"), "key").join(texts.select(*NEIGHBOUR), LINE), "neighbours")
    whole, cut = keys.filter("deleted < 0"), keys.filter("deleted >= 0")
    earliest = F.min(F.struct("first", *LINE)).alias("other")
    pairs = (
        cut.join(cut.groupBy("key", "deleted").agg(earliest), ["key", "deleted"]).select(*NEIGHBOUR, "other")
        .union(cut.join(whole.groupBy("key").agg(earliest), "key").select(*NEIGHBOUR, "other"))
        .union(whole.join(cut.groupBy("key").agg(earliest), "key").select(*NEIGHBOUR, "other"))
    )
    pairs = pairs.filter("other.first < first").filter(F.greatest("words", "other.words") >= min_words).select(*LINE, "other.*").distinct().toDF(*LINE, "near", "b_line", "b_words")
    a = texts.select(*LINE, F.split("plain", " ").alias("a"))
    b = texts.select(F.col("line").alias("b_line"), F.col("words").alias("b_words"), F.split("plain", " ").alias("b"))
    compared = pairs.join(a, LINE).join(b, ["b_line", "b_words"]).filter(_one_edit(F.col("a"), F.col("b")))
    return compared.groupBy(*LINE).agg(F.min("near").alias("near"))


def _neighbourhoods(texts: DataFrame) -> DataFrame:
    """``key`` of each line (``deleted`` is -1) and of the line without the word at ``deleted``.

    A key combines hashes of the words with their places, summed up from the line's start, so long
    lines cost no more for each word than short ones.
    """
    words = texts.select(*LINE, F.posexplode(F.split("plain", " ")).alias("deleted", "word"))
    words = words.withColumns({"here": F.xxhash64("word", "deleted"), "moved": F.xxhash64("word", F.col("deleted") - 1)})
    line = Window.partitionBy(*LINE)
    so_far = line.orderBy("deleted").rowsBetween(Window.unboundedPreceding, 0)
    summed = words.select(
        *LINE, "deleted",
        F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here")).alias("before"),
        F.bit_xor("moved").over(so_far).bitwiseXOR(F.bit_xor("moved").over(line)).alias("after"),
        F.bit_xor("here").over(line).alias("all"),
    )
    cut = F.struct("deleted", F.xxhash64(F.col("before").bitwiseXOR(F.col("after")), F.col("words") - 1).alias("key"))
    whole = F.struct(F.lit(-1).alias("deleted"), F.xxhash64("all", "words").alias("key"))
    both = F.when(F.col("deleted") == 0, F.array(cut, whole)).otherwise(F.array(cut))
    return summed.select(*LINE, F.explode(both).alias("k")).select(*LINE, "k.*")


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two different lists of words are equal but for one added, removed or replaced word."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    longest = F.greatest(F.size(a), F.size(b))
    skip_a, skip_b = (F.size(a) >= F.size(b)).cast("int"), (F.size(b) >= F.size(a)).cast("int")
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (F.slice(a, at + skip_a, longest) == F.slice(b, at + skip_b, longest))


def _similar_lines(texts: DataFrame, parts: DataFrame, min_words: int, max_edits: int) -> DataFrame:
    """The ``near`` place of the earliest earlier similar line, for each line that has one."""
    members = parts.select("line", F.col("part").alias("piece")).join(texts.select(*NEIGHBOUR, "bits"), "line")
    firsts_of = members.groupBy("piece").agg(F.min(F.struct("first", *LINE, "bits")).alias("other"))
    members = stored(members.join(firsts_of, "piece"), "first-of-pieces")
    coded = texts.select(*LINE, "text0", "text1")

    def similar(pairs: DataFrame) -> DataFrame:
        allowed = F.least(F.lit(max_edits), F.floor(F.greatest("words", "b_words") / min_words).cast("int"))
        changed = F.bit_count(F.col("bits").bitwiseXOR(F.col("b_bits")))
        pairs = pairs.filter((F.abs(F.col("words") - F.col("b_words")) <= allowed) & (changed <= 2 * allowed)).drop("bits", "b_bits").distinct()
        compared = pairs.join(coded, LINE).join(coded.toDF("b_line", "b_words", "b_text0", "b_text1"), ["b_line", "b_words"])
        for part in range(2):
            distance = F.levenshtein(f"text{part}", f"b_text{part}", max_edits)
            compared = compared.filter((distance >= 0) & (distance <= allowed))
        return compared.select(*LINE, "near")

    def earliest(found: DataFrame) -> DataFrame:
        return found.groupBy(*LINE).agg(F.min("near").alias("near"))

    pair = [*LINE, "bits", "near", "b_line", "b_words", "b_bits"]
    firsts = similar(members.filter("other.first < first").select(*LINE, "bits", "other.*").toDF(*pair))
    so_far = stored(earliest(_near_lines(texts, min_words).union(firsts)), "nearest-lines")
    # Whoever is near the first line of a piece needs no other line of it.
    left = members.join(so_far, LINE, "left").select(*LINE, "bits", "piece", F.coalesce("near", "first").alias("until"), F.col("other.first").alias("tried"))
    left = left.filter("tried < until")
    others = members.select("piece", F.col("first").alias("near"), F.col("line").alias("b_line"), F.col("words").alias("b_words"), F.col("bits").alias("b_bits"))
    rest = left.join(others, "piece").filter("near < until and near > tried").select(*pair)
    return earliest(so_far.union(similar(rest)))


def _as_characters(words: Column, part: int) -> Column:
    """A character for each word, from 19 bits of its hash, so that texts can be compared by words."""
    # From 80000 to FFFFF, every code has five digits.
    code = F.transform(words, lambda w: F.hex(F.shiftright(F.xxhash64(w), 19 * part).bitwiseAND(F.lit(0x7FFFF)) + 0x80000))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(code, "000"))), "UTF-32")
