"""Repair the structure of conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.
Turns can be kept, given another role, deleted or inserted, each at a whole-number cost. All ways to
edit a conversation form a lattice: a node is the number of turns read so far and the last role
written, an arc is one edit.

The cheapest way comes from an auction algorithm for shortest paths. Every node has a price, a lower
bound of the cost from there to the end. A path is extended from a node along its best arc if the
node's price already equals that arc's cost and the price behind it; else the price rises to that
sum and the path steps back. Paths start at the last turns first, so that earlier ones meet settled
prices. In the end exactly the arcs on cheapest ways are tight, and of these the alphabetically
least edits are followed.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Which role may be written after which. A system turn can be kept, but none is made.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
INITIALS = "sua"
FAULTS = ["sound", "truncated", "duplicate", "blank"]
SPACE = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class Repair:
    """What is wrong with a conversation of one shape, and its cheapest edits."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    places: list[int]  # for each turn of the result, the place of the turn it comes from, or -1
    made: list[str | None]  # for each turn of the result, its new role, if it has one


def _arcs(turn: str | None, last: int) -> list[tuple[str, int, int, int]]:
    """The edits possible at a node: initial, cost, turns read, and the role written last."""
    arcs = [("I", INSERT, 0, role) for role in NEXT[last] if role in ROLES]
    if turn is None:
        return arcs
    role, fault = divmod(ord(turn) - ord("A"), len(FAULTS))
    arcs.append(("D", DELETE, 1, last))
    if fault < 2:
        extra = TRUNCATED * fault
        arcs += [("K", extra, 1, r) for r in NEXT[last] if r == role + 1]
        arcs += [("R", REROLE + extra, 1, r) for r in NEXT[last] if r in ROLES]
    return sorted(arcs)


ARCS = {(turn, last): _arcs(turn, last) for turn in [None, *map(chr, range(ord("A"), ord("A") + 16))] for last in NEXT}


def repair_shape(shape: str) -> Repair:
    """The cheapest repair of a conversation, given as one letter for the role and fault of each turn."""
    turns = [*shape, None]
    prices = [[0] * len(NEXT) for _ in turns]
    settled = [[False] * len(NEXT) for _ in turns]
    for at in range(len(shape), -1, -1):
        for last in NEXT:
            path = [(at, last)]
            while path:
                place, role = path[-1]
                if settled[place][role] or (place == len(shape) and role in ENDS):
                    for i, r in path:
                        settled[i][r] = True
                    break
                best, following = min((cost + prices[place + read][to], (place + read, to)) for _, cost, read, to in ARCS[turns[place], role])
                if prices[place][role] < best:
                    prices[place][role] = best
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(following)

    at, last, audit, places, made = 0, START, [], [], []
    while at < len(shape) or last not in ENDS:
        edit, _, read, to = next(a for a in ARCS[turns[at], last] if prices[at][last] == a[1] + prices[at + a[2]][a[3]])
        audit.append(edit)
        if edit != "D":
            places.append(at if read else -1)
            made.append(None if edit == "K" else ROLES[to])
        at, last = at + read, to
    codes = [divmod(ord(t) - ord("A"), len(FAULTS)) for t in shape]
    faults = [fault for _, fault in codes]
    initials = "".join((INITIALS + "-")[role] for role, _ in codes)
    return Repair(
        faults.count(3), faults.count(2), faults.count(1), sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(shape) - 1)),
        prices[0][START], "".join(audit), places, made,
    )


def _letter(first_copy: Column) -> Column:
    """One letter, A to P, for a turn's role (system, user, assistant or other) and its first fault."""
    role = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    role = F.when((role == 0) | (F.col("role") == ""), 3).otherwise(role - 1)
    end = F.regexp_replace("text", f"{SPACE}+$", "")
    fault = F.when(end == "", 3).when(~first_copy, 2).when(end.rlike(r"[.!?]\z"), 0).otherwise(1)
    return F.char(role * len(FAULTS) + fault + ord("A"))


def plan_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their ``place`` in their conversation (from 0), and a row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; nulls in the last two count as one
    space, a null ``conv_id`` is a conversation of its own, and other columns are left out. Turns
    are in the order of ``turn``, nulls first, then role and text. A turn is blank without
    characters other than white space, else a duplicate if its role and text came before in the
    conversation, else truncated if it does not end in ``.``, ``!`` or ``?``.

    The second table has ``gaps`` (numbers missing between the least and greatest ``turn``),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (an initial for each edit: Keep, Rerole, Delete, Insert) and, for each
    turn of the result, the place it comes from and its new role. A conversation takes some 200 bytes a turn in the task that repairs it, however long
    its texts are; conversations alike in roles and faults are repaired once.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    placed = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = stored(placed.withColumn("place", F.row_number().over(order) - 1), "turns")
    lettered = placed.withColumn("letter", _letter(F.row_number().over(same) == 1))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"])
    shapes = lettered.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), F.array_join(letters, "").alias("shape"))

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, places array<int>, made array<string>")
    def repair(shapes: pd.Series) -> pd.DataFrame:
        codes, distinct = pd.factorize(shapes)
        return pd.DataFrame([vars(repair_shape(s)) for s in distinct]).take(codes)

    return placed, stored(shapes.withColumn("repair", repair("shape")).select("conv_id", "gaps", "repair.*"), "repairs")


def apply_repairs(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations, from the tables of ``plan_repairs``: ``conv_id``, ``step`` (from 0,
    which orders the turns), ``turn`` (null if inserted), ``role`` and ``text``."""
    own = repairs.select(F.col("conv_id").alias("own"), F.posexplode(F.arrays_zip("places", "made")).alias("step", "edit"))
    edits = own.select("own", "step", F.col("edit.places").alias("read"), F.col("edit.made").alias("made"))
    inserted = edits.filter("read < 0").select(F.col("own").alias("conv_id"), "step", F.lit(None).cast("long").alias("turn"), F.col("made").alias("role"), F.lit("").alias("text"))
    rows = placed.join(edits, F.col("conv_id").eqNullSafe(F.col("own")) & (F.col("place") == F.col("read")))
    return rows.select("conv_id", "step", "turn", F.coalesce("made", "role").alias("role"), "text").unionByName(inserted)
