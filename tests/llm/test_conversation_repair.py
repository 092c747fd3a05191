"""Conversation repair against a search of all edits."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np

from ovenbook.llm.conversation_repair import apply_repairs, plan_repairs

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string"


def cheapest(turns):
    """The least cost, then the least audit, and the turns left: a search in that order."""
    turns = [(role or " ", text if text is not None else " ") for role, text in turns]
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, out = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        ways = [(3, "I", 0, k, (ROLES[k], "")) for k in "ua" if k in NEXT[last]]
        if at < len(turns):
            role, text = turns[at]
            ways.append((4, "D", 1, last, None))
            if text.strip() and turns[at] not in turns[:at]:
                extra = 0 if text.strip()[-1] in ".!?" else 3
                ways += [(extra, "K", 1, k, turns[at]) for k in NEXT[last] if k == role[:1]]
                ways += [(extra + 3, "R", 1, k, (ROLES[k], text)) for k in "ua" if k in NEXT[last]]
        for more, edit, read, to, turn in ways:
            heapq.heappush(waiting, (cost + more, audit + edit, at + read, to, (*out, turn) if turn else out))


def test_repairs_are_the_cheapest(spark):
    rng = np.random.default_rng(4)
    # Made-up turns, some of them damaged.
    said = ["Hello.", "Well?", "cut off", "", " \n", "Yes! ", None]
    rows = []
    for conv in range(60):
        for turn in range(rng.integers(1, 9)):
            role = ["system", "user", "assistant", "user", "assistant", "tool", "", None][rng.integers(8)]
            rows.append((conv, turn, role, f"{turn}. {said[0]}" if rng.random() < 0.4 else said[rng.integers(len(said))], 0, ""))
    rows += [(None, None, "user", "Hi.", 0, ""), (None, None, "user", "Hi.", 0, ""), (99, 5, "user", "word " * 30_000 + ".", 0, "")]
    placed, repairs = plan_repairs(spark.createDataFrame(rows, SCHEMA))
    repaired = defaultdict(list)
    for r in apply_repairs(placed, repairs).orderBy("conv_id", "step").collect():
        repaired[r.conv_id].append((r.role, r.text))
    found = {r.conv_id: r for r in repairs.collect()}
    expected = defaultdict(list)
    for conv, _, role, text, _, _ in rows:
        expected[conv].append((role, text))
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        assert (found[conv].cost, found[conv].audit, repaired[conv]) == cheapest(turns), turns


def test_what_is_wrong(spark):
    rows = [(1, 2, "assistant", "cut", 0, ""), (1, None, "user", "Hi.", 0, ""), (1, 5, "user", "Hi.", 0, ""), (1, 5, "user", " ", 0, "")]
    _, repairs = plan_repairs(spark.createDataFrame(rows, SCHEMA))
    r = repairs.first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (2, 1, 1, 1, 1)
    placed, none = plan_repairs(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and apply_repairs(placed, none).count() == 0
