"""Conversation repair against a search through all edits. The turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from tradelens.llm import structure

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"


def all_repairs(initials, faults):
    """(cost, audit) of the best way to a valid sequence of roles, found by trying every edit with every role."""
    n = len(initials)
    rule = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def go(row, state, inserts):
        found = [(0, "")] if row == n and state in ("", "a") else []
        options = []
        if row < n:
            options.append((3, "D", row + 1, state, inserts))
            if faults[row] not in "bd":
                more = faults[row] == "t"
                if initials[row] in rule[state]:
                    options.append((more, "K", row + 1, initials[row], inserts))
                options += [(2 + more, "R", row + 1, r, inserts) for r in "ua" if r in rule[state]]
        if inserts:
            options += [(2, "I", row, r, inserts - 1) for r in "ua" if r in rule[state]]
        for cost, letter, *rest in options:
            best = go(*rest)
            if best:
                found.append((best[0] + cost, letter + best[1]))
        return min(found) if found else None

    return go(0, "", n + 2)


def test_alignment_equals_search(spark):
    draw = random.Random(4)
    cases = {("".join(draw.choices("suax", (1, 4, 4, 1), k=k)), "".join(draw.choices(".bdt", (7, 1, 1, 2), k=k)))
             for k in range(9) for _ in range(220)}
    for initials, faults in cases:
        assert structure.align(initials, faults) == all_repairs(initials, faults), (initials, faults)


def test_long_conversation_is_aligned_in_its_band():
    initials = "s" + "ua" * 700 + "a" + "ua" * 700
    costs = structure.Costs(initials, "." * len(initials), structure.quick_cost(initials, "." * len(initials)))
    assert costs.cells.shape[1] < 10
    cost, audit = structure.align(initials, "." * len(initials))
    assert (cost, audit.count("I"), len(audit)) == (2, 1, len(initials) + 1)


def test_repair_of_whole_conversations(spark):
    turns = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And then"), (1, 5, "assistant", " \t")]
    turns += [(2, None, "assistant", "Yes."), (2, None, None, None), (3, 7, "system", "Be kind."), (None, 1, "user", "Who?"), (None, 2, "", "x" * 200_000 + ".")]
    rows = [(*t, "extra", 1) for t in turns]
    frame = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, None)], "conv_id long")
    got = {r.conv_id: r[1:] for r in structure.repair_report(frame, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1] == (2, 1, 1, 1, 1, 9, "KKDDD", sha("user:Hello.", "assistant:Hi!"))
    assert got[2] == (0, 1, 0, 0, 1, 5, "DIK", sha("user:", "assistant:Yes."))
    assert got[3] == (0, 0, 0, 0, 0, 3, "D", sha())
    assert got[4] == (0, 0, 0, 0, 0, 0, "", sha())
    assert got[None] == (0, 0, 0, 0, 1, 2, "KR", sha("user:Who?", "assistant:" + "x" * 200_000 + "."))
    assert structure.repair_report(frame.limit(0), ids.limit(0)).count() == 0


def test_repaired_roles_follow_the_rule(spark):
    for initials, faults in [("aau", "..."), ("susa", "...."), ("x", "."), ("ss", "tt")]:
        turns = structure.repaired_turns(structure.align(initials, faults)[1])
        roles = "".join((role or {"s": "s", "u": "u", "a": "a"}[initials[place - 1]])[0] for place, role in turns)
        assert re.fullmatch("(s?(ua)+)?", roles)
