"""Conversation repair against a search through all edits."""

from __future__ import annotations

import re
from itertools import product
from random import Random

from gateflow.llm.conversations import plan_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, repaired string"


def all_edits(rows: list[tuple[str, str]], inserted: int):
    """Every cost, audit and row of role initials that edits of the rows can give."""
    if inserted:
        for initial in "ua":
            for cost, audit, initials in all_edits(rows, inserted - 1):
                yield cost + 2, "I" + audit, initial + initials
    if not rows:
        yield 0, "", ""
        return
    (initial, fault), *rest = rows
    extra = fault == "t"
    for cost, audit, initials in all_edits(rest, inserted):
        yield cost + 3, "D" + audit, initials
        if fault not in "bd":
            yield cost + extra, "K" + audit, initial + initials
            yield cost + extra + 2, "R" + audit, "u" + initials
            yield cost + extra + 2, "R" + audit, "a" + initials


def test_plan_is_the_cheapest_and_sorts_first():
    some = Random(5)
    kinds = list(product("sua-", "-bdt"))
    for _ in range(60):
        rows = some.choices(kinds, k=some.randint(0, 4))
        want = min((cost, audit) for cost, audit, initials in all_edits(rows, 3)
                   if re.fullmatch("(s?(ua)+)?", initials))
        assert plan_edits("".join(a for a, _ in rows), "".join(b for _, b in rows))[:2] == want


def test_long_conversations_keep_every_sound_pair():
    plan = plan_edits("s" + "ua" * 3000 + "u", "-" * 6002)
    assert (plan.cost, plan.audit) == (2, "K" + "K" * 6000 + "KI")
    assert plan.roles[-1] == "assistant" and plan.rows[-2:] == [6001, -1]


def test_repair_reports_faults_and_turns(spark):
    # made-up turns: nulls, white space, a repeated row, a cut-off answer, a missing number
    rows = [
        (1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Yes", ""), (1, 1, "assistant", "Yes", ""),
        (1, 4, "user", " \t\n", ""), (1, 5, "system", "Late.", ""),
        (2, None, "assistant", "Hello!", ""), (2, 3, None, None, ""),
        (None, 1, "user", "A?", ""), (None, 2, "assistant", "B.", ""),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    found = {row.conv_id: row for row in repair_conversations(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (10, "KKDDD")
    assert [tuple(t) for t in one.repaired] == [("user", "Hi."), ("assistant", "Yes")]
    two = found[2]
    assert (two.gaps, two.blank, two.illegal, two.cost, two.audit) == (0, 1, 1, 5, "IKD")
    assert [tuple(t) for t in two.repaired] == [("user", ""), ("assistant", "Hello!")]
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert repair_conversations(turns.limit(0)).isEmpty()
