"""Repair the turn structure of conversations with the cheapest edits.

A usable conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Rows can be kept (K), given the role user or assistant (R) or deleted (D),
and empty user and assistant turns can be inserted (I).

The edits come from a shortest path over (next row, turns so far). The weight of a path is
one integer: its high digits hold the cost, and fixed-width digits below hold the letters of
its edits, first letter first and zeros after the last. The smaller integer is the cheaper
path or, at equal cost, the one whose letters sort first, so a plain minimum decides both.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits in the order of their letters; an edit's digit is its place here, from 1.
EDITS = "DIKR"
#: Bits of a digit, and letters that a weight holds.
DIGIT, LETTERS = 3, 40
COST = 1 << DIGIT * LETTERS
NEVER = COST << 60

DELETING, INSERTING, CHANGING_ROLE, CUT_OFF = 3, 2, 2, 1

#: What stands before the next turn: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that each of them asks for.
EXPECTED = (USER, USER, ASSISTANT, USER)
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}


class Plan(NamedTuple):
    """The edits of one conversation."""

    cost: int
    #: The edits' letters in order.
    audit: str
    #: For every turn of the result its row, or -1 for an inserted turn.
    rows: list[int]
    #: For every turn of the result its new role, or None for the row's own.
    roles: list[str | None]


def before(edit: str, cost: int, rest: int) -> int:
    """The weight of an edit followed by a path of weight ``rest``.

    Its letters move back by one digit. Paths from the same place differ in their first
    letter, so a letter that falls off the end never decides anything.
    """
    letters = (rest & (COST - 1)) >> DIGIT
    first = (EDITS.index(edit) + 1) << DIGIT * (LETTERS - 1)
    return (rest // COST + cost) * COST + (letters | first)


def kept_as(initial: str, state: int) -> int | None:
    """What a row with this role initial makes of the turns so far; None if out of place."""
    kind = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
    fits = state == START if kind == SYSTEM else kind == EXPECTED[state]
    return kind if fits else None


def plan_edits(initials: str, faults: str) -> Plan:
    """The cheapest edits for rows given by role initial and fault.

    Faults are one letter a row: ``b`` (blank) and ``d`` (duplicate) must go, ``t`` (cut
    off) costs extra if it stays, anything else is sound. Time and memory grow with the
    number of rows.
    """
    layers = [[0 if state in COMPLETE else NEVER for state in range(4)]]
    for at in range(len(initials), -1, -1):
        if at < len(initials):
            after, extra = layers[-1], CUT_OFF * (faults[at] == "t")
            layer = [before("D", DELETING, rest) for rest in after]
            if faults[at] not in "bd":
                for state, turn in enumerate(EXPECTED):
                    ways = [layer[state], before("R", CHANGING_ROLE + extra, after[turn])]
                    if kept := kept_as(initials[at], state):
                        ways.append(before("K", extra, after[kept]))
                    layer[state] = min(ways)
            layers.append(layer)
        straight = layers[-1]
        for _ in range(2):  # a third insertion would lead back to the same state
            layers[-1] = [min(straight[state], before("I", INSERTING, layers[-1][turn]))
                          for state, turn in enumerate(EXPECTED)]

    layers.reverse()
    at, state, letters, rows, roles = 0, START, [], [], []
    cost = layers[0][START] // COST
    while digit := (layers[at][state] & (COST - 1)) >> DIGIT * (LETTERS - 1):
        letters.append(edit := EDITS[digit - 1])
        if edit != "D":
            kept = edit == "K"
            state = kept_as(initials[at], state) if kept else EXPECTED[state]
            rows.append(-1 if edit == "I" else at)
            roles.append(None if kept else ROLES[state])
        at += edit != "I"
    return Plan(cost, "".join(letters), rows, roles)


def plan_all(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(plan_edits, initials, faults), columns=Plan._fields)


def first_fault(text: Column, copies_before: Column) -> Column:
    """The fault letter of a row, as ``plan_edits`` takes it."""
    written = F.rtrim(F.translate(text, "\t\n\x0b\f\r", " " * 5))
    return (F.when(written == "", "b").when(copies_before > 0, "d")
            .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it, the edits and the repaired turns.

    Rows are taken by turn, equal turns by role and text, null turns first. Columns: the id
    column; ``gaps``, missing numbers between the first and the last turn; ``blank``,
    ``duplicate`` and ``truncated``, rows by their first fault (no text but white space,
    role and text seen earlier, no ``.``, ``!`` or ``?`` at the end); ``illegal``,
    neighbours whose roles do not follow each other; ``cost`` and ``audit`` of the edits;
    ``repaired``, an array of ``role`` and ``text``.

    Null roles and texts count as one space. Rows with a null id form one conversation. An
    empty table gives an empty one; other columns are not read. Each conversation is put
    together in one task, which must hold its texts; Python only sees two letters a row.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(name)
          for c, name in ((role_col, "role"), (text_col, "text"))))
    # the same shuffle serves the numbering of equal rows and the grouping
    rows = rows.repartition("id").selectExpr(
        "*", "row_number() over (partition by id, role, text order by turn) - 1 as copy")
    found = rows.withColumn("fault", first_fault(F.col("text"), F.col("copy"))).groupBy(
        "id").agg(F.sort_array(F.collect_list(
            F.struct("turn", "role", "text", "copy", "fault"))).alias("rows"))

    initials = F.transform("rows", lambda row: F.rpad(F.left(row["role"], F.lit(1)), 1, "-"))
    found = found.select(
        "id", "rows", F.array_join(initials, "").alias("initials"),
        F.array_join("rows.fault", "").alias("faults"),
        F.array_distinct(F.array_compact("rows.turn")).alias("numbers"))
    edits = F.pandas_udf(
        plan_all, "cost long, audit string, rows array<int>, roles array<string>")
    fixed = found.withColumn("edits", edits("initials", "faults"))

    def rows_with(fault: str) -> Column:
        return F.length("faults") - F.length(F.translate("faults", fault, ""))

    follows = F.transform(F.sequence(F.lit(1), F.greatest(F.length("initials"), F.lit(1))),
                          lambda at: F.substring("initials", at, F.lit(2)))
    illegal = F.filter(follows, lambda two: (F.length(two) == 2) & ~two.isin("su", "ua", "au"))
    repaired = F.transform(
        F.arrays_zip("edits.rows", "edits.roles"),
        lambda turn: F.struct(
            F.coalesce(turn["roles"], F.get("rows.role", turn["rows"])).alias("role"),
            F.coalesce(F.get("rows.text", turn["rows"]), F.lit("")).alias("text")))
    gaps = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers")
    return fixed.select(
        F.col("id").alias(id_col), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        rows_with("b").cast("long").alias("blank"),
        rows_with("d").cast("long").alias("duplicate"),
        rows_with("t").cast("long").alias("truncated"),
        F.size(illegal).cast("long").alias("illegal"),
        F.col("edits.cost").alias("cost"), F.col("edits.audit").alias("audit"),
        repaired.alias("repaired"))
