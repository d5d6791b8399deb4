"""Repair of conversations whose turns are missing, blank, repeated, cut off or given the wrong role.

A sound conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant. For each length such a
conversation can have, the turns are aligned with its roles at the least cost
of edits. All lengths share one matrix of costs, filled from the last turn
backwards; only the band of cells is filled that a repair as cheap as one
already known can pass.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit; a cut-off turn that stays adds CUT_OFF.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"
#: How faults are written, one letter for each turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".", "b", "d", "t"
IMPOSSIBLE = 1 << 29
EDITS = "array<struct<place:int,role:string>>"


def wanted(left: int) -> str:
    """The role of a turn after which ``left - 1`` turns follow."""
    return "a" if left % 2 else "u"


def quick_cost(initials: str, faults: str) -> int:
    """Cost of a repair made in one go: the first bound on the best one."""
    rows = [(i, f) for i, f in zip(initials, faults) if f not in (BLANK, DUPLICATE)]
    cost = DELETE * (len(initials) - len(rows)) + CUT_OFF * sum(f == TRUNCATED for _, f in rows)
    if rows and rows[0][0] == "s":
        rows = rows[1:]
        if not rows:
            return cost + 2 * INSERT
    turn = "u"
    for k, (initial, _) in enumerate(rows):
        other = "a" if turn == "u" else "u"
        if initial == turn:
            turn = other
        elif initial == other and (k + 1 == len(rows) or rows[k + 1][0] != other):
            cost += INSERT  # the turn before is missing
        else:
            cost += REROLE
            turn = other
    return cost + (INSERT if turn == "a" else 0)


class Costs:
    """Least cost of turning the turns from ``row`` on into the last ``left`` turns of a sound conversation."""

    def __init__(self, initials: str, faults: str, most: int):
        self.initials, self.faults, self.n = initials, faults, len(initials)
        self.low, self.high = most // DELETE + 1, most // INSERT + 1
        shift = np.arange(-self.low, self.high + 1)
        gaps = INSERT * np.arange(len(shift))
        self.cells = np.full((self.n + 1, len(shift)), IMPOSSIBLE, np.int32)
        self.cells[self.n, self.low:] = INSERT * shift[self.low:]
        for row in range(self.n - 1, -1, -1):
            left, after = shift + self.n - row, self.cells[row + 1]
            cost = np.append(after[1:] + DELETE, IMPOSSIBLE)
            if faults[row] not in (BLANK, DUPLICATE):
                same = left % 2 == (initials[row] == "a") if initials[row] in ROLES else np.zeros(len(left), bool)
                stay = after + np.where(same, 0, REROLE) + CUT_OFF * (faults[row] == TRUNCATED)
                cost = np.where(left > 0, np.minimum(cost, stay), cost)
            cost = np.where(left >= 0, cost, IMPOSSIBLE)
            self.cells[row] = np.minimum(np.minimum.accumulate(cost - gaps) + gaps, IMPOSSIBLE)

    def at(self, row: int, left: int) -> int:
        place = left - (self.n - row) + self.low
        return int(self.cells[row, place]) if left >= 0 and 0 <= place < self.cells.shape[1] else IMPOSSIBLE

    def lengths(self, row: int, least: int) -> list[tuple[int, int]]:
        """(cost, left) for each even number of turns that can stand from ``row`` on."""
        reach = range(max(least, self.n - row - self.low), self.n - row + self.high + 1)
        return [(self.at(row, left), left) for left in reach if left % 2 == 0]

    def audit(self, row: int, left: int) -> str:
        """The alphabetically first of the cheapest edits: Delete, Insert, Keep or Rerole."""
        edits = []
        while row < self.n or left:
            here = self.at(row, left)
            if row < self.n and here == self.at(row + 1, left) + DELETE:
                edits.append("D")
                row += 1
            elif left and here == self.at(row, left - 1) + INSERT:
                edits.append("I")
                left -= 1
            else:
                edits.append("K" if self.initials[row] == wanted(left) else "R")
                row, left = row + 1, left - 1
        return "".join(edits)


@lru_cache(maxsize=1 << 14)
def align(initials: str, faults: str) -> tuple[int, str]:
    """(cost, audit) of the best repair; of equally cheap ones, the alphabetically first audit."""
    costs = Costs(initials, faults, quick_cost(initials, faults))
    starts = [(cost, "", 0, left) for cost, left in costs.lengths(0, 0)]
    for row, (initial, fault) in enumerate(zip(initials, faults)):
        if DELETE * row > min(starts)[0]:
            break
        if initial == "s" and fault not in (BLANK, DUPLICATE):  # a system turn comes first and is never made up
            before = DELETE * row + CUT_OFF * (fault == TRUNCATED)
            starts += [(before + cost, "D" * row + "K", row + 1, left) for cost, left in costs.lengths(row + 1, 2)]
    best = min(starts)[0]
    return best, min(first + costs.audit(row, left) for cost, first, row, left in starts if cost == best)


def repaired_turns(audit: str) -> list[tuple[int | None, str | None]]:
    """(place, role) of each turn after the repair: no place for a new turn, no role for one that keeps its own."""
    out, place, left = [], 0, len(audit) - audit.count("D")
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            out.append((None if edit == "I" else place, None if edit == "K" else ROLES[wanted(left)]))
            left -= 1
    return out


def inspect(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, new_turn, fault) of each turn.

    ``place`` counts from 1 by turn number, missing numbers first, then by role
    and text. The first fault counts: blank, duplicate of an earlier turn,
    truncated (no full stop, exclamation or question mark at the end). A null
    role or text reads as one space. Other columns are left out.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.withColumns({"place": F.row_number().over(order),
                                "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
    # Partitioned by conversation already, so the second window needs no shuffle.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    return placed.withColumn("seen", seen).withColumn("fault", F.when(end == "", BLANK).when(F.col("seen"), DUPLICATE)
                                                      .when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)).drop("seen")


def audit_conversations(inspected: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair, and the turns that result.

    Only two letters of each turn are brought together, never its text.
    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbours whose roles may not follow each other.
    """
    letter = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    count = lambda fault: F.count_if(F.col("fault") == fault)
    codes = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        F.array_sort(F.collect_list(F.struct("place", letter.alias("initial"), "fault"))).alias("codes"))
    joined = lambda part: F.array_join(F.transform("codes", lambda c: c[part]), "").alias(part)
    codes = codes.select("conv_id", "gaps", "blank", "duplicate", "truncated", joined("initial"), joined("fault"))
    found = [("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
             ("edits", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))]

    def repair(batches):
        for batch in batches:
            rows = []
            for initials, faults in zip(batch["initial"].to_pylist(), batch["fault"].to_pylist()):
                cost, audit = align(initials, faults)
                illegal = sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1))
                rows.append((illegal, cost, audit, [{"place": p, "role": r} for p, r in repaired_turns(audit)]))
            columns = list(zip(*rows)) or [[]] * len(found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *(pa.array(list(c), t) for c, (_, t) in zip(columns, found))],
                                             names=[*batch.schema.names[:5], *(name for name, _ in found)])

    conv = codes.schema["conv_id"].dataType.simpleString()
    return codes.mapInArrow(repair, f"conv_id {conv}, gaps long, blank long, duplicate long, truncated long, "
                                    f"illegal long, cost long, audit string, edits {EDITS}")


def repair_turns(inspected: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of the repaired conversations; new turns have an empty text."""
    edits = audits.select("conv_id", F.posexplode("edits").alias("at", "edit")).select(
        F.col("conv_id").alias("conv"), F.col("at").alias("new_place"), "edit.place", F.col("edit.role").alias("new_role"))
    same = inspected["conv_id"].eqNullSafe(edits["conv"]) & (inspected["place"] == edits["place"])
    return edits.join(inspected, same, "left").select(
        F.col("conv").alias("conv_id"), (F.col("new_place") + 1).alias("place"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit and a digest of the repaired turns for each id of ``conversations`` (conv_id).

    A conversation without turns, or of which nothing can stay, is repaired to
    an empty one. Repeated ids give one row.
    """
    inspected = inspect(turns)
    audits = audit_conversations(inspected)
    line = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "\n")
    digests = repair_turns(inspected, audits).groupBy("conv_id").agg(F.sha2(whole, 256).alias("repaired_sha256"))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = ids.join(audits, ids["id"].eqNullSafe(audits["conv_id"]), "left").drop("conv_id")
    report = report.join(digests, report["id"].eqNullSafe(digests["conv_id"]), "left")
    return report.select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
