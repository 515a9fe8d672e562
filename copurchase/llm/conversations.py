"""Repairs conversations at the least cost, so that users and assistants take turns.

A repaired conversation is empty, or an optional system turn and then one or
more pairs of a user and an assistant turn. Each turn is kept, given another role
or deleted, and empty turns are inserted where one is missing.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The edits, in the order in which they win ties; each step of a plan holds their places in two bits a state.
EDITS = "DIKR"
DELETE, INSERT, KEEP, RENAME = range(4)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
#: What came before: nothing, the system turn, a user turn, an assistant turn. Then the role that an added turn
#: gets, and the cheapest way to end from there.
ADDED = ["user", "user", "assistant", "user"]
AFTER = {"s": [1, None, None, None], "u": [2, 2, None, 2], "a": [None, None, 3, None]}
ENDING = (0, 4, 2, 0)
#: Bytes of a conversation's plan (one for each turn) that stay in memory; the rest goes to the task's scratch file.
PLAN_BYTES = 16 << 20

#: Stands for a missing turn number.
UNNUMBERED = -1 << 63
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
EDITED = ["conv_id", "place", "edit", "turn", "role", "text", *REPORT]


@lru_cache(maxsize=None)
def plan_step(later: tuple[int, ...], initial: str, gone: bool, cut: bool) -> tuple[tuple[int, ...], int, int]:
    """Costs from each state before a turn, given those after it; their least, taken off; and each state's first edit.

    Costs differ by a few units at most, so few steps are ever worked out.
    """
    def added(state: int) -> int:
        return AFTER[ADDED[state][0]][state]

    options = []
    for state in range(4):
        costs = {DELETE: COSTS[DELETE] + later[state]}
        kept = AFTER.get(initial, [None] * 4)[state]
        if not gone:
            costs[RENAME] = COSTS[RENAME] + cut + later[added(state)]
            if kept is not None:
                costs[KEEP] = COSTS[KEEP] + cut + later[kept]
        options.append(costs)
    best = [min(costs.values()) for costs in options]
    for _ in range(3):  # two turns at most are added in a row
        for state in range(4):
            options[state][INSERT] = COSTS[INSERT] + best[added(state)]
            best[state] = min(options[state].values())
    edits = sum(min(e for e, cost in options[state].items() if cost == best[state]) << 2 * state for state in range(4))
    return tuple(b - min(best) for b in best), min(best), edits


class Plan:
    """The cheapest edits of one conversation, worked out from its last turn to its first."""

    def __init__(self) -> None:
        scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        self.steps = tempfile.SpooledTemporaryFile(PLAN_BYTES, dir=scratch)
        self.left, self.costs, self.state = 0, ENDING, 0
        self.report = dict.fromkeys(REPORT, 0)
        self.later, self.last, self.first = None, None, None  # role after the current turn, highest and lowest number

    def read(self, turns: dict[str, list]) -> None:
        """Take in some turns, later ones first."""
        steps, report = bytearray(), self.report
        for number, initial, blank, again, cut in zip(*[turns[c] for c in ("number", "initial", "blank", "again", "cut")]):
            again, cut = again and not blank, cut and not blank and not again
            self.costs, least, edits = plan_step(self.costs, initial, blank or again, cut)
            steps.append(edits)
            report["cost"] += least
            report["blank"] += blank
            report["duplicate"] += again
            report["truncated"] += cut
            report["illegal"] += self.later is not None and initial + self.later not in ("su", "ua", "au")
            self.later = initial
            if number != UNNUMBERED:
                self.last = number if self.last is None else self.last
                report["gaps"] -= number != self.first
                self.first = number
        self.steps.write(steps)
        self.left += len(steps)

    def finish(self) -> None:
        """All turns are known; edits follow from the first on."""
        self.report["cost"] += self.costs[0]
        if self.first is not None:
            self.report["gaps"] += int(self.last - self.first) + 1

    def edit(self, turns: dict[str, list]) -> Iterator[tuple]:
        """Edit, turn, role and text for some turns, earlier ones first."""
        count = len(turns["number"])
        self.left -= count
        self.steps.seek(self.left)
        steps = reversed(self.steps.read(count))
        for step, number, role, text in zip(steps, turns["number"], turns["role"], turns["text"]):
            while (edit := step >> 2 * self.state & 3) == INSERT:
                yield self._add()
            if edit == RENAME:
                role = ADDED[self.state]
            if edit != DELETE:
                self.state = AFTER[role[0]][self.state]
            yield EDITS[edit], None if number == UNNUMBERED else number, role, text
        while not self.left and ENDING[self.state]:
            yield self._add()

    def _add(self) -> tuple:
        role = ADDED[self.state]
        self.state = AFTER[role[0]][self.state]
        return EDITS[INSERT], None, role, ""


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit every conversation so that roles alternate, at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Blank turns and turns that repeat an earlier one's role and text
    must go. Deleting costs 3, another role 2, an added empty turn 2, and a turn
    that stays without ``.``, ``!`` or ``?`` at its end 1. Of equally cheap
    repairs, the one whose edits come first in the alphabet is taken.

    Returns one row for each edit: ``conv_id``, ``place`` (from 1), ``edit``
    (``K`` kept, ``R`` other role, ``I`` inserted, ``D`` deleted), ``turn``,
    ``role``, ``text``, and the conversation's faults, the same in all of its rows:
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (each
    turn's first fault), ``illegal`` (neighbours that do not alternate) and
    ``cost``. Rows of a conversation follow each other in one partition.

    Turns without a number come first; equal numbers stand in the order of a hash
    of role and text. A null role or text counts as one space, a null conversation
    is one of its own. An empty table gives no rows. A conversation of any length
    passes through one task in batches: first its turns without their texts, last
    one first, which leaves one byte for each turn; then the texts, edited one by one.
    """
    id_type = turns.schema["conv_id"].dataType
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumns({"mark": F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")),
                             "number": F.coalesce("turn", F.lit(UNNUMBERED))})
    same = Window.partitionBy("conv_id", "mark").orderBy(F.asc_nulls_first("turn"))
    outline = rows.select("conv_id", "turn", "mark", "number", F.rpad("role", 1, " ").alias("initial"),
                          (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                          (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    outline = (outline.withColumn("again", F.row_number().over(same) > 1)
               .withColumnsRenamed({"turn": "turn_back", "mark": "mark_back"}))
    both = outline.unionByName(rows, allowMissingColumns=True).withColumn("whole", F.col("text").isNotNull())
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", "whole", F.desc_nulls_last("turn_back"), F.desc("mark_back"), F.desc("again"), F.asc_nulls_first("turn"), "mark")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, place = Plan(), 0
        for batch in batches:
            edited = []
            for conv_id, whole, part in _runs(batch, "conv_id", "whole"):
                if not whole:
                    plan.read(part)
                    continue
                if not place:
                    plan.finish()
                for edit in plan.edit(part):
                    place += 1
                    edited.append((conv_id, place, *edit, *plan.report.values()))
                if not plan.left:
                    plan, place = Plan(), 0
            yield pd.DataFrame(edited, columns=EDITED, dtype=object)

    schema = ", ".join(f"{c} {'string' if c in ('conv_id', 'edit', 'role', 'text') else 'bigint'}" for c in EDITED)
    return (ordered.select("conv_id", "whole", "number", "initial", "blank", "again", "cut", "role", "text").mapInPandas(repair, schema)
            .withColumn("conv_id", F.col("conv_id").cast(id_type)))


def _runs(batch: pd.DataFrame, *keys: str) -> Iterator[tuple]:
    """Stretches of a batch with equal keys: the keys, then the values of each column."""
    columns = {name: batch[name].tolist() for name in batch}
    values = list(zip(*[columns[key] for key in keys]))
    start = 0
    for at in range(1, len(values) + 1):
        if at == len(values) or values[at] != values[start]:
            yield *values[start], {name: column[start:at] for name, column in columns.items()}
            start = at


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    Returns ``conv_id``, the faults, ``audit`` (all edits in a row) and
    ``transcript_sha256``, the digest of the lines ``role:text`` that are left.
    The rows must come as the repair left them, not shuffled.
    """
    id_type = repaired.schema["conv_id"].dataType

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, audit, text = None, [], None
        for batch in batches:
            done = []
            for conv_id, part in _runs(batch, "conv_id"):
                if part["place"][0] == 1:
                    if row:
                        done.append((*row, "".join(audit), text.hexdigest()))
                    row, audit, text = (conv_id, *[part[c][0] for c in REPORT]), [], hashlib.sha256()
                    between = ""
                audit += part["edit"]
                for edit, role, said in zip(part["edit"], part["role"], part["text"]):
                    if edit != "D":
                        text.update(f"{between}{role}:{said}".encode())
                        between = "\n"
            yield pd.DataFrame(done, columns=names)
        if row:
            yield pd.DataFrame([(*row, "".join(audit), text.hexdigest())], columns=names)

    names = ["conv_id", *REPORT, "audit", "transcript_sha256"]
    columns = ", ".join(f"{c} bigint" for c in REPORT)
    return (repaired.select(F.col("conv_id").cast("string").alias("conv_id"), "place", "edit", "role", "text", *REPORT)
            .mapInPandas(summarize, f"conv_id string, {columns}, audit string, transcript_sha256 string")
            .withColumn("conv_id", F.col("conv_id").cast(id_type)))
