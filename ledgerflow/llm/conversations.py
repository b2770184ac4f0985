"""Repair of conversations: the cheapest edits that make speakers alternate and end with an answer.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn.
Dynamic programming finds the edits.  Rows are dealt out by conversation and streamed twice in sorted order:

* from the last turn to the first, carrying for each possible state of the conversation before a row what the rest will
  cost, across Arrow batches; each row leaves with one number that holds the best edit for every state;
* from the first turn to the last, following these numbers and writing the edits.

The numbers travel as a column through Spark's own sort, which spills to disk.  So a conversation of any length needs only the
memory of one batch, and a lost executor loses nothing that its inputs cannot give again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import small_batches, with_defaults

_SPACE = " \t\n\x0b\x0c\r"
#: What a repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after one more turn of a user or an assistant: an assistant answers a user, all else is followed by a user.
SPOKEN = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Edits in ASCII order, which decides between equally cheap ones: delete, insert an empty turn, keep, change the role.
EDITS = "DIKR"
COST = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5  # of a truncated turn that stays
_LAST = 1 << 8  # marks the last row of a conversation, beside two bits for each state

EDIT_SCHEMA = (
    "conv_id bigint, step bigint, edit string, turn bigint, old_role string, role string, text string, fault string"
)


@cache
def plan_row(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from before a row on, less the smallest, and the best next edit for each state, two bits each.

    ``after`` has the costs of the rest for each state after the row.  Differences between states are small, so few
    arguments ever occur.
    """
    stays = fault not in ("blank", "duplicate")
    more = TRUNCATED_COST if fault == "truncated" else 0
    found = []
    for state in STATES:
        spoken = SPOKEN[state]
        options = [(COST["D"] + after[state], "D")]
        if stays:
            options.append((COST["R"] + more + after[spoken], "R"))
            if initial == "s" and state == NOTHING:
                options.append((more + after[SYSTEM], "K"))
            elif initial == NAMES[spoken][0]:
                options.append((more + after[spoken], "K"))
        found.append(min(options))
    # More than two inserted turns lead back to a state that was cheaper before.
    one = [min(found[s][0], COST["I"] + found[SPOKEN[s]][0]) for s in STATES]
    best = [min(found[s], (COST["I"] + one[SPOKEN[s]], "I")) for s in STATES]
    low = min(cost for cost, _ in best)
    return tuple(cost - low for cost, _ in best), sum(EDITS.index(edit) << 2 * s for s, (_, edit) in enumerate(best))


#: At the end, a user still needs an answer, and a lone system turn a question too.
AT_END = (0, 2 * COST["I"], COST["I"], 0)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``plan`` to rows that come from the last turn to the first."""
    costs, now = AT_END, ()
    for batch in batches:
        plans = []
        for conv, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "old_role", "fault")), strict=True):
            last = (conv,) != now
            if last:
                costs, now = AT_END, (conv,)
            costs, edits = plan_row(costs, role[:1], fault)
            plans.append(edits | _LAST if last else edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.int32())], names=[*batch.schema.names, "plan"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn planned rows, from the first turn to the last, into edits."""
    state, step = NOTHING, 0
    for batch in batches:
        row, steps, edits, roles = [], [], [], []  # row: where an edit's turn lies in the batch, None for an inserted one
        near = []

        def add(i, edit, role, at):
            nonlocal step
            row.append(at)
            near.append(i)
            steps.append(step)
            edits.append(edit)
            roles.append(role)
            step += 1

        for i, (plan, role) in enumerate(zip(batch["plan"].to_pylist(), batch["old_role"].to_pylist(), strict=True)):
            while (edit := EDITS[plan >> 2 * state & 3]) == "I":
                state = SPOKEN[state]
                add(i, "I", NAMES[state], None)
            if edit == "K":
                state = SYSTEM if role[:1] == "s" else SPOKEN[state]
            elif edit == "R":
                state = SPOKEN[state]
                role = NAMES[state]
            add(i, edit, role, i)
            if plan & _LAST:
                while state in (SYSTEM, USER):
                    state = SPOKEN[state]
                    add(i, "I", NAMES[state], None)
                state, step = NOTHING, 0
        at = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"].take(pa.array(near, pa.int64())), pa.array(steps, pa.int64()), pa.array(edits, pa.string()),
                batch["turn"].take(at), batch["old_role"].take(at), pa.array(roles, pa.string()),
                pc.fill_null(batch["text"].take(at), ""), batch["fault"].take(at),
            ],
            names=["conv_id", "step", "edit", "turn", "old_role", "role", "text", "fault"],
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order: ``conv_id, step, edit, turn, old_role, role, text, fault``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  All rows but those with edit ``D``
    are the repaired conversation.  Edits are ``K`` (keep, free), ``R`` (change the role to user or assistant, 1), ``D`` (delete, 2)
    and ``I`` (insert an empty turn of a user or an assistant, 5; without ``turn`` and ``old_role``).  ``fault`` is a row's first fault:
    ``blank`` (no word), ``duplicate`` (role and text occurred earlier) or ``truncated`` (does not end with ``.``, ``!`` or ``?``).
    Blank and duplicate rows are always deleted; a truncated one that stays costs 5 more.  Of equally cheap
    repairs, the one whose edits come first in ASCII order is taken.

    Rows are ordered by turn (null first), then role and text, so results do not depend on the order of the input.  Null roles and texts
    count as empty, and rows with a null ``conv_id`` form one conversation.  One task streams a conversation, since each edit depends on
    all others.
    """
    small_batches(turns.sparkSession)
    d = with_defaults(turns, conv_id="bigint", turn="bigint", role="string", text="string")
    rows = d.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("old_role"), F.coalesce("text", F.lit("")).alias("text")
    ).repartition("conv_id")
    # The windows lie within a conversation, so this sorts but does not shuffle again.
    seen = F.row_number().over(Window.partitionBy("conv_id", "old_role", "text").orderBy("turn"))
    bare = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(bare == "", "blank").when(F.col("seen") > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("seen", seen).select("conv_id", "turn", "old_role", "text", "seen", fault.alias("fault"))
    order = ["turn", "old_role", "text", "seen"]  # tells equal rows apart, so that the second order is the reverse of the first
    # Neither step moves rows between partitions, so conversations stay whole.
    planned = rows.sortWithinPartitions("conv_id", *(F.col(c).desc_nulls_last() for c in order)).mapInArrow(
        _plan, "conv_id bigint, turn bigint, old_role string, text string, seen int, fault string, plan int"
    )
    return planned.sortWithinPartitions("conv_id", *(F.col(c).asc_nulls_first() for c in order)).mapInArrow(_follow, EDIT_SCHEMA)


class _Report:
    """Sums over the edits of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.turn = self.initial = None
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: str, turn: int | None, old_role: str | None, role: str, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit]
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.cost += TRUNCATED_COST if fault == "truncated" else 0
            self.digest.update(f"{'' if self.empty else '\n'}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired_sha256 string"
)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in REPORT_SCHEMA.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2

    def batch_of(reports: list[_Report]) -> pa.RecordBatch:
        columns = zip(*(r.row() for r in reports), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    open_ = None
    for batch in batches:
        done = []
        columns = ("conv_id", "step", "edit", "turn", "old_role", "role", "text", "fault")
        for conv_id, step, *rest in zip(*(batch[c].to_pylist() for c in columns), strict=True):
            if step == 0:
                if open_:
                    done.append(open_)
                open_ = _Report(conv_id)
            open_.add(*rest)
        if done:
            yield batch_of(done)
    if open_:
        yield batch_of([open_])


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation with rows in ``turns``: its faults, and what :func:`repair_conversations` does to it.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and ``truncated`` the rows by first
    fault, and ``illegal`` the neighbours that may not follow each other.  ``cost`` and ``audit`` are the edits' total cost and
    letters, and ``repaired_sha256`` digests the repaired lines ``role:text``.  A digest runs over a conversation in order, so one task
    streams it, in the same pass that writes the edits.
    """
    return repair_conversations(turns).mapInArrow(_report, REPORT_SCHEMA)
