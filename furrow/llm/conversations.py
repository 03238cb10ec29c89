"""Repairing conversations: one system turn at most, then user and assistant in turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import zip_longest
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.audits import CUT_OFF, DELETE, FOLLOWS, INSERT, REROLE, AuditSearch, cheapest_edits

WHITE = " \t\n\r\x0b\x0c"
ROLES = {"u": "user", "a": "assistant"}
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
#: Turns of one conversation that wait in memory before those already decided are passed on.
BLOCK = 10_000

Batches = Iterator[pa.RecordBatch]
EDIT_COLUMNS = "turn long, fault string, edit string, old_role string, role string, text string"


def repair(turns: DataFrame) -> DataFrame:
    """Make every conversation empty or `system? (user assistant)+` by the cheapest edits.

    `turns` holds `conv_id, turn, role, text`. Returns one row per edit, in order within a
    conversation: `conv_id, turn, fault, edit, old_role, role, text`. A turn's `fault` is the
    first of `blank` (no text), `duplicate` (role and text stood earlier) and `truncated` (no mark
    ends the last sentence). Edits are K (keep, free), R (another role, 2), D (delete, 3; blank
    and duplicate turns must go) and I (insert an empty turn, 2); a truncated turn that stays costs 1. Of
    equally cheap repairs the one whose letters come first in ASCII order is taken. `role` and
    `text` are null for deleted turns, `turn` and `old_role` for inserted ones.

    Turns are ordered by number, null first, then by role and text. A null role or text counts as
    one space. Repeated rows are duplicates. Other columns are ignored, and an empty table gives an
    empty result. One task reads a conversation as a sorted stream: turns whose edits are decided
    leave it at once, so long conversations need not fit in memory.
    """
    return _read(turns, _edited, EDIT_COLUMNS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong in each conversation and how `repair` mends it.

    Returns `conv_id`, `gaps` (turn numbers missing between the first and the last), the numbers of
    `blank`, `duplicate` and `truncated` turns and of `illegal` neighbours by role, the `cost` and
    letters (`audit`) of the repair, and `repaired_sha256` of the repaired turns as `role:text`
    lines. With `conversations`, a table of `conv_id`, those without turns are reported as well.
    """
    def summed(batches: Batches) -> Batches:
        return _summed(_edited(batches))

    numbers = ", ".join(f"{name} long" for name in NUMBERS)
    report = _read(turns, summed, f"{numbers}, audit string, repaired_sha256 string")
    if conversations is None:
        return report
    ids = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "wanted")
    nothing = hashlib.sha256().hexdigest()
    return ids.join(report, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in NUMBERS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )


NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _read(turns: DataFrame, task: Any, columns: str) -> DataFrame:
    """Deal whole conversations to tasks, in order, with a mark on turns that stood earlier."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (
        rows.repartition("conv_id")
        .withColumn("again", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(task, f"conv_id {kind}, {columns}")
    )


def _judged(role: str, text: str, again: bool) -> tuple[str | None, str]:
    """A turn's fault, and its letter for the search."""
    text = text.strip(WHITE)
    if not text or again:
        return "duplicate" if text else "blank", "-"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return (None, letter) if text[-1] in ".!?" else ("truncated", letter.upper())


class _Conversation:
    """Turns that wait for their edits."""

    def __init__(self, conv_id: Any) -> None:
        self.conv_id, self.waiting, self.letters = conv_id, [], []
        self.last, self.search = "", None

    def edited(self, edits: str) -> Iterator[tuple]:
        """Apply the next edits to the turns that have waited longest."""
        turns = iter(self.waiting)
        used = 0
        for edit in edits:
            turn, fault, old_role, text = (None, None, None, "") if edit == "I" else next(turns)
            used += edit != "I"
            if edit == "D":
                yield self.conv_id, turn, fault, edit, old_role, None, None
                continue
            self.last = old_role[0] if edit == "K" else FOLLOWS[self.last]
            yield self.conv_id, turn, fault, edit, old_role, old_role if edit == "K" else ROLES[self.last], text
        del self.waiting[:used]

    def decided(self) -> Iterator[tuple]:
        self.search = self.search or AuditSearch()
        self.search.read("".join(self.letters))
        self.letters.clear()
        return self.edited(self.search.settled())

    def ended(self) -> Iterator[tuple]:
        if not self.search:
            return self.edited(cheapest_edits("".join(self.letters)))
        self.search.read("".join(self.letters))
        return self.edited(self.search.end())


def _edited(batches: Batches) -> Batches:
    current, names = None, ["conv_id", *(column.split()[0] for column in EDIT_COLUMNS.split(", "))]
    types: list[pa.DataType] = []
    for batch in batches:
        types = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 5]
        rows: list[tuple] = []
        for conv_id, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                rows.extend(current.ended() if current else ())
                current = _Conversation(conv_id)
            fault, letter = _judged(role, text, again)
            current.waiting.append((turn, fault, role, text))
            current.letters.append(letter)
            if len(current.letters) == BLOCK:
                rows.extend(current.decided())
        yield _batch(rows, names, types)
    if current:
        yield _batch(list(current.ended()), names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip_longest(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


class _Summary:
    """Counts, letters and digest of one conversation, turn by turn."""

    def __init__(self, conv_id: Any) -> None:
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, {}, 0, 0
        self.first = self.latest = None
        self.numbers, self.audit, self.previous, self.digest, self.lines = 0, [], None, hashlib.sha256(), 0

    def add(self, turn: int | None, fault: str | None, edit: str, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        self.faults[fault] = self.faults.get(fault, 0) + 1
        if turn is not None and turn != self.latest:
            self.first, self.latest, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if old_role is not None:
            if self.previous is not None:
                self.illegal += self.previous + old_role[:1] not in ("su", "ua", "au")
            self.previous = old_role[:1]
        if role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode("utf-8", "replace"))
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        faults = (self.faults.get(name, 0) for name in ("blank", "duplicate", "truncated"))
        return self.conv_id, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summed(batches: Batches) -> Batches:
    current, names = None, ["conv_id", *NUMBERS, "audit", "repaired_sha256"]
    types: list[pa.DataType] = []
    for batch in batches:
        types = [batch.schema.field("conv_id").type, *[pa.int64()] * len(NUMBERS), pa.string(), pa.string()]
        rows: list[tuple] = []
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                rows.extend([current.row()] if current else ())
                current = _Summary(conv_id)
            current.add(*edit)
        yield _batch(rows, names, types)
    if current:
        yield _batch([current.row()], names, types)
