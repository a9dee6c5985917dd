"""Repair of damaged conversations at the least cost of edits.

A conversation is well formed when an optional system turn is followed by turns of user and assistant by turns,
the assistant having the last word. Turns can be kept, given another role, deleted, and empty ones inserted. The cheapest edits follow from
dynamic programming over four states: nothing said yet, and system, user or assistant spoke last.

All turns of a conversation meet in one partition and are streamed in order, so that its length doesn't matter. Read from the last
turn back, each turn gets the best edit for each state before it, which needs only the costs after it. These four choices
take one byte, and travel with the turn through Spark's sort, which spills to disk. Read from the first turn on, they give the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What it costs to leave a truncated turn in the conversation.
TRUNCATED_COST = 5
#: Edits in the order in which equally cheap ones are preferred: that of their initials.
EDITS = (DELETE, INSERT, KEEP, REROLE)
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next if it is not a system turn, which only a conversation's first can be.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
#: Cost from each state to the end when no turn is left: an exchange has to be complete.
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)

SPACE = " \t\n\x0b\x0c\r"


def kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a turn whose role has this initial, or None where it can't stand."""
    if initial == "s" and state == START:
        return SYSTEM
    return NEXT[state] if initial == ROLES[NEXT[state]][0] else None


@lru_cache(maxsize=1 << 16)
def choices(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The best edit at a turn for each state before it, two bits each, and the cost from there to the end.

    ``after`` has the cost to the end for each state after the turn."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options: list[dict[str, int]] = []
    for state in range(4):
        option = {DELETE: COST[DELETE] + after[state]}
        if fault not in ("blank", "duplicate"):
            option[REROLE] = COST[REROLE] + extra + after[NEXT[state]]
            if (kept := kept_state(state, initial)) is not None:
                option[KEEP] = COST[KEEP] + extra + after[kept]
        options.append(option)
    cost = [min(option.values()) for option in options]
    # An inserted turn leads to another state before the same turn. More than two in a row are never worth it.
    for _ in range(2):
        cost = [min(cost[state], COST[INSERT] + cost[NEXT[state]]) for state in range(4)]
    byte = 0
    for state, option in enumerate(options):
        option[INSERT] = COST[INSERT] + cost[NEXT[state]]
        byte |= next(i for i, edit in enumerate(EDITS) if option.get(edit) == cost[state]) << 2 * state
    return byte, tuple(cost)


def edits(state: int, initial: str, byte: int) -> Iterator[tuple[str, int]]:
    """The edits at one turn with the state after each: inserted turns first, then what happens to the turn itself."""
    while True:
        edit = EDITS[byte >> 2 * state & 3]
        if edit == KEEP:
            state = kept_state(state, initial)
        elif edit != DELETE:
            state = NEXT[state]
        yield edit, state
        if edit != INSERT:
            return


def planned(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, turn, role, text, seen, fault, choices`` of all turns, each conversation in one partition and in order."""
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    same = Window.partitionBy("conv", F.xxhash64("role", "text"), "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("conv").withColumn("seen", F.row_number().over(same))
    last = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("seen") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("fault", fault)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, after = object(), AT_END
        for batch in batches:
            found = []
            for own, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv", "role", "fault"))):
                if own != conv:
                    conv, after = own, AT_END
                byte, after = choices((role or "")[:1], fault, after)
                # Only differences between the states matter; so taken, they stay small and recur.
                after = tuple(cost - min(after) for cost in after)
                found.append(byte)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int16())], [*batch.schema.names, "choices"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    order = ("turn", "role", "text", "seen")
    return (rows.sortWithinPartitions("conv", *(F.col(c).desc_nulls_last() for c in order)).mapInArrow(plan, f"{types}, choices short")
            .sortWithinPartitions("conv", *(F.col(c).asc_nulls_first() for c in order)))


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, dict[str, Any] | None, list[tuple[str, int]]]]:
    """Conversation, turn, and edits with the state after each, in order. After a conversation's last turn follows
    None with the turns to be added at the end."""
    nothing = conv = object()
    state = START

    def ending() -> list[tuple[str, int]]:
        added, at = [], state
        while AT_END[at]:
            at = NEXT[at]
            added.append((INSERT, at))
        return added

    for batch in batches:
        for turn in batch.to_pylist():
            if turn["conv"] != conv:
                if conv is not nothing:
                    yield conv, None, ending()
                conv, state = turn["conv"], START
            done = list(edits(state, (turn["role"] or "")[:1], turn["choices"]))
            state = done[-1][1]
            yield conv, turn, done
    if conv is not nothing:
        yield conv, None, ending()


def repaired_turn(turn: dict[str, Any] | None, edit: str, state: int) -> tuple[str | None, str | None]:
    """Role and text that an edit leaves in the conversation."""
    if edit == INSERT:
        return ROLES[state], ""
    return turn["role"] if edit == KEEP else ROLES[state], turn["text"]


@dataclass
class Report:
    """What is counted while the turns of one conversation pass."""

    gaps: int = 0
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    cost: int = 0
    audit: bytearray = field(default_factory=bytearray)
    digest: Any = field(default_factory=hashlib.sha256)
    started: bool = False
    turn: int | None = None
    initial: str | None = None

    def add(self, turn: dict[str, Any] | None, done: list[tuple[str, int]]) -> None:
        if turn:
            if turn["turn"] is not None:
                if self.turn is not None:
                    self.gaps += max(0, turn["turn"] - self.turn - 1)
                self.turn = turn["turn"]
            initial = (turn["role"] or "")[:1]
            self.illegal += self.initial is not None and self.initial + initial not in LEGAL
            self.initial = initial
            if turn["fault"]:
                self.faults[turn["fault"]] += 1
        for edit, state in done:
            self.audit += edit[0].encode()
            self.cost += COST[edit]
            if edit in (KEEP, REROLE) and turn["fault"] == "truncated":
                self.cost += TRUNCATED_COST
            if edit != DELETE:
                role, text = repaired_turn(turn, edit, state)
                self.digest.update(f"{chr(10) * self.started}{role or ''}:{text or ''}".encode("utf-8", "replace"))
                self.started = True


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as Arrow columns of the given types."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(columns, schema)], schema=schema)


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of all repaired conversations: ``conv_col, place, turn_col, role_col, text_col, edit``.

    ``place`` counts from 1 in each conversation; ``edit`` is Keep, Rerole or Insert, and inserted turns have an empty text and
    no number. Conversations of which nothing stays have no row.

    Turns are taken by number, those without one first, and equal numbers by role and text. A turn without a visible
    character is blank, one whose role and text came before in the conversation is a duplicate, and both always go. One that does not end in
    ``.``, ``!`` or ``?`` is truncated and stays only if that is cheaper. Null texts are blank; a null role is none of the known ones.
    Turns with a null conversation form one. An empty table gives an empty result. Other columns are not read.
    """
    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        own_types = first.schema
        schema = pa.schema([own_types.field("conv"), ("place", pa.int64()), own_types.field("turn"), ("role", pa.string()),
                            ("text", pa.string()), ("edit", pa.string())])
        conv, place, rows = object(), 0, []
        for own, turn, done in walk(chain([first], batches)):
            if own != conv:
                conv, place = own, 0
            for edit, state in done:
                if edit != DELETE:
                    place += 1
                    rows.append((own, place, None if edit == INSERT else turn["turn"], *repaired_turn(turn, edit, state), edit))
            if len(rows) >= 1000:
                yield record_batch(rows, schema)
                rows = []
        yield record_batch(rows, schema)

    source = planned(turns, conv_col, turn_col, role_col, text_col)
    conv_type, turn_type = (source.schema[c].dataType.simpleString() for c in ("conv", "turn"))
    return (source.mapInArrow(rebuilt, f"conv {conv_type}, place long, turn {turn_type}, role string, text string, edit string")
            .toDF(conv_col, "place", turn_col, role_col, text_col, "edit"))


def repair_reports(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """What was wrong with each conversation and how ``repair`` mends it, one row for each.

    Returns ``conv_col``; ``gaps``, the numbers missing between the first and last turn; ``blank``, ``duplicate`` and ``truncated``
    turns; ``illegal``, neighbouring turns whose roles don't follow each other; the ``cost`` of the edits; ``audit``, their initials in
    order; and ``repaired_sha256``, a digest of the repaired turns as ``role:text`` lines. Odd rows are treated as by ``repair``.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv"), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        report, rows = Report(), []
        for conv, turn, done in walk(chain([first], batches)):
            report.add(turn, done)
            if turn is None:
                rows.append((conv, report.gaps, *report.faults.values(), report.illegal, report.cost, report.audit.decode(), report.digest.hexdigest()))
                report = Report()
                if len(rows) >= 1000:
                    yield record_batch(rows, schema)
                    rows = []
        yield record_batch(rows, schema)

    source = planned(turns, conv_col, turn_col, role_col, text_col)
    numbers = ", ".join(f"{c} long" for c in counts)
    return (source.mapInArrow(reported, f"conv {source.schema['conv'].dataType.simpleString()}, {numbers}, audit string, repaired_sha256 string")
            .withColumnRenamed("conv", conv_col))
