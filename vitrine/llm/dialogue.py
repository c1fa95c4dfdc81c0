"""Repair of damaged conversations with the fewest and smallest edits.

A sound conversation is empty or has an optional system message and then
question and answer in turn. The cost of repairing the rest of a conversation
depends only on the role that came last, so the cheapest edits follow from costs
computed backwards. They are not kept for every row: a first pass over short row
codes stores them at the ends of blocks, whose length and number both grow with
the square root of the conversation. A second pass reads the texts in order,
computes the costs inside a block anew and picks the edits going forward. Both
passes stream, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
FIRST_BLOCK = 64
_OUT_ROWS = 4096
_OUT_CHARS = 1 << 22

# States: nothing yet, or the initial of the last role. Each has one role of a new or changed message that fits.
_FITTING = {"": "u", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_SOUND_ENDS = ("", "a")
#: Row codes: initial of the role (``o`` for others), in upper case if the text is cut off; blank; duplicate; end.
_BLANK, _DUPLICATE, _END = "b", "d", "."
FAULTS = {_BLANK: "blank", _DUPLICATE: "duplicate"} | {c: "truncated" for c in "SUAO"}

Costs = tuple[float, ...]


def _choices(code: str, state: str) -> list[tuple[str, int, str]]:
    """What can be done with a row after ``state``: edit, cost and next state."""
    if code == _END:
        return [("", 0, state)] if state in _SOUND_ENDS else []
    delete = (DELETE, COSTS[DELETE], state)
    if code in (_BLANK, _DUPLICATE):
        return [delete]
    role, extra = code.lower(), TRUNCATED_COST * code.isupper()
    keep = [(KEEP, COSTS[KEEP] + extra, role)] if role == _FITTING[state] or (role, state) == ("s", "") else []
    return [delete, *keep, (REROLE, COSTS[REROLE] + extra, _FITTING[state])]


_CHOICES = {(code, state): _choices(code, state) for code in "suaoSUAObd." for state in _FITTING}


@lru_cache(1 << 16)
def _before(code: str, after: Costs) -> Costs:
    """Least costs from a row on, by state, given those after it."""
    later = dict(zip(_FITTING, after))
    costs = {s: min((cost + later[to] for _, cost, to in _CHOICES[code, s]), default=float("inf")) for s in _FITTING}
    for _ in _FITTING:
        costs = {s: min(cost, COSTS[INSERT] + costs[_FITTING[s]]) for s, cost in costs.items()}
    return tuple(costs.values())


@lru_cache(1 << 14)
def walk(codes: str, after: Costs, state: str) -> list[str]:
    """Cheapest edits of a block that follows ``state``; of equally cheap ones, the least in ASCII order.

    Each row's edits are the inserted messages before it and its own.
    """
    costs = [after]
    for code in reversed(codes):
        costs.append(_before(code, costs[-1]))
    edits = []
    for code, now, later in zip(codes, costs[::-1], costs[-2::-1]):
        now, later, made = dict(zip(_FITTING, now)), dict(zip(_FITTING, later)), ""
        while True:
            tight = [(edit, to) for edit, cost, to in _CHOICES[code, state] if cost + later[to] == now[state]]
            inserted = _FITTING[state]
            if COSTS[INSERT] + now[inserted] == now[state]:
                tight.append((INSERT, inserted))
            edit, state = min(tight)
            made += edit
            if edit != INSERT:
                break
        edits.append(made)
    return edits


def _coded(rows: DataFrame) -> DataFrame:
    """One short row per message: its place in the conversation and its code."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    same = Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    return (rows.select("conv", "turn", "role", "digest", (trimmed == "").alias("blank"), role.alias("code"),
                        F.substring(trimmed, -1, 1).isin(".", "!", "?").alias("ended"))
            .withColumn("copy", F.row_number().over(same))
            .withColumn("code", F.when(F.col("blank"), _BLANK).when(F.col("copy") > 1, _DUPLICATE)
                        .when(F.col("ended"), F.col("code")).otherwise(F.upper("code")))
            .drop("blank", "ended"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack rows, whose last value is a text, into batches of bounded size."""
    packed = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == _OUT_ROWS or size > _OUT_CHARS:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _mapped(df: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``run`` makes of those of ``df``, taken in order, task by task."""
    made = df.sparkSession.createDataFrame([], schema).toArrow().schema
    return df.mapInArrow(lambda batches: _batches(run(_rows(batches)), made), schema)


def _checkpoints(coded: DataFrame) -> DataFrame:
    """Blocks of row codes with the costs after them, each placed at its first row."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        block, size, costs, place = "", 0, (), None
        for conv, turn, role, digest, _, code in rows:
            if place is None or conv != place[0]:
                if block:
                    yield *place, list(costs), block[::-1]
                block, size, costs = _END, FIRST_BLOCK, (0.0,) * len(_FITTING)
            elif len(block) >= size:
                yield *place, list(costs), block[::-1]
                for passed in block:
                    costs = _before(passed, costs)
                block, size = "", size + 1
            block, place = block + code, (conv, turn, role, digest)
        if block:
            yield *place, list(costs), block[::-1]

    backwards = [F.col("conv").asc(), F.col("turn").desc_nulls_last(), *(F.col(c).desc() for c in ("role", "digest", "copy"))]
    kind = coded.schema["conv"].dataType.simpleString()
    return _mapped(coded.select("conv", "turn", "role", "digest", "copy", "code").repartition("conv")
                   .sortWithinPartitions(*backwards), run,
                   f"conv {kind}, turn long, role string, digest string, costs array<double>, codes string")


def repair(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Edit every conversation into a sound one; one row per message and per edit.

    Returns ``conv_id``, ``turn``; ``fault`` (``blank``, ``duplicate``: role and
    text were seen earlier, ``truncated``: the text doesn't end in ``.``, ``!`` or
    ``?``; else null); ``edit`` (``K``eep, ``R``erole, ``D``elete or ``I``nsert);
    ``old_role`` and ``role``, null where there is none; and ``text``. The rows
    other than deleted ones are the repaired conversation.

    Messages are taken by turn, null first, and equal turns by role and a hash of
    the text. Null roles and texts count as empty, a null id is an id of its own,
    other columns are ignored and an empty table stays empty. The rows of a
    conversation follow each other in one partition, as ``report`` needs them.
    """
    empty = F.lit("")
    text = F.coalesce(F.col(text_col), empty)
    rows = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                       F.coalesce(F.col(role_col), empty).alias("role"), F.md5(text).alias("digest"), text.alias("text"))
    blocks = _checkpoints(_coded(rows))
    none: Column = F.lit(None)
    both = rows.select("conv", "turn", "role", "digest", none.cast("array<double>").alias("costs"), "text").unionByName(
        blocks.withColumnRenamed("codes", "text"))

    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        blocks, edits, state = deque(), deque(), ""
        for conv, turn, role, _, costs, text in found:
            if costs is not None:
                blocks.append((text, tuple(costs)))
                continue
            if not edits:
                codes, costs = blocks.popleft()
                edits.extend(zip(codes, walk(codes, costs, state)))
            code, made = edits.popleft()
            for edit in made:
                if edit == DELETE:
                    yield conv, turn, FAULTS.get(code), edit, role, None, text
                    continue
                new = role if edit == KEEP else _NAMES[_FITTING[state]]
                state = new[:1]
                yield (conv, None, None, edit, None, new, "") if edit == INSERT else (
                    conv, turn, FAULTS.get(code), edit, role, new, text)
            if edits and edits[0][0] == _END:
                for edit in edits.popleft()[1]:
                    yield conv, None, None, edit, None, _NAMES[_FITTING[state]], ""
                    state = _FITTING[state]
                state = ""

    order = [F.col("conv"), F.col("turn").asc_nulls_first(), "role", "digest", F.col("costs").isNull()]
    kind = rows.schema["conv"].dataType.simpleString()
    return _mapped(both.repartition("conv").sortWithinPartitions(*order), run,
                   f"conv_id {kind}, turn long, fault string, edit string, old_role string, role string, text string")


class _Report:
    """Sums up the rows of one conversation as they pass by."""

    def __init__(self, conv: object) -> None:
        self.conv, self.turns, self.first, self.last = conv, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.edits, self.initial = 0, 0, [], None
        self.digest, self.newline = hashlib.sha256(), ""

    def add(self, turn: int | None, fault: str | None, edit: str, old_role: str | None, role: str | None, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if old_role is not None:
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
        if fault:
            self.faults[fault] += 1
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        self.edits.append(edit)
        if edit != DELETE:
            self.digest.update(f"{self.newline}{role}:{text}".encode())
            self.newline = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.digest.hexdigest(), "".join(self.edits)


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result: what was wrong and what was done.

    ``gaps`` are turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count faults, ``illegal`` neighbouring messages
    whose roles don't follow each other; ``cost`` and ``audit`` are those of the
    edits; ``repaired_sha256`` is of the repaired ``role:text`` lines.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        current = None
        for conv, *row in rows:
            if current is None or current.conv != conv:
                if current is not None:
                    yield current.row()
                current = _Report(conv)
            current.add(*row)
        if current is not None:
            yield current.row()

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return _mapped(repaired, run, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                  "cost long, repaired_sha256 string, audit string")
