"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

The cheapest edits that give a conversation the form "system? (user assistant)+",
or leave nothing, are found by dynamic programming over four states: nothing kept
yet, after the system turn, after a user turn, after an assistant turn. What is
left to pay from each state is a vector of four costs. Less its smallest entry,
only a few dozen such vectors exist. So tables, computed once, say for every
such vector and every block of :data:`BLOCK` turns which vector stands before the
block (the method of the four Russians). Blocks are looked up from the end of a
conversation to its start; then each is expanded to its single turns, to pick
among equally cheap edits the one whose initial comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusvec.operators.sizing import materialize

#: Turns in a block of the tables.
BLOCK = 3
RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: A turn as a number: where its role leads (0 system, 1 user, 2 assistant, 3 elsewhere), 4 more if it is cut off; 8 must go.
SYMBOLS, MUST_GO = 9, 8
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a user or assistant turn is added in a given state, and whether a kept turn fits.
ADDED = [USER, USER, ASSISTANT, USER]
KEPT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
AT_END = (0, 2 * INSERT, INSERT, 0)


def _edits(state: int, symbol: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state: initial, cost, next state."""
    out = [("D", DELETE, state)]
    if symbol != MUST_GO:
        more = CUT_OFF if symbol >= 4 else 0
        if (state, symbol % 4) in KEPT:
            out.append(("K", more, KEPT[state, symbol % 4]))
        out.append(("R", RETYPE + more, ADDED[state]))
    return out


def _before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """What is left to pay before a turn, from what is left after it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(state, symbol)) for state in range(4)]
    for _ in range(2):  # two turns can be inserted in a row
        costs = [min(c, INSERT + costs[ADDED[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _cheapest(symbols: list[int], left: list[tuple[int, ...]], state: int) -> tuple[str, int]:
    """The edits whose initials come first among the cheapest, and the state after them; ``left[i]`` is left to pay before turn ``i``."""
    out = []
    for i, symbol in enumerate(symbols):
        done = False
        while not done:
            options = [(name, to, True) for name, cost, to in _edits(state, symbol) if cost + left[i + 1][to] == left[i][state]]
            if INSERT + left[i][ADDED[state]] == left[i][state]:
                options.append(("I", ADDED[state], False))
            name, state, done = min(options)
            out.append(name)
    return "".join(out), state


class RepairTables:
    """The cost vectors and, for each of them and each block of turns, the vector before the block and the cost taken out."""

    def __init__(self) -> None:
        self.vectors, place, steps = [AT_END], {AT_END: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(vector, symbol)
                before = tuple(c - min(costs) for c in costs)
                if before not in place:
                    place[before] = len(self.vectors)
                    self.vectors.append(before)
                row.append((place[before], min(costs)))
            steps.append(row)
        to, cost = np.array(steps, np.int64).transpose(2, 0, 1)
        self.before, self.paid = to, cost
        for _ in range(BLOCK - 1):
            # A turn in front of a known block is the highest digit of the longer block's number.
            behind, first = self.before[:, None, :], np.arange(SYMBOLS)[None, :, None]
            self.paid = (self.paid[:, None, :] + cost[behind, first]).reshape(len(to), -1)
            self.before = to[behind, first].reshape(len(to), -1)
        self.expanded: dict[tuple[int, int, int], tuple[str, int]] = {}

    def _left(self, vector: int, symbols: list[int]) -> list[tuple[int, ...]]:
        """What is left to pay before each turn and behind the last, where it is ``vector``."""
        left = [self.vectors[vector]]
        for symbol in reversed(symbols):
            left.append(_before(left[-1], symbol))
        return left[::-1]

    def _through(self, vector: int, block: int, state: int) -> tuple[str, int]:
        """Edits through a block and the state after it, when ``vector`` is left to pay behind it."""
        key = vector, block, state
        if key not in self.expanded:
            symbols = [block // SYMBOLS**i % SYMBOLS for i in reversed(range(BLOCK))]
            self.expanded[key] = _cheapest(symbols, self._left(vector, symbols), state)
        return self.expanded[key]

    def cheapest_edits(self, symbols: np.ndarray) -> tuple[str, int]:
        """Initials of a conversation's cheapest edits (Keep, Rerole, Delete, Insert) and their cost."""
        head = symbols[: len(symbols) % BLOCK].tolist()
        numbers = (symbols[len(head) :].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, total, behind = 0, 0, []
        for number in reversed(numbers):
            behind.append(vector)
            total += int(self.paid[vector, number])
            vector = int(self.before[vector, number])
        left = self._left(vector, head)
        audit, state = _cheapest(head, left, START)
        out = [audit]
        for number, vector in zip(numbers, reversed(behind)):
            audit, state = self._through(vector, number, state)
            out.append(audit)
        return "".join(out) + "I" * (AT_END[state] // INSERT), total + left[0][START]


def _symbol(role: Column, fault: Column) -> Column:
    kind = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for x in ("s", 0, "u", 1, "a", 2)]), F.substring(role, 1, 1)), F.lit(3))
    return F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", kind + 4).otherwise(kind)


def _ready(turns: DataFrame, blank: str = " ") -> DataFrame:
    """``(conv_id, turn, digest, role, text)``; ``digest`` stands for role and text, and orders rows of the same turn."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit(blank)) for c in ("role", "text"))
    rows = turns.select(turns["conv_id"].cast("bigint").alias("conv_id"), turns["turn"].cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text").cast("binary"))
    return rows.where("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), "role", "text")


def turn_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, digest, initial, fault)`` for each turn; ``fault`` is the first that applies, or null.

    ``blank``: no character other than white space. ``duplicate``: an earlier
    turn of the conversation has the same role and text. ``truncated``: the last
    character other than white space is not one of ``.!?``.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), -1, 1)
    rows = _ready(turns).select("conv_id", "turn", "digest", last.alias("last"), F.substring("role", 1, 1).alias("initial"))
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return rows.withColumn("again", again).select("conv_id", "turn", "digest", "initial", fault.alias("fault"))


def cheapest_repairs(faults: DataFrame) -> DataFrame:
    """``(conv_id, illegal, cost, audit)`` from :func:`turn_faults`.

    ``illegal`` counts neighbours whose roles cannot follow each other. ``audit``
    has the initials of the cheapest edits in order: Keep costs 0, Rerole to user
    or assistant 1, Delete 2, Insert an empty user or assistant turn 5. Blank and
    repeated turns must be deleted; a truncated turn that stays costs 5 more.
    Among equally cheap ones, the first in ASCII order is taken.
    """
    rows = faults.select("conv_id", "turn", "digest", _symbol(F.col("initial"), F.col("fault")).cast("bigint").alias("symbol"), "initial")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = RepairTables()
        now, held, illegal, last = None, [], 0, None
        for batch in batches:
            conv, symbols, initials = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            cuts, out = [*np.flatnonzero(conv[1:] != conv[:-1]) + 1, len(conv)], []
            for a, b in zip([0, *cuts], cuts):
                if a < b and conv[a] != now:
                    if held:
                        out.append((now, illegal, *tables.cheapest_edits(np.concatenate(held))))
                    now, held, illegal, last = conv[a], [], 0, None
                held.append(symbols[a:b])
                for initial in initials[a:b]:
                    illegal += last is not None and last + initial not in ("su", "ua", "au")
                    last = initial
            yield _batch(out, REPAIR)
        if held:
            yield _batch([(now, illegal, *tables.cheapest_edits(np.concatenate(held)))], REPAIR)

    return ordered.select("conv_id", "symbol", "initial").mapInArrow(repair, "conv_id bigint, illegal bigint, audit string, cost bigint")


REPAIR = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string()), ("cost", pa.int64())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class _Editor:
    """Applies the edits of one conversation to its turns, which come in order."""

    def __init__(self, conv: int, audit: str):
        self.conv, self.audit, self.at, self.state, self.place = conv, audit, 0, START, 0

    def _line(self, role: str | None, text: str) -> tuple[int, int, str, str]:
        if role is None:
            self.state = ADDED[self.state]
            role = "user" if self.state == USER else "assistant"
        self.place += 1
        return self.conv, self.place, role, text

    def inserted(self) -> Iterator[tuple]:
        """Turns to insert before the next one."""
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._line(None, "")

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = KEPT[self.state, "sua".index(role[0])]
            yield self._line(role, text)
        elif edit == "R":
            yield self._line(None, text)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns after the edits of ``repairs``, numbered from 1.

    The turns of a conversation pass by behind their edits, so no task holds a
    conversation's texts. Those of one conversation stand together, in order.
    """
    none = F.lit(None).cast("string")
    edits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), none.alias("digest"), none.alias("role"), F.col("audit").alias("text"))
    own = _ready(turns)
    rows = edits.unionAll(own.select("conv_id", F.lit(1), "turn", "digest", "role", "text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "digest")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = None
        for batch in batches:
            out: list[tuple] = []
            for conv, kind, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if kind == 0:
                    out.extend(editor.inserted() if editor else ())
                    editor = _Editor(conv, text)
                else:
                    out.extend(editor.edited(role, text))
            yield _batch(out, REPAIRED)
        yield _batch([*editor.inserted()] if editor else [], REPAIRED)

    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(edit, "conv_id bigint, place bigint, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of the lines ``role:text`` of each conversation, straight from :func:`repaired_turns`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            out = []
            for conv, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if place == 1:
                    if sha:
                        out.append((now, sha.hexdigest()))
                    now, sha = conv, hashlib.sha256()
                sha.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield _batch(out, DIGESTS)
        yield _batch([(now, sha.hexdigest())] if sha else [], DIGESTS)

    return repaired.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, the cheapest repair, and a digest of the repaired text.

    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``.
    ``turns`` is ``(conv_id, turn, role, text)``. Turns are taken in ascending
    order, those without a number first; rows with the same number follow a digest
    of role and text. ``gaps`` counts the numbers missing between the least and the
    largest. A null role or text counts as one space, so such a text is blank;
    rows without a ``conv_id`` are left out. A conversation without turns has
    zeros, no edits and the digest of an empty text. Long texts pass whole.
    """
    faults = materialize(turn_faults(turns), "turn-faults")
    repairs = materialize(cheapest_repairs(faults), "repairs")
    numbers = faults.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    counts = numbers.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    found = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
    for part in (counts, repairs, text_digests(repaired_turns(turns, repairs))):
        found = found.join(part, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
