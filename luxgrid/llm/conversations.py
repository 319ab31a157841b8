"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is an optional system turn followed by pairs of user
and assistant turns.  Dynamic programming from the last turn back gives the
least cost from each turn and state on.  The costs of all turns would fill the
memory for a very long conversation, so they are kept only at every
square-root-th turn; walking forward, the ones between two such checkpoints are
computed again and lead to the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from luxgrid.llm.text import BLANK


class Costs(NamedTuple):
    """What edits cost; ``truncated`` is added for each truncated turn that stays. ``insert`` must be above 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


#: What may follow the start, a system, a user and an assistant turn; the first is what a changed or inserted turn becomes.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (USER, SYSTEM), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
WHOLE, TRUNCATED, USELESS = range(3)


def code(role: str, fault: str | None) -> int:
    """All that the choice of edits needs to know of a turn, in one byte."""
    return INITIALS.get(role[:1], 0) * 3 + (WHOLE if fault is None else TRUNCATED if fault == "truncated" else USELESS)


def options(turn: int | None, state: int, costs: Costs) -> list[tuple[str, int, int]]:
    """Edits possible in a state before a turn, or after the last one, in the order of their letters: letter, cost, next state."""
    role, fault = divmod(turn, 3) if turn is not None else (0, USELESS)
    needed = FOLLOWS[state][0]
    kept = costs.truncated if fault == TRUNCATED else 0
    found = [("D", costs.delete, state)] if turn is not None else []
    found.append(("I", costs.insert, needed))
    if fault != USELESS:
        if role in FOLLOWS[state]:
            found.append(("K", kept, role))
        found.append(("R", costs.rerole + kept, needed))
    return found


def least_costs(turn: int | None, after: list[float], costs: Costs) -> list[float]:
    """Least cost from each state before a turn, given those after it."""
    choices = [options(turn, s, costs) for s in FOLLOWS]
    here = [min((c + after[to] for letter, c, to in found if letter != "I"), default=end) for found, end in zip(choices, after, strict=True)]
    for _ in FOLLOWS:  # inserted turns lead from state to state before the same turn
        here = [min(least, costs.insert + here[FOLLOWS[s][0]]) for s, least in enumerate(here)]
    return here


def cheapest_edits(turns: bytes | bytearray, costs: Costs = Costs()) -> Iterator[tuple[str, int, int]]:
    """The cheapest edits of a conversation given by its turns' codes, of equal ones those with the first letters.

    Letters are D(elete), I(nsert), K(eep) and R(erole); each comes with its
    cost and the state after it.
    """
    if costs.insert <= 0:
        raise ValueError("inserting a turn must cost something")
    known: dict[tuple, list[float]] = {}

    def before(turn: int, after: list[float]) -> list[float]:
        # costs relative to the least one take few different values, so nearly all steps are known
        low = min(after)
        key = (turn, *[c - low for c in after])
        if key not in known:
            known[key] = least_costs(turn, list(key[1:]), costs)
        return [low + c for c in known[key]]

    end = least_costs(None, [0, inf, inf, 0], costs)
    block = isqrt(len(turns)) + 1
    checkpoints, costs_here = {len(turns): end}, end
    for i in range(len(turns) - 1, -1, -1):
        costs_here = before(turns[i], costs_here)
        if i % block == 0:
            checkpoints[i] = costs_here
    state = START
    for start in range(0, len(turns), block):
        stop = min(start + block, len(turns))
        vectors = [checkpoints[stop]]
        for i in range(stop - 1, start - 1, -1):
            vectors.append(before(turns[i], vectors[-1]))
        for i in range(start, stop):
            after, here = vectors[-2], vectors.pop()
            letter = "I"
            while letter == "I":
                letter, cost, state = next(
                    e for e in options(turns[i], state, costs) if e[1] + (here if e[0] == "I" else after)[e[2]] == here[state]
                )
                yield letter, cost, state
    while state not in (START, ASSISTANT):
        letter, cost, state = options(None, state, costs)[0]
        yield letter, cost, state


def _batches(rows: Iterator[tuple], schema: pa.Schema, at_most: int = 4096, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows, each with the size of its texts in front, as Arrow batches of bounded size."""
    held, size = [], 0
    for length, *row in rows:
        held.append(row)
        size += length
        if len(held) == at_most or size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in range(0, len(batch), 1000):
            yield from zip(*[c.to_pylist() for c in batch.slice(part, 1000).columns], strict=True)


def repair(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The edits that repair each conversation, in order, with the turns that result.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  One
    row per edit: conv_id, step (from 1), turn, fault, misplaced, edit, cost,
    role, text.  Role and text are null for deleted turns; turn, fault and
    misplaced tell of the original one and are null for inserted ones.

    A turn's fault is the first that holds of: ``blank``, ``duplicate`` (role
    and text stood earlier in the conversation), ``truncated`` (it does not end
    with a full stop, exclamation or question mark).  It is misplaced if its role
    cannot follow the one before.  Blank and duplicate turns always go.

    Turns are ordered by number, nulls first, then role and text.  A null role
    or text counts as one space; rows with a null conv_id form one conversation.
    A conversation is read as a stream: its texts are never held together.
    """
    blanks = F.lit(" \t\n\x0b\f\r")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    marked = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    marked = marked.withColumn("misplaced", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))).withColumn("place", F.row_number().over(order))
    last = F.right(F.rtrim(F.col("text"), blanks), F.lit(1))
    fault = F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    marked = marked.withColumn("fault", fault)
    # every turn comes twice: the edits are chosen from the first round, the texts pass by in the second
    twice = marked.select(
        "conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("again"), "place", "turn", "fault", "misplaced", "role", "text"
    ).withColumn("text", F.when(F.col("again"), F.col("text")))
    key = turns.schema["conv_id"]
    edits = StructType(
        [key, StructField("step", LongType()), StructField("turn", LongType()), StructField("fault", StringType()), StructField("misplaced", BooleanType()),
         StructField("edit", StringType()), StructField("cost", LongType()), StructField("role", StringType()), StructField("text", StringType())]
    )
    schema = to_arrow_schema(edits)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codes, chosen, step, left = bytearray(), iter(()), 0, 0
        for conv, again, _, turn, fault, misplaced, role, text in _rows(batches):
            if not again:
                codes.append(code(role, fault))
                continue
            if not left:
                chosen, step, left = cheapest_edits(codes, costs), 0, len(codes)
                codes = bytearray()
            left -= 1
            for letter, cost, state in chosen:
                step += 1
                if letter == "I":
                    yield 0, conv, step, None, None, None, letter, cost, ROLES[state], ""
                    continue
                role, text = (None, None) if letter == "D" else (ROLES[state] if letter == "R" else role, text)
                yield len(text or ""), conv, step, turn, fault, misplaced, letter, cost, role, text
                break
            if not left:
                for letter, cost, state in chosen:  # turns to add at the end
                    step += 1
                    yield 0, conv, step, None, None, None, letter, cost, ROLES[state], ""

    return twice.sortWithinPartitions("conv_id", "again", "place").mapInArrow(lambda batches: _batches(edited(batches), schema), edits)


def audit(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations`` on what :func:`repair` found and did.

    gaps counts the numbers missing between the first and last turn; blank,
    duplicate and truncated count the turns with that fault, illegal the
    misplaced ones; cost sums the edits, and audit holds their letters in order.
    repaired_sha256 is the digest of the repaired turns, each as ``role:text``,
    joined by line ends.  A conversation without turns has zeros, no letters and
    the digest of an empty text.
    """
    every = conversations.select("conv_id").distinct().withColumn("step", F.lit(0).cast("long"))
    steps = edits.unionByName(every, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = StructType([edits.schema["conv_id"], *[StructField(n, LongType()) for n in names], StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    schema = to_arrow_schema(found)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, seen = None, None
        for row in _rows(batches):
            if row[1] == 0:
                if seen is not None:
                    yield 0, conv, *seen.result()
                conv, seen = row[0], _Summary()
            elif seen is not None:
                seen.add(*row[2:])
        if seen is not None:
            yield 0, conv, *seen.result()

    columns = [f.name for f in edits.schema]
    return steps.select(*columns).mapInArrow(lambda batches: _batches(summed(batches), schema), found)


class _Summary:
    """What :func:`audit` tells of one conversation, gathered edit by edit."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.letters, self.digest, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, turn, fault, misplaced, edit, cost, role, text) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if fault is not None:
            self.faults[fault] += 1
        self.illegal += bool(misplaced)
        self.cost += cost
        self.letters += edit.encode()
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(), self.digest.hexdigest()
