"""Repair the turn structure of chats at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns can be kept, given the role that is due,
deleted or inserted, each at a price. Every turn is reduced to a symbol of its
role and fault, and equal neighbours collapse into runs. The least cost of all
that follows is carried backwards over each run by powers of its min-plus
transition, which are kept for runs of any length; the edits are then
read off forwards.

Only symbols are needed to find the edits, so texts pass a task one by one and
no conversation's text is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
CHANGE_COST, DELETE_COST = 3, 4
NEVER = 1 << 40

#: What has been said so far: nothing, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after the turn that is due: the user's, but for the answer to a user.
DUE = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Cost of the turns that complete a conversation which ends in each state.
END = (0, 2 * CHANGE_COST, CHANGE_COST, 0)

Costs = tuple[int, ...]


def kept_state(state: int, role: str) -> int | None:
    """The state after keeping a turn whose role has this initial, if it may stand here."""
    if role == "s":
        return SYSTEM if state == START else None
    return DUE[state] if role == {USER: "u", ASSISTANT: "a"}[DUE[state]] else None


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``edit, cost, next state`` for one turn, in the order of the edits' letters."""
    role, fault = symbol
    yield DELETE, DELETE_COST, state
    if fault not in (BLANK, DUPLICATE):
        extra = CHANGE_COST if fault == TRUNCATED else 0
        kept = kept_state(state, role)
        if kept is not None:
            yield KEEP, extra, kept
        yield REROLE, extra + CHANGE_COST, DUE[state]


@cache
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least cost from each state to each other one over 2**k turns of one symbol, turns inserted before them included."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    rows = []
    for first in STATES:
        costs, state = [NEVER] * 4, first
        for inserted in range(3):
            for _, cost, after in choices(symbol, state):
                costs[after] = min(costs[after], inserted * CHANGE_COST + cost)
            state = DUE[state]
        rows.append(tuple(costs))
    return tuple(rows)


def before(symbol: str, length: int, after: Costs) -> Costs:
    """Least cost of all that follows, before a run, from that after it."""
    k = 0
    while length >> k:
        if length >> k & 1:
            step = power(symbol, k)
            after = tuple(min(step[a][b] + after[b] for b in STATES) for a in STATES)
        k += 1
    return after


@lru_cache(10_000)
def unroll(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of a run, the first by letter among equals, and the state they lead to."""
    if length > 1:
        left = 1 << (length - 1).bit_length() - 1
        middle = before(symbol, length - left, after)
        least = min(middle)
        edits, state = unroll(symbol, left, state, tuple(c - least for c in middle))
        more, state = unroll(symbol, length - left, state, after)
        return edits + more, state
    edits = ""
    while True:
        left = before(symbol, 1, after)
        for edit, cost, then in choices(symbol, state):
            if edit != DELETE and left[state] == CHANGE_COST + left[DUE[state]]:
                break
            if left[state] == cost + after[then]:
                return edits + edit, then
        edits, state = edits + INSERT, DUE[state]


@lru_cache(10_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given the initial and the fault of every turn."""
    runs: list[tuple[str, int]] = []
    for symbol in map("".join, zip(roles, faults)):
        same = runs and runs[-1][0] == symbol
        runs[-1:] = [(symbol, runs[-1][1] + 1)] if same else [*runs[-1:], (symbol, 1)]
    costs = [END]
    for symbol, length in reversed(runs):
        costs.append(before(symbol, length, costs[-1]))
    state, edits = START, []
    for (symbol, length), after in zip(runs, costs[-2::-1]):
        least = min(after)
        found, state = unroll(symbol, length, state, tuple(c - least for c in after))
        edits.append(found)
    return costs[-1][START], "".join(edits) + INSERT * (END[state] // CHANGE_COST)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, print`` with nulls of the last three as empty text; ``print`` stands for the text in orders."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    return rows.withColumn("print", F.unhex(F.sha2("text", 256)))


ORDER = ["conv_id", "turn", "role", "print"]
AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_turns(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    ``turns`` has ``conv_id, turn, role, text``, ordered by turn, nulls first, then by
    role and text; repeated rows count as several turns, and rows with a null
    ``conv_id`` form one conversation. A turn is blank without a sign other than white
    space, else a duplicate if the same role said the same text earlier,
    else truncated unless it ends in a full stop, question or exclamation mark.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours that can't
    follow each other by role. ``audit`` has one letter for each edit: D, I, K or R.
    """
    facts = ordered_turns(turns).select(
        *ORDER,
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?").alias("initial"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).alias("fault"),
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy("turn")) > 1
    fault = F.when(F.col("fault") == BLANK, BLANK).when(earlier, DUPLICATE).otherwise(F.coalesce("fault", F.lit(SOUND)))

    def audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> list:
            roles, faults = "".join(parts[0]), "".join(parts[1])
            pairs = len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au"))) if roles else 0
            counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
            return [now, gaps, *counts, pairs, *cheapest_edits(roles, faults)]

        now, parts, gaps, last = None, ([], []), 0, None
        for batch in batches:
            rows = []
            for conv, turn, initial, fault in zip(*[c.to_pylist() for c in batch.columns]):
                if conv != now or not parts[0]:
                    if parts[0]:
                        rows.append(row())
                    now, parts, gaps, last = conv, ([], []), 0, None
                if last is not None and turn > last:
                    gaps += turn - last - 1
                last = turn
                parts[0].append(initial)
                parts[1].append(fault)
            yield output(rows)
        if parts[0]:
            yield output([row()])

    def output(rows: list[list]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, columns)], names)

    names = [field.split()[0] for field in AUDIT.split(", ")]
    known = facts.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions(*ORDER)
    return known.select("conv_id", "turn", "initial", "fault").mapInArrow(audits, AUDIT)


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: every conversation after the edits of ``audits``.

    Inserted turns have an empty text. The turns of a conversation lie in one
    partition, one behind the other.
    """
    plans = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), *[F.lit("").alias(c) for c in ("role", "text")], F.lit(b"").alias("print"), "audit")
    rows = ordered_turns(turns).withColumn("audit", F.lit(None).cast("string")).union(plans)

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, state, conv = "", 0, 0, START, None
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, place, state
                while edits[at : at + 1] == INSERT:
                    at, state = at + 1, DUE[state]
                    out.append((conv, place, ROLE[state], ""))
                    place += 1

            for conv, role, text, audit in zip(*[c.to_pylist() for c in batch.columns]):
                if audit is not None:
                    edits, at, place, state = audit, 0, 0, START
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        state = kept_state(state, role[:1]) if edit == KEEP else DUE[state]
                        out.append((conv, place, role if edit == KEEP else ROLE[state], text))
                        place += 1
                insert()
            columns = zip(*out) if out else [[]] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "role", "text"])

    # The row with the edits comes before all turns of its conversation.
    first = rows.withColumn("later", F.col("audit").isNull()).repartition("conv_id").sortWithinPartitions("conv_id", "later", *ORDER[1:])
    return first.select("conv_id", "role", "text", "audit").mapInArrow(edited, "conv_id long, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation that :func:`repair_turns` returns."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for now, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = now, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield output(done)
        if digest:
            yield output([(conv, digest.hexdigest())])

    def output(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])

    return repaired.mapInArrow(hashed, "conv_id long, sha256 string")
