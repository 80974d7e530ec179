"""Repair of the turn structure of conversations.

A sound conversation is empty, or an optional system message followed by pairs
of user and assistant messages.  Each conversation is mended by the cheapest
edits: Keep a message, Rerole it to user or assistant, Delete it, or Insert
an empty message.  They form a lattice of (messages read, last role written),
which a bidirectional Dijkstra search crosses from both ends.

Texts never gather in one task.  The search sees one short code per message;
its edits then meet the messages again in a sorted stream, which is hashed as
it passes.  What a task holds grows only with the number of messages of one conversation.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1      # costs
SPACES = " \t\n\x0b\x0c\r"

# States of a conversation being written: nothing yet, system last, user last, assistant last.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
BEFORE = {START: (), SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
AWAITED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}    # what Insert and Rerole write
ROLE = {USER: "user", ASSISTANT: "assistant"}


def kept_state(state: int, initial: str) -> int | None:
    """State after a kept message, or None if it may not stand there."""
    return next((s for s, letter in INITIAL.items() if letter == initial and state in BEFORE[s]), None)


class Lattice:
    """Edits of one conversation; a node ``4 * i + state`` has read i messages."""

    def __init__(self, initials: str, faults: str):
        self.initials, self.faults, self.n = initials, faults, len(initials)
        self.ends = (4 * self.n + START, 4 * self.n + ASSISTANT)

    def ahead(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits from a node as (initial, cost, next node), in ASCII order."""
        i, state = divmod(node, 4)
        if i < self.n:
            yield "D", DELETE, node + 4
        yield "I", INSERT, 4 * i + AWAITED[state]
        if i < self.n and self.faults[i] not in "bd":
            late = TRUNCATED if self.faults[i] == "t" else 0
            after = kept_state(state, self.initials[i])
            if after is not None:
                yield "K", KEEP + late, 4 * i + 4 + after
            yield "R", REROLE + late, 4 * i + 4 + AWAITED[state]

    def behind(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edits that lead to a node as (initial, cost, node before)."""
        i, state = divmod(node, 4)
        if i:
            yield "D", DELETE, node - 4
        if state in ROLE:
            yield from (("I", INSERT, 4 * i + before) for before in BEFORE[state])
        if i and self.faults[i - 1] not in "bd":
            late = TRUNCATED if self.faults[i - 1] == "t" else 0
            for before in BEFORE[state]:
                if INITIAL[state] == self.initials[i - 1]:
                    yield "K", KEEP + late, 4 * i - 4 + before
                if state in ROLE:
                    yield "R", REROLE + late, 4 * i - 4 + before


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the ASCII-least of equally cheap ones.

    ``initials`` holds one role initial per message, ``faults`` one of ``b`` (blank)
    and ``d`` (duplicate), which must go, ``t`` (truncated), or ``-``.
    """
    lattice = Lattice(initials, faults)
    # Heap entries are cost * size + node, which sort by cost.
    size = 4 * len(initials) + 4
    heaps = [[0], sorted(lattice.ends)]
    settled: tuple[dict, dict] = ({}, {})
    steps = lattice.ahead, lattice.behind
    best = math.inf

    def settle(side: int) -> None:
        nonlocal best
        cost, node = divmod(heapq.heappop(heaps[side]), size)
        if node in settled[side]:
            return
        settled[side][node] = cost
        best = min(best, cost + settled[1 - side].get(node, math.inf))
        for _, price, other in steps[side](node):
            best = min(best, cost + price + settled[1 - side].get(other, math.inf))
            if other not in settled[side]:
                heapq.heappush(heaps[side], (cost + price) * size + other)

    settle(0)
    while not all(end in settled[1] for end in lattice.ends):
        settle(1)
    # Both sides go on while a path as cheap as the best could still cross between them.
    side = 0
    while all(heaps) and heaps[0][0] // size + heaps[1][0] // size <= best:
        settle(side)
        side = 1 - side
    forward, reverse = settled

    # Nodes of the forward side from which a cheapest path crosses to the reverse side.
    open_nodes = [node for node, cost in forward.items()
                  if any(cost + price + reverse.get(other, math.inf) == best for _, price, other in lattice.ahead(node))]
    crossing = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        for _, price, other in lattice.behind(node):
            if other not in crossing and forward.get(other, math.inf) + price == forward[node]:
                crossing.add(other)
                open_nodes.append(other)

    # The least audit: at each node the first edit that stays on a cheapest path.
    node, cost, audit = 0, 0, []
    while not (cost == best and node in lattice.ends):
        letter, cost, node = next(
            (letter, cost + price, other) for letter, price, other in lattice.ahead(node)
            if cost + price + reverse.get(other, math.inf) == best
            or (other in crossing and cost + price == forward[other]))
        audit.append(letter)
    return best, "".join(audit)


_short_edits = lru_cache(maxsize=50_000)(cheapest_edits)      # short conversations share few patterns


def written_roles(audit: str, initials: str) -> Iterator[tuple[str, str | None]]:
    """Each edit with the role it writes: None for a kept role or a deleted message."""
    state, i = START, 0
    for letter in audit:
        if letter in "IR":
            state = AWAITED[state]
            yield letter, ROLE[state]
        else:
            if letter == "K":
                state = kept_state(state, initials[i])
            yield letter, None
        i += letter != "I"


# ---------------------------------------------------------------- Spark jobs

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tables(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a bounded number of rows."""
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)


def plan_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts, cost and audit per conversation from sorted (conv_id, turn, initial, fault)."""
    for conv_id, group in groupby(rows, itemgetter(0)):
        turns, initials, faults = [], [], []
        for _, turn, initial, fault in group:
            if fault is not None:
                if turn is not None and (not turns or turns[-1] != turn):
                    turns.append(turn)
                initials.append(initial or " ")
                faults.append(fault)
        letters, marks = "".join(initials), "".join(faults)
        cost, audit = (_short_edits if len(letters) <= 64 else cheapest_edits)(letters, marks)
        yield (conv_id, turns[-1] - turns[0] + 1 - len(turns) if turns else 0, *(marks.count(m) for m in "bdt"),
               sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), cost, audit, letters)


def hash_repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Plans with the sha256 of the repaired ``role:text`` lines, from each plan followed by its messages in order."""
    for _, group in groupby(rows, itemgetter(0)):
        conv_id, *counts, audit, letters, _, _ = next(group)
        digest, line_break = hashlib.sha256(), b""
        for letter, role in written_roles(audit, letters):
            old_role, text = ("", "") if letter == "I" else next(group)[-2:]
            if letter != "D":
                digest.update(line_break + f"{role or old_role}:{text}".encode())
                line_break = b"\n"
        yield conv_id, *counts, audit, digest.hexdigest()


def repair(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Counts of faults and the cheapest repair of each conversation.

    ``messages`` has conv_id, turn (whole numbers), role and text; a null role or text reads as one
    space, and other columns are ignored.  Messages follow their turn, null first, and equal turns
    their role and text.  Rows without a conv_id are one conversation.  The first fault of a message counts:
    blank (no visible character), duplicate (role and text seen earlier), truncated
    (last visible character not ``.``, ``!`` or ``?``).

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbouring roles
    that may not follow one another), cost, audit (initials of the edits), repaired_sha256 (of the repaired ``role:text``
    lines).  Conversations named only by ``conversations`` (conv_id) have no
    messages: zeros, an empty audit and the hash of the empty string.
    """
    space = F.lit(" ")
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                           F.coalesce("text", space).alias("text"))
    visible = F.rtrim("text", F.lit(SPACES))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(F.col("text").isNull(), None).when(visible == "", "b").when(seen, "d")
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    known = rows
    if conversations is not None:
        known = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in ["conv_id", "turn", "role", "text"]]
    codes = (known.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions(*order)
             .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"))
    kind = messages.schema["conv_id"].dataType.simpleString()
    numbers = [pa.int64()] * len(COUNTS)
    names = ["conv_id", *COUNTS, "audit"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field(0).type, *numbers, pa.string(), pa.string()]
            yield from _tables(plan_edits(_rows(_chained(first, batches))), [*names, "letters"], types)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field(0).type, *numbers, pa.string(), pa.string()]
            yield from _tables(hash_repaired(_rows(_chained(first, batches))), [*names, "repaired_sha256"], types)

    columns = ", ".join([f"conv_id {kind}", *(f"{c} long" for c in COUNTS), "audit string"])
    plans = codes.mapInArrow(plan, f"{columns}, letters string")
    both = (plans.withColumn("is_plan", F.lit(True)).unionByName(rows, allowMissingColumns=True)
            .repartition("conv_id")
            .sortWithinPartitions(order[0], F.col("is_plan").desc_nulls_last(), *order[1:])
            .select(*names, "letters", "role", "text"))
    return both.mapInArrow(finish, f"{columns}, repaired_sha256 string")


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest
