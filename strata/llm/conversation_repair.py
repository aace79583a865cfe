"""Repair of damaged conversations by the cheapest edits, so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn. Turns may
be kept (no cost), given the role of user or assistant (2), deleted (3; required for blank and repeated ones) or inserted
without text (2); a kept truncated turn adds 1. The edits' initials K, R, D and I, in order, are the conversation's audit.
Among the cheapest edits those with the least audit are taken.

Conversations are cut into blocks, so that a long one is repaired by many tasks. Within a block, dynamic programming gives
the least cost from every point to the end. The edits that keep to it are then ranked by the audits that begin with them,
first by one edit, then by two, four and so on; each doubling follows pointers twice as far.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import bound_batches
from strata.session import cut_lineage, shared_dir

# What the repaired turns so far end in: nothing, a system, user or assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
#: The state after a turn whose role is chosen to fit.
_FIT = (_USER, _USER, _ASSISTANT, _USER)
#: The state after a kept turn, by its role's initial.
_KEPT = {"s": {_NONE: _SYSTEM}, "u": {_NONE: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60
#: The cost of inserting what is missing at the end of a conversation, by its state.
_COMPLETE = [0, 4, 2, 0]
_EDITS = "DIKR"
_SPACE = " \t\n\x0b\x0c\r"
_TURN = "turn: long, role: string, text: string, fault: string, copies: long"
_BLOCK = f"conv_id long, block long, turns array<struct<{_TURN}>>"
_BORDER = "conv_id long, block long, costs array<long>, order array<long>"
_EDITED = "conv_id long, block long, place long, edit string, turn long, role string, text string, fault string, copies long, new_role string"
_DIGEST = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")

Turn = tuple[str, str | None, int]  # initial of the role, fault, copies


def _with_inserts(costs: list[int]) -> list[int]:
    user = min(costs[_USER], 2 + costs[_ASSISTANT])
    return [min(costs[_NONE], 2 + user), min(costs[_SYSTEM], 2 + user), user, min(costs[_ASSISTANT], 2 + costs[_USER])]


def _options(turn: Turn, q: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: the edit, the state after it, and its cost, deleted repeats included."""
    initial, fault, copies = turn
    options = [("D", q, 3 * copies)]
    if fault in (None, "truncated"):
        extra = 3 * (copies - 1) + (fault == "truncated")
        options.append(("R", _FIT[q], extra + 2))
        if q in _KEPT.get(initial, {}):
            options.append(("K", _KEPT[initial][q], extra))
    return options


def least_costs(turns: list[Turn], end: list[int] | None) -> list[list[int]]:
    """The least cost from before each turn, and from after the last one, to the end, for each state there.

    ``end`` is the cost of what follows the block, by the state after it; None where the conversation ends.
    """
    found = [_COMPLETE if end is None else end]
    for turn in reversed(turns):
        after = found[-1]
        found.append(_with_inserts([min(cost + after[to] for _, to, cost in _options(turn, q)) for q in _STATES]))
    return found[::-1]


def least_audits(blocks: list[tuple[list[Turn], list[int] | None, int]]) -> list[list[tuple[str, int, int]]]:
    """The cheapest edits with the least audit, for blocks of turns with the costs after them and the state before them.

    Returns for each block its edits in order: initial, place of the turn (for an insertion, of the turn after it), and the
    state after it. Insertions before the next block's first turn belong to that block.
    """
    sources, targets, edits, starts, begins, at = [], [], [], [], [], 0
    for turns, end, state in blocks:
        costs = least_costs(turns, end)
        begins.append(at)
        starts.append(at + state)
        for k in range(len(turns) + (end is None)):
            for q in _STATES:
                options = [("I", _FIT[q], 2 + costs[k][_FIT[q]])]
                if k < len(turns):
                    options += [(edit, 4 + to, cost + costs[k + 1][to]) for edit, to, cost in _options(turns[k], q)]
                for edit, step, cost in options:
                    if cost == costs[k][q] < _NEVER:
                        sources.append(at + 4 * k + q)
                        targets.append(at + 4 * k + step)
                        edits.append(_EDITS.index(edit) + 1)
        at += 4 * (len(turns) + 1)
    # One more edit, of rank 0, stands for the end and follows itself.
    last = len(edits)
    source, target, rank = np.array([*sources, at]), np.array([*targets, at]), np.array([*edits, 0])

    def first_edits(rank: np.ndarray) -> np.ndarray:
        """The edit of least rank at every node."""
        order = np.lexsort((rank, source))[::-1]
        first = np.full(at + 1, last)
        first[source[order]] = order
        return first

    pointers = [first_edits(rank)[target]]
    while (pointers[-1] != last).any():
        rank = np.unique(rank * (last + 5) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    paths = first_edits(rank)[np.array(starts, int)][:, None]
    for pointer in pointers[:-1]:
        paths = np.hstack([paths, pointer[paths]])
    return [[(_EDITS[edits[e] - 1], (sources[e] - begin) // 4, (targets[e] - begin) % 4) for e in path.tolist() if e != last]
            for path, begin in zip(paths, begins, strict=True)]


def _turns(block: list[dict]) -> list[Turn]:
    return [(turn["role"][:1], turn["fault"], turn["copies"]) for turn in block]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring turns of a conversation as one row; conversations that go on in the next batch get several."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        if batch.num_rows:
            ids = [object(), *batch.column("conv_id").to_pylist()]
            cuts = [k for k in range(batch.num_rows) if ids[k] != ids[k + 1]]
            turns = pa.StructArray.from_arrays([batch.column(k) for k in range(1, 6)], names=batch.schema.names[1:])
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id").take(pa.array(cuts)), pa.array(range(number, number + len(cuts)), pa.int64()),
                pa.ListArray.from_arrays(pa.array([*cuts, batch.num_rows], pa.int32()), turns)], names=["conv_id", "block", "turns"])
            number += len(cuts)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each state before and after a block, the least cost between them and the order of the audits by state after it."""
    for batch in batches:
        costs, orders = [], []
        for block in batch.column("turns").to_pylist():
            turns = _turns(block)
            ends = [[0 if q == end else _NEVER for q in _STATES] for end in _STATES]
            costs.append([min(least_costs(turns, end)[0][q], _NEVER) for q in _STATES for end in ends])
            audits = least_audits([(turns, end, q) for q in _STATES for end in ends])
            texts = ["".join(edit * (turns[k][2] if edit == "D" else 1) for edit, k, _ in audit) for audit in audits]
            orders.append([sorted(texts[4 * (k // 4):4 * (k // 4) + 4]).index(text) for k, text in enumerate(texts)])
        yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "block": batch.column("block"),
                                          "costs": pa.array(costs, pa.list_(pa.int64())), "order": pa.array(orders, pa.list_(pa.int64()))})


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's last block backwards: the costs after a block, and where each state before it leads."""
    known, end = object(), None
    for batch in batches:
        ends, leads = [], []
        for row in batch.to_pylist():
            known, end = row["conv_id"], end if row["conv_id"] == known else None
            ends.append(end)
            after = _COMPLETE if end is None else end
            through = [[(row["costs"][4 * q + to] + after[to], row["order"][4 * q + to], to) for to in _STATES] for q in _STATES]
            leads.append([min(options)[2] for options in through])
            end = [min(options)[0] for options in through]
        yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "block": batch.column("block"),
                                          "costs": pa.array(ends, pa.list_(pa.int64())), "order": pa.array(leads, pa.list_(pa.int64()))})


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's first block onwards: the state in which a block begins."""
    known, state = object(), _NONE
    for batch in batches:
        states = []
        for conv_id, leads in zip(batch.column("conv_id").to_pylist(), batch.column("order").to_pylist(), strict=True):
            known, state = conv_id, state if conv_id == known else _NONE
            states.append(state)
            state = leads[state]
        yield pa.RecordBatch.from_pydict({"border_conv": batch.column("conv_id"), "border_block": batch.column("block"),
                                          "costs": batch.column("costs"), "state": pa.array(states, pa.int64())})


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch.column("turns").to_pylist()
        columns = [batch.column(name).to_pylist() for name in ("costs", "state")]
        found = least_audits([(_turns(turns), end, state or _NONE) for turns, end, state in zip(blocks, *columns, strict=True)])
        rows = []
        for conv_id, block, turns, edits in zip(batch.column("conv_id").to_pylist(), batch.column("block").to_pylist(), blocks, found, strict=True):
            for place, (edit, k, state) in enumerate(edits):
                if edit == "I":
                    rows.append((conv_id, block, place, edit, None, None, "", None, 1, _ROLES[state]))
                else:
                    turn = turns[k]
                    new_role = {"K": turn["role"], "R": _ROLES.get(state), "D": None}[edit]
                    rows.append((conv_id, block, place, edit, turn["turn"], turn["role"], turn["text"], turn["fault"], turn["copies"], new_role))
        yield _batch(_EDITED, rows)


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64() if kind == "long" else pa.string()) for column, (_, kind) in zip(columns, fields, strict=True)],
                                      names=[name for name, _ in fields])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows of conv_id, turn, role and text.

    Returns one row for each edit: conv_id, block and place (together the order in the conversation), edit (K, R, D or I), the
    turn's own turn, role and text (null or empty for insertions), fault, copies, and new_role (null for deleted turns). The
    rows with a new_role are the repaired conversation.

    Turns are ordered by turn, then role and text, null first. Null roles and texts count as empty; rows without conv_id are
    one conversation. fault is the first of these: ``blank`` (nothing but white space), ``duplicate`` (an earlier turn has the
    same role and text), ``truncated`` (the text doesn't end in a full stop, exclamation or question mark), else null. Equal rows
    are returned as one with their number as ``copies``; all but the first, or all of a blank or duplicate one, are deleted.
    """
    spark = turns.sparkSession
    bound_batches(turns)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    said = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.md5("text").alias("t")).agg(
        F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    stripped = F.btrim("text", F.lit(_SPACE))
    fault = F.when(stripped == "", "blank").when(place > F.col("first"), "duplicate").when(~F.right(stripped, F.lit(1)).isin(*".!?"), "truncated")
    # Most turns are said once, so that the right side is small; adaptive execution splits a conversation that repeats one very often.
    found = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).join(
        said, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.md5("text") == F.col("t")), "left").select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), "copies")
    folder = f"{shared_dir(spark)}/conversations-{uuid.uuid4().hex}"
    found.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _blocks, _BLOCK).write.parquet(folder)
    blocks = spark.read.schema(_BLOCK).parquet(folder)

    # Conversations of several blocks: first the costs after each block, from the end, then the state before it, from the start.
    several = blocks.groupBy(F.col("conv_id").alias("c")).agg(F.count("*").alias("n")).where("n > 1")
    split = blocks.join(several, F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
    states = split.mapInArrow(_borders, _BORDER).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block")).mapInArrow(
        _ends, _BORDER).repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _states, "border_conv long, border_block long, costs array<long>, state long")
    return blocks.join(cut_lineage(states), F.col("block") == F.col("border_block"), "left").select(
        "conv_id", "block", "turns", "costs", "state").mapInArrow(_edited, _EDITED)


def repair_digests(edited: DataFrame) -> DataFrame:
    """Faults, cost and audit of each repaired conversation, and a digest of its text.

    Returns conv_id, gaps (numbers missing between its least and largest turn), blank, duplicate and truncated (turns by fault),
    illegal (neighbours before the repair that are no system and user, user and assistant, or assistant and user), cost,
    audit, and repaired_sha256 (of role, colon and text of each repaired turn, joined by line feeds). The digest runs over a
    conversation's turns in order, so one task reads them, but holds only some of them at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])
        while some := [_digest(conv_id, own) for conv_id, own in islice(conversations, 500)]:
            yield _batch(_DIGEST, some)

    return edited.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place").mapInArrow(read, _DIGEST)


def _digest(conv_id: int | None, edits: Iterator[dict]) -> tuple:
    faults, audit, repaired = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], sha256()
    numbers = illegal = cost = 0
    first = last = before = None
    between = b""
    for row in edits:
        edit, fault, copies = row["edit"], row["fault"], row["copies"]
        if edit != "I":
            if row["turn"] is not None and row["turn"] != last:
                first, last, numbers = row["turn"] if first is None else first, row["turn"], numbers + 1
            initial = row["role"][:1]
            illegal += (before is not None and before + initial not in ("su", "ua", "au")) + copies - 1
            before = initial
            repeated = copies - 1 if fault in (None, "truncated") else 0
            if fault:
                faults[fault] += copies - repeated
            faults["duplicate"] += repeated
        audit.append(edit + "D" * (copies - 1))
        cost += {"K": 0, "R": 2, "I": 2, "D": 3}[edit] + 3 * (copies - 1) + (edit in "KR" and fault == "truncated")
        if row["new_role"] is not None:
            repaired.update(between + f"{row['new_role']}:{row['text']}".encode())
            between = b"\n"
    gaps = 0 if first is None else last - first + 1 - numbers
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), repaired.hexdigest()
