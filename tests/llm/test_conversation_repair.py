"""Conversation repair against a search through all edits."""

import heapq
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import conversation_repair
from strata.llm.conversation_repair import repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, block string, c int, first int"
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user:", "a": "assistant:"}


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def _cheapest(rows, faults):
    """Cost, audit and text of the cheapest edits, by visiting partial repairs in order of cost and audit."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, state, out = heapq.heappop(heap)
        if (k, state) in done:
            continue
        done.add((k, state))
        if k == len(rows) and state in ("", "a"):
            return cost, audit, "\n".join(out)
        for role in FOLLOWS[state].keys() & NAMES.keys():
            heapq.heappush(heap, (cost + 2, audit + "I", k, role, (*out, NAMES[role])))
            if k < len(rows) and faults[k] in (None, "truncated"):
                heapq.heappush(heap, (cost + 2 + bool(faults[k]), audit + "R", k + 1, role, (*out, NAMES[role] + rows[k][2])))
        if k < len(rows):
            role = rows[k][1][:1]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, state, out))
            if role in FOLLOWS[state] and faults[k] in (None, "truncated"):
                heapq.heappush(heap, (cost + bool(faults[k]), audit + "K", k + 1, role, (*out, f"{rows[k][1]}:{rows[k][2]}")))


def _expected(rows):
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = _faults(rows)
    cost, audit, text = _cheapest(rows, faults)
    turns = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("batch", [3, 500])
def test_equals_a_search_through_all_edits(spark, monkeypatch, batch):
    """Small batches cut nearly every conversation into several blocks."""
    monkeypatch.setattr(conversation_repair, "bound_batches",
                        lambda rows: rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch)))
    draw = np.random.default_rng(batch)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "and so", " ", None, "é?", "Why? \n"]
    rows = []
    for conv_id in [None, *range(80)]:  # made-up turns
        for turn in range(draw.integers(1, 25)):
            role = roles[turn % 2] if draw.random() < 0.7 else roles[draw.integers(6)]
            text = f"Turn {turn}." if draw.random() < 0.6 else texts[draw.integers(7)]
            rows += [(conv_id, None if draw.random() < 0.1 else int(turn), role, text)] * int(draw.choice([1, 1, 1, 1, 2, 4]))
    table = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA).repartition(5)
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(row)
    got = {row["conv_id"]: tuple(row)[1:] for row in repair_digests(repair_conversations(table)).collect()}
    assert got == {conv_id: _expected(own) for conv_id, own in grouped.items()}


def test_repaired_rows_and_empty_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", ""), (2, 5, "user", "Bye.")]
    edited = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    kept = edited.where("new_role is not null").orderBy("conv_id", "block", "place").select("conv_id", "edit", "new_role", "text", "turn").collect()
    assert [tuple(row) for row in kept] == [
        (1, "K", "system", "Be kind.", 0), (1, "I", "user", "", None), (1, "K", "assistant", "Hello.", 1),
        (2, "K", "user", "Bye.", 5), (2, "I", "assistant", "", None)]
    assert repair_digests(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_very_long_conversation_with_one_text_repeated(spark):
    """Two thirds of the turns say the same; every later one of them is deleted."""
    turns = spark.range(3000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.expr("if(id % 3 = 0, 'user', 'assistant')").alias("role"),
        F.expr("if(id % 3 = 0, concat('Question ', id, '?'), 'Fine.')").alias("text"))
    digest = repair_digests(repair_conversations(turns)).first()
    assert (digest["duplicate"], digest["illegal"], digest["gaps"]) == (1999, 1000, 0)
    # Every question but the first has lost its answer. One gets an empty one; of the others, every second answers the one before.
    assert digest["cost"] == 3 * 1999 + 2 * 500 and digest["audit"] == "KKD" + "KDDI" + "KDDRDD" * 499
