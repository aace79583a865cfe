"""Chat formatting of conversations into windows of a token budget, with a loss mask on the assistant's texts.

Windows begin and end between turns. Each repeats the conversation's system turn and, within a limit, the turns just before
it; repeated turns are context only, so that every assistant text is a target exactly once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import bound_batches
from strata.llm.vocabularies import byte_level_encoding, encode

#: Tokens that the template adds to a turn, in the tokenizer's units, rounded up.
TURN_TOKENS = 12

_CONTROL = re.compile(r"([<|])(\\*)(?=[|>])")
_ESCAPED = re.compile(r"([<|])\\(\\*)(?=[|>])")
_WINDOW = "conv_id long, window long, text string, context_turns long, loss array<struct<start: long, end: long>>"
_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put a backslash into everything that could pass for a mark of the template, ``<|`` and ``|>`` above all."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted turns, and the span of each escaped text in them."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role)}|>", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}<|end|>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns, at = [], 0
    while at < len(text):
        head = text.index("|>", at + 2)
        end = text.index("<|end|>\n", head + 2)
        turns.append((unescape(text[at + 2:head]), unescape(text[head + 2:end])))
        at = end + len("<|end|>\n")
    return turns


def windows(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[list[tuple[str, str]], int]]:
    """Cut a conversation of (role, text, tokens) into windows: their turns, and how many of them are repeated.

    Only the turns of one window are held. A turn that is larger than the room beside the system turn has a window
    without history, and may exceed the budget.
    """
    system: list[tuple[str, str, int]] = []
    held: list[tuple[str, str, int]] = []
    sums = [0]  # tokens of the conversation before each held turn, and after the last one
    again = repeated = 0  # system turns to repeat; held turns that are repeated
    for k, turn in enumerate(turns):
        room = budget - sum(t[2] for t in system[:again])
        if len(held) > repeated and sums[-1] - sums[0] + turn[2] > room:
            yield [t[:2] for t in (*system[:again], *held)], again + repeated
            again = len(system)
            room = budget - sum(t[2] for t in system) - turn[2]
            keep = max(bisect_left(sums, sums[-1] - max(0, min(history, room))), int(held[0] in system))
            held, sums = held[keep:], sums[keep:]
            repeated = len(held)
        if k == 0 and turn[0] == "system":
            system = [turn]
        held.append(turn)
        sums.append(sums[-1] + turn[2])
    if held:
        yield [t[:2] for t in (*system[:again], *held)], again + repeated


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format conversations (rows of conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns conv_id, window (from 0), text, context_turns (how many turns at its beginning are repeated) and loss (spans of
    characters in text that are targets). At most ``history`` tokens are repeated besides the system turn.

    Turns are ordered by turn, then role and text, null first; repeated rows are turns of their own. Null roles and texts
    count as empty; rows without conv_id are one conversation. A task holds one window at a time, however long the
    conversation is. ``tokenizer`` is the path of a byte-level BPE file (JSON), readable on every executor.
    """
    bound_batches(turns)
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            sized = ((r["role"] or "", r["text"] or "", TURN_TOKENS + len(encode(encoding, r["text"] or ""))) for r in own)
            for k, (held, repeated) in enumerate(windows(sized, budget, history)):
                text, spans = render(held)
                loss = [{"start": a, "end": b} for (role, _), (a, b) in zip(held[repeated:], spans[repeated:], strict=True) if role == "assistant"]
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": conv_id, "window": k, "text": text, "context_turns": repeated, "loss": loss}], schema=window_type)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    window_type = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("context_turns", pa.int64()), ("loss", pa.list_(span))])
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(write, _WINDOW)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their windows, to prove that nothing was lost or is a target twice.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role, newline, text and newline of each turn), loss_chars
    and loss_sha256 (of all text under the loss mask, unescaped), and formatted_chars (of all windows).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        names = [part.split()[0] for part in _DIGEST.split(", ")]
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for window in own:
                for role, text in parse(window["text"])[window["context_turns"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    target = unescape(window["text"][span["start"]:span["end"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
                chars += len(window["text"])
            values = (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(values, types, strict=True)], names=names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, _DIGEST)
