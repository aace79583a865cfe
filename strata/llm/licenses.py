"""Licence notices in texts: identifier tags and phrases found in one pass, and licence expressions evaluated.

An Aho-Corasick automaton finds all notice phrases in a text's words at once. Where the words of a licence identifier tag
stand, the expression behind the tag is read from the original text, brought into postfix order by a shunting-yard parser
and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import bound_batches, read_table

#: Phrases that are counted, with their labels.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Phrases that only add a label.
HINTS = {
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "mozilla public license": "mpl",
    "creative commons attribution": "cc-by", "creative commons zero": "cc0", "public domain": "public-domain",
}
_TAG = "spdx license identifier"

#: How much a licence restricts the use of a text, from 0 (none) to 1 (no use), by the beginning of its name; the longest
#: matching beginning counts, and UNKNOWN where there is none.
RESTRICTIONS = {
    "0bsd": 0.0, "apache": 0.2, "bsd": 0.2, "cc-by": 0.2, "cc-by-nc": 0.8, "cc-by-nd": 0.8, "cc-by-sa": 0.4, "cc0": 0.0,
    "gpl": 0.6, "agpl": 0.7, "lgpl": 0.5, "isc": 0.2, "mit": 0.2, "mpl": 0.4, "public-domain": 0.0, "reserved": 1.0, "unlicense": 0.0,
}
UNKNOWN = 0.9
#: An exception to a licence takes away this share of its restriction.
EXCEPTION = 0.25

_STRENGTH = {"or": 1, "and": 2, "with": 3}
_LOWER = {c: " " for c in range(128)} | {c: chr(c) for c in (*range(0x30, 0x3A), *range(0x61, 0x7B))} | {c: chr(c + 32) for c in range(0x41, 0x5B)}
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")


def restriction(name: str) -> float:
    return next((RESTRICTIONS[name[:k]] for k in range(len(name), 0, -1) if name[:k] in RESTRICTIONS), UNKNOWN)


def postfix(expression: str) -> list[str]:
    """The longest valid expression that a line begins with, operators after their operands; none gives an empty list.

    ``with`` binds more tightly than ``and``, and that more than ``or``. Names and operators are lower-cased.
    """
    output, waiting, operand, opened, at = [], [], True, 0, 0
    valid, rest = 0, []  # the longest valid expression: so much of the output, and the operators then waiting
    for found in _TOKEN.finditer(expression):
        token = found[0].lower()
        if expression[at:found.start()].strip():
            break
        at = found.end()
        if token == "(" and operand:
            waiting.append(token)
            opened += 1
        elif token == ")" and not operand and opened:
            opened -= 1
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        elif token in _STRENGTH and not operand:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand = True
        elif token not in _STRENGTH and token not in "()" and operand:
            output.append(token)
            operand = False
        else:
            break
        if not operand and not opened:
            valid, rest = len(output), waiting[::-1]
    return output[:valid] + rest


def evaluate(expression: list[str]) -> tuple[set[str], float]:
    """Licences named in a postfix expression, and its restriction: ``or`` leaves the choice of the freer side, ``and``
    asks for both, and an exception behind ``with`` softens its licence."""
    stack: list[tuple[set[str], float]] = []
    for token in expression:
        if token in _STRENGTH:
            (right, b), (left, a) = stack.pop(), stack.pop()
            stack.append({"or": (left | right, min(a, b)), "and": (left | right, max(a, b)), "with": (left, a * (1 - EXCEPTION))}[token])
        else:
            stack.append(({token}, restriction(token)))
    return stack[0] if stack else (set(), 0.0)


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for phrase in phrases:
        machine.add_word(f" {phrase} ", phrase)
    machine.make_automaton()
    return machine


def scan(text: str, notices: Mapping[str, str] = NOTICES, hints: Mapping[str, str] = HINTS) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = [w for w in text.translate(_LOWER).split(" ") if w]
    line = f" {' '.join(words)} "
    places, base, more, tagged = [], set(), set(), False
    at = index = 0
    for end, phrase in _automaton((*notices, *hints, _TAG)).iter(line):
        start = end - len(phrase) - 1
        index += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        if phrase in notices:
            places.append(index)
            base.add(notices[phrase])
        if phrase in hints:
            more.add(hints[phrase])
        tagged |= phrase == _TAG
    score = max(map(restriction, base | more), default=0.0)
    if tagged:
        for found in _EXPRESSION.finditer(text):
            names, limits = evaluate(postfix(found[1]))
            more |= names
            score = max(score, limits)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | more)), score)


_FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every document.

    Words are runs of digits, letters and non-ASCII characters, lower-cased in A-Z. Returns per row of ``docs``: doc_id;
    n_words; n_base (places where a phrase of NOTICES stands) with the first and last of them as word numbers from 0, null
    if none; base_labels (their labels); labels (also those of HINTS and of licence expressions behind identifier tags),
    both distinct, sorted and joined by commas; and score, how much the strictest notice restricts the text's use, from 0
    (no notice, or none that restricts) to 1. Null texts count as empty. Other columns are ignored.
    """
    bound_batches(docs)
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(scan(text.as_py() or "") for text in batch.column("text")), strict=True) if batch.num_rows else [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True))],
                                             names=["doc_id", *(part.split()[0] for part in _FOUND.split(", "))])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, {_FOUND}")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
