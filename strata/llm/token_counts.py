"""Token counts of a BPE vocabulary with word ends, by a finite-state transducer compiled from its merges.

The transducer reads a word letter by letter. A state holds what can still matter for later letters: the end of the word
read so far that may begin a token, and for each place in it the last token before that place. A transition is annotated
with the tokens it adds, once for a word that goes on and once for a word that ends there. States are made when they are
first reached, so that only the part of the automaton that texts use is compiled.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import bound_batches, read_table
from strata.llm.vocabularies import byte_letters

#: Compiled states and remembered words are dropped beyond these numbers, and compiled again as needed.
MOST_STATES, MOST_WORDS = 250_000, 400_000
#: Texts are counted in blocks of this many characters.
BLOCK_CHARS = 1 << 16

_GAP = " \t\n\r"
_END = "</w>"


class _State(dict):
    """Transitions by letter: the next state, the tokens added, and those added if the word ends with the letter."""

    __slots__ = ("ends", "machine", "tail")

    def __missing__(self, letter: str) -> tuple[_State, int, int]:
        found = self[letter] = self.machine.transition(self, letter)
        return found


class TokenTransducer:
    """Counts the tokens that a vocabulary file's BPE model gives, for a file in the JSON format of the tokenizers
    library whose words are lower-cased, cut by its split pattern and closed by a word end."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.tokens = set(spec["model"]["vocab"])
        plain = [t.removesuffix(_END) for t in self.tokens]
        self.beginnings = {t[:k] for t in plain for k in range(1, len(t))} | {""}
        self.letters = byte_letters()
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.made = {"".join(pair): (k, pair) for k, pair in enumerate(merges)}
        self.known: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state("", ((None, 0),))

    def _state(self, tail: str, ends: tuple) -> _State:
        found = self.states.get((tail, ends))
        if found is None:
            found = self.states[tail, ends] = _State()
            found.tail, found.ends, found.machine = tail, ends, self
        return found

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether BPE leaves two tokens as they are when they stand side by side."""
        # Their merges are undone from the last to the first. At each moment, the parts that touch must not have been
        # merged with each other before the next merge within a token; of equal merges, BPE takes the left one first.
        before = len(self.ranks)
        while self.ranks.get((a, b), before) >= before:
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                before, a = made_a[0], made_a[1][1]
            else:
                before, b = made_b[0] + 1, made_b[1][0]
        return False

    def _last_token(self, text: str, ends: tuple, close: str) -> tuple[str, int]:
        """The token that ends the word read so far, and the number of tokens up to it."""
        for k, end in enumerate(ends):
            if end and (token := text[k:] + close) in self.tokens and (end[0] is None or self._stay_apart(end[0], token)):
                return token, end[1] + 1
        raise ValueError(f"no token ends {text!r}")

    def transition(self, state: _State, letter: str) -> tuple[_State, int, int]:
        text, ends, final = state.tail, state.ends, 0
        symbols = [self.letters[b] for b in letter.encode("utf-8")]
        for k, symbol in enumerate(symbols):
            text += symbol
            if k == len(symbols) - 1:
                final = self._last_token(text, ends, _END)[1]
            ends = (*ends, self._last_token(text, ends, ""))
            open_ = [j for j in range(len(text) + 1) if text[j:] in self.beginnings]  # places where a token may begin
            ends = tuple(ends[j] if j in open_ else None for j in range(open_[0], len(ends)))
            text = text[open_[0]:]
        added = ends[-1][1]
        return self._state(text, tuple(end and (end[0], end[1] - added) for end in ends)), added, final

    def word(self, word: str) -> int:
        """Tokens of one word."""
        if len(self.states) > MOST_STATES:
            self._restart()
        state, total = self.start, 0
        for letter in word[:-1]:
            state, added, _ = state[letter]
            total += added
        return total + state[word[-1]][2]

    def count(self, text: str) -> int:
        """Tokens of a text that isn't cut inside a word."""
        total = 0
        for name in self.special:
            if name in text:
                parts = text.split(name)
                return len(parts) - 1 + sum(map(self.count, parts))
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known = self.known
        for word in self.words.findall(text.lower()):
            found = known.get(word)
            if found is None:
                if len(known) > MOST_WORDS:
                    known.clear()
                found = known[word] = self.word(word)
            total += found
        return total


class BlockMap(NamedTuple):
    """What a block of text does to the count, whatever stands before it: white space always leads to the start state,
    so only the characters up to the first gap and after the last one depend on the neighbours."""

    head: str
    count: int | None  # None: no gap, and all characters are in head
    tail: str


def block_map(machine: TokenTransducer, block: str) -> BlockMap:
    gaps = [k for c in _GAP if (k := block.find(c)) >= 0]
    if not gaps:
        return BlockMap(block, None, "")
    first, last = min(gaps), max(map(block.rfind, _GAP))
    return BlockMap(block[:first], machine.count(block[first:last]), block[last + 1:])


def joined(machine: TokenTransducer, a: BlockMap, b: BlockMap) -> BlockMap:
    """The map of two neighbouring blocks; this is associative, so blocks can be joined in any grouping."""
    if a.count is None:
        return BlockMap(a.head + b.head, b.count, b.tail)
    if b.count is None:
        return BlockMap(a.head, a.count, a.tail + b.head)
    return BlockMap(a.head, a.count + machine.count(a.tail + b.head) + b.count, b.tail)


def count_tokens(machine: TokenTransducer, text: str) -> int:
    """Tokens of a whole text, from the maps of its blocks."""
    if len(text) <= BLOCK_CHARS:
        return machine.count(text)
    maps = [block_map(machine, text[k:k + BLOCK_CHARS]) for k in range(0, len(text), BLOCK_CHARS)]
    while len(maps) > 1:  # neighbours are joined in rounds, so that a long run without gaps isn't copied for each block
        maps = [reduce(lambda a, b: joined(machine, a, b), maps[k:k + 2]) for k in range(0, len(maps), 2)]
    return machine.count(maps[0].head) + (maps[0].count or 0) + machine.count(maps[0].tail)


@lru_cache(maxsize=1)
def _transducer(path: str) -> TokenTransducer:
    return TokenTransducer(path)


def add_token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every document.

    ``tokenizer`` is the path of the vocabulary file, readable on every executor. Names of special tokens inside a text
    count as those tokens. Null texts count as empty. A row per row of ``docs``; its other columns are ignored.
    """
    bound_batches(docs)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducer(tokenizer)
        for batch in batches:
            counts = [count_tokens(machine, text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, type=pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document; the vocabulary's folder is in TOKENIZER_DIR."""
    return add_token_counts(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
