"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton holds every substring of a sample of its text. A text is read by all of them: each
follows it as far as its sample has such a phrase, then begins a new phrase. The language that needs the fewest phrases,
in proportion to what it needs for text of its own, wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import bound_batches, read_table, small_batches

#: The sample of a language: so many documents at most, and so many characters from each.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 120
#: Letters have a symbol of their own from the most frequent on until they make up this share of the samples, as far as a
#: byte can tell them apart; rarer ones share the other symbols.
OWN_SHARE, SHARED = 0.9995, 15
MOST_LETTERS = 255 - SHARED - 1
#: Texts are parsed in blocks of so many characters, side by side.
BLOCK = 512
#: The label of texts without letters.
UNDETERMINED = "und"


class SuffixAutomaton:
    """All substrings of a sequence of symbols, as a dense table of transitions; state 0 is the start and also says that
    there is no transition."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        steps: list[dict[int, int]] = [{}]
        length, link, last = [0], [-1], 0
        for c in symbols.tolist():
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in steps[p]:
                steps[p][c] = new
                p = link[p]
            if p >= 0:
                q = steps[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(steps)
                    steps.append(dict(steps[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    link[q] = link[new] = copy
                    while p >= 0 and steps[p].get(c) == q:
                        steps[p][c] = copy
                        p = link[p]
            last = new
        self.table = np.zeros((len(steps), alphabet), dtype=np.int32)
        for state, found in enumerate(steps):
            self.table[state, list(found)] = list(found.values())

    def phrases(self, lanes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases needed for each row of ``lanes``, whose rows are sorted by falling length."""
        state, count = np.zeros(len(lanes), dtype=np.int32), np.ones(len(lanes), dtype=np.int64)
        start = self.table[0]
        for k in range(lanes.shape[1]):
            n = int(np.searchsorted(-lengths, -k, side="left"))  # rows longer than k
            if not n:
                break
            symbol = lanes[:n, k]
            to = self.table[state[:n], symbol]
            stuck = to == 0
            count[:n] += stuck
            state[:n] = np.where(stuck, start[symbol], to)
        return count


class LanguageModel:
    """Automata of all languages over one alphabet, from ``samples``: pairs of a language and a text of it."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        letters = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
        ranked = sorted(letters.items(), key=lambda x: (-x[1], x[0]))
        enough = int(np.searchsorted(np.cumsum([n for _, n in ranked]), OWN_SHARE * letters.total())) + 1 if ranked else 0
        own_letters = min(enough, len(ranked), MOST_LETTERS)
        points = np.arange(0x110000, dtype=np.int32)
        alphabetic = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
        self.symbols = np.where(alphabetic, 1 + own_letters + points % SHARED, 0).astype(np.uint8)
        for k, (letter, _) in enumerate(ranked[:own_letters]):
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.symbols[ord(form)] = 1 + k
        self.languages = sorted({language for language, _ in samples})
        self.automata, self.usual = [], []
        for language in self.languages:
            own = [text for of, text in samples if of == language]
            kept = own[:max(1, len(own) * 9 // 10)]
            automaton = SuffixAutomaton(self.encode(" ".join(kept)), 1 + own_letters + SHARED)
            self.automata.append(automaton)
            test = self.encode(" ".join(own[len(kept):] or own))
            self.usual.append(float(self._phrases(automaton, [test])[0]) / max(1, len(test)))

    def encode(self, text: str) -> np.ndarray:
        """Letters of a text without regard to case, with one gap between words."""
        symbols = self.symbols[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
        keep = symbols > 0
        keep[1:] |= symbols[:-1] > 0
        if len(keep):
            keep[0] = symbols[0] > 0
        return symbols[keep]

    @staticmethod
    def _blocks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(t) for t in texts])
        counts = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), counts)
        lanes = np.zeros((int(counts.sum()), BLOCK), dtype=np.uint8)
        of_lane = np.full(len(lanes), BLOCK)
        at = 0
        for text, n in zip(texts, counts.tolist(), strict=True):
            if n:
                lanes[at:at + n].reshape(-1)[:len(text)] = text
                of_lane[at + n - 1] = len(text) - BLOCK * (n - 1)
                at += n
        order = np.argsort(-of_lane, kind="stable")
        return lanes[order], of_lane[order], owner[order]

    def _phrases(self, automaton: SuffixAutomaton, texts: list[np.ndarray]) -> np.ndarray:
        lanes, lengths, owner = self._blocks(texts)
        return np.bincount(owner, automaton.phrases(lanes, lengths), minlength=len(texts))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how clearly it leads the next one, from 0 to 1."""
        encoded = [self.encode(text) for text in texts]
        lanes, lengths, owner = self._blocks(encoded)
        needed = np.array([np.bincount(owner, a.phrases(lanes, lengths), minlength=len(texts)) / max(usual, 1e-9)
                           for a, usual in zip(self.automata, self.usual, strict=True)]) if self.automata else np.zeros((0, len(texts)))
        empty = np.array([not len(text) for text in encoded], dtype=bool)
        if not len(needed):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = needed.argmin(axis=0)
        ranked = np.sort(needed, axis=0)
        lead = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(ranked) > 1 else np.ones(len(texts))
        return [UNDETERMINED if none else self.languages[k] for k, none in zip(best.tolist(), empty.tolist(), strict=True)], np.where(empty, 0, lead)


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(samples)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id; a null id isn't held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """Labelled text to learn from: ``sample_chars`` characters of at most ``sample_docs`` documents of each language.

    They are taken from anywhere in a document, so that what documents commonly begin with has no special weight."""
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - sample_chars + 1)).cast("int") + 1
    chosen = known.select("lang", "doc_id", F.substring("text", start, F.lit(sample_chars)).alias("text")).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= sample_docs)
    return tuple(sorted((r["lang"], r["text"]) for r in chosen.select("lang", "text").collect()))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """Predict the language of every whole text from its letters alone.

    Adds lang_pred (a language of ``samples``, or ``und`` for a text that is null or has no letter) and lang_score (how
    clearly the language leads the next one, 0 to 1) to the columns of ``docs``, replacing columns of these names.
    """
    bound_batches(docs)
    docs = docs.drop("lang_pred", "lang_score").withColumn("text", F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in small_batches(batches):
            languages, scores = model.predict([text.as_py() or "" for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, type=pa.string()), pa.array(scores, type=pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = docs.withColumns({"lang_pred": F.lit("").cast("string"), "lang_score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    return identify_languages(docs.select("doc_id", "text"), training_samples(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
