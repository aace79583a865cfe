"""Removal of lines that many documents repeat, with line counts kept in levelled runs.

Documents arrive in batches. Each batch is reduced to its distinct line keys with the number of documents that hold
them; keys already known to be repeated often enough are left out by an anti-join, and the rest is written as a new
sorted run. When a level holds several runs, they are merged into one run of the next level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import bound_batches, broadcast_if_small, read_table
from strata.session import shared_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column, min_chars: int = 1) -> Column:
    """A 64-bit key for each line of a text, in order; null for lines shorter than ``min_chars`` when stripped.

    Lines are compared without the white space at their ends and without regard to the case of A-Z.
    """
    stripped = lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), "\n", -1)
    return F.transform(lines, lambda line: F.when(F.length(stripped(line)) >= min_chars, F.xxhash64(stripped(line))))


class LineRuns:
    """Counts of documents per line key, in sorted runs of growing size in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, fan_in: int = 3):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.folder = f"{shared_dir(spark)}/line-runs-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("line_key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def counts(self) -> DataFrame:
        """All keys with their number of documents so far."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.createDataFrame([], "line_key long, n_docs long")
        return self.spark.read.schema("line_key long, n_docs long").parquet(*paths).groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"))

    def repeated(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents."""
        return self.counts().where(F.col("n_docs") >= self.min_docs).select("line_key")

    def add(self, keys: DataFrame) -> None:
        """Count the documents of a batch, given as rows with an array ``line_keys``."""
        counts = keys.select(F.explode(F.array_distinct("line_keys")).alias("line_key")).where("line_key is not null").groupBy(
            "line_key").agg(F.count("*").alias("n_docs"))
        if any(self.levels):
            counts = counts.join(broadcast_if_small(self.repeated()), "line_key", "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            merged = self.spark.read.parquet(*self.levels[level]).groupBy("line_key").agg(F.sum("n_docs").alias("n_docs"))
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("dropped_lines").to_pylist(), strict=True):
            if places:
                gone = set(places)
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
            texts.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, type=pa.string()))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 3) -> DataFrame:
    """Remove every line that at least ``min_docs`` documents hold, from all of them.

    Returns the columns of ``docs`` with the remaining lines in ``text``, plus n_lines (before) and dropped_lines (the
    places of the removed lines, from 0; null if none). A null text has one line, and stays null. Every row counts as a
    document, also where a doc_id is repeated or null. Input columns named n_lines or dropped_lines are replaced.
    """
    bound_batches(docs)
    docs = docs.drop("n_lines", "dropped_lines").withColumn("text", F.col("text").cast("string"))
    runs = LineRuns(docs.sparkSession, min_docs)
    keyed = docs.select(F.col("doc_id").alias("_line_doc"), F.xxhash64("text").alias("_line_text"),
                        line_keys(F.col("text"), min_chars).alias("line_keys"))
    for k in range(batches):
        runs.add(keyed.where(F.pmod(F.xxhash64("_line_doc", "_line_text"), F.lit(batches)) == k))
    places = keyed.select("_line_doc", "_line_text", F.posexplode("line_keys").alias("place", "line_key")).join(
        broadcast_if_small(runs.repeated()), "line_key").groupBy("_line_doc", "_line_text").agg(
        F.collect_set("place").alias("dropped_lines"))
    row = F.col("row")  # apart from the columns of the other side, whatever the names of its own
    marked = docs.select(F.struct("*").alias("row")).join(
        places, row["doc_id"].eqNullSafe(F.col("_line_doc")) & (F.xxhash64(row["text"]) == F.col("_line_text")), "left").select(
        *(row[c].alias(c) for c in docs.columns), F.size(F.split(F.coalesce(row["text"], F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
        F.sort_array("dropped_lines").alias("dropped_lines"))
    return marked.mapInArrow(_without, marked.schema)


def line_dedup_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """What line removal leaves of each document: lines before, lines dropped, and a digest of the kept text."""
    return drop_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", F.when(F.col("dropped_lines").isNull(), 0).otherwise(F.size("dropped_lines")).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
