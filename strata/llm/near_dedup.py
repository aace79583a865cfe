"""Near-duplicate groups of documents by b-bit MinHash.

Each text's word shingles are reduced to minima under random hash functions. Runs of minima form band keys, and
texts that share a key are candidates. The low bit of every minimum is packed into a short signature: the share of
equal bits, corrected for chance collisions, estimates the similarity and discards hopeless candidates
without their texts. What remains is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import Permutations, band_keys, set_hashes, shingle_hashes, shingle_sets
from strata.llm.tables import bound_batches, broadcast_if_small, in_few_tasks, read_table, small_batches
from strata.session import cut_lineage

#: Two texts at the threshold of 0.75 share none of 36 bands of 4 minima once in 850,000 pairs.
BANDS, BAND_ROWS = 36, 4
#: Minima in a signature, and the words of 64 bits that hold the low bit of each.
MINIMA = 1536
WORDS = MINIMA // 64
#: A signature's estimate is within this distance of the true similarity but for one pair in some ten thousands.
MARGIN = 0.067


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    permutations = Permutations(MINIMA)
    places = np.arange(64, dtype=np.uint64)
    for batch in small_batches(batches):
        hashes, counts = shingle_hashes(batch.column("text"), width)
        minima = permutations.minima(hashes, counts)
        sizes, sums = set_hashes(hashes, counts)
        packed = ((minima & np.uint32(1)).astype(np.uint64).reshape(-1, WORDS, 64) << places).sum(axis=2, dtype=np.uint64)
        bits = pa.StructArray.from_arrays([np.ascontiguousarray(column) for column in packed.view(np.int64).T], [f"b{k}" for k in range(WORDS)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *map(pa.array, sums), band_keys(minima, BANDS, BAND_ROWS), bits],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the size and two hashes of its shingle set, its band keys and its bits."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _signatures(batches, width),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
        f"bits struct<{', '.join(f'b{k}: long' for k in range(WORDS))}>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures: half of the unequal minima agree in their low bit."""
    unequal = reduce(lambda x, y: x + y, (F.bit_count(a[f"b{k}"].bitwiseXOR(b[f"b{k}"])) for k in range(WORDS)))
    return 1 - unequal * F.lit(2.0 / MINIMA)


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        linked, found = [], []
        for a, b in zip(shingle_sets(batch.column("text_a"), width), shingle_sets(batch.column("text_b"), width), strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            either = len(a) + len(b) - both
            linked.append(both > 0 and 100 * both >= percent * either)
            found.append(both / max(1, either))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, type=pa.float64())],
                                         names=["a", "b", "jaccard"]).filter(pa.array(linked, type=pa.bool_()))


def _likely(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches (n_shingles, bits) may belong to texts that are similar enough."""
    sizes = F.least(a.n_shingles, b.n_shingles) * 100 >= F.greatest(a.n_shingles, b.n_shingles) * percent
    return sizes & (estimated_similarity(a.bits, b.bits) >= percent / 100 - MARGIN)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough, with their Jaccard similarity."""
    pairs = in_few_tasks(cut_lineage(pairs))
    needed = in_few_tasks(cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    texts = docs.join(broadcast_if_small(needed), "doc_id", "left_semi")
    return pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").select(
        "a", "b", "text_a", "text_b").mapInArrow(lambda batches: _confirm(batches, width, percent), "a long, b long, jaccard double")


def bucket_links(docs: DataFrame, sketches: DataFrame, percent: int, width: int,
                 likely: Callable[[Column, Column, int], Column] = _likely) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links ``(a, b, jaccard)`` of a first round, the groups that they form, and the links that are still missing.

    Texts with equal sets are compared once. Within a bucket, every text is first compared with the bucket's
    smallest doc_id only; a second round compares the texts that are still in different groups. Together the
    rounds cover each pair that could join two groups, without listing the pairs inside a group of copies.

    ``sketches`` has doc_id, n_shingles, set_a, set_b, bands and bits; ``likely`` tells from the sizes and bits of two
    of them whether their texts are worth a comparison.
    """
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    same = in_few_tasks(cut_lineage(filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("class_id"))))
    firsts = filled.join(same, ["set_a", "set_b", "n_shingles"])
    copies = firsts.where("doc_id != class_id").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"), F.lit(1.0).alias("jaccard"))

    entries = firsts.where("doc_id = class_id").select(F.explode("bands").alias("band"), "doc_id")
    shared = entries.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader != last")
    buckets = in_few_tasks(cut_lineage(entries.join(shared.select("band", "leader"), "band")))
    # Most texts share no band with another one; only the signatures of those that do are stored again and shuffled.
    members = in_few_tasks(cut_lineage(buckets.select("doc_id").distinct()))
    distinct = in_few_tasks(cut_lineage(filled.join(broadcast_if_small(members), "doc_id", "left_semi").join(
        same, ["set_a", "set_b", "n_shingles"]).where("doc_id = class_id").select("doc_id", "n_shingles", "bands", "bits")))
    sketch = F.struct("n_shingles", "bits")
    first_round = buckets.where("doc_id != leader").select("leader", "doc_id").distinct().join(
        distinct.select("doc_id", sketch.alias("own")), "doc_id").join(
        distinct.select(F.col("doc_id").alias("leader"), sketch.alias("of_leader")), "leader").where(
        likely(F.col("own"), F.col("of_leader"), percent)).select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    links = in_few_tasks(cut_lineage(_confirmed(first_round, docs, width, percent)))
    groups = connected_components(links.select("a", "b"))

    grouped = buckets.where("doc_id != leader").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    spread = grouped.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main != last")
    grouped = in_few_tasks(cut_lineage(grouped.join(spread.select("band", "main"), "band").join(
        distinct.select("doc_id", "bands", sketch.alias("own")), "doc_id")))
    x, y = grouped.where("component != main").alias("x"), grouped.alias("y")
    # A pair that shares several buckets is taken from the first of them.
    first_shared = F.array_intersect("x.bands", "y.bands")[0] == F.col("x.band")
    second_round = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
                          & likely(F.col("x.own"), F.col("y.own"), percent) & first_shared).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    more = _confirmed(second_round, docs, width, percent)
    return links, groups, more.union(copies)


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its set), component_id (the smallest doc_id
    that a chain of links reaches) and kept (whether that is the row's own).

    Texts that are null or have no words are linked with nothing. Rows that share a doc_id are one document.
    A row without doc_id is linked with nothing, and has a null component_id and is kept. Other columns are ignored.
    """
    bound_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(signatures(docs, width))
    _, groups, more = bucket_links(docs, sketches, percent, width)
    # The groups stand for the links of the first round, and are nearly components already.
    found = connected_components(groups.union(more.select("a", "b")))
    return sketches.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """``docs`` without the near-duplicates of documents with a smaller doc_id.

    Of rows that share a doc_id, one stays; all rows without doc_id stay. Columns and texts are unchanged.
    """
    kept = near_duplicates(docs, percent, width).where("kept and doc_id is not null").select(
        F.col("doc_id").alias("kept_id")).distinct()
    order = Window.partitionBy("kept_id").orderBy(F.col("row.text").asc_nulls_last())
    known = docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id") == F.col("kept_id")).withColumn("copy_row", F.row_number().over(order))
    return known.where("copy_row = 1").select(*(F.col("row")[c].alias(c) for c in docs.columns)).union(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
