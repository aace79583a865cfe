"""MinHash fingerprints of texts, their likeness, and the groups of similar documents that signature bands find."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.near_dedup import bucket_links
from strata.llm.shingles import Permutations, band_keys, set_hashes, shingle_hashes
from strata.llm.tables import bound_batches, small_batches
from strata.session import cut_lineage

#: Minima in a fingerprint; each takes eight hexadecimal digits.
MINIMA = 128
#: Minima in a signature for the search of similar documents, of which two bits each are kept, in words of 64 bits.
SIGNATURE = 1024
WORDS = SIGNATURE // 32
#: Two texts at the threshold of 0.75 share none of 24 bands of 4 minima once in 9,000 pairs.
BANDS, BAND_ROWS = 24, 4
#: Four standard deviations of the similarity that a signature estimates.
MARGIN = 0.065


def _as_text(minima: np.ndarray) -> pa.Array:
    digits = minima.astype(">u4").tobytes().hex()
    step = 8 * minima.shape[1]
    return pa.array([digits[k:k + step] for k in range(0, len(digits), step)], type=pa.string())


def add_fingerprints(rows: DataFrame, texts: Sequence[str] = ("text",), compare: Sequence[tuple[str, str]] = (),
                     width: int = 5) -> DataFrame:
    """Replace text columns by their fingerprints, and add the likeness of pairs of them.

    Each column in ``texts`` becomes ``<name>_fingerprint``; each pair ``(a, b)`` in ``compare`` adds ``near_<b>``,
    the share of equal minima, which estimates the Jaccard similarity of the two texts' ``width``-word shingles.
    Equal texts have equal fingerprints. Null counts as empty, and texts without words are all alike. Other columns
    are passed through.
    """
    bound_batches(rows)
    rest = [c for c in rows.columns if c not in texts]
    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in rest]
                       + [f"`{c}_fingerprint` string" for c in texts] + [f"`near_{b}` double" for _, b in compare])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutations = Permutations(MINIMA)
        for batch in small_batches(batches):
            # A text that stands in several columns or rows of a batch is sketched once.
            distinct = pa.chunked_array([batch.column(c) for c in texts], pa.string()).combine_chunks().fill_null("").dictionary_encode()
            sketches = permutations.minima(*shingle_hashes(distinct.dictionary, width))
            places = distinct.indices.to_numpy().reshape(len(texts), -1)
            minima = {c: sketches[rows] for c, rows in zip(texts, places, strict=True)}
            near = [pa.array((minima[a] == minima[b]).mean(axis=1)) for a, b in compare]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *map(_as_text, minima.values()), *near],
                names=[*rest, *(f"{c}_fingerprint" for c in texts), *(f"near_{b}" for _, b in compare)])

    return rows.select(*rest, *(F.col(c).cast("string").alias(c) for c in texts)).mapInArrow(sketch, schema)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    permutations = Permutations(SIGNATURE)
    places = np.arange(0, 64, 2, dtype=np.uint64)
    for batch in small_batches(batches):
        hashes, counts = shingle_hashes(batch.column("text"), width)
        minima = permutations.minima(hashes, counts)
        sizes, sums = set_hashes(hashes, counts)
        packed = ((minima & np.uint32(3)).astype(np.uint64).reshape(-1, WORDS, 32) << places).sum(axis=2, dtype=np.uint64)
        bits = pa.StructArray.from_arrays([np.ascontiguousarray(column) for column in packed.view(np.int64).T], [f"b{k}" for k in range(WORDS)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *map(pa.array, sums), band_keys(minima, BANDS, BAND_ROWS), bits],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])


def _likely(a: Column, b: Column, percent: int) -> Column:
    """Whether the sizes and signatures of two texts allow the wanted similarity."""
    sizes = F.least(a.n_shingles, b.n_shingles) * 100 >= F.greatest(a.n_shingles, b.n_shingles) * percent
    differ = (a.bits[f"b{k}"].bitwiseXOR(b.bits[f"b{k}"]) for k in range(WORDS))
    either = (x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)) for x in differ)
    unequal = reduce(lambda x, y: x + y, map(F.bit_count, either))
    # A quarter of the unequal minima agree in both bits.
    return sizes & (1 - unequal * F.lit(4 / (3 * SIGNATURE)) >= percent / 100 - MARGIN)


def similar_groups(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Groups of similar documents, as ``(id, component)`` with the group's smallest doc_id in component.

    Documents that share a band of their signatures are compared, and linked if the Jaccard similarity of their full sets of
    ``width``-word shingles is ``percent`` or more; a chain of links makes a group. The smallest doc_id of a group has no row of its own,
    nor have documents without a link, rows without doc_id and texts without words. Rows that share a doc_id are one document. Other columns are ignored.
    """
    bound_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(docs.mapInArrow(
        lambda batches: _signatures(batches, width),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
        f"bits struct<{', '.join(f'b{k}: long' for k in range(WORDS))}>"))
    _, groups, more = bucket_links(docs, sketches, percent, width, _likely)
    return connected_components(groups.union(more.select("a", "b"))).where("id != component")
