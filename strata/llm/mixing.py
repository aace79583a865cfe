"""Mixing of sources to target weights, with a limit on how often a source is repeated.

Capped water-filling sets the words wanted from each source. A source then gives whole repetitions of all its documents,
and a last, fractional one: its documents in a seeded random order until the target is met.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.tables import read_table
from strata.session import cut_lineage

_WORDS = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]"
#: Groups that a source's seeded order is divided into, to find the place where its fractional repetition ends.
_GROUPS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))), F.lit(0)).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most_epochs: float = 2.0) -> list[float]:
    """Share ``total`` in proportion to ``weights``, but give none more than ``most_epochs`` times its size.

    What a clamped source can't take is shared again by weight among the others until no target is above its limit. If
    all sources together can't take the total, each gets its limit.
    """
    limits = [most_epochs * size for size in sizes]
    clamped = [limit <= 0 for limit in limits]
    while True:
        left = total - sum(limit for limit, full in zip(limits, clamped, strict=True) if full)
        weight = sum(w for w, full in zip(weights, clamped, strict=True) if not full)
        shares = [limit if full else left * w / weight for limit, full, w in zip(limits, clamped, weights, strict=True)]
        over = [not full and share > limit for share, limit, full in zip(shares, limits, clamped, strict=True)]
        if not any(over):
            return shares
        clamped = [a or b for a, b in zip(clamped, over, strict=True)]


def _alternating(place: int) -> float:
    return (3.0, 1.0, 2.0)[place % 3]


def mixture(docs: DataFrame, share: float = 1.5, most_epochs: float = 2.0, weight: Callable[[int], float] = _alternating,
            seed: int = 17) -> DataFrame:
    """Decide how many words of each document go into a mixture of ``share`` times all words.

    ``weight`` gives a source's weight by its place in code-point order, a null source last. Adds the columns size
    (words of the text, 0 for null), source_size and target (of its source), and taken: the words that the mixture
    takes from the document, repeats counted. A source's taken words add up to its target but for rounding. Rows that
    are equal in doc_id and text share the end of a fractional repetition. Reruns agree.

    Input columns with the names of added ones are replaced; all others come back as they are, whatever their names.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "taken")
    size, order = word_count(F.col("text").cast("string")), F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    sized = docs.select("source", order.alias("place"), size.alias("size"))
    group = F.shiftrightunsigned(F.col("place").bitwiseXOR(F.lit(-2**63)), 64 - int(math.log2(_GROUPS)))
    groups = cut_lineage(sized.groupBy("source", group.alias("part")).agg(F.sum("size").alias("size")))
    sources = groups.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"]))

    sizes = [r["size"] for r in sources]
    targets = fill_targets(sizes, [weight(k) for k in range(len(sources))], share * sum(sizes), most_epochs)
    plan = [(r["source"], r["size"], float(target), *(divmod(round(target), r["size"]) if r["size"] else (0, 0)))
            for r, target in zip(sources, targets, strict=True)]
    plan = F.broadcast(spark.createDataFrame(plan, T.StructType([
        T.StructField(n, t()) for n, t in (("_mix_source", T.StringType), ("source_size", T.LongType), ("target", T.DoubleType),
                                           ("_epochs", T.LongType), ("_rest", T.LongType))])))

    # The fractional repetition ends in one group of each source, and there at one place.
    def reached(by: DataFrame, column: str) -> DataFrame:
        before = F.sum("size").over(Window.partitionBy("_mix_source").orderBy(column)) - F.col("size")
        return by.withColumn("before", before).where("before <= _rest and before + size > _rest")

    part = reached(groups.join(plan.drop("source_size"), F.col("source").eqNullSafe(F.col("_mix_source"))), "part").select(
        F.col("source").alias("_mix_source"), F.col("part").alias("_part"), (F.col("_rest") - F.col("before")).alias("_rest"))
    by_place = sized.join(F.broadcast(part), F.col("source").eqNullSafe(F.col("_mix_source")) & (group == F.col("_part"))).groupBy(
        "_mix_source", "_rest", "place").agg(F.sum("size").alias("size"))
    ends = reached(by_place, "place").select(
        F.col("_mix_source").alias("_end_source"), F.col("place").alias("_end"), ((F.col("_rest") - F.col("before")) / F.col("size")).alias("_part_of_end"))
    ends = F.broadcast(ends)

    place = F.col("_place")
    rows = docs.select(F.struct("*").alias("row"), "source", size.alias("size"), order.alias("_place")).join(plan, F.col("source").eqNullSafe(F.col("_mix_source")), "left").join(
        ends, F.col("source").eqNullSafe(F.col("_end_source")), "left")
    extra = F.when(place < F.col("_end"), F.col("size")).when(place == F.col("_end"), F.round(F.col("size") * F.col("_part_of_end"))).otherwise(0)
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns), "size", "source_size", "target",
                       (F.col("_epochs") * F.col("size") + extra).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of a mixture: ``docs`` with each row repeated as often as the mixture takes it.

    A document that is taken in part ends after the last word taken, and is otherwise unchanged. Documents without words
    appear once. ``options`` are those of :func:`mixture`.
    """
    found = mixture(docs.select(F.struct("*").alias("document"), "doc_id", "text", "source"), **options)
    copies = F.when(F.col("size") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.filter(
        F.transform(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))),
                    lambda k: F.least("size", F.col("taken") - k * F.col("size"))), lambda words: words > 0))
    words = F.regexp_extract_all("text", F.lit(f"{_SPACE}*+{_WORDS}"), F.lit(0))  # each with the white space before it
    part = F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")
    rows = found.withColumn("words", F.explode(copies))
    text = F.when(F.col("words") < F.col("size"), part).otherwise(F.col("text"))
    return rows.select(*((text if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mixture of the sources takes from each document."""
    return mixture(read_table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
