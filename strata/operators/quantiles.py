"""Exact quantiles from value counts, by a distributed running sum.

A group's values are counted first, combined map-side. The counts are then range-partitioned by group and value, so a
group that holds most rows spans many partitions; each partition sums its own part in order, and is shifted by what
earlier partitions hold of the group. Quantiles interpolate linearly between the order statistics at
``floor((n - 1)p)`` and ``ceil((n - 1)p)``, as NumPy's default and Spark's ``percentile`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage


def value_counts(df: DataFrame, keys: Sequence[str], value: str, nulls: bool = False) -> DataFrame:
    """``(keys..., _v, _c)``: how often each value occurs in its group; stored, as several passes read it.

    NULLs are left out unless ``nulls`` is set; they must be left out before quantiles are taken."""
    vals = df.select(*keys, F.col(value).cast("double").alias("_v"))
    if not nulls:
        vals = vals.filter(F.col("_v").isNotNull())
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return cut_lineage(counts.repartitionByRange(parts, *keys, "_v").withColumn("_pid", F.spark_partition_id()))


def running_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(_g, _v, _c, _end, n)`` of a table made by ``value_counts``: the group's keys as a struct, and for each value how
    many of the group's rows are no larger and how many rows it has."""
    # Groups are compared as structs, so that a NULL key is a group like any other.
    counts = counts.select(F.struct(*keys, F.lit(0).alias("_all")).alias("_g"), "_v", "_c", "_pid")
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy("_g", "_pid").agg(F.sum("_c").alias("_part")).select(
        "_g", "_pid", F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_off"),
        F.sum("_part").over(Window.partitionBy("_g")).alias("n"))
    upto = Window.partitionBy("_g", "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("_sum", F.sum("_c").over(upto)).join(slices, ["_g", "_pid"])
    return placed.select("_g", "_v", "_c", (F.col("_off") + F.col("_sum")).alias("_end"), "n")


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``(keys..., p, q, n)`` of the groups in a table made by ``value_counts``."""
    keys = list(keys)
    at = (F.col("n") - 1).cast("double") * F.col("p")
    holds = lambda rank: (F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end"))
    cells = running_counts(counts, keys).withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs]))).withColumns(
        {"_low": holds(F.floor(at)), "_high": holds(F.ceil(at)), "_frac": at - F.floor(at)}).filter("_low or _high")
    low, high = F.max(F.when(F.col("_low"), F.col("_v"))), F.max(F.when(F.col("_high"), F.col("_v")))
    return cells.groupBy("_g", "p", "n", "_frac").agg(low.alias("_a"), high.alias("_b")).select(
        *[F.col(f"_g.{k}").alias(k) for k in keys], "p", (F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a"))).alias("q"), "n")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """``(keys..., p, q, n)`` for every group with at least one non-NULL value; ``df`` is read once."""
    return quantiles_of_counts(value_counts(df, list(keys), value), keys, probs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``(keys..., name)`` per group: the interpolated median."""
    return exact_quantiles(df, keys, value, [0.5]).select(*keys, F.col("q").alias(name))


def group_quantile_columns(df: DataFrame, keys: Sequence[str], value: str, named: dict[str, float]) -> DataFrame:
    """One row per group with one column per named quantile, e.g. ``{"q1": 0.25, "median": 0.5}``."""
    q = exact_quantiles(df, keys, value, sorted(set(named.values())))
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
                                  for name, p in named.items()])


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Interpolated median of each column over all rows, computed together in one long-form pass and
    returned as driver-side numbers (one per column)."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_x"))
                                for c in columns])).alias("_cell")
    long = df.select(cells).select("_cell._col", "_cell._x")
    found = {r["_col"]: r["median"] for r in exact_median(long, ["_col"], "_x").collect()}
    return {c: found.get(c) for c in columns}


def median_of(df: DataFrame, value: str):
    """Literal Column holding the interpolated median of a whole column (NULL when it is empty)."""
    return F.lit(column_medians(df, [value])[value]).cast("double")
