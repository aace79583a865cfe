"""Cleaning operators: medians as fills, rare-level collapsing and first-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs with the exact interpolated median of each column over all rows.

    The medians of all columns are found in one pass (see ``strata.operators.quantiles``) and enter the plan
    as literals, so the fill itself is a narrow projection."""
    from strata.operators.quantiles import column_medians
    medians = column_medians(df, columns)
    fills = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast(df.schema[c].dataType)) for c in columns}
    return df.withColumns(fills)


def dedupe_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key by an explicit order (ascending)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(o) if isinstance(o, str) else o for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def collapse_rare(df: DataFrame, column: str, k: int, other: str = "other", within: Sequence[str] = ()) -> DataFrame:
    """Keep the ``k`` most frequent values of ``column`` (ties by value ascending) and relabel the rest."""
    counts = df.groupBy(*within, column).agg(F.count(F.lit(1)).alias("_n"))
    if within:
        w = Window.partitionBy(*within).orderBy(F.desc("_n"), F.asc(column))
        top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    else:
        # A global top-k keeps k rows per partition before its single merge, however many values there are.
        top = counts.orderBy(F.desc("_n"), F.asc(column)).limit(k)
    keep = top.select(*within, column, F.lit(True).alias("_keep"))
    joined = df.join(keep, on=[*within, column], how="left")
    return joined.withColumn(column, F.when(F.col("_keep"), F.col(column)).otherwise(F.lit(other))).drop("_keep")
