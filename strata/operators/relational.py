"""Lookups, enrichment joins, latest-record selection and top-k."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None, smallest: bool = False) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    Written as ``max_by`` over a struct, so the choice is combined map-side before the shuffle and a hot
    key never gathers its rows in one task.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    payload = F.struct(*[F.col(c) for c in columns])
    pick = F.min_by(payload, ordering) if smallest else F.max_by(payload, ordering)
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in columns])


def lookup(df: DataFrame, dim: DataFrame, keys: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Enrich with dimension attributes; unknown keys get NULLs. Join strategy is left to the planner."""
    return df.join(dim, on=keys, how=how)


#: A key is frequent if it holds more than one in so many rows; fewer keys than this can.
FREQUENT = 10_000


def lookup_frequent(df: DataFrame, table: DataFrame, keys: Sequence[str] | str, count: str) -> DataFrame:
    """Left join with a table of one row per key, whose column ``count`` says how many rows of ``df`` have the key.

    Frequent keys are found from the counts and broadcast, fewer than ``FREQUENT`` of them at any size of the data. Their
    rows, and those with a null key, are spread over the tasks of the join that looks up all others, so that no task holds
    more than a sliver of the rows because of one key. Columns of ``table`` are null where it lacks the key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [c for c in table.columns if c not in keys]
    key = F.struct(*keys)
    known = reduce(and_, (F.col(k).isNotNull() for k in keys))
    total = table.agg(F.sum(count).alias("_all"))
    marked = table.select(key.alias("_key"), F.struct(*values).alias("_found"), F.col(count).alias("_count")).crossJoin(F.broadcast(total))
    frequent = F.col("_count") * FREQUENT > F.col("_all")
    hot = marked.where(frequent).select(F.col("_key").alias("_hot_key"), F.col("_found").alias("_hot"))
    rest = marked.where(~frequent).select("_key", "_found", F.xxhash64("_key").alias("_slot"))
    placed = df.join(F.broadcast(hot), key == F.col("_hot_key"), "left").withColumn(
        "_place", F.when(F.col("_hot").isNull() & known, F.xxhash64(key)).otherwise(F.xxhash64(*df.columns)))
    found = F.coalesce("_hot", "_found")
    return placed.join(rest, (F.col("_place") == F.col("_slot")) & (key == F.col("_key")), "left").select(
        *df.columns, *(found[c].alias(c) for c in values))


def lookup_default(df: DataFrame, dim: DataFrame, keys: Sequence[str], value: str, default) -> DataFrame:
    """Two-key lookup of ``value`` with a fallback constant for missing rows or NULL values."""
    return df.join(dim.select(*keys, F.col(value).alias("_lk")), on=list(keys), how="left") \
        .withColumn(value, F.coalesce(F.col("_lk"), F.lit(default))).drop("_lk")


def lookup_strict(df: DataFrame, dim: DataFrame, key: str, fields: Sequence[str], dim_key: str | None = None,
                  message: str = "lookup key missing from dimension") -> DataFrame:
    """Lookup where an unknown key is an error raised inside the output columns."""
    dim_key = dim_key or key
    marker = "_lk_hit"
    right = dim.select(F.col(dim_key).alias("_lk_key"), F.lit(True).alias(marker), *[F.col(f) for f in fields])
    joined = df.join(right, F.col(key) == F.col("_lk_key"), "left")
    outs = {f: F.when(F.col(marker).isNull(),
                      F.raise_error(F.concat(F.lit(message + ": "), F.col(key).cast("string"))).cast(
                          dim.schema[f].dataType)).otherwise(F.col(f)) for f in fields}
    return joined.withColumns(outs).drop("_lk_key", marker)


def top_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``; planned as a per-group limit before the shuffle."""
    group = [group] if isinstance(group, str) else list(group)
    if not group:
        return top_rows(df, order, k, rank_name)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def top_rows(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Global top ``k`` rows with a 1-based rank; the sort keeps only k rows per partition."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def dedupe_identical(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Keep one row per key where rows sharing a key are promised to be identical copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))
