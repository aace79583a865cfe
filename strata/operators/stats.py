"""Descriptive statistics as distributed aggregations.

Totals used as denominators are summed from the aggregated counts and one-row statistics are joined back as
a broadcast, so the input is read once; order statistics come from ``strata.operators.quantiles``, which never
gathers a group's values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_even
from strata.operators.relational import lookup_frequent
from strata.session import cut_lineage


def value_shares(df: DataFrame, key: str, count_name: str = "count", pct_name: str = "pct",
                 digits: int | None = 1, drop_null_key: bool = False) -> DataFrame:
    """Frequency of each value of ``key`` and its percentage of all rows (NULL keys count in the total).

    The total is summed from the per-value counts (one row joined back as a broadcast), so the input is
    aggregated once and never scanned again for the denominator."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("_total"))
    if drop_null_key:
        counts = counts.filter(F.col(key).isNotNull())
    pct = F.col(count_name) / F.col("_total") * F.lit(100.0)
    out = counts.crossJoin(F.broadcast(total))
    return out.select(key, count_name, (round_half_even(pct, digits) if digits is not None else pct).alias(pct_name))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are non-NULL, from central co-moments; NULL when either side is constant
    or fewer than two rows remain."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def corr_matrix(df: DataFrame, columns: Sequence[str], diagonal_one: bool = True) -> DataFrame:
    """Long Pearson matrix ``(col_a, col_b, r, n)`` for every ordered pair, pairwise complete.

    Each row fans out to one cell per unordered pair (a constant factor), and a single grouped aggregation
    of co-moments, combined map-side, yields every cell; the mirror half is copied from it.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                         F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                                for a, b in pairs])).alias("_c")
    long = df.select(cells).select("_c.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("col_a", "col_b").agg(pearson("x", "y").alias("r"), F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    half = grid.join(agg, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", "r", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    if diagonal_one:
        half = half.withColumn("r", F.when((F.col("col_a") == F.col("col_b")) & F.col("r").isNotNull(), F.lit(1.0))
                               .otherwise(F.col("r")))
    mirror = half.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r", "n")
    return half.unionByName(mirror)


def _rank_counts(df: DataFrame, keys: Sequence[str], value: str, rank_name: str, parts: int | None,
                 weight: str | None = None) -> DataFrame:
    """``(keys..., value, rank_name, _cnt, _n)``: the average rank of each distinct non-NULL value within its keys, how many
    rows have the value and how many the keys. A row stands for ``weight`` rows, or for one."""
    keys = list(keys)
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_cnt"))
    ranged = cut_lineage(counts.repartitionByRange(parts, *keys, value).withColumn("_pid", F.spark_partition_id()))
    local_w = Window.partitionBy(*keys, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_cnt").over(local_w))
    totals = ranged.groupBy(*keys, "_pid").agg(F.sum("_cnt").alias("_ptot"))
    off_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_pid", F.coalesce(F.sum("_ptot").over(off_w), F.lit(0)).alias("_off"),
                            F.sum("_ptot").over(Window.partitionBy(*keys)).alias("_n"))
    return local.join(offsets, on=[*keys, "_pid"], how="inner").select(
        *keys, value, (F.col("_off") + F.col("_local") - F.col("_cnt") + (F.col("_cnt") + F.lit(1)) / F.lit(2.0))
        .alias(rank_name), "_cnt", "_n")


def average_ranks(df: DataFrame, group: str | None, value: str, rank_name: str, parts: int | None = None) -> DataFrame:
    """Average rank (ties share the mean rank) of ``value`` within ``group``, joined back to the rows; NULL
    values get a NULL rank and take no rank slot.

    Ranks are a distributed prefix sum over the per-group value counts: the counts are range-partitioned on
    (group, value), so a group holding most rows spans many partitions; each partition slice is ranked
    locally and shifted by the totals of the earlier slices of its group (a table of groups × partitions).
    The ranged counts are checkpointed so partition ids stay fixed across the passes that read them.
    """
    keys = [group] if group else []
    return df.join(_rank_counts(df, keys, value, rank_name, parts).drop("_cnt", "_n"), on=[*keys, value], how="left")


def spearman_by_group(df: DataFrame, group: str, x: str, y: str, name: str = "spearman", parts: int | None = None) -> DataFrame:
    """``(group, name)``: Spearman's rank correlation of two columns over the rows where both are non-NULL, ties sharing
    their mean rank; NULL where either side is constant.

    Rows are counted by (group, x, y) first, and only the counts are ranked and summed, so the work after that grows with
    the number of different pairs. Ranks are centred before they are multiplied.
    """
    pairs = cut_lineage(df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(
        F.col(group), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).agg(F.count(F.lit(1)).alias("_pairs")))
    values = pairs.select(group, "_pairs", F.explode(F.create_map(F.lit("_x"), F.col("_x"), F.lit("_y"), F.col("_y"))).alias("_col", "_v"))
    ranks = cut_lineage(_rank_counts(values, [group, "_col"], "_v", "_rank", parts, weight="_pairs"))
    for side in ("_x", "_y"):
        centred = (F.col("_rank") - (F.col("_n") + 1) / 2).alias(f"{side}_rank")
        pairs = lookup_frequent(pairs, ranks.filter(F.col("_col") == side).select(
            group, F.col("_v").alias(side), centred, F.col("_cnt").alias(f"{side}_rows")), [group, side], f"{side}_rows")
    moment = lambda a, b: F.sum(F.col("_pairs") * F.col(f"{a}_rank") * F.col(f"{b}_rank"))
    return pairs.groupBy(group).agg(F.try_divide(moment("_x", "_y"), F.sqrt(moment("_x", "_x") * moment("_y", "_y"))).alias(name))


def histogram(df: DataFrame, value: str, bins: int, group: str | None = None, count_name: str = "count") -> DataFrame:
    """Equal-width bins over each group's [min, max]; bins are [lo, hi) except the last, closed.

    A group with a single distinct value puts every row in bin 0. Every bin is returned, zero-filled.
    """
    keys = [group] if group else []
    vals = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    ranges = vals.groupBy(*keys).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    step = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    edge = lambda i: F.col("_min") + i.cast("double") * step
    hi_edge = lambda i: F.when(i == F.lit(bins - 1), F.col("_max")).otherwise(edge(i + 1))
    if keys:
        joined = vals.join(ranges, on=keys, how="inner")
    else:
        joined = vals.crossJoin(F.broadcast(ranges))  # a single row: the overall range
    raw = F.floor((F.col("_v") - F.col("_min")) / step).cast("int")
    guess = F.when(F.col("_max") == F.col("_min"), F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)),
                                                                                F.lit(bins - 1)))
    with_bin = joined.withColumn("_b0", guess)
    # Reconcile the bin with the reported edges so that each value lies in [lo, hi).
    down = (F.col("_b0") > 0) & (F.col("_v") < edge(F.col("_b0")))
    up = (F.col("_b0") < bins - 1) & (F.col("_v") >= edge(F.col("_b0") + 1)) & (F.col("_max") != F.col("_min"))
    with_bin = with_bin.withColumn("bin", F.when(down, F.col("_b0") - 1).when(up, F.col("_b0") + 1)
                                   .otherwise(F.col("_b0")))
    counts = with_bin.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = ranges.select(*keys, "_min", "_max", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(*keys, F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("lo"),
                       hi_edge(F.col("bin")).alias("hi"))
    out = grid.join(counts, on=[*keys, "bin"], how="left")
    return out.select(*keys, "bin", "lo", "hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def box_stats(df: DataFrame, value: str, group: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles by linear interpolation, whiskers at the furthest values within ``whisker`` IQR of the
    quartiles, and the count of values beyond them, per group of non-NULL values; NULL is a group too."""
    from strata.operators.quantiles import quantiles_of_counts, value_counts
    # A struct is never NULL itself, so the group of NULL survives the joins.
    counts = value_counts(df.select(F.struct(group).alias("_group"), value), ["_group"], value)
    q = quantiles_of_counts(counts, ["_group"], [0.25, 0.5, 0.75]).groupBy("_group").agg(
        F.first("n").alias("n"), *[F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(name)
                                   for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - F.lit(whisker) * iqr, F.col("q3") + F.lit(whisker) * iqr
    inside = (F.col("_v") >= lo_fence) & (F.col("_v") <= hi_fence)
    w = counts.join(q, on="_group", how="inner").groupBy("_group").agg(
        F.min(F.when(inside, F.col("_v"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("high_whisker"),
        F.sum(F.when(inside, F.lit(0)).otherwise(F.col("_c"))).alias("outliers"))
    return q.join(w, on="_group", how="inner").select(F.col(f"_group.{group}").alias(group), *q.columns[1:], *w.columns[1:])


def complete_domain(df: DataFrame, key: str, levels: Sequence, order_name: str = "level_order") -> DataFrame:
    """Left-join an aggregate onto a fixed, ordered list of levels; absent levels keep NULLs, unlisted ones go."""
    spark = df.sparkSession
    domain = spark.createDataFrame([(lv, i) for i, lv in enumerate(levels)], f"{key} string, {order_name} int")
    return domain.join(df, on=key, how="left")


def zero_filled_counts(df: DataFrame, row_key: str, col_key: str, count_name: str,
                       col_values: Sequence | None = None) -> DataFrame:
    """Long cross-tab: counts for every observed ``row_key`` × (observed or listed) ``col_key``, zero-filled.

    The stored counts give both the grid's keys and its cells, so the input is read once and no pairs are formed
    from raw rows; the grid is as large as the result.
    """
    from strata.session import cut_lineage
    counts = cut_lineage(df.groupBy(F.col(row_key).alias("_row"), F.col(col_key).alias("_col")).agg(F.count(F.lit(1)).alias("_n")))
    if col_values is None:
        levels = counts.select(F.col("_col").alias(col_key)).distinct()
    else:
        levels = df.sparkSession.createDataFrame([(v,) for v in col_values], f"`{col_key}` {df.schema[col_key].dataType.simpleString()}")
    grid = counts.select(F.col("_row").alias(row_key)).distinct().crossJoin(levels)
    same = F.col(row_key).eqNullSafe(F.col("_row")) & F.col(col_key).eqNullSafe(F.col("_col"))
    return grid.join(counts, same, "left").select(row_key, col_key, F.coalesce("_n", F.lit(0)).cast("long").alias(count_name))


def null_profile(df: DataFrame, nan_columns: Sequence[str] = (), rows_name: str | None = None) -> DataFrame:
    """Missing cells per column (``missing``) in one aggregation; NaN counts as missing for ``nan_columns``.
    With ``rows_name``, every row also carries the table's row count from the same pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] if rows_name else []
    for name in df.columns:
        cond = F.col(name).isNull()
        if name in nan_columns:
            cond = cond | F.isnan(F.col(name))
        aggs.append(F.count_if(cond).alias(name))
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("long").alias("missing")) for n in df.columns]
    out = wide.select(F.explode(F.array(*cells)).alias("c"), *([F.col("__rows").cast("long").alias(rows_name)]
                                                             if rows_name else []))
    return out.select("c.*", *([rows_name] if rows_name else []))


def with_total_row(profile: DataFrame, label: str = "__total__", key: str = "column_name",
                   value: str = "missing") -> DataFrame:
    total = profile.agg(F.lit(label).alias(key), F.sum(value).cast("long").alias(value))
    return profile.unionByName(total)


def kde_curve(df: DataFrame, value: str, points: int = 200, hist_bins: int = 40) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth (sample sd × n^(-1/5)) on ``points`` even points over
    [min, max], also scaled to the counts of a ``hist_bins`` histogram. No rows for n < 2 or a constant column.

    Values are first counted, so the per-point sums run over distinct values with a fixed fan-out.
    """
    vals = df.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    stats = vals.agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"),
                     F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    counts = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_c")).crossJoin(F.broadcast(stats))  # stats: one row
    counts = counts.filter((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")) & (F.col("_sd") > 0))
    counts = counts.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    step = (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    grid_x = F.when(F.col("point") == F.lit(points - 1), F.col("_max")).otherwise(
        F.col("_min") + F.col("point").cast("double") * step)
    expanded = (counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
                .withColumn("x", grid_x))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit((2.0 * 3.141592653589793) ** 0.5)
    summed = expanded.groupBy("point", "x", "_n", "_h", "_min", "_max").agg(F.sum(F.col("_c") * phi).alias("_s"))
    density = F.col("_s") / (F.col("_n") * F.col("_h"))
    return summed.select(F.col("point").cast("int").alias("point"), "x", density.alias("density"),
                         (density * F.col("_n") * (F.col("_max") - F.col("_min")) / F.lit(float(hist_bins)))
                         .alias("scaled"))


# ---- reference SQL (DuckDB) shapes of the operators above, appended to a query's CTE chain ---------------

def corr_matrix_sql(source: str, columns: Sequence[str]) -> str:
    """The final SELECT of ``corr_matrix`` over the CTE or table ``source``."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    cells = "\n  UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(\"{a}\" AS DOUBLE) AS x, CAST(\"{b}\" AS DOUBLE) AS y "
        f"FROM {source}"
        for a, b in pairs)
    grid = ", ".join(f"('{a}', '{b}')" for a, b in pairs)
    return f"""
, cm_cells AS (
  {cells}
), cm_agg AS (
  SELECT col_a, col_b, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, corr(y, x) AS r0
  FROM cm_cells WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY col_a, col_b
), cm_half AS (
  SELECT g.col_a, g.col_b, coalesce(c.n, 0) AS n,
         CASE WHEN c.n >= 2 AND c.vx > 0 AND c.vy > 0 THEN CASE WHEN g.col_a = g.col_b THEN 1.0 ELSE c.r0 END END AS r
  FROM (VALUES {grid}) g(col_a, col_b) LEFT JOIN cm_agg c ON c.col_a = g.col_a AND c.col_b = g.col_b
)
SELECT col_a, col_b, r, n FROM cm_half
UNION ALL SELECT col_b, col_a, r, n FROM cm_half WHERE col_a <> col_b
"""


def box_stats_sql(source: str, group: str, value: str, whisker: float = 1.5) -> str:
    """CTEs ``bx_q`` and ``bx`` holding ``box_stats`` per group of ``source``."""
    inside = f"bx_v.v BETWEEN q.q1 - {whisker} * (q.q3 - q.q1) AND q.q3 + {whisker} * (q.q3 - q.q1)"
    return f"""
, bx_v AS (SELECT {group} AS g, CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL)
, bx_q AS (
  SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM bx_v GROUP BY g
), bx AS (
  SELECT q.g AS {group}, q.n, q.q1, q.median, q.q3, min(bx_v.v) FILTER (WHERE {inside}) AS low_whisker,
         max(bx_v.v) FILTER (WHERE {inside}) AS high_whisker, count(*) FILTER (WHERE NOT ({inside})) AS outliers
  FROM bx_v JOIN bx_q q ON bx_v.g IS NOT DISTINCT FROM q.g GROUP BY q.g, q.n, q.q1, q.median, q.q3
)
"""


def histogram_sql(source: str, value: str, bins: int, count_name: str) -> str:
    """The final SELECT of an ungrouped ``histogram`` over ``source``."""
    last = bins - 1
    return f"""
, h_rng AS (SELECT min({value}) AS lo, max({value}) AS hi, (max({value}) - min({value})) / {float(bins)} AS step
            FROM {source} WHERE {value} IS NOT NULL)
, h_guess AS (
  SELECT CAST(s.{value} AS DOUBLE) AS x, r.lo, r.hi, r.step,
         CASE WHEN r.hi = r.lo THEN 0
              ELSE least(greatest(CAST(floor((s.{value} - r.lo) / r.step) AS INTEGER), 0), {last}) END AS b0
  FROM {source} s CROSS JOIN h_rng r WHERE s.{value} IS NOT NULL
), h_counts AS (
  SELECT CASE WHEN b0 > 0 AND x < lo + b0 * step THEN b0 - 1
              WHEN b0 < {last} AND hi <> lo AND x >= lo + (b0 + 1) * step THEN b0 + 1
              ELSE b0 END AS bin, count(*) AS n
  FROM h_guess GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * r.step AS lo,
       CASE WHEN g.bin = {last} THEN r.hi ELSE r.lo + (g.bin + 1) * r.step END AS hi, coalesce(c.n, 0) AS {count_name}
FROM h_rng r CROSS JOIN range(0, {bins}) g(bin) LEFT JOIN h_counts c ON c.bin = g.bin
WHERE r.lo IS NOT NULL
"""
