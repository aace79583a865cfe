"""Model-catalog study: listing responses → catalog → per-task popularity statistics and a popularity model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_even
from strata.operators.clean import collapse_rare
from strata.operators.quantiles import exact_median, group_quantile_columns, median_of
from strata.operators.ml import (FeatureSpec, fit_and_score, fit_once, holdout_flag, importance_table,
                                 long_matrix, numeric_spec, one_hot_spec, regression_metrics, rounded_metrics,
                                 split_counts, with_features)
from strata.operators.relational import latest_per_key, top_per_group, top_rows, union_all
from strata.operators.stats import histogram, pearson, spearman_by_group, zero_filled_counts
from strata.session import cut_lineage, output_path
from strata.sources.payloads import CATALOG_ENTRY, catalog_outcome, entry_model, flatten_catalog
from strata.sources.sinks import scan_csv, sink_csv, write_and_read, write_table
from strata.sources.tables import read_table

CATALOG_COLUMNS = ["model", "direction", "task", "downloads", "likes", "last_modified", "library", "licence", "tags",
                   "arxiv"]
CLEAN_COLUMNS = ["model", "task", "downloads", "likes", "library", "licence", "arxiv", "size_label", "param_b",
                 "log_downloads", "log_likes", "log_param"]
# Size label → parameter size used when no magnitude appears in the tags.
SIZE_LABEL_PARAMS = {"xxs": 0.03, "tiny": 0.05, "xs": 0.1, "mini": 0.2, "small": 0.5, "sm": 0.5, "base": 0.7,
                     "medium": 1.5, "med": 1.5, "large": 7.0, "lg": 7.0, "xl": 13.0, "xxl": 30.0}


def catalog_from(payloads: DataFrame) -> DataFrame:
    """One row per model from the latest fetch (ties: larger fetch_id), first entry within that fetch."""
    entries = flatten_catalog(payloads).withColumn("neg_pos", -F.col("pos"))
    return latest_per_key(entries, ["model"], ["fetched_at", "fetch_id", "neg_pos"], CATALOG_COLUMNS[1:]) \
        .select(*CATALOG_COLUMNS)


def catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_from(read_table(spark, source_dir, "catalog_payloads"))


def ingest_model_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse listing responses into the catalog table; fetches that are not JSON arrays are quarantined."""
    payloads = read_table(spark, source_dir, "catalog_payloads")
    rejected = payloads.withColumn("reason", catalog_outcome("body")).filter(F.col("reason") != "accepted")
    write_table(rejected.select("fetch_id", "direction", "fetched_at", "reason", "body"),
                output_path(spark, source_dir, "quarantine/catalog_payloads"))
    return write_and_read(spark, catalog_from(payloads), output_path(spark, source_dir, "catalog")) \
        .select(*CATALOG_COLUMNS)


def extract_magnitude(tags: str = "tags", units: tuple[tuple[str, float], ...] = (("B", 10.0), ("M", 0.1))):
    """First number directly before each unit letter (case-sensitive, no word boundary), scaled; the first
    unit with a hit wins."""
    out = None
    for unit, factor in units:
        hit = F.regexp_extract(F.col(tags), rf"([0-9]+(?:\.[0-9]+)?){unit}", 1)
        val = F.nullif(hit, F.lit("")).try_cast("double") * F.lit(factor)
        out = val if out is None else F.coalesce(out, val)
    return out


def clean_counts_from(cat: DataFrame) -> DataFrame:
    """Labels filled, counts floored and their logarithms: the clean catalog but for the parameter sizes."""
    count = lambda name: F.when(F.col(name) < 0, F.lit(0)).otherwise(F.col(name)).alias(name)
    return cat.select("model", "task", count("downloads"), count("likes"), F.coalesce("library", F.lit("unknown")).alias("library"),
                      F.coalesce("licence", F.lit("unknown")).alias("licence"), "arxiv", "tags").withColumns(
        {f"log_{name}": F.log1p(F.col(name).cast("double")) for name in ("downloads", "likes")})


def clean_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_counts_from(catalog(spark, source_dir)).drop("tags")


def clean_catalog_from(cat: DataFrame) -> DataFrame:
    pairs = []
    for k, v in SIZE_LABEL_PARAMS.items():
        pairs += [F.lit(k), F.lit(v)]
    size_label = F.coalesce(F.nullif(F.regexp_extract("tags", r"size:([A-Za-z]+)", 1), F.lit("")), F.lit("unknown"))
    staged = clean_counts_from(cat).withColumn("size_label", size_label).withColumn(
        "param_b", F.coalesce(extract_magnitude(), F.try_element_at(F.create_map(*pairs), F.col("size_label"))))
    filled = staged.withColumn("param_b", F.coalesce("param_b", median_of(staged, "param_b")))
    return filled.withColumn("log_param", F.log1p("param_b")).select(*CLEAN_COLUMNS)


def clean_catalog_df(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_catalog_from(cut_lineage(catalog(spark, source_dir)))


def clean_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels filled, counts floored, parameter size and size label derived, log columns added."""
    return clean_catalog_df(spark, source_dir)


def task_popularity_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task: Pearson r of log downloads and log likes, and Spearman r of the raw counts."""
    c = cut_lineage(clean_counts(spark, source_dir).select("task", "downloads", "likes", "log_downloads", "log_likes")).withColumn("task_key", F.coalesce("task", F.lit("\u0000null")))
    g = c.groupBy("task_key").agg(F.first("task").alias("task"), F.count(F.lit(1)).alias("n"), pearson("log_downloads", "log_likes").alias("p"))
    g = g.join(spearman_by_group(c, "task_key", "downloads", "likes", "s"), "task_key", "left")
    return g.select("task", "n", round_half_even("p", 4).alias("pearson_log"), round_half_even("s", 4).alias("spearman"))


def catalog_log_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log downloads and log likes of every model, with the Pearson r of both over the model's task."""
    c = cut_lineage(clean_counts(spark, source_dir).select("model", "task", "log_downloads", "log_likes"))
    r = c.groupBy(F.col("task").alias("_task")).agg(round_half_even(pearson("log_downloads", "log_likes"), 4).alias("pearson_log"))
    return c.join(r, F.col("task").eqNullSafe(F.col("_task"))).drop("_task")


def top_libraries_per_task(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` most frequent libraries per task with their share of the task's models."""
    c = clean_counts(spark, source_dir)
    counts = c.groupBy("task", "library").agg(F.count(F.lit(1)).alias("models"))
    counts = counts.withColumn("_task_n", F.sum("models").over(Window.partitionBy("task")))
    top = top_per_group(counts, "task", [F.col("models").desc(), F.col("library").asc()], k)
    return top.select("task", F.col("rank").cast("int"), "library", "models",
                      round_half_even(F.col("models") / F.col("_task_n") * F.lit(100.0), 1).alias("share_pct"))


def licence_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and percentage of each licence value (compared exactly) per task."""
    c = clean_counts(spark, source_dir)
    counts = c.groupBy("task", "licence").agg(F.count(F.lit(1)).alias("models"))
    share = F.col("models") / F.sum("models").over(Window.partitionBy("task")) * F.lit(100.0)
    return counts.select("task", "licence", "models", round_half_even(share, 1).alias("pct"))


def top_models_per_task(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most downloaded models of each task, ties by model."""
    c = clean_catalog_df(spark, source_dir)
    top = top_per_group(c, "task", [F.col("downloads").desc(), F.col("model").asc()], k)
    return top.select("task", F.col("rank").cast("int"), "model", "downloads", "likes", "library", "param_b")


def param_size_histogram(spark: SparkSession, source_dir: str, bins: int = 22) -> DataFrame:
    """Per task, equal-width bins of log10 parameter size over the task's own range (0 < param_b < 100)."""
    c = clean_catalog_df(spark, source_dir).filter((F.col("param_b") > 0) & (F.col("param_b") < 100)) \
        .withColumn("x", F.log10("param_b")).withColumn("task_key", F.coalesce("task", F.lit("\u0000null")))
    h = histogram(c, "x", bins, group="task_key", count_name="models")
    return h.select(F.when(F.col("task_key") == "\u0000null", F.lit(None)).otherwise(F.col("task_key")).alias("task"),
                    "bin", "lo", "hi", "models")


def task_year_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled model counts per task and year last modified (ISO dates only)."""
    c = catalog(spark, source_dir).filter(F.col("last_modified").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")) \
        .withColumn("year", F.substring("last_modified", 1, 4).cast("int"))
    return zero_filled_counts(c, "task", "year", "models").select("task", F.col("year").cast("int"), "models")


def catalog_task_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task: models, exact median downloads and likes, mean downloads, share with a paper link."""
    c = cut_lineage(clean_counts(spark, source_dir).select("task", "downloads", "likes", "arxiv")).withColumn("task_key", F.coalesce("task", F.lit("\u0000null")))
    plain = c.groupBy("task_key").agg(F.first("task").alias("task"), F.count(F.lit(1)).alias("models"),
                                      F.avg("downloads").alias("mean_downloads"),
                                      F.avg(F.col("arxiv").cast("double")).alias("arxiv_share"))
    med_d = group_quantile_columns(c, ["task_key"], "downloads", {"median_downloads": 0.5})
    med_l = group_quantile_columns(c, ["task_key"], "likes", {"median_likes": 0.5})
    return plain.join(med_d, "task_key", "left").join(med_l, "task_key", "left").select(
        "task", "models", "median_downloads", "median_likes", "mean_downloads", "arxiv_share")


def export_catalog_by_task(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean catalog as CSV, one folder per task, and count the rows read back per task."""
    path = output_path(spark, source_dir, "catalog_csv")
    sink_csv(clean_catalog_df(spark, source_dir), path, partition_by=["task"])
    schema = ("model string, downloads long, likes long, library string, licence string, arxiv boolean, "
              "size_label string, param_b double, log_downloads double, log_likes double, log_param double, "
              "task string")
    back = scan_csv(spark, path, schema)
    return back.groupBy("task").agg(F.count(F.lit(1)).alias("rows_written"))


# ---- popularity model ------------------------------------------------------------------------------------

POPULARITY_MODELS = {
    "ols": {},
    "forest": {"numTrees": 300, "maxDepth": 6, "minInstancesPerNode": 3},
    "boosted": {"maxIter": 300, "stepSize": 0.05, "maxDepth": 3, "minInstancesPerNode": 10,
                "featureSubsetStrategy": "0.8"},
}


def popularity_features(spark: SparkSession, source_dir: str, task: str = "text-generation",
                        k: int = 8) -> tuple[DataFrame, FeatureSpec]:
    rows = cut_lineage(clean_catalog_df(spark, source_dir).filter(F.col("task") == F.lit(task)))
    rows = collapse_rare(collapse_rare(rows, "licence", k), "library", k)
    spec = one_hot_spec(rows, ["licence", "library", "size_label"])
    spec = numeric_spec(["log_param", "param_b", "arxiv"], spec)
    return rows, spec


def catalog_feature_matrix(spark: SparkSession, source_dir: str, task: str = "text-generation") -> DataFrame:
    """Long encoded feature table of the popularity model for one task."""
    rows, spec = popularity_features(spark, source_dir, task)
    return long_matrix(rows, "model", spec, "log_downloads")


def popularity_fit(spark: SparkSession, source_dir: str, task: str = "text-generation"):
    def fit():
        rows, spec = popularity_features(spark, source_dir, task)
        data = with_features(rows, spec, "log_downloads", keep=["model"])
        test_flag = holdout_flag("model", 0.25)
        train, test = data.filter(~test_flag), data.filter(test_flag)
        return spec, fit_and_score(train, test, ["model"], spec.names, POPULARITY_MODELS)
    return fit_once(spark, source_dir, ["catalog_payloads"], f"popularity/{task}", fit)


def popularity_model(spark: SparkSession, source_dir: str, task: str = "text-generation") -> DataFrame:
    """Holdout metrics of least squares, forest and shallow boosted trees predicting log downloads."""
    spec, fit = popularity_fit(spark, source_dir, task)
    write_table(popularity_importance_table(spark, spec, fit),
                output_path(spark, source_dir, f"popularity_importance/{task}"))
    m = rounded_metrics(regression_metrics(fit.predictions, "actual", "predicted", ["model_name"]))
    return m.select(F.col("model_name").alias("model"), F.col("n_test").cast("long"), "r2", "rmse", "mae")


def popularity_importance_table(spark: SparkSession, spec: FeatureSpec, fit) -> DataFrame:
    boosted = fit.models["boosted"]
    gains = boosted.featureImportances.toArray().tolist()
    splits = split_counts(boosted, len(spec.names))
    rows = [(n, float(g) if s else 0.0, int(s)) for n, g, s in zip(spec.names, gains, splits)]
    return spark.createDataFrame(rows, "feature string, gain double, splits long")


def popularity_model_importance(spark: SparkSession, source_dir: str, task: str = "text-generation") -> DataFrame:
    """Normalised gain and split count per feature of the boosted popularity model."""
    spec, fit = popularity_fit(spark, source_dir, task)
    return popularity_importance_table(spark, spec, fit)


def catalog_insights(spark: SparkSession, source_dir: str, task: str = "text-generation") -> DataFrame:
    """The catalog report's figures for one task as (section, rank, key, value) rows: models, holdout metrics of the
    popularity models, and the five features that the boosted trees split on most."""
    spec, fit = popularity_fit(spark, source_dir, task)
    models = catalog(spark, source_dir).filter(F.col("task") == task)
    sample = models.agg(F.lit("sample").alias("section"), F.lit(1).alias("rank"), F.lit("models").alias("key"),
                        F.count(F.lit(1)).cast("double").alias("value"))
    metrics = rounded_metrics(regression_metrics(fit.predictions, "actual", "predicted", ["model_name"])) \
        .unpivot("model_name", ["r2", "rmse", "mae"], "metric", "value") \
        .select(F.concat_ws(":", "model_name", "metric").alias("key"), "value")
    metrics = metrics.select(F.lit("metrics").alias("section"), F.row_number().over(Window.orderBy("key")).alias("rank"),
                             "key", "value")
    splits = top_rows(popularity_importance_table(spark, spec, fit), [F.col("splits").desc(), F.col("feature").asc()], 5) \
        .select(F.lit("importance").alias("section"), "rank", F.col("feature").alias("key"),
                F.col("splits").cast("double").alias("value"))
    return union_all([sample, metrics, splits]).select("section", F.col("rank").cast("int"), "key", "value")


def listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's first entry with a whole number of downloads in every accepted fetch: fetch_id, fetched_at, model, task,
    downloads and last_modified."""
    accepted = read_table(spark, source_dir, "catalog_payloads").filter(catalog_outcome("body") == "accepted")
    entries = accepted.select("fetch_id", "fetched_at", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "text")).select(
        "fetch_id", "fetched_at", "pos", F.from_json("text", CATALOG_ENTRY).alias("e"))
    named = entries.select("fetch_id", "fetched_at", "pos", entry_model("e").alias("model"), F.col("e.pipeline_tag").alias("task"),
                           F.col("e.downloads").alias("downloads"), F.col("e.lastModified").alias("last_modified"))
    return latest_per_key(named.filter(F.col("model").isNotNull() & F.col("downloads").isNotNull()), ["fetch_id", "model"], ["pos"],
                          ["fetched_at", "task", "downloads", "last_modified"], smallest=True)


def _days(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000)


def catalog_download_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downloads a day that each model gained between its first and its latest stored listing."""
    when, listed = F.struct("fetched_at", "fetch_id"), F.struct("fetched_at", "downloads", "task")
    spans = listings(spark, source_dir).groupBy("model").agg(
        F.count(F.lit(1)).alias("listings"), F.min_by(listed, when).alias("a"), F.max_by(listed, when).alias("b"))
    gain = F.try_divide((F.col("b.downloads") - F.col("a.downloads")).cast("double"), _days(F.col("b.fetched_at"), F.col("a.fetched_at")))
    return spans.select("model", F.col("b.task").alias("task"), "listings", F.col("a.fetched_at").alias("first_fetched"),
                        F.col("b.fetched_at").alias("last_fetched"), F.col("a.downloads").alias("first_downloads"),
                        F.col("b.downloads").alias("last_downloads"), gain.alias("daily_gain"))


def model_update_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily growth of downloads in percent between successive listings, with and without an update of the model between them.

    The median per task shows whether models that are updated gain downloads faster.
    """
    modified = F.when(F.col("last_modified").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z$"), F.col("last_modified").try_cast("timestamp"))
    dated = listings(spark, source_dir).withColumn("modified", modified).filter(F.col("modified").isNotNull())
    before = Window.partitionBy("model").orderBy("fetched_at", "fetch_id")
    pairs = dated.withColumn("was", F.lag(F.struct("fetched_at", "downloads", "modified")).over(before)).filter(
        (F.col("fetched_at") > F.col("was.fetched_at")) & (F.col("was.downloads") > 0))
    growth = (F.col("downloads") - F.col("was.downloads")) / F.col("was.downloads") * 100 / _days(F.col("fetched_at"), F.col("was.fetched_at"))
    intervals = cut_lineage(pairs.select("model", "task", (F.col("modified") > F.col("was.modified")).alias("updated"), growth.alias("growth")))
    counts = intervals.groupBy("task", "updated").agg(F.count(F.lit(1)).alias("intervals"), F.count_distinct("model").alias("models"))
    medians = exact_median(intervals, ["task", "updated"], "growth", "median_growth").select(F.col("task").alias("t"), F.col("updated").alias("u"), "median_growth")
    return counts.join(medians, F.col("task").eqNullSafe(F.col("t")) & (F.col("updated") == F.col("u"))).drop("t", "u")


# Reference SQL (DuckDB) for the catalog and its cleaning.
CATALOG_SQL = """
WITH f AS (
  SELECT fetch_id, direction, fetched_at, body FROM catalog_payloads
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
  SELECT fetch_id, direction, fetched_at, u.pos, u.e
  FROM f, LATERAL (SELECT generate_subscripts(l, 1) AS pos, unnest(l) AS e FROM (SELECT CAST(body AS JSON[]) AS l)) u
), flat AS (
  SELECT fetch_id, direction, fetched_at, pos,
         coalesce(nullif(json_extract_string(e, '$.modelId'), ''), nullif(json_extract_string(e, '$.id'), '')) AS model,
         json_extract_string(e, '$.pipeline_tag') AS task,
         coalesce(TRY_CAST(json_extract(e, '$.downloads') AS BIGINT), 0) AS downloads,
         coalesce(TRY_CAST(json_extract(e, '$.likes') AS BIGINT), 0) AS likes,
         json_extract_string(e, '$.lastModified') AS last_modified,
         json_extract_string(e, '$.library_name') AS library_name,
         CAST(json_extract(e, '$.tags') AS VARCHAR[]) AS tag_list
  FROM e
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY fetched_at DESC, fetch_id DESC, pos ASC) AS rn
  FROM flat WHERE model IS NOT NULL
), cat AS (
  SELECT model, direction, task, downloads, likes, last_modified,
         coalesce(nullif(library_name, ''), tag_list[1]) AS library,
         list_filter(tag_list, lambda t: starts_with(lower(t), 'license:')
                     OR lower(t) IN ('apache-2.0', 'mit', 'openrail', 'cc-by-sa-4.0', 'other', 'gpl-3.0', 'llama3',
                                     'llama2'))[1] AS licence,
         coalesce(array_to_string(tag_list, '|'), '') AS tags,
         coalesce(list_bool_or(list_transform(tag_list, lambda t: contains(lower(t), 'arxiv'))), false) AS arxiv
  FROM ranked WHERE rn = 1
)
"""

INGEST_MODEL_CATALOG_SQL = CATALOG_SQL + """
SELECT * FROM cat
"""

CLEAN_CATALOG_SQL = CATALOG_SQL + """
, staged AS (
  SELECT model, task, greatest(downloads, 0) AS downloads, greatest(likes, 0) AS likes,
         coalesce(library, 'unknown') AS library, coalesce(licence, 'unknown') AS licence, arxiv,
         coalesce(nullif(regexp_extract(tags, 'size:([A-Za-z]+)', 1), ''), 'unknown') AS size_label,
         coalesce(TRY_CAST(nullif(regexp_extract(tags, '([0-9]+(?:\\.[0-9]+)?)B', 1), '') AS DOUBLE) * 10,
                  TRY_CAST(nullif(regexp_extract(tags, '([0-9]+(?:\\.[0-9]+)?)M', 1), '') AS DOUBLE) * 0.1) AS mag
  FROM cat
), mapped AS (
  SELECT *, coalesce(mag, CASE size_label
      WHEN 'xxs' THEN 0.03 WHEN 'tiny' THEN 0.05 WHEN 'xs' THEN 0.1 WHEN 'mini' THEN 0.2 WHEN 'small' THEN 0.5
      WHEN 'sm' THEN 0.5 WHEN 'base' THEN 0.7 WHEN 'medium' THEN 1.5 WHEN 'med' THEN 1.5 WHEN 'large' THEN 7.0
      WHEN 'lg' THEN 7.0 WHEN 'xl' THEN 13.0 WHEN 'xxl' THEN 30.0 END) AS p0
  FROM staged
), filled AS (
  SELECT *, coalesce(p0, (SELECT median(p0) FROM mapped)) AS param_b FROM mapped
)
SELECT model, task, downloads, likes, library, licence, arxiv, size_label, param_b,
       ln(1 + downloads) AS log_downloads, ln(1 + likes) AS log_likes, ln(1 + param_b) AS log_param
FROM filled
"""

CATALOG_TASK_MEDIANS_SQL = CLEAN_CATALOG_SQL.rsplit("SELECT model, task, downloads", 1)[0] + """
, clean AS (SELECT * FROM filled)
SELECT task, count(*) AS models, median(downloads) AS median_downloads, median(likes) AS median_likes,
       avg(downloads) AS mean_downloads, avg(CASE WHEN arxiv THEN 1.0 ELSE 0.0 END) AS arxiv_share
FROM clean GROUP BY task
"""

TASK_POPULARITY_CORRELATION_SQL = CLEAN_CATALOG_SQL.rsplit("SELECT model, task, downloads", 1)[0] + """
, r AS (
  SELECT task, ln(1 + downloads) AS ld, ln(1 + greatest(likes, 0)) AS ll,
         rank() OVER (PARTITION BY task ORDER BY downloads)
           + (count(*) OVER (PARTITION BY task, downloads) - 1) / 2.0 AS rd,
         rank() OVER (PARTITION BY task ORDER BY likes) + (count(*) OVER (PARTITION BY task, likes) - 1) / 2.0 AS rl
  FROM filled
)
SELECT task, count(*) AS n, round_even(corr(ld, ll) * 10000, 0) / 10000 AS pearson_log,
       round_even(corr(rd, rl) * 10000, 0) / 10000 AS spearman
FROM r GROUP BY task
"""

# The clean catalog as a named CTE, for the per-task summaries below.
CLEAN_CATALOG_CTE = CLEAN_CATALOG_SQL.rsplit("SELECT model, task, downloads", 1)[0] + """
, clean AS (
  SELECT model, task, downloads, likes, library, licence, arxiv, size_label, param_b,
         ln(1 + downloads) AS log_downloads, ln(1 + likes) AS log_likes, ln(1 + param_b) AS log_param
  FROM filled
)
"""

CATALOG_LOG_POINTS_SQL = CLEAN_CATALOG_CTE + """
, r AS (
  SELECT task, CASE WHEN count(*) >= 2 AND var_pop(log_downloads) > 0 AND var_pop(log_likes) > 0
                    THEN round_even(corr(log_downloads, log_likes) * 10000, 0) / 10000 END AS pearson_log
  FROM clean GROUP BY task
)
SELECT c.model, c.task, c.log_downloads, c.log_likes, r.pearson_log
FROM clean c JOIN r ON r.task IS NOT DISTINCT FROM c.task
"""

TOP_LIBRARIES_PER_TASK_SQL = CLEAN_CATALOG_CTE + """
, counts AS (
  SELECT task, library, count(*) AS models, sum(count(*)) OVER (PARTITION BY task) AS task_n
  FROM clean GROUP BY task, library
), by_rank AS (
  SELECT *, row_number() OVER (PARTITION BY task ORDER BY models DESC, library ASC) AS rank FROM counts
)
SELECT task, CAST(rank AS INTEGER) AS rank, library, models,
       round_even(models / task_n * 1000, 0) / 10 AS share_pct
FROM by_rank WHERE rank <= 8
"""

LICENCE_SHARES_SQL = CLEAN_CATALOG_CTE + """
SELECT task, licence, count(*) AS models,
       round_even(count(*) / sum(count(*)) OVER (PARTITION BY task) * 1000, 0) / 10 AS pct
FROM clean GROUP BY task, licence
"""

TOP_MODELS_PER_TASK_SQL = CLEAN_CATALOG_CTE + """
, by_rank AS (
  SELECT *, row_number() OVER (PARTITION BY task ORDER BY downloads DESC, model ASC) AS rank FROM clean
)
SELECT task, CAST(rank AS INTEGER) AS rank, model, downloads, likes, library, param_b FROM by_rank WHERE rank <= 5
"""

TASK_YEAR_COUNTS_SQL = CATALOG_SQL + """
, dated AS (
  SELECT task, CAST(substr(last_modified, 1, 4) AS INTEGER) AS year FROM cat
  WHERE regexp_matches(last_modified, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
), counts AS (SELECT task, year, count(*) AS models FROM dated GROUP BY task, year)
SELECT t.task, y.year, coalesce(c.models, 0) AS models
FROM (SELECT DISTINCT task FROM dated) t CROSS JOIN (SELECT DISTINCT year FROM dated) y
LEFT JOIN counts c ON c.task IS NOT DISTINCT FROM t.task AND c.year = y.year
"""

PARAM_SIZE_HISTOGRAM_SQL = CLEAN_CATALOG_CTE + """
, v AS (SELECT task, log10(param_b) AS x FROM clean WHERE param_b > 0 AND param_b < 100)
, rng AS (SELECT task, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 22.0 AS step FROM v GROUP BY task)
, guess AS (
  SELECT v.task, v.x, r.lo, r.hi, r.step,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(CAST(floor((v.x - r.lo) / r.step) AS INTEGER), 0), 21) END AS b0
  FROM v JOIN rng r ON v.task IS NOT DISTINCT FROM r.task
), binned AS (
  SELECT task,
         CASE WHEN b0 > 0 AND x < lo + b0 * step THEN b0 - 1
              WHEN b0 < 21 AND hi <> lo AND x >= lo + (b0 + 1) * step THEN b0 + 1
              ELSE b0 END AS bin
  FROM guess
), counts AS (SELECT task, bin, count(*) AS models FROM binned GROUP BY task, bin)
SELECT r.task, CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * r.step AS lo,
       CASE WHEN g.bin = 21 THEN r.hi ELSE r.lo + (g.bin + 1) * r.step END AS hi,
       coalesce(c.models, 0) AS models
FROM rng r CROSS JOIN range(0, 22) g(bin)
LEFT JOIN counts c ON c.task IS NOT DISTINCT FROM r.task AND c.bin = g.bin
"""

EXPORT_CATALOG_BY_TASK_SQL = CLEAN_CATALOG_CTE + """
SELECT task, count(*) AS rows_written FROM clean GROUP BY task
"""


def _top_levels_sql(column: str, k: int = 8) -> str:
    return (f"SELECT {column} FROM (SELECT {column}, row_number() OVER (ORDER BY count(*) DESC, {column}) AS r "
            f"FROM t GROUP BY {column}) WHERE r <= {k}")


CATALOG_FEATURE_MATRIX_SQL = CLEAN_CATALOG_CTE + """
, t AS (SELECT * FROM clean WHERE task = 'text-generation')
, tc AS (
  SELECT model, CASE WHEN licence IN (""" + _top_levels_sql("licence") + """) THEN licence ELSE 'other' END AS licence,
         CASE WHEN library IN (""" + _top_levels_sql("library") + """) THEN library ELSE 'other' END AS library,
         size_label, log_param, param_b, arxiv, log_downloads
  FROM t
), lv AS (
  SELECT 0 AS grp, lvl, 'licence_' || lvl AS feature FROM (SELECT DISTINCT licence AS lvl FROM tc)
  UNION ALL SELECT 1, lvl, 'library_' || lvl FROM (SELECT DISTINCT library AS lvl FROM tc)
  UNION ALL SELECT 2, lvl, 'size_label_' || lvl FROM (SELECT DISTINCT size_label AS lvl FROM tc)
), lvp AS (SELECT *, row_number() OVER (ORDER BY grp, lvl) - 1 AS feature_pos FROM lv)
, nlev AS (SELECT count(*) AS k FROM lv)
SELECT tc.model, CAST(lvp.feature_pos AS INTEGER) AS feature_pos, lvp.feature,
       CASE WHEN (lvp.grp = 0 AND tc.licence = lvp.lvl) OR (lvp.grp = 1 AND tc.library = lvp.lvl)
                 OR (lvp.grp = 2 AND tc.size_label = lvp.lvl) THEN 1.0 ELSE 0.0 END AS value, tc.log_downloads AS target
FROM tc CROSS JOIN lvp
""" + "".join(f"""UNION ALL
SELECT tc.model, CAST(nlev.k + {j} AS INTEGER), '{name}', CAST({expr} AS DOUBLE), tc.log_downloads FROM tc CROSS JOIN nlev
""" for j, (name, expr) in enumerate([("log_param", "log_param"), ("param_b", "param_b"),
                                       ("arxiv", "CASE WHEN arxiv THEN 1 ELSE 0 END")]))

LISTINGS_SQL = CATALOG_SQL.split("), flat AS (")[0] + """
), named AS (
  SELECT fetch_id, fetched_at, pos, coalesce(nullif(json_extract_string(e, '$.modelId'), ''), nullif(json_extract_string(e, '$.id'), '')) AS model,
         json_extract_string(e, '$.pipeline_tag') AS task, TRY_CAST(json_extract(e, '$.downloads') AS BIGINT) AS downloads,
         json_extract_string(e, '$.lastModified') AS last_modified
  FROM e
), listings AS (
  SELECT DISTINCT ON (fetch_id, model) * FROM named WHERE model IS NOT NULL AND downloads IS NOT NULL ORDER BY fetch_id, model, pos
)
"""

CATALOG_DOWNLOAD_GROWTH_SQL = LISTINGS_SQL + """
, o AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY fetched_at, fetch_id) AS up,
         row_number() OVER (PARTITION BY model ORDER BY fetched_at DESC, fetch_id DESC) AS down FROM listings
), g AS (
  SELECT model, max(task) FILTER (down = 1) AS task, count(*) AS listings, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
         max(downloads) FILTER (up = 1) AS first_downloads, max(downloads) FILTER (down = 1) AS last_downloads
  FROM o GROUP BY model
)
SELECT *, (last_downloads - first_downloads) / nullif(epoch_us(last_fetched) - epoch_us(first_fetched), 0) * 86400000000 AS daily_gain FROM g
"""

MODEL_UPDATE_EFFECT_SQL = LISTINGS_SQL + """
, dated AS (
  SELECT *, TRY_CAST(last_modified AS TIMESTAMPTZ) AS modified FROM listings
  WHERE regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
), pairs AS (
  SELECT *, lag(fetched_at) OVER w AS f0, lag(downloads) OVER w AS d0, lag(modified) OVER w AS m0
  FROM dated WHERE modified IS NOT NULL WINDOW w AS (PARTITION BY model ORDER BY fetched_at, fetch_id)
)
SELECT task, modified > m0 AS updated, count(*) AS intervals, count(DISTINCT model) AS models,
       median((downloads - d0) / d0 * 100 / ((epoch_us(fetched_at) - epoch_us(f0)) / 86400000000)) AS median_growth
FROM pairs WHERE fetched_at > f0 AND d0 > 0 GROUP BY ALL
"""
