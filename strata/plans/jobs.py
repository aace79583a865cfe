"""Job-posting study: raw postings → normalised AI-role postings → features, salary statistics, skills and a
salary model.

Raw postings are the largest input and one employer can hold a large share of them, so every
aggregation here is combined map-side before its shuffle, and the normalised table is one narrow
stage after the scan (filter, dedupe, column expressions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_even
from strata.functions.rules import classify_direction, classify_seniority, map_values
from strata.functions.text import (LIST_LITERAL, count_items, join_items, keyword_flags, last_segment,
                                   parse_list_literal, split_items)
from strata.operators.ml import (FeatureSpec, LeastSquares, adjusted_r2, coefficient_table, fit_and_score, fit_once,
                                 holdout_flag, importance_table, long_matrix, numeric_spec, one_hot_spec,
                                 regression_metrics, rounded_metrics, with_features)
from strata.operators.quantiles import quantiles_of_counts, value_counts
from strata.operators.relational import top_per_group, top_rows, union_all
from strata.operators.stats import (box_stats, box_stats_sql, complete_domain, histogram, histogram_sql, kde_curve, null_profile,
                                    zero_filled_counts)
from strata.operators.text import collocations, collocations_sql
from strata.session import cut_lineage, output_path, session_time_zone
from strata.sources.sinks import write_and_read, write_table
from strata.sources.tables import TABLE_SCHEMAS, read_table

AI_TITLES = ["Machine Learning Engineer", "Data Scientist", "Senior Data Scientist"]
SALARY_BOUNDS = (1000.0, 1000000.0)
# Education and experience ranks; unknown labels rank 0.
EDU_RANK = {"不限": 0, "大专": 1, "本科": 2, "硕士": 3, "博士": 4}
EXP_RANK = {"应届": 0, "1年以下": 1, "1-3年": 2, "3-5年": 3, "5-10年": 4, "10年以上": 5}
EXP_BANDS = ["应届", "1年以下", "1-3年", "3-5年", "5-10年", "10年以上"]
# City tiers by exact city name.
CITY_TIERS = {"北京": "T1", "上海": "T1", "深圳": "T1", "杭州": "T1.5", "广州": "T1.5", "南京": "T1.5",
              "成都": "T2", "武汉": "T2", "西安": "T2", "重庆": "T2"}
SKILL_KEYWORDS = ["PyTorch", "TensorFlow", "Hugging Face", "Transformers", "LoRA", "Diffusers", "LangChain", "vLLM",
                  "CUDA", "C++", "RAG", "Agent", "MindSpore"]
NORMALIZED_COLUMNS = ["posting_id", "title", "company", "city", "edu", "exp", "salary_lo_k", "salary_hi_k",
                      "salary_lo_w", "salary_hi_w", "skills", "source"]
FEATURE_COLUMNS = ["posting_id", "edu_rank", "exp_rank", "salary_mid_w", "salary_mid_k", "direction", "n_skills",
                   "skill_flags", "city_tier"]
SALARY_MODELS = {
    "ridge": {"kind": "ols", "alpha": 1.0},
    "ols": {},
    "forest": {"numTrees": 400, "maxDepth": 8, "minInstancesPerNode": 5},
    "boosted": {"maxIter": 500, "maxDepth": 5, "stepSize": 0.05, "subsamplingRate": 0.8,
                "featureSubsetStrategy": "0.8"},
}


def raw_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "job_postings")


def usable_salary() -> Column:
    """Whether a posting states a yearly salary within the bounds."""
    lo, hi = SALARY_BOUNDS
    return F.coalesce((F.col("salary_year_avg") > F.lit(lo)) & (F.col("salary_year_avg") < F.lit(hi)), F.lit(False))


def normalize_postings_from(raw: DataFrame) -> DataFrame:
    return normalized_columns(raw.filter(F.col("job_title_short").isin(*AI_TITLES) & F.col("salary_year_avg").isNotNull() & usable_salary()))


def normalized_columns(kept: DataFrame) -> DataFrame:
    """The posting schema for the raw postings that were kept, each posting once."""
    salary = F.col("salary_year_avg")
    # Copies of a posting are identical, so filtering before the dedupe shuffle is exact and shrinks it.
    kept = kept.dropDuplicates(["posting_id"])
    monthly_k = round_half_even(salary / F.lit(12.0) / F.lit(1000.0), 1)
    yearly = round_half_even(salary, 1)
    return kept.select(
        "posting_id", F.col("job_title").alias("title"),
        F.coalesce("company_name", F.lit("Unknown")).alias("company"),
        F.coalesce("job_location", "job_country").alias("city"),
        F.when(F.col("job_no_degree_mention") == F.lit(True), F.lit("不限")).otherwise(F.lit("本科")).alias("edu"),
        classify_seniority("job_title").alias("exp"),
        monthly_k.alias("salary_lo_k"), monthly_k.alias("salary_hi_k"), yearly.alias("salary_lo_w"),
        yearly.alias("salary_hi_w"), join_items(parse_list_literal("job_skills")).alias("skills"),
        F.lit("real").alias("source"))


def normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_postings_from(raw_postings(spark, source_dir))


def normalize_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep salaried AI-role postings in the eleven-column schema and write them (overwriting)."""
    return write_and_read(spark, normalized(spark, source_dir), output_path(spark, source_dir, "postings")) \
        .select(*NORMALIZED_COLUMNS)


def features_from(norm: DataFrame) -> DataFrame:
    flags = keyword_flags("skills", SKILL_KEYWORDS)
    return norm.select(
        "*",
        map_values("edu", EDU_RANK, 0).cast("int").alias("edu_rank"),
        map_values("exp", EXP_RANK, 0).cast("int").alias("exp_rank"),
        ((F.col("salary_lo_w") + F.col("salary_hi_w")) / F.lit(2.0)).alias("salary_mid_w"),
        ((F.col("salary_lo_k") + F.col("salary_hi_k")) / F.lit(2.0)).alias("salary_mid_k"),
        classify_direction("title").alias("direction"),
        count_items("skills").alias("n_skills"),
        flags.alias("skill_flags"),
        map_values("city", CITY_TIERS, "Other").alias("city_tier"))


def features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_from(normalized(spark, source_dir))


def posting_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranks, salary midpoints, direction, skill count, skill flags and city tier per normalised posting."""
    return features(spark, source_dir).select(*FEATURE_COLUMNS)


def salary_by_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings, mean and exact median yearly salary per direction, sorted by mean."""
    counts = value_counts(features(spark, source_dir), ["direction"], "salary_mid_w")
    g = counts.groupBy("direction").agg(F.sum("_c").alias("postings"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("m")) \
        .join(quantiles_of_counts(counts, ["direction"], [0.5]).select("direction", F.col("q").alias("md")), "direction")
    return g.select("direction", "postings", round_half_even("m", 2).alias("mean_salary_w"),
                    round_half_even("md", 2).alias("median_salary_w")).orderBy(F.col("mean_salary_w").desc(), "direction")


def salary_by_seniority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary box statistics per experience band, every band listed in order."""
    stats = box_stats(features(spark, source_dir), "salary_mid_w", "exp")
    full = complete_domain(stats, "exp", EXP_BANDS, "band_order")
    return full.select("exp", "band_order", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3",
                       "low_whisker", "high_whisker", F.col("outliers").cast("long").alias("outliers")) \
        .orderBy("band_order")


def salary_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary box statistics per education level, every level listed in order."""
    stats = box_stats(features(spark, source_dir), "salary_mid_w", "edu")
    full = complete_domain(stats, "edu", list(EDU_RANK), "level_order")
    return full.select("edu", "level_order", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3",
                       "low_whisker", "high_whisker", F.col("outliers").cast("long").alias("outliers")) \
        .orderBy("level_order")


def salary_box_by_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary box statistics per job direction, the largest median first."""
    stats = box_stats(features(spark, source_dir), "salary_mid_w", "direction")
    order = F.row_number().over(Window.orderBy(F.col("median").desc(), F.col("direction").asc()))
    return stats.select("direction", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "low_whisker", "high_whisker",
                        F.col("outliers").cast("long").alias("outliers"), order.cast("int").alias("order_rank"))


def skill_items(norm: DataFrame) -> DataFrame:
    return norm.select("posting_id", split_items("skills").alias("items"))


def skill_counts(norm: DataFrame) -> DataFrame:
    return skill_items(norm).select(F.explode("items").alias("skill")).groupBy("skill").agg(
        F.count(F.lit(1)).alias("mentions"))


def top_skills(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned skills (repeats within a posting count), ties by skill."""
    ranked = top_rows(skill_counts(normalized(spark, source_dir)), [F.col("mentions").desc(), F.col("skill").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "skill", "mentions")


def salary_histogram(spark: SparkSession, source_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of mid salary."""
    return histogram(features(spark, source_dir), "salary_mid_w", bins, count_name="postings")


def salary_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of mid salary on 200 points, also scaled to 40-bin histogram counts."""
    return kde_curve(features(spark, source_dir), "salary_mid_w", 200, 40)


def top_posting_cities(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cities and regions (text after the last comma)."""
    n = normalized(spark, source_dir).filter(F.col("city").isNotNull())
    both = n.select(F.explode(F.array(
        F.struct(F.lit("city").alias("kind"), F.col("city").alias("value")),
        F.struct(F.lit("region").alias("kind"), last_segment("city").alias("value")))).alias("c")).select("c.*")
    counts = both.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("postings"))
    top = top_per_group(counts, "kind", [F.col("postings").desc(), F.col("value").asc()], k)
    return top.select("kind", F.col("rank").cast("int"), "value", "postings")


def unique_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_postings(spark, source_dir).dropDuplicates(["posting_id"])


def company_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings, salary coverage, exact median salary and share of all postings per company."""
    raw = unique_raw(spark, source_dir).select("company_name", "salary_year_avg")
    # The counts by company and salary hold all that is asked for, so the postings are read once.
    counts = value_counts(raw, ["company_name"], "salary_year_avg", nulls=True)
    g = counts.groupBy("company_name").agg(F.sum("_c").alias("postings"), F.sum(F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)).alias("with_salary"))
    med = quantiles_of_counts(counts.filter(F.col("_v").isNotNull()), ["company_name"], [0.5]).select(F.col("company_name").alias("_company"), F.col("q").alias("median_salary"))
    total = g.agg(F.sum("postings").alias("_total"))
    return g.join(med, F.col("company_name").eqNullSafe(F.col("_company")), "left").crossJoin(F.broadcast(total)).select(
        "company_name", "postings", "with_salary", "median_salary", (F.col("postings") / F.col("_total")).alias("share"))


def approx_salary_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles (rank error well under 1%) of yearly salary per job family, with exact n."""
    raw = raw_postings(spark, source_dir).filter(F.col("salary_year_avg").isNotNull()) \
        .select("posting_id", "job_title_short", "salary_year_avg").dropDuplicates(["posting_id"])
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    g = raw.groupBy("job_title_short").agg(
        F.percentile_approx("salary_year_avg", F.array(*[F.lit(p) for p in ps]), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"))
    return g.select("job_title_short", F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                                                              F.col("q").alias("value"))).alias("z"), "n") \
        .select("job_title_short", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def posting_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells per column of raw and of normalised postings (non-zero columns and a total)."""
    frames = []
    for stage, df in (("raw", raw_postings(spark, source_dir)), ("clean", normalized(spark, source_dir))):
        prof = null_profile(df)
        total = prof.agg(F.lit("__total__").alias("column_name"), F.sum("missing").cast("long").alias("missing"))
        frames.append(prof.filter(F.col("missing") > 0).unionByName(total).withColumn("stage", F.lit(stage)))
    return union_all(frames).select("stage", "column_name", "missing")


def posting_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact distinct count and range (as text, timestamps in UTC ISO form) of every raw column."""
    raw = raw_postings(spark, source_dir)
    tz = session_time_zone(spark)

    def as_text(name: str, c):
        dtype = raw.schema[name].dataType.simpleString()
        if dtype.startswith("timestamp"):
            return F.date_format(F.to_utc_timestamp(c, tz), "yyyy-MM-dd'T'HH:mm:ss")
        return c.cast("string")

    ranges = raw.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.min(n).alias(f"lo__{n}") for n in raw.columns], *[F.max(n).alias(f"hi__{n}") for n in raw.columns])
    cells = [F.struct(F.lit(n).alias("column_name"), F.col("__rows").cast("long").alias("rows"),
                      as_text(n, F.col(f"lo__{n}")).alias("min_value"), as_text(n, F.col(f"hi__{n}")).alias("max_value"))
             for n in raw.columns]
    long = ranges.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    # One narrow branch per column: each reads a single column, removes duplicates map-side, then counts.
    distinct = union_all([raw.select(F.col(n).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
                          .agg(F.count(F.lit(1)).alias("distinct_values")).withColumn("column_name", F.lit(n))
                          for n in raw.columns])
    return long.join(distinct, "column_name").select("column_name", "rows", "distinct_values", "min_value", "max_value")


def posting_label_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and percentage of education, experience, direction and city tier labels."""
    f = features(spark, source_dir)
    attrs = ["edu", "exp", "direction", "city_tier"]
    long = f.select(F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                                        for a in attrs])).alias("c")).select("c.*")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("postings"))
    # Every posting has one value (possibly NULL) per attribute, so each attribute's counts sum to the total.
    total = F.sum("postings").over(Window.partitionBy("attribute"))
    return counts.withColumn("pct", round_half_even(F.col("postings") / total * F.lit(100.0), 1))


def direction_tier_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each city tier within each direction, zero-filled over observed tiers."""
    counts = zero_filled_counts(features(spark, source_dir), "direction", "city_tier", "n")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("direction"))
    return counts.select("direction", "city_tier", share.alias("share"))


def skill_collocations(spark: SparkSession, source_dir: str, threshold: float = 30.0) -> DataFrame:
    """Consecutive skill pairs within postings with a log-likelihood ratio G² above ``threshold``."""
    items = skill_items(normalized(spark, source_dir))
    return collocations(items, "posting_id", F.col("items"), threshold) \
        .select(F.col("a").alias("first_skill"), F.col("b").alias("second_skill"), "pair_count", "g2")


# ---- salary model ---------------------------------------------------------------------------------------

def salary_spec(f: DataFrame) -> FeatureSpec:
    spec = one_hot_spec(f, ["city_tier", "direction"])
    spec = numeric_spec(["edu_rank", "exp_rank", "n_skills"], spec)
    for kw in SKILL_KEYWORDS:
        spec.add(f"has_{kw}", F.col("skill_flags")[kw])
    return spec


def salary_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long encoded feature table of the salary models, one row per posting and feature."""
    f = features(spark, source_dir)
    return long_matrix(f, "posting_id", salary_spec(f), "salary_mid_w")


def salary_fit(spark: SparkSession, source_dir: str):
    def fit():
        # The levels, the training rows and the holdout are read from the few columns that the models need.
        f = cut_lineage(features(spark, source_dir).select("posting_id", "city_tier", "direction", "edu_rank", "exp_rank", "n_skills",
                                                           "skill_flags", "salary_mid_w"))
        spec = salary_spec(f)
        data = with_features(f, spec, "salary_mid_w", keep=["posting_id"])
        flag = holdout_flag("posting_id", 0.2)
        return spec, fit_and_score(data.filter(~flag), data.filter(flag), ["posting_id"], spec.names, SALARY_MODELS)
    return fit_once(spark, source_dir, ["job_postings"], "salary", fit)


def salary_model_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and predicted mid salary per holdout posting and model."""
    _, fit = salary_fit(spark, source_dir)
    return fit.predictions.select(F.col("model_name").alias("model"), "posting_id", "actual", "predicted")


def salary_model_importance(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` most important forest features, ties by feature."""
    spec, fit = salary_fit(spark, source_dir)
    t = importance_table(spark, fit.models["forest"], spec.names)
    return top_rows(t, [F.col("importance").desc(), F.col("feature").asc()], k) \
        .select(F.col("rank").cast("int"), "feature", "importance")


def salary_model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients of the salary model and its intercept, ascending."""
    spec, fit = salary_fit(spark, source_dir)
    t = coefficient_table(spark, fit.models["ols"], spec.names)
    return t.withColumn("rank", F.row_number().over(Window.orderBy("coefficient", "feature")).cast("int"))


def salary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    _, fit = salary_fit(spark, source_dir)
    return regression_metrics(fit.predictions, "actual", "predicted", ["model_name"]) \
        .withColumnRenamed("model_name", "model")


def salary_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout metrics of ridge regression, least squares, forest and boosted trees predicting mid salary; writes the
    holdout predictions and the forest's top importances."""
    write_table(salary_model_predictions(spark, source_dir), output_path(spark, source_dir, "salary/predictions"))
    write_table(salary_model_importance(spark, source_dir), output_path(spark, source_dir, "salary/importance"))
    return rounded_metrics(salary_metrics(spark, source_dir)).select("model", F.col("n_test").cast("long"), "r2",
                                                                    "rmse", "mae")


def salary_ridge_model(spark: SparkSession, source_dir: str, alpha: float = 1.0) -> DataFrame:
    """Holdout metrics of ridge regression (penalty ``alpha`` on the unscaled coefficients, intercept free) on the
    salary model's features and split; no trees are fitted."""
    f = features(spark, source_dir)
    spec = salary_spec(f)
    data = with_features(f, spec, "salary_mid_w", keep=["posting_id"])
    flag = holdout_flag("posting_id", 0.2)
    model = LeastSquares(alpha=alpha).fit(data.filter(~flag))
    pred = model.transform(data.filter(flag))
    m = rounded_metrics(regression_metrics(pred, "label", "prediction"))
    return m.select(F.lit(f"ridge_{alpha:g}").alias("model"), F.col("n_test").cast("long"), "r2", "rmse", "mae")


def fill_missing_salaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stated and the predicted yearly salary of every AI-role posting.

    Most postings state no salary, or one that can't be right. The salary model with the best holdout r2 predicts one for
    each from what else it says, so that figures for cities or skills need not rest on the few that do. A tier or direction
    that the model has not seen has no part in the prediction.
    """
    spec, fit = salary_fit(spark, source_dir)
    best = salary_metrics(spark, source_dir).orderBy(F.col("r2").desc_nulls_last(), "model").first()["model"]
    roles = raw_postings(spark, source_dir).filter(F.col("job_title_short").isin(*AI_TITLES)).withColumn(
        "salary_year_avg", F.when(usable_salary(), F.col("salary_year_avg")))
    data = with_features(features_from(normalized_columns(roles)), spec, "salary_mid_w", keep=["posting_id"])
    return fit.models[best].transform(data).select(
        "posting_id", F.col("label").alias("stated"), F.col("prediction").alias("predicted"), F.lit(best).alias("model"))


def compare_salary_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """All salary models side by side with adjusted R² and the best one flagged."""
    spec, _ = salary_fit(spark, source_dir)
    m = salary_metrics(spark, source_dir)
    m = m.withColumn("adj_r2", adjusted_r2(F.col("r2"), F.col("n_test"), len(spec.names)))
    best = F.row_number().over(Window.orderBy(F.col("r2").desc_nulls_last(), F.col("model").asc())) == 1
    return m.select("model", round_half_even("r2", 4).alias("r2"), round_half_even("adj_r2", 4).alias("adj_r2"),
                    round_half_even("rmse", 4).alias("rmse"), round_half_even("mae", 4).alias("mae"), best.alias("best"))


def insight_summary_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report's descriptive sections: sample size, median salary per direction (highest first) and the
    fifteen most mentioned skills, as (section, rank, key, value) rows."""
    n = normalized(spark, source_dir)
    sample = n.agg(F.lit("sample").alias("section"), F.lit(1).alias("rank"), F.lit("postings").alias("key"),
                   F.count(F.lit(1)).cast("double").alias("value"))
    med = salary_by_direction(spark, source_dir)
    med = med.select(F.lit("median_salary").alias("section"),
                     F.row_number().over(Window.orderBy(F.col("median_salary_w").desc(), F.col("direction").asc()))
                     .alias("rank"), F.col("direction").alias("key"), F.col("median_salary_w").alias("value"))
    skills = top_skills(spark, source_dir, 15).select(F.lit("top_skills").alias("section"), "rank",
                                                      F.col("skill").alias("key"), F.col("mentions").cast("double")
                                                      .alias("value"))
    return union_all([sample, med, skills]).select("section", F.col("rank").cast("int"), "key", "value")


def insight_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The job report's figures as (section, rank, key, value) rows: the descriptive sections, then the salary
    models' holdout metrics and the forest's top feature importances."""
    metrics = rounded_metrics(salary_metrics(spark, source_dir))
    metric_rows = metrics.select(F.explode(F.array(*[
        F.struct(F.concat(F.col("model"), F.lit(":" + m)).alias("key"), F.col(m).cast("double").alias("value"))
        for m in ("r2", "rmse", "mae")])).alias("c")).select("c.*")
    metric_rows = metric_rows.select(F.lit("metrics").alias("section"),
                                     F.row_number().over(Window.orderBy("key")).alias("rank"), "key", "value")
    imp = salary_model_importance(spark, source_dir).select(F.lit("importance").alias("section"), "rank",
                                                             F.col("feature").alias("key"),
                                                             F.col("importance").alias("value"))
    out = union_all([insight_summary_sections(spark, source_dir), metric_rows, imp])
    return out.select("section", F.col("rank").cast("int"), "key", "value")


ITEM_PATTERN_SQL = "''[^'']*''|\"[^\"]*\""


def skill_list_sql(column: str) -> str:
    """Reference SQL (DuckDB) list of the trimmed, non-blank skills in a column of list literals."""
    literal = LIST_LITERAL.replace("*+", "*").replace("?+", "?").replace("'", "''")
    items = f"list_transform(regexp_extract_all({column}, '{ITEM_PATTERN_SQL}', 0), lambda x: substr(x, 2, length(x) - 2))"
    split = f"list_transform(string_split(array_to_string({items}, ', '), ','), lambda x: trim(x))"
    return f"CASE WHEN regexp_full_match({column}, '{literal}') THEN list_filter({split}, lambda x: x <> '') ELSE [] END"


# Reference SQL (DuckDB) for the normalised postings and the raw-table summaries.
NORMALIZED_POSTINGS_SQL = """
WITH u AS (SELECT DISTINCT ON (posting_id) * FROM job_postings ORDER BY posting_id),
k AS (
  SELECT * FROM u
  WHERE job_title_short IN ('Machine Learning Engineer', 'Data Scientist', 'Senior Data Scientist')
    AND salary_year_avg > 1000 AND salary_year_avg < 1000000
), n AS (
  SELECT posting_id, job_title AS title, coalesce(company_name, 'Unknown') AS company,
         coalesce(job_location, job_country) AS city,
         CASE WHEN job_no_degree_mention THEN '不限' ELSE '本科' END AS edu,
         CASE
           WHEN lower(job_title) SIMILAR TO '.*(principal|staff|distinguished|lead |head ).*' THEN '10年以上'
           WHEN contains(lower(job_title), 'senior') OR contains(lower(job_title), 'sr.')
                OR contains(lower(job_title), 'sr ') THEN '5-10年'
           WHEN contains(lower(job_title), 'junior') OR contains(lower(job_title), 'jr.')
                OR contains(lower(job_title), 'jr ') OR contains(lower(job_title), 'entry')
                OR contains(lower(job_title), 'intern') THEN '应届'
           WHEN contains(lower(job_title), 'ii ') OR contains(lower(job_title), ' iii')
                OR contains(lower(job_title), ' mid') THEN '3-5年'
           ELSE '1-3年' END AS exp,
         round_even(salary_year_avg / 12 / 1000 * 10, 0) / 10 AS salary_lo_k,
         round_even(salary_year_avg / 12 / 1000 * 10, 0) / 10 AS salary_hi_k,
         round_even(salary_year_avg * 10, 0) / 10 AS salary_lo_w,
         round_even(salary_year_avg * 10, 0) / 10 AS salary_hi_w,
         CASE WHEN regexp_full_match(job_skills, '""" + LIST_LITERAL.replace("*+", "*").replace("?+", "?").replace("'", "''") + """')
              THEN array_to_string(list_transform(regexp_extract_all(job_skills, '""" + ITEM_PATTERN_SQL + """', 0),
                                                  lambda x: substr(x, 2, length(x) - 2)), ', ')
              ELSE '' END AS skills,
         'real' AS source
  FROM k
)
"""

NORMALIZE_POSTINGS_SQL = NORMALIZED_POSTINGS_SQL + """
SELECT * FROM n
"""

TOP_SKILLS_SQL = NORMALIZED_POSTINGS_SQL + """
, s AS (SELECT trim(unnest(string_split(skills, ','))) AS skill FROM n)
SELECT row_number() OVER (ORDER BY count(*) DESC, skill) AS rank, skill, count(*) AS mentions
FROM s WHERE skill <> '' GROUP BY skill ORDER BY mentions DESC, skill LIMIT 20
"""

COMPANY_POSTINGS_SQL = """
WITH u AS (SELECT DISTINCT ON (posting_id) * FROM job_postings ORDER BY posting_id)
SELECT company_name, count(*) AS postings, count(salary_year_avg) AS with_salary,
       median(salary_year_avg) AS median_salary, count(*) * 1.0 / (SELECT count(*) FROM u) AS share
FROM u GROUP BY company_name
"""


def _direction_case_sql(col: str) -> str:
    from strata.functions.rules import DIRECTION_DEFAULT, DIRECTION_RULES
    arms = [f"WHEN {' OR '.join(f'contains({col}, {chr(39)}{w}{chr(39)})' for w in words)} THEN '{label}'"
            for label, words in DIRECTION_RULES]
    return "CASE " + " ".join(arms) + f" ELSE '{DIRECTION_DEFAULT}' END"


def _map_case_sql(col: str, mapping: dict, default) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN {v!r}" for k, v in mapping.items())
    return f"CASE {arms} ELSE {default!r} END"


FEATURES_SQL = NORMALIZED_POSTINGS_SQL + """
, f AS (
  SELECT n.*, """ + _map_case_sql("edu", EDU_RANK, 0) + """ AS edu_rank,
         """ + _map_case_sql("exp", EXP_RANK, 0) + """ AS exp_rank,
         (salary_lo_w + salary_hi_w) / 2 AS salary_mid_w, (salary_lo_k + salary_hi_k) / 2 AS salary_mid_k,
         """ + _direction_case_sql("title") + """ AS direction,
         len(list_filter(string_split(coalesce(skills, ''), ','), lambda x: trim(x) <> '')) AS n_skills,
         """ + _map_case_sql("city", CITY_TIERS, "Other") + """ AS city_tier
  FROM n
)
"""

SALARY_BY_DIRECTION_SQL = FEATURES_SQL + """
SELECT direction, count(*) AS postings, round_even(avg(salary_mid_w) * 100, 0) / 100 AS mean_salary_w,
       round_even(median(salary_mid_w) * 100, 0) / 100 AS median_salary_w
FROM f GROUP BY direction
"""

POSTING_LABEL_SHARES_SQL = FEATURES_SQL + """
, l AS (
  SELECT 'edu' AS attribute, edu AS value FROM f UNION ALL SELECT 'exp', exp FROM f
  UNION ALL SELECT 'direction', direction FROM f UNION ALL SELECT 'city_tier', city_tier FROM f
)
SELECT attribute, value, count(*) AS postings,
       round_even(count(*) * 1000.0 / (SELECT count(*) FROM f), 0) / 10 AS pct
FROM l GROUP BY 1, 2
"""

DIRECTION_TIER_SHARES_SQL = FEATURES_SQL + """
, d AS (SELECT DISTINCT direction FROM f), t AS (SELECT DISTINCT city_tier FROM f),
c AS (SELECT direction, city_tier, count(*) AS n FROM f GROUP BY 1, 2)
SELECT d.direction, t.city_tier,
       coalesce(c.n, 0) * 1.0 / (SELECT count(*) FROM f WHERE f.direction = d.direction) AS share
FROM d CROSS JOIN t LEFT JOIN c ON c.direction = d.direction AND c.city_tier = t.city_tier
"""

TOP_POSTING_CITIES_SQL = NORMALIZED_POSTINGS_SQL + """
, kv AS (
  SELECT 'city' AS kind, city AS value FROM n WHERE city IS NOT NULL
  UNION ALL
  SELECT 'region', trim(string_split(city, ',')[-1]) FROM n WHERE city IS NOT NULL
), c AS (SELECT kind, value, count(*) AS postings FROM kv GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY postings DESC, value) AS rank FROM c)
SELECT kind, CAST(rank AS INTEGER) AS rank, value, postings FROM r WHERE rank <= 10
"""

SALARY_HISTOGRAM_SQL = FEATURES_SQL + histogram_sql("f", "salary_mid_w", 40, "postings")

SALARY_BY_SENIORITY_SQL = FEATURES_SQL + """
, bands AS (SELECT * FROM (VALUES """ + ", ".join(f"('{b}', {i})" for i, b in enumerate(EXP_BANDS)) + """) t(exp, band_order))
, q AS (
  SELECT exp, count(*) AS n, quantile_cont(salary_mid_w, 0.25) AS q1, quantile_cont(salary_mid_w, 0.5) AS median,
         quantile_cont(salary_mid_w, 0.75) AS q3
  FROM f WHERE salary_mid_w IS NOT NULL GROUP BY exp
), w AS (
  SELECT q.exp,
         min(f.salary_mid_w) FILTER (WHERE f.salary_mid_w BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS low_whisker,
         max(f.salary_mid_w) FILTER (WHERE f.salary_mid_w BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
         count(*) FILTER (WHERE NOT (f.salary_mid_w BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
  FROM f JOIN q ON f.exp = q.exp WHERE f.salary_mid_w IS NOT NULL GROUP BY q.exp
)
SELECT b.exp, CAST(b.band_order AS INTEGER) AS band_order, coalesce(q.n, 0) AS n, q.q1, q.median, q.q3,
       w.low_whisker, w.high_whisker, w.outliers
FROM bands b LEFT JOIN q ON q.exp = b.exp LEFT JOIN w ON w.exp = b.exp
"""

SALARY_BY_EDUCATION_SQL = FEATURES_SQL + box_stats_sql("f", "edu", "salary_mid_w") + """
SELECT l.edu, CAST(l.level_order AS INTEGER) AS level_order, coalesce(bx.n, 0) AS n, q1, median, q3, low_whisker,
       high_whisker, outliers
FROM (VALUES """ + ", ".join(f"('{level}', {k})" for k, level in enumerate(EDU_RANK)) + """) l(edu, level_order)
LEFT JOIN bx ON bx.edu = l.edu
"""

SALARY_BOX_BY_DIRECTION_SQL = FEATURES_SQL + box_stats_sql("f", "direction", "salary_mid_w") + """
SELECT direction, n, q1, median, q3, low_whisker, high_whisker, outliers,
       CAST(row_number() OVER (ORDER BY median DESC, direction) AS INTEGER) AS order_rank
FROM bx
"""

SKILL_COLLOCATIONS_SQL = NORMALIZED_POSTINGS_SQL + """
, items AS (
  SELECT posting_id, list_filter(list_transform(string_split(skills, ','), lambda x: trim(x)), lambda x: x <> '') AS l
  FROM n
), pairs AS (
  SELECT l[i] AS a, l[i + 1] AS b FROM (SELECT l, unnest(range(1, len(l))) AS i FROM items WHERE len(l) >= 2)
)""" + collocations_sql("pairs") + """
SELECT a AS first_skill, b AS second_skill, pair_count, g2 FROM cl_kept
"""

SALARY_DENSITY_SQL = FEATURES_SQL + """
, kv AS (SELECT CAST(salary_mid_w AS DOUBLE) AS v FROM f WHERE salary_mid_w IS NOT NULL)
, ks AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM kv)
, kp AS (
  SELECT p.point, ks.n, ks.lo, ks.hi, ks.sd * pow(ks.n, -0.2) AS h,
         CASE WHEN p.point = 199 THEN ks.hi ELSE ks.lo + p.point * (ks.hi - ks.lo) / 199.0 END AS x
  FROM ks CROSS JOIN range(0, 200) p(point) WHERE ks.n >= 2 AND ks.hi > ks.lo AND ks.sd > 0
), kd AS (
  SELECT kp.point, kp.x, kp.n, kp.lo, kp.hi,
         sum(exp(-0.5 * ((kp.x - kv.v) / kp.h) ^ 2) / sqrt(2 * pi())) / (kp.n * kp.h) AS density
  FROM kp CROSS JOIN kv GROUP BY kp.point, kp.x, kp.n, kp.lo, kp.hi, kp.h
)
SELECT CAST(point AS INTEGER) AS point, x, density, density * n * (hi - lo) / 40.0 AS scaled FROM kd
"""


POSTING_NULL_PROFILE_SQL = NORMALIZED_POSTINGS_SQL + """
, raw_cells AS (
  SELECT 'raw' AS stage, c.name AS column_name, c.missing FROM (
    SELECT unnest([""" + ", ".join(f"{{'name': '{c}', 'missing': count(*) - count(\"{c}\")}}"
                                   for c in [f.split()[0] for f in TABLE_SCHEMAS["job_postings"].split(", ")]) + """]) AS c
    FROM job_postings)
), clean_cells AS (
  SELECT 'clean' AS stage, c.name AS column_name, c.missing FROM (
    SELECT unnest([""" + ", ".join(f"{{'name': '{c}', 'missing': count(*) - count(\"{c}\")}}"
                                   for c in NORMALIZED_COLUMNS) + """]) AS c
    FROM n)
), cells AS (SELECT * FROM raw_cells UNION ALL SELECT * FROM clean_cells)
SELECT stage, column_name, CAST(missing AS BIGINT) AS missing FROM cells WHERE missing > 0
UNION ALL SELECT stage, '__total__', CAST(sum(missing) AS BIGINT) FROM cells GROUP BY stage
"""


def _salary_numeric_features_sql() -> list[tuple[str, str]]:
    plain = [(c, c) for c in ("edu_rank", "exp_rank", "n_skills")]
    flags = [(f"has_{kw}", f"CASE WHEN contains(coalesce(skills, ''), '{kw}') THEN 1 ELSE 0 END") for kw in SKILL_KEYWORDS]
    return plain + flags


SALARY_FEATURE_MATRIX_SQL = FEATURES_SQL + """
, lv AS (
  SELECT 0 AS grp, lvl, 'city_tier_' || lvl AS feature FROM (SELECT DISTINCT city_tier AS lvl FROM f WHERE city_tier IS NOT NULL)
  UNION ALL
  SELECT 1, lvl, 'direction_' || lvl FROM (SELECT DISTINCT direction AS lvl FROM f WHERE direction IS NOT NULL)
), lvp AS (SELECT *, row_number() OVER (ORDER BY grp, lvl) - 1 AS feature_pos FROM lv)
, nlev AS (SELECT count(*) AS k FROM lv)
SELECT f.posting_id, CAST(lvp.feature_pos AS INTEGER) AS feature_pos, lvp.feature,
       CASE WHEN (lvp.grp = 0 AND f.city_tier = lvp.lvl) OR (lvp.grp = 1 AND f.direction = lvp.lvl) THEN 1.0 ELSE 0.0 END
         AS value, CAST(f.salary_mid_w AS DOUBLE) AS target
FROM f CROSS JOIN lvp
""" + "".join(f"""UNION ALL
SELECT f.posting_id, CAST(nlev.k + {j} AS INTEGER), '{name}', CAST({expr} AS DOUBLE), CAST(f.salary_mid_w AS DOUBLE)
FROM f CROSS JOIN nlev
""" for j, (name, expr) in enumerate(_salary_numeric_features_sql()))

POSTING_FEATURES_SQL = FEATURES_SQL + """
SELECT posting_id, CAST(edu_rank AS INTEGER) AS edu_rank, CAST(exp_rank AS INTEGER) AS exp_rank, salary_mid_w,
       salary_mid_k, direction, CAST(n_skills AS INTEGER) AS n_skills,
       map_from_entries([""" + ", ".join(f"('{kw}', CASE WHEN contains(coalesce(skills, ''), '{kw}') THEN 1 ELSE 0 END)"
                                        for kw in SKILL_KEYWORDS) + """]) AS skill_flags,
       city_tier
FROM f
"""

INSIGHT_SUMMARY_SECTIONS_SQL = FEATURES_SQL + """
, md AS (SELECT direction, round_even(median(salary_mid_w) * 100, 0) / 100 AS v FROM f GROUP BY direction)
, sk AS (SELECT trim(unnest(string_split(skills, ','))) AS skill FROM n)
, skc AS (SELECT skill, count(*) AS mentions FROM sk WHERE skill <> '' GROUP BY skill)
SELECT 'sample' AS section, 1 AS rank, 'postings' AS key, CAST(count(*) AS DOUBLE) AS value FROM n
UNION ALL
SELECT 'median_salary', CAST(row_number() OVER (ORDER BY v DESC, direction) AS INTEGER), direction, v FROM md
UNION ALL
SELECT 'top_skills', CAST(rank AS INTEGER), skill, CAST(mentions AS DOUBLE) FROM (
  SELECT skill, mentions, row_number() OVER (ORDER BY mentions DESC, skill) AS rank FROM skc) WHERE rank <= 15
"""


def _as_text_sql(expr: str, dtype: str) -> str:
    """DuckDB text form of a profile bound, as Spark renders it (timestamps in UTC ISO form)."""
    if dtype == "timestamp":
        return f"strftime(make_timestamp(epoch_us({expr})), '%Y-%m-%dT%H:%M:%S')"
    if dtype == "boolean":
        return f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} THEN 'true' ELSE 'false' END"
    return f"CAST({expr} AS VARCHAR)"


def _profile_row_sql(name: str, dtype: str) -> str:
    col = f'"{name}"'
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(DISTINCT {col}) AS distinct_values, "
            f"{_as_text_sql(f'min({col})', dtype)} AS min_value, {_as_text_sql(f'max({col})', dtype)} AS max_value "
            f"FROM job_postings")


POSTING_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row_sql(*field.split()) for field in TABLE_SCHEMAS["job_postings"].split(", "))
