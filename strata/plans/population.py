"""Population study: long statistical records and city lookups → city × year panel → cleaning,
descriptive tables and a growth-factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import clip, compound_adjust, nan_to_null, round_half_even
from strata.functions.text import utrim
from strata.operators.clean import impute_median
from strata.operators.ml import (adjusted_r2, coefficient_table, fit_and_score, fit_once, holdout_flag, importance_table,
                                 numeric_spec, regression_metrics, rounded_metrics, with_features)
from strata.operators.quantiles import median_of
from strata.operators.relational import latest_per_key, lookup_default, lookup_strict
from strata.operators.stats import corr_matrix, corr_matrix_sql, null_profile, with_total_row
from strata.session import cut_lineage, output_path
from strata.sources.sinks import write_and_read, write_table
from strata.sources.tables import read_table

RATE_METRICS = ["birth_rate", "death_rate", "natural_growth_rate"]
PANEL_COLUMNS = ["city", "year", "record_id", "resident_pop", "birth_rate", "death_rate", "natural_growth_rate",
                 "urban_rate", "age_0_14", "age_15_64", "age_65_plus", "per_capita_gdp", "per_capita_income",
                 "province", "source_org", "source_publish_date", "verification"]
CLEAN_COLUMNS = [c for c in PANEL_COLUMNS if c != "record_id"]
# Clamp bounds of the cleaning step.
CLIP_BOUNDS = {"birth_rate": (0, 30), "death_rate": (0, 30), "natural_growth_rate": (-20, 20),
               "urban_rate": (0, 100), "age_0_14": (0, 100), "age_15_64": (0, 100), "age_65_plus": (0, 100)}
MONEY = ["per_capita_gdp", "per_capita_income"]
GROWTH_FEATURES = ["per_capita_gdp", "per_capita_income", "urban_rate", "urban_rate_sq", "age_0_14", "age_65_plus",
                   "edu_health_proxy"]
GROWTH_MODELS = {
    "ols": {},
    "forest": {"numTrees": 300, "maxDepth": 6, "minInstancesPerNode": 3},
    "boosted": {"maxIter": 400, "maxDepth": 4, "stepSize": 0.05, "subsamplingRate": 0.8,
                "featureSubsetStrategy": "0.8"},
}


def unique_records(records: DataFrame) -> DataFrame:
    """Redelivered records repeat with the same id and content; keep one."""
    return records.dropDuplicates(["record_id"])


def provincial_rates(records: DataFrame) -> DataFrame:
    """Wide (province, year) rates: per cell the non-NULL value with the smallest record_id."""
    prov = records.filter((F.col("dataset") == "provincial") & F.col("metric_code").isin(*RATE_METRICS)) \
        .withColumn("value", nan_to_null("value")).filter(F.col("value").isNotNull())
    return (prov.groupBy(F.col("region_name").alias("province"), F.col("stat_year").alias("year"))
            .pivot("metric_code", RATE_METRICS).agg(F.min_by("value", "record_id")))


def panel_from(records: DataFrame, profiles: DataFrame, urban: DataFrame, ages: DataFrame, base_year: int = 2023,
               growth: float = 0.04, urban_default: float = 67.0) -> DataFrame:
    recs = unique_records(records.filter(
        (F.col("dataset") == "city") & (F.col("metric_code") == "resident_total_population")
        | (F.col("dataset") == "provincial") & F.col("metric_code").isin(*RATE_METRICS)))
    city = recs.filter((F.col("dataset") == "city") & (F.col("metric_code") == "resident_total_population")).select(
        F.col("region_name").alias("city"), F.col("stat_year").alias("year"), "record_id",
        nan_to_null("value").alias("resident_pop"), "source_org", "source_publish_date",
        F.col("verification_status").alias("verification"))
    enriched = city.join(profiles.select("city", "province", "per_capita_gdp", "per_capita_income"), "city", "left")
    enriched = enriched.join(provincial_rates(recs), ["province", "year"], "left")
    enriched = lookup_default(enriched, urban, ["city", "year"], "urban_rate", urban_default)
    enriched = lookup_strict(enriched, ages, "year", ["age_0_14", "age_15_64", "age_65_plus"],
                             message="panel year missing from the age structure table")
    enriched = enriched.withColumns({m: compound_adjust(F.col(m).cast("double"), "year", base_year, growth)
                                     for m in MONEY})
    return enriched.select(*PANEL_COLUMNS)


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_from(read_table(spark, source_dir, "metric_records"), read_table(spark, source_dir, "city_profiles"),
                      read_table(spark, source_dir, "urban_rates"), read_table(spark, source_dir, "age_shares"))


def build_population_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the city × year panel and write it sorted by city and year."""
    table = panel(spark, source_dir).repartitionByRange("city", "year").sortWithinPartitions("city", "year")
    return write_and_read(spark, table, output_path(spark, source_dir, "panel")).select(*PANEL_COLUMNS)


def clean_panel_from(p: DataFrame, money: bool = True) -> DataFrame:
    clean = p.withColumns({c: clip(c, lo, hi) for c, (lo, hi) in CLIP_BOUNDS.items()})
    columns = [c for c in CLEAN_COLUMNS if money or c not in MONEY]
    if money:
        clean = impute_median(clean, MONEY).withColumns({m: clip(m, 0, None) for m in MONEY})
    return latest_per_key(clean, ["city", "year"], ["record_id"], columns, smallest=True).select(*columns)


def clean_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_panel_from(cut_lineage(panel(spark, source_dir)))


def clean_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean panel without money, whose gaps take a pass of their own to fill."""
    return clean_panel_from(panel(spark, source_dir), money=False)


def clean_population_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clip, fill money with medians, floor at zero, keep the first record per city and year; writes the clean
    panel and the missing-cell counts before and after."""
    p = cut_lineage(panel(spark, source_dir))
    clean = clean_panel_from(p)
    before = with_total_row(null_profile(p)).withColumn("stage", F.lit("before"))
    after = with_total_row(null_profile(clean)).withColumn("stage", F.lit("after"))
    write_table(before.unionByName(after), output_path(spark, source_dir, "panel_missing_cells"))
    return write_and_read(spark, clean, output_path(spark, source_dir, "panel_clean")).select(*CLEAN_COLUMNS)


PANEL_INDICATORS = ["resident_pop", "birth_rate", "death_rate", "natural_growth_rate", "urban_rate", "age_65_plus",
                    "per_capita_gdp", "per_capita_income"]


def panel_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson matrix of eight clean-panel indicators, pairwise complete."""
    return corr_matrix(clean_panel(spark, source_dir), PANEL_INDICATORS)


def population_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in mean resident population per city between the table's first and last year."""
    by_year = clean_indicators(spark, source_dir).groupBy("city", "year").agg(F.avg("resident_pop").alias("_mean"))
    bounds = by_year.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))  # one row
    at = lambda y: F.max(F.when(F.col("year") == F.col(y), F.col("_mean")))
    per_city = by_year.crossJoin(F.broadcast(bounds)).groupBy("city", "first_year", "last_year").agg(
        (at("last_year") - at("first_year")).alias("change"))
    return per_city.select("city", F.col("first_year").cast("int"), F.col("last_year").cast("int"), "change",
                           (F.col("change") < 0).alias("negative")).orderBy(F.col("change").asc_nulls_last(), "city")


def population_change_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's population change against the year before, split into natural growth and migration.

    Natural growth is what the year's rate (per thousand) makes of the previous population; what remains is migration. Years
    whose previous year is missing, or has no population, have no row.
    """
    years = clean_indicators(spark, source_dir).filter(F.col("resident_pop").isNotNull())
    by_year = Window.partitionBy("city").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("resident_pop").over(by_year))
    change, natural = F.col("resident_pop") - F.col("previous_pop"), F.col("previous_pop") * F.col("natural_growth_rate") / 1000
    return years.withColumn("previous_pop", before).filter(F.col("previous_pop").isNotNull()).select(
        "city", "year", "previous_pop", change.alias("change"), natural.alias("natural_change"), (change - natural).alias("migration"))


def city_snapshot_2024(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Clean-panel rows of one year with a marker weight max(3 × population, 30)."""
    c = clean_panel(spark, source_dir).filter(F.col("year") == year)
    weight = F.when(F.col("resident_pop").isNotNull(), F.greatest(F.lit(3.0) * F.col("resident_pop"), F.lit(30.0)))
    return c.select("city", "urban_rate", "natural_growth_rate", "per_capita_gdp", "resident_pop", weight.alias("weight"))


def panel_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long series per city and metric; years a city lacks give no rows, NULL values are kept."""
    metrics = ["resident_pop", "natural_growth_rate", "age_65_plus", "urban_rate", "birth_rate"]
    return clean_indicators(spark, source_dir).unpivot(["city", "year"], metrics, "metric", "value") \
        .select("city", "metric", "year", "value")


def panel_city_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: rows and means of the main indicators, with the growth range."""
    return clean_indicators(spark, source_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("years"), F.avg("resident_pop").alias("mean_pop"), F.avg("birth_rate").alias("mean_birth"),
        F.avg("death_rate").alias("mean_death"), F.avg("natural_growth_rate").alias("mean_growth"),
        F.avg("urban_rate").alias("mean_urban"), F.min("natural_growth_rate").alias("min_growth"),
        F.max("natural_growth_rate").alias("max_growth"))


def metric_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells per column of the raw records (NaN counts for value), with a total row."""
    raw = read_table(spark, source_dir, "metric_records")
    prof = null_profile(raw, nan_columns=["value"], rows_name="rows")
    total = prof.agg(F.lit("__total__").alias("column_name"), F.sum("missing").cast("long").alias("missing"),
                     F.max("rows").alias("rows"))
    return prof.unionByName(total)


def national_age_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, min and max national age-population share per year."""
    recs = unique_records(read_table(spark, source_dir, "metric_records").filter(
        (F.col("dataset") == "national") & (F.col("metric_code") == "age_population"))) \
        .withColumn("value", nan_to_null("value")).filter(F.col("value").isNotNull())
    return recs.groupBy("stat_year").agg(F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
                                         F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n"))


def panel_growth_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative-growth rows and mean, exact median and maximum of the growth rate."""
    g = clean_indicators(spark, source_dir).filter(F.col("natural_growth_rate").isNotNull())
    v = F.col("natural_growth_rate")
    return g.agg(F.count_if(v < 0).alias("negative_rows"), F.avg(v).alias("mean_value"),
                 median_of(g, "natural_growth_rate").alias("median_value"), F.max(v).alias("max_value"),
                 F.count(F.lit(1)).alias("n"))


def city_population_pivot(spark: SparkSession, source_dir: str, years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)
                          ) -> DataFrame:
    """Resident population per city, one column per year (smallest record_id among non-NULL values)."""
    recs = unique_records(read_table(spark, source_dir, "metric_records").filter(
        (F.col("dataset") == "city") & (F.col("metric_code") == "resident_total_population")
        & F.col("stat_year").isin(*years))).withColumn("value", nan_to_null("value")).filter(F.col("value").isNotNull())
    wide = recs.groupBy(F.col("region_name").alias("city")).pivot("stat_year", list(years)) \
        .agg(F.min_by("value", "record_id"))
    return wide.select("city", *[F.col(str(y)).alias(f"pop_{y}") for y in years])


# ---- growth-factor model --------------------------------------------------------------------------------

def growth_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean_panel(spark, source_dir).filter(F.col("natural_growth_rate").isNotNull())
    c = c.withColumns({"urban_rate_sq": F.col("urban_rate") * F.col("urban_rate"),
                       "edu_health_proxy": F.col("urban_rate") * F.col("per_capita_income") / F.lit(1e4)})
    return c.dropna(subset=GROWTH_FEATURES)


def growth_fit(spark: SparkSession, source_dir: str):
    def fit():
        spec = numeric_spec(GROWTH_FEATURES)
        data = with_features(growth_rows(spark, source_dir), spec, "natural_growth_rate", keep=["city", "year"])
        flag = holdout_flag(["city", "year"], 0.3)
        return fit_and_score(data.filter(~flag), data.filter(flag), ["city", "year"], spec.names, GROWTH_MODELS)
    return fit_once(spark, source_dir, ["metric_records", "city_profiles", "urban_rates", "age_shares"], "growth", fit)


def growth_model_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and predicted growth rate per holdout row and model."""
    return growth_fit(spark, source_dir).predictions.select(F.col("model_name").alias("model"), "city", "year",
                                                            "actual", "predicted")


def growth_model_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised importances of the forest and boosted growth models, ranked per model."""
    fit = growth_fit(spark, source_dir)
    t = importance_table(spark, fit.models["forest"], GROWTH_FEATURES, "forest").unionByName(
        importance_table(spark, fit.models["boosted"], GROWTH_FEATURES, "boosted"))
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return t.withColumn("rank", F.row_number().over(w).cast("int"))


def growth_model_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares coefficients and intercept of the growth model, ascending."""
    t = coefficient_table(spark, growth_fit(spark, source_dir).models["ols"], GROWTH_FEATURES)
    return t.withColumn("rank", F.row_number().over(Window.orderBy("coefficient", "feature")).cast("int"))


def growth_factor_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout metrics of least squares, forest and boosted trees predicting the natural growth rate; also
    writes the predictions, importances and coefficients."""
    fit = growth_fit(spark, source_dir)
    write_table(growth_model_predictions(spark, source_dir), output_path(spark, source_dir, "growth/predictions"))
    write_table(growth_model_importance(spark, source_dir), output_path(spark, source_dir, "growth/importance"))
    write_table(growth_model_coefficients(spark, source_dir), output_path(spark, source_dir, "growth/coefficients"))
    n_train = fit.n_train
    m = regression_metrics(fit.predictions, "actual", "predicted", ["model_name"])
    m = m.withColumn("adj_r2", round_half_even(adjusted_r2(F.col("r2"), F.col("n_test"), len(GROWTH_FEATURES)), 4))
    m = rounded_metrics(m)
    return m.select(F.col("model_name").alias("model"), F.lit(n_train).cast("long").alias("n_train"),
                    F.col("n_test").cast("long"), "r2", "rmse", "mae", "adj_r2")


def conform_metric_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master table of all statistical figures: the current value of each series and year, traceable to its record.

    A revised figure is filed as a further record with a larger id. The largest id that has a value counts, so that an empty
    revision replaces nothing. Publishing dates, which are written in several ways, become dates.
    """
    series = ["dataset", "region_name", "stat_year", "metric_code", "breakdown"]
    records = unique_records(read_table(spark, source_dir, "metric_records")).withColumn("value", nan_to_null("value"))
    picked = F.struct("record_id", "value", "unit", "source_org", "source_publish_date", "verification_status")
    current = records.groupBy(*series).agg(
        F.count(F.lit(1)).alias("records"), F.max_by(picked, F.struct(F.col("value").isNotNull(), "record_id")).alias("r"),
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("record_id"))).alias("first_value"))
    written = utrim(F.col("r.source_publish_date"))
    parts = [F.regexp_extract(written, pattern, 0) for pattern in (
        r"^\d{4}-\d{1,2}-\d{1,2}$", r"^\d{4}/\d{1,2}/\d{1,2}$", r"^\d{4}年\d{1,2}月\d{1,2}日$")]
    date = F.translate(F.concat(*parts), "/年月日", "---").try_cast("date")
    table = current.select(*series, "records", "r.record_id", "r.value", "first_value", "r.unit", "r.source_org", date.alias("published"),
                           F.lower(utrim(F.col("r.verification_status"))).alias("status"))
    return write_and_read(spark, table, output_path(spark, source_dir, "metric_master"))


# Reference SQL (DuckDB) for the panel and the record-level tables.
# NaN test that also catches NaN payloads DuckDB's isnan misses in Parquet input.
_NAN = "(isnan(value) OR (NOT isfinite(value) AND NOT isinf(value)))"
BUILD_POPULATION_PANEL_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM metric_records ORDER BY record_id),
city AS (
  SELECT region_name AS city, stat_year AS year, record_id,
         CASE WHEN """ + _NAN + """ THEN NULL ELSE value END AS resident_pop,
         source_org, source_publish_date, verification_status AS verification
  FROM r WHERE dataset = 'city' AND metric_code = 'resident_total_population'
),
prov AS (
  SELECT region_name AS province, stat_year AS year,
         arg_min(value, record_id) FILTER (WHERE metric_code = 'birth_rate') AS birth_rate,
         arg_min(value, record_id) FILTER (WHERE metric_code = 'death_rate') AS death_rate,
         arg_min(value, record_id) FILTER (WHERE metric_code = 'natural_growth_rate') AS natural_growth_rate
  FROM r WHERE dataset = 'provincial' AND value IS NOT NULL AND NOT (""" + _NAN + """)
  GROUP BY 1, 2
)
SELECT c.city, c.year, c.record_id, c.resident_pop, p.birth_rate, p.death_rate, p.natural_growth_rate,
       coalesce(u.urban_rate, 67.0) AS urban_rate, a.age_0_14, a.age_15_64, a.age_65_plus,
       round_even(cp.per_capita_gdp / pow(1.04, c.year - 2023), 0) AS per_capita_gdp,
       round_even(cp.per_capita_income / pow(1.04, c.year - 2023), 0) AS per_capita_income,
       cp.province, c.source_org, c.source_publish_date, c.verification
FROM city c
LEFT JOIN city_profiles cp ON cp.city = c.city
LEFT JOIN prov p ON p.province = cp.province AND p.year = c.year
LEFT JOIN urban_rates u ON u.city = c.city AND u.year = c.year
LEFT JOIN age_shares a ON a.year = c.year
"""

CITY_POPULATION_PIVOT_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM metric_records ORDER BY record_id),
c AS (SELECT region_name AS city, stat_year, value, record_id FROM r
      WHERE dataset = 'city' AND metric_code = 'resident_total_population' AND value IS NOT NULL
        AND NOT (""" + _NAN + """) AND stat_year BETWEEN 2020 AND 2024)
SELECT city,
       arg_min(value, record_id) FILTER (WHERE stat_year = 2020) AS pop_2020,
       arg_min(value, record_id) FILTER (WHERE stat_year = 2021) AS pop_2021,
       arg_min(value, record_id) FILTER (WHERE stat_year = 2022) AS pop_2022,
       arg_min(value, record_id) FILTER (WHERE stat_year = 2023) AS pop_2023,
       arg_min(value, record_id) FILTER (WHERE stat_year = 2024) AS pop_2024
FROM c GROUP BY city
"""

NATIONAL_AGE_STRUCTURE_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM metric_records ORDER BY record_id)
SELECT stat_year, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, count(*) AS n
FROM r WHERE dataset = 'national' AND metric_code = 'age_population' AND value IS NOT NULL AND NOT (""" + _NAN + """)
GROUP BY stat_year
"""

METRIC_NULL_PROFILE_SQL = """
WITH per AS (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE record_id IS NULL) AS record_id,
           count(*) FILTER (WHERE dataset IS NULL) AS dataset,
           count(*) FILTER (WHERE region_name IS NULL) AS region_name,
           count(*) FILTER (WHERE stat_year IS NULL) AS stat_year,
           count(*) FILTER (WHERE metric_code IS NULL) AS metric_code,
           count(*) FILTER (WHERE breakdown IS NULL) AS breakdown,
           count(*) FILTER (WHERE value IS NULL OR """ + _NAN + """) AS value,
           count(*) FILTER (WHERE unit IS NULL) AS unit,
           count(*) FILTER (WHERE source_org IS NULL) AS source_org,
           count(*) FILTER (WHERE source_publish_date IS NULL) AS source_publish_date,
           count(*) FILTER (WHERE verification_status IS NULL) AS verification_status
    FROM metric_records
  ) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing, (SELECT count(*) FROM metric_records) AS rows FROM per
UNION ALL
SELECT '__total__', sum(missing), (SELECT count(*) FROM metric_records) FROM per
"""

def _clip_sql(col: str, lo, hi) -> str:
    return f"CASE WHEN {col} < {lo} THEN {lo} WHEN {col} > {hi} THEN {hi} ELSE {col} END AS {col}"


CLEAN_PANEL_SQL = "WITH panel AS (" + BUILD_POPULATION_PANEL_SQL.strip().replace("WITH r AS", "WITH r AS", 1) + """
), clipped AS (
  SELECT city, year, record_id, resident_pop, """ + ", ".join(_clip_sql(c, lo, hi) for c, (lo, hi) in CLIP_BOUNDS.items()
                                                  if c not in ("age_0_14", "age_15_64", "age_65_plus", "urban_rate")) + """,
         """ + ", ".join(_clip_sql(c, lo, hi) for c, (lo, hi) in CLIP_BOUNDS.items()
                        if c in ("urban_rate", "age_0_14", "age_15_64", "age_65_plus")) + """,
         per_capita_gdp, per_capita_income, province, source_org, source_publish_date, verification
  FROM panel
), filled AS (
  SELECT * REPLACE (
           greatest(coalesce(per_capita_gdp, (SELECT median(per_capita_gdp) FROM clipped)), 0) AS per_capita_gdp,
           greatest(coalesce(per_capita_income, (SELECT median(per_capita_income) FROM clipped)), 0) AS per_capita_income)
  FROM clipped
), clean AS (
  SELECT * EXCLUDE (record_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city, year ORDER BY record_id) AS rn FROM filled) WHERE rn = 1
)
"""

CLEAN_POPULATION_PANEL_SQL = CLEAN_PANEL_SQL + """
SELECT * FROM clean
"""

POPULATION_CHANGE_SQL = CLEAN_PANEL_SQL + """
, bounds AS (SELECT min(year) AS first_year, max(year) AS last_year FROM clean),
per AS (
  SELECT city, avg(resident_pop) FILTER (WHERE year = (SELECT last_year FROM bounds))
             - avg(resident_pop) FILTER (WHERE year = (SELECT first_year FROM bounds)) AS change
  FROM clean GROUP BY city
)
SELECT city, (SELECT first_year FROM bounds) AS first_year, (SELECT last_year FROM bounds) AS last_year, change,
       change < 0 AS negative
FROM per
"""

POPULATION_CHANGE_COMPONENTS_SQL = CLEAN_PANEL_SQL + """
, pairs AS (
  SELECT a.city, a.year, b.resident_pop AS previous_pop, a.resident_pop - b.resident_pop AS change,
         b.resident_pop * a.natural_growth_rate / 1000 AS natural_change
  FROM clean a JOIN clean b ON b.city = a.city AND b.year = a.year - 1
)
SELECT *, change - natural_change AS migration FROM pairs WHERE change IS NOT NULL
"""

CITY_SNAPSHOT_2024_SQL = CLEAN_PANEL_SQL + """
SELECT city, urban_rate, natural_growth_rate, per_capita_gdp, resident_pop,
       CASE WHEN resident_pop IS NOT NULL THEN greatest(3 * resident_pop, 30) END AS weight
FROM clean WHERE year = 2024
"""

PANEL_CITY_MEANS_SQL = CLEAN_PANEL_SQL + """
SELECT city, count(*) AS years, avg(resident_pop) AS mean_pop, avg(birth_rate) AS mean_birth,
       avg(death_rate) AS mean_death, avg(natural_growth_rate) AS mean_growth, avg(urban_rate) AS mean_urban,
       min(natural_growth_rate) AS min_growth, max(natural_growth_rate) AS max_growth
FROM clean GROUP BY city
"""

PANEL_GROWTH_SUMMARY_SQL = CLEAN_PANEL_SQL + """
SELECT count(*) FILTER (WHERE natural_growth_rate < 0) AS negative_rows, avg(natural_growth_rate) AS mean_value,
       median(natural_growth_rate) AS median_value, max(natural_growth_rate) AS max_value, count(*) AS n
FROM clean WHERE natural_growth_rate IS NOT NULL
"""

PANEL_SERIES_SQL = CLEAN_PANEL_SQL + """
, s AS (SELECT city, year, resident_pop, natural_growth_rate, age_65_plus, urban_rate, birth_rate FROM clean)
SELECT city, metric, year, value
FROM s UNPIVOT INCLUDE NULLS (value FOR metric IN (resident_pop, natural_growth_rate, age_65_plus, urban_rate,
                                                    birth_rate))
"""

PANEL_CORRELATIONS_SQL = CLEAN_PANEL_SQL + corr_matrix_sql("clean", PANEL_INDICATORS)

CONFORM_METRIC_RECORDS_SQL = r"""
WITH u AS (
  SELECT DISTINCT ON (record_id) * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM metric_records ORDER BY record_id
), o AS (
  SELECT *, count(*) OVER w AS records, row_number() OVER (w ORDER BY value IS NULL, record_id DESC) AS rn,
         first_value(value) OVER (w ORDER BY value IS NULL, record_id) AS first_value
  FROM u WINDOW w AS (PARTITION BY dataset, region_name, stat_year, metric_code, breakdown)
), d AS (
  SELECT *, regexp_extract_all(source_publish_date, '[0-9]+') AS p,
         regexp_full_match(source_publish_date, '\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}|[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日)\s*') AS ok
  FROM o WHERE rn = 1
)
SELECT dataset, region_name, stat_year, metric_code, breakdown, records, record_id, value, first_value, unit, source_org,
       CASE WHEN ok THEN TRY_CAST(p[1] || '-' || lpad(p[2], 2, '0') || '-' || lpad(p[3], 2, '0') AS DATE) END AS published,
       lower(trim(verification_status)) AS status
FROM d
"""
