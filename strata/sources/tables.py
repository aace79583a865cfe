"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the study tables; reads never infer types.
TABLE_SCHEMAS: dict[str, str] = {
    "metric_records": "record_id long, dataset string, region_name string, stat_year int, metric_code string, "
                      "breakdown string, value double, unit string, source_org string, source_publish_date string, "
                      "verification_status string",
    "city_profiles": "city string, province string, per_capita_gdp long, per_capita_income long, base_year int",
    "urban_rates": "city string, year int, urban_rate double",
    "age_shares": "year int, age_0_14 double, age_15_64 double, age_65_plus double",
    "bulletins": "bulletin_id long, city string, year int, title string, text string",
    "ranking_payloads": "snapshot_id long, fetched_at timestamp, board string, body string",
    "id_payloads": "bvid string, fetched_at timestamp, body string",
    "reply_payloads": "oid long, fetched_at timestamp, body string",
    "rated_comments": "rating_id long, text string, positive int",
    "catalog_payloads": "fetch_id long, direction string, fetched_at timestamp, body string",
    "job_postings": "posting_id long, job_title_short string, job_title string, company_name string, "
                    "job_location string, job_country string, job_schedule_type string, job_work_from_home boolean, "
                    "job_no_degree_mention boolean, job_posted_date timestamp, scraped_at timestamp, "
                    "salary_rate string, salary_year_avg double, salary_hour_avg double, job_skills string",
    "word_frequencies": "word string, frequency long",
    "sentiment_weights": "token string, log_ratio double",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a whole Parquet table; filters and projections applied later reach the scan."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema when it has one."""
    return scan_parquet(spark, table_path(source_dir, name), TABLE_SCHEMAS.get(name))


def table_version(spark: SparkSession, source_dir: str, name: str) -> tuple:
    """Rows, total size and last change of a table's files; no column is read for it."""
    files = read_table(spark, source_dir, name).groupBy("_metadata.file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size"),
        F.max("_metadata.file_modification_time").alias("changed"))
    return tuple(files.agg(F.sum("rows"), F.sum("size"), F.max("changed")).first())
