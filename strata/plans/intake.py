"""Intake checks over the stored responses of every source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import union_all
from strata.sources.payloads import RANKING_BODY, REPLY_BODY, catalog_outcome, valid_id_lookups, with_envelope
from strata.sources.tables import read_table


def outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(source, outcome)`` per stored response, by the acceptance rules of the ingest jobs."""
    ranking = with_envelope(read_table(spark, source_dir, "ranking_payloads"), RANKING_BODY)
    replies = with_envelope(read_table(spark, source_dir, "reply_payloads"), REPLY_BODY)
    ids = valid_id_lookups(read_table(spark, source_dir, "id_payloads"))
    catalog = read_table(spark, source_dir, "catalog_payloads").withColumn("outcome", catalog_outcome("body"))
    return union_all([f.select(F.lit(name).alias("source"), "outcome") for name, f in
                      (("ranking_payloads", ranking), ("reply_payloads", replies), ("id_payloads", ids),
                       ("catalog_payloads", catalog))])


def payload_validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted and rejected stored responses per source and reason (redeliveries counted each time)."""
    return outcomes(spark, source_dir).groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("payloads"))


def _envelope_outcome_sql(body: str = "body") -> str:
    code = f"TRY_CAST(json_extract({body}, '$.code') AS BIGINT)"
    return (f"CASE WHEN {body} IS NULL OR NOT json_valid({body}) OR json_type({body}) <> 'OBJECT' THEN 'not_json' "
            f"WHEN {code} IS NULL THEN 'missing_code' WHEN {code} = 0 THEN 'accepted' "
            f"ELSE 'code_' || CAST({code} AS VARCHAR) END")


# Reference SQL (DuckDB): the outcome of every stored response, counted per source.
PAYLOAD_VALIDATION_SUMMARY_SQL = f"""
WITH o AS (
  SELECT 'ranking_payloads' AS source, {_envelope_outcome_sql()} AS outcome FROM ranking_payloads
  UNION ALL SELECT 'reply_payloads', {_envelope_outcome_sql()} FROM reply_payloads
  UNION ALL SELECT 'id_payloads',
         CASE WHEN {_envelope_outcome_sql()} = 'accepted'
                   AND TRY_CAST(json_extract(body, '$.data.aid') AS BIGINT) IS NULL THEN 'missing_aid'
              ELSE {_envelope_outcome_sql()} END FROM id_payloads
  UNION ALL SELECT 'catalog_payloads',
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) = 'ARRAY' THEN 'accepted' ELSE 'not_array' END FROM catalog_payloads
)
SELECT source, outcome, count(*) AS payloads FROM o GROUP BY source, outcome
"""
