"""What skills, their number and remote work add to the median yearly salary of AI-role postings.

A level's median is compared with that of all other postings. The others are never gathered: their salaries are counted as
all salaries less those of the level, and the level's own running counts tell which place among all salaries is the middle
of the others. All levels of all factors are thus handled in the same few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import split_items, utrim
from strata.operators.quantiles import quantiles_of_counts, running_counts, value_counts
from strata.plans.jobs import NORMALIZED_POSTINGS_SQL, features

REMOTE = ["anywhere", "remote"]
_SLICES = 1000


def values_at(totals: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the ``value`` that is at each ``place`` (from 0) of the sorted rows behind ``totals``.

    ``totals`` is the single group of a table made by ``running_counts``. Values and places meet in slices of equal numbers
    of rows, so a value that very many rows have spreads over many slices.
    """
    step = F.greatest(F.lit(1), F.floor(F.col("n") / _SLICES))
    slices = totals.select(F.col("_v").alias("value"), (F.col("_end") - F.col("_c")).alias("begin"), F.col("_end").alias("end"), F.explode(
        F.sequence(F.floor((F.col("_end") - F.col("_c")) / step), F.floor((F.col("_end") - 1) / step))).alias("slice"))
    size = totals.agg(F.max(step).alias("step"))  # one row
    asked = places.crossJoin(F.broadcast(size)).withColumn("slice", F.floor(F.col("place") / F.col("step")))
    return asked.join(slices, "slice").filter((F.col("begin") <= F.col("place")) & (F.col("place") < F.col("end"))).select(*places.columns, "value")


def premiums(postings: DataFrame, value: str) -> DataFrame:
    """Compare each level's median ``value`` with that of all other rows.

    ``postings`` has a value in each row and an array ``levels`` of distinct (factor, level) structs. Exactly one of a row's
    levels belongs to the factor ``skill_count``, by which all rows are counted.
    """
    counts = value_counts(postings.select(value, F.explode("levels").alias("_level")).select(value, "_level.*"), ["factor", "level"], value)
    totals = running_counts(counts.filter("factor = 'skill_count'").groupBy("_v").agg(F.sum("_c").alias("_c")).repartitionByRange("_v").withColumn(
        "_pid", F.spark_partition_id()), [])
    own = running_counts(counts, ["factor", "level"]).select("_g.factor", "_g.level", "_v", F.col("_end").alias("own"), F.col("n").alias("postings"))
    both = own.join(totals.select("_v", F.col("_end").alias("all"), F.col("n").alias("total")), "_v")
    others = F.col("total") - F.col("postings")
    middle = lambda rounded: rounded((others - 1) / 2).cast("long")
    # The level's rows that come before the others' middle row move that row as many places up among all rows.
    passed = lambda rank: F.coalesce(F.max(F.when(F.col("all") - F.col("own") <= rank, F.col("own"))), F.lit(0))
    levels = both.groupBy("factor", "level", "postings", "total").agg(passed(middle(F.floor)).alias("low"), passed(middle(F.ceil)).alias("high"))
    places = levels.filter(others > 0).select("factor", "level", F.explode(F.array(
        middle(F.floor) + F.col("low"), middle(F.ceil) + F.col("high"))).alias("place"))
    without = values_at(totals, places).groupBy("factor", "level").agg(F.avg("value").alias("median_without"))
    with_level = quantiles_of_counts(counts, ["factor", "level"], [0.5]).select("factor", "level", F.col("q").alias("median_with"))
    return levels.join(with_level, ["factor", "level"]).join(without, ["factor", "level"], "left").select(
        "factor", "level", "postings", (F.col("postings") / F.col("total")).alias("share"), "median_with", "median_without",
        (F.col("median_with") - F.col("median_without")).alias("premium"))


def salary_premiums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median salary with and without each skill, number of skills and remote work, and the difference."""
    level = lambda factor, name: F.struct(F.lit(factor).alias("factor"), name.alias("level"))
    remote = F.when(F.lower(utrim(F.coalesce("city", F.lit("")))).isin(*REMOTE), "yes").otherwise("no")
    skills = F.transform(F.array_distinct(split_items("skills")), lambda skill: level("skill", skill))
    levels = F.concat(skills, F.array(level("skill_count", F.col("n_skills").cast("string")), level("remote", remote)))
    return premiums(features(spark, source_dir).select("salary_mid_w", levels.alias("levels")), "salary_mid_w")


# Reference SQL (DuckDB): every level is compared with the other postings directly.
SALARY_PREMIUMS_SQL = NORMALIZED_POSTINGS_SQL + r"""
, s AS (
  SELECT posting_id, salary_lo_w AS salary, city,
         list_filter(list_transform(string_split(skills, ','), lambda x: trim(x)), lambda x: x <> '') AS items FROM n
), levels AS (
  SELECT posting_id, 'skill' AS factor, unnest(list_distinct(items)) AS level FROM s
  UNION ALL SELECT posting_id, 'skill_count', CAST(len(items) AS VARCHAR) FROM s
  UNION ALL SELECT posting_id, 'remote', CASE WHEN lower(trim(coalesce(city, ''))) IN ('anywhere', 'remote') THEN 'yes' ELSE 'no' END FROM s
), kinds AS (SELECT DISTINCT factor, level FROM levels)
, compared AS (
  SELECT k.factor, k.level, s.salary, l.posting_id IS NOT NULL AS own
  FROM kinds k CROSS JOIN s LEFT JOIN levels l ON l.factor = k.factor AND l.level = k.level AND l.posting_id = s.posting_id
)
SELECT factor, level, count(*) FILTER (own) AS postings, count(*) FILTER (own) / count(*) AS share,
       median(salary) FILTER (own) AS median_with, median(salary) FILTER (NOT own) AS median_without,
       median(salary) FILTER (own) - median(salary) FILTER (NOT own) AS premium
FROM compared GROUP BY factor, level
"""
