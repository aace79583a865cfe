"""Population figures that city bulletins state in their text, set against the statistical panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.bulletins import bulletins
from strata.plans.population import CLEAN_PANEL_SQL, clean_indicators

# How a bulletin names each indicator of the panel, and the unit behind its number.
STATED = {"resident_pop": ("常住人口", "万"), "urban_rate": ("城镇化率", "%"), "birth_rate": ("出生率", "‰"),
          "death_rate": ("死亡率", "‰"), "age_65_plus": ("65岁及以上", "%")}


def stated_numbers(text: Column, phrase: str, unit: str) -> Column:
    """The numbers that a text states for a phrase, in order: at most one for each clause.

    A clause states one if the first number after the phrase is followed by the unit. Clauses end at a Chinese comma, full
    stop or semicolon, or with the line.
    """
    clauses = F.filter(F.split(text, r"[，。；]|\R"), lambda clause: clause.contains(phrase))
    rest = lambda clause: F.substring(clause, F.instr(clause, phrase) + len(phrase), F.length(clause))
    number = rf"(?U)^[^0-9]*+([0-9]++(?:\.[0-9]++)?+)\s*+{unit}"
    return F.filter(F.transform(clauses, lambda clause: F.regexp_extract(rest(clause), number, 1)), lambda found: found != "")


def bulletin_figure_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each bulletin and indicator that it states: how often, the first number, and its difference from the panel's.

    Large differences show figures that were revised later, or a bulletin filed under the wrong city or year.
    """
    found = F.array(*(F.struct(F.lit(name).alias("indicator"), stated_numbers(F.col("text"), *words).alias("numbers")) for name, words in STATED.items()))
    stated = bulletins(spark, source_dir).select("bulletin_id", "city", "year", F.explode(found).alias("found")).filter(F.size("found.numbers") > 0).select(
        "bulletin_id", "found.indicator", "city", "year", F.size("found.numbers").cast("long").alias("statements"),
        F.get("found.numbers", F.lit(0)).cast("double").alias("stated"))
    recorded = clean_indicators(spark, source_dir).select("city", "year", *(F.col(name).cast("double").alias(name) for name in STATED)).unpivot(
        ["city", "year"], list(STATED), "indicator", "recorded")
    return stated.join(recorded, ["city", "year", "indicator"], "left").select(
        "bulletin_id", "indicator", "city", "year", "statements", "stated", "recorded", (F.col("stated") - F.col("recorded")).alias("difference"))


# Reference SQL (DuckDB).
BULLETIN_FIGURE_CHECK_SQL = CLEAN_PANEL_SQL + ", words AS (FROM (VALUES " + ", ".join(
    f"('{name}', '{phrase}', '{unit}')" for name, (phrase, unit) in STATED.items()) + r""") AS w(indicator, phrase, unit))
, clauses AS (
  SELECT bulletin_id, city, year, unnest(l) AS clause, generate_subscripts(l, 1) AS place
  FROM (SELECT *, regexp_split_to_array(text, '[，。；\n\r]') AS l FROM bulletins)
), numbers AS (
  SELECT bulletin_id, city, year, indicator, place, unit, ltrim(substr(rest, length(regexp_extract(rest, '^[^0-9]*[0-9]+([.][0-9]+)?')) + 1)) AS behind,
         regexp_extract(rest, '^[^0-9]*([0-9]+([.][0-9]+)?)', 1) AS number
  FROM (SELECT *, substr(clause, strpos(clause, phrase) + length(phrase)) AS rest FROM clauses, words WHERE contains(clause, phrase))
), stated AS (
  SELECT bulletin_id, indicator, city, year, count(*) AS statements, CAST(arg_min(number, place) AS DOUBLE) AS stated
  FROM numbers WHERE number <> '' AND starts_with(behind, unit) GROUP BY ALL
), recorded AS (
  UNPIVOT (SELECT city, year, """ + ", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in STATED) + """ FROM clean)
  ON """ + ", ".join(STATED) + """ INTO NAME indicator VALUE recorded
)
SELECT s.*, r.recorded, s.stated - r.recorded AS difference
FROM stated s LEFT JOIN recorded r ON r.city = s.city AND r.year = s.year AND r.indicator = s.indicator
"""
