"""Monthly demand for each skill among AI-role postings, kept current as scrapes arrive.

Scrapes deliver postings late and more than once. The stream remembers every posting id in its checkpointed state, so that a
repeat is dropped however late it comes. What is new in a batch is counted by month of posting and skill, and added to the
counts in the stored demand table; a late posting thus corrects the month it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import join_items, parse_list_literal, split_items
from strata.plans.jobs import AI_TITLES, skill_list_sql
from strata.session import output_path
from strata.sources.bucketed import BucketedTable
from strata.sources.tables import TABLE_SCHEMAS

#: A month's row without a skill counts all its postings.
DEMAND = "month string, skill string, postings long"


def role_postings(postings: DataFrame) -> DataFrame:
    """posting_id, UTC month and distinct skills of the postings for the three AI roles."""
    # The time zone of the session shifts a timestamp's fields, but not its seconds since 1970.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("job_posted_date") / 86_400_000_000).cast("int"))
    skills = F.array_distinct(split_items(join_items(parse_list_literal("job_skills"))))
    return postings.filter(F.col("job_title_short").isin(*AI_TITLES)).select(
        "posting_id", F.date_format(day, "yyyy-MM").alias("month"), skills.alias("skills"))


def count_demand(postings: DataFrame) -> DataFrame:
    """Postings by month and skill, and by month alone where skill is null."""
    named = F.concat(F.array(F.lit(None).cast("string")), "skills")
    return postings.select("month", F.explode(named).alias("skill")).groupBy("month", "skill").agg(F.count("*").alias("postings"))


def add_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy("month", "skill").agg(F.sum("postings").alias("postings"))


def demand_shares(counts: DataFrame) -> DataFrame:
    """One row per month and skill with the month's number of postings and the skill's share of them."""
    of_month = F.max(F.when(F.col("skill").isNull(), F.col("postings"))).over(Window.partitionBy("month"))
    return counts.withColumn("month_postings", of_month).filter(F.col("skill").isNotNull()).select(
        "month", "skill", "postings", "month_postings", (F.col("postings") / F.col("month_postings")).alias("share"))


def run_skill_demand_stream(spark: SparkSession, postings_source: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Add all postings that have arrived under ``postings_source`` to the demand table and return its shares.

    ``state_dir`` holds the checkpoint and the table. A rerun with the same folder takes in only what is new.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["job_postings"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    table = BucketedTable(spark, f"{state_dir}/demand", DEMAND, ["month"])
    new = role_postings(reader.parquet(postings_source)).dropDuplicates(["posting_id"])
    query = new.writeStream.foreachBatch(lambda batch, number: table.apply(count_demand(batch), number, add_counts)).option(
        "checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return demand_shares(table.read())


def stream_skill_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill demand per month from the stream of postings in ``source_dir``."""
    # A glob lets the file source watch a single-file table as well as a folder of arriving files.
    return run_skill_demand_stream(spark, f"{source_dir.rstrip('/')}/job_postings.parquet*", output_path(spark, source_dir, "skill_demand"))


# Reference SQL (DuckDB): the demand once every posting has arrived.
STREAM_SKILL_DEMAND_SQL = f"""
WITH roles AS (
  SELECT DISTINCT ON (posting_id) posting_id, strftime(job_posted_date, '%Y-%m') AS month, {skill_list_sql("job_skills")} AS skills
  FROM job_postings WHERE job_title_short IN ('Machine Learning Engineer', 'Data Scientist', 'Senior Data Scientist')
), named AS (SELECT month, unnest(list_distinct(skills)) AS skill FROM roles)
, demand AS (SELECT month, skill, count(*) AS postings FROM named GROUP BY month, skill)
, months AS (SELECT month, count(*) AS month_postings FROM roles GROUP BY month)
SELECT month, skill, postings, month_postings, postings / month_postings AS share FROM demand JOIN months USING (month)
"""
