"""Hot-comment ingestion as a Structured Streaming job.

Reply responses arrive as Parquet files in any order. Each batch keeps the latest accepted response of every video it holds
and puts it in the stored table of responses, unless that has a later one. A later response thus replaces all earlier rows of
its video, including with no rows when its reply list is empty, and the table never holds more than one response a video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import latest_per_key
from strata.plans.comments import INGEST_HOT_COMMENTS_SQL, hot_comments_from, resolved_ids
from strata.plans.video import videos
from strata.session import output_path
from strata.sources.bucketed import BucketedTable
from strata.sources.payloads import REPLY_ITEM, flatten_replies
from strata.sources.tables import TABLE_SCHEMAS, read_table

RESPONSES = f"oid long, fetched_at timestamp, replies array<struct<{REPLY_ITEM}>>"


def latest_responses(*responses: DataFrame) -> DataFrame:
    """Per internal video id, the response with the latest fetched_at."""
    every = responses[0]
    for more in responses[1:]:
        every = every.unionByName(more)
    rows = every.select("oid", "fetched_at", F.col("fetched_at").alias("_at"), "replies")
    return latest_per_key(rows, ["oid"], ["_at"], ["fetched_at", "replies"])


def run_hot_comment_stream(spark: SparkSession, source_dir: str, reply_source: str, state_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Process every reply response now available under ``reply_source`` and return the comments table.

    ``state_dir`` holds the checkpoint and the table; rerunning with the same folder resumes.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["reply_payloads"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    table = BucketedTable(spark, f"{state_dir}/responses", RESPONSES, ["oid"])
    query = flatten_replies(reader.parquet(reply_source)).writeStream.foreachBatch(
        lambda batch, number: table.apply(latest_responses(batch), number, latest_responses)).option(
        "checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return hot_comments_from(videos(spark, source_dir), resolved_ids(read_table(spark, source_dir, "id_payloads")), table.read())


def stream_hot_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hot-comment ingestion run as a stream over the reply responses of ``source_dir``."""
    state = output_path(spark, source_dir, "stream_hot_comments")
    # A glob lets the file source watch a single-file table as well as a folder of arriving files.
    src = f"{source_dir.rstrip('/')}/reply_payloads.parquet*"
    return run_hot_comment_stream(spark, source_dir, src, state)


# Reference SQL (DuckDB): once every response has arrived, the streamed table equals the batch ingestion.
STREAM_HOT_COMMENTS_SQL = INGEST_HOT_COMMENTS_SQL
