"""Video study: stored ranking responses → videos → engagement by category, uploaders and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import engagement_rate, epoch_hour_utc, log1p_col, round_half_even
from strata.operators.relational import latest_per_key, top_rows
from strata.operators.stats import (box_stats, box_stats_sql, corr_matrix, corr_matrix_sql, value_shares,
                                    zero_filled_counts)
from strata.session import output_path
from strata.sources.payloads import RANKING_BODY, RANKING_ITEM, flatten_ranking, with_envelope
from strata.sources.sinks import write_and_read, write_table
from strata.sources.tables import read_table

VIDEO_COLUMNS = ["bvid", "title", "up", "tname", "view", "like", "danmaku", "reply", "duration", "pubdate",
                 "data_source"]


def ranked_videos(ranking_payloads: DataFrame, top_n: int = 100) -> DataFrame:
    """One row per bvid from the accepted response with the latest fetched_at (ties: larger snapshot_id,
    then earlier list position)."""
    items = flatten_ranking(ranking_payloads, top_n).withColumn("neg_pos", -F.col("pos"))
    latest = latest_per_key(items, ["bvid"], ["fetched_at", "snapshot_id", "neg_pos"],
                            ["aid", "title", "up", "tname", "view", "like", "danmaku", "reply", "duration", "pubdate"])
    return latest.withColumn("data_source", F.lit("real"))


def rejected_rankings(ranking_payloads: DataFrame) -> DataFrame:
    env = with_envelope(ranking_payloads, RANKING_BODY)
    return env.filter(F.col("outcome") != "accepted").select("snapshot_id", "fetched_at", F.col("outcome").alias("reason"), "body")


def videos(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranked_videos(read_table(spark, source_dir, "ranking_payloads"))


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", engagement_rate("like", "danmaku", "reply", "view"))


def ingest_ranked_videos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse ranking responses, quarantine the rejected ones and write the videos table."""
    payloads = read_table(spark, source_dir, "ranking_payloads")
    write_table(rejected_rankings(payloads), output_path(spark, source_dir, "quarantine/ranking_payloads"))
    table = ranked_videos(payloads).select(*VIDEO_COLUMNS)
    return write_and_read(spark, table, output_path(spark, source_dir, "videos")).select(*VIDEO_COLUMNS)


def category_engagement_from(videos_df: DataFrame) -> DataFrame:
    v = with_rate(videos_df)
    per_cat = v.groupBy("tname").agg(F.count(F.lit(1)).alias("video_count"), F.avg("view").alias("avg_view"),
                                     F.avg("like").alias("avg_like"), F.avg("rate").alias("avg_rate"))
    total = per_cat.agg(F.sum("video_count").alias("_total"))
    return per_cat.crossJoin(F.broadcast(total)).select(
        "tname", "video_count",
        round_half_even(F.col("video_count") / F.col("_total") * F.lit(100.0), 1).alias("share_pct"),
        round_half_even("avg_view", 2).alias("avg_view"), round_half_even("avg_like", 2).alias("avg_like"),
        round_half_even("avg_rate", 2).alias("avg_rate"))


def category_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: videos, share of videos, mean views and likes, and mean per-video interaction rate."""
    return category_engagement_from(videos(spark, source_dir))


def engagement_box_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of the interaction rate per category, ranked by median."""
    stats = box_stats(with_rate(videos(spark, source_dir)), "rate", "tname")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("median").asc(), F.col("tname").asc_nulls_first())
    return stats.select("tname", "n", "q1", "median", "q3", "low_whisker", "high_whisker",
                        F.col("outliers").cast("long").alias("outliers"),
                        F.row_number().over(w).cast("int").alias("order_rank"))


def top_videos(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos, ties by bvid."""
    ranked = top_rows(videos(spark, source_dir), [F.col("view").desc_nulls_last(), F.col("bvid").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "bvid", "title", "up", "tname", "view")


def uploader_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per uploader: videos, total views and mean interaction rate."""
    v = with_rate(videos(spark, source_dir))
    return v.groupBy("up").agg(F.count(F.lit(1)).alias("videos"),
                               F.coalesce(F.sum("view"), F.lit(0)).cast("long").alias("total_view"),
                               F.avg("rate").alias("avg_rate"))


def video_log_points(spark: SparkSession, source_dir: str, label_above: int = 5_000_000,
                     label_chars: int = 14) -> DataFrame:
    """ln(1 + views) against ln(1 + likes), labelling the most viewed videos with a title prefix."""
    v = videos(spark, source_dir).filter(F.col("view").isNotNull() & F.col("like").isNotNull())
    label = F.when(F.col("view") > F.lit(label_above), F.substring("title", 1, label_chars))
    return v.select("bvid", "tname", log1p_col("view").alias("log_view"), log1p_col("like").alias("log_like"),
                    label.alias("label"))


def video_metric_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson matrix of view, like, danmaku, reply and duration, pairwise complete."""
    return corr_matrix(videos(spark, source_dir), ["view", "like", "danmaku", "reply", "duration"])


def publish_hour_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled video counts per category and UTC publishing hour."""
    v = videos(spark, source_dir).filter(F.col("pubdate").isNotNull()) \
        .withColumn("hour", epoch_hour_utc("pubdate"))
    return zero_filled_counts(v, "tname", "hour", "videos").select("tname", F.col("hour").cast("int"), "videos")


def video_rank_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each video was listed on a board, how high, and how its views grew, over all stored ranking responses.

    A response that was delivered again counts once, and so does a video that a response lists twice, at its better place.
    """
    env = with_envelope(read_table(spark, source_dir, "ranking_payloads"), RANKING_BODY).filter(F.col("outcome") == "accepted")
    items = env.select("board", "snapshot_id", "fetched_at", F.posexplode("payload.data.list").alias("pos", "text")).withColumn(
        "item", F.from_json("text", RANKING_ITEM))
    listed = items.filter(F.col("item.bvid").isNotNull()).groupBy("board", F.col("item.bvid").alias("bvid"), "snapshot_id", "fetched_at").agg(
        F.min(F.struct((F.col("pos") + 1).alias("rank"), F.col("item.stat.view").alias("view"))).alias("at"))
    when = F.struct("fetched_at", "snapshot_id")
    history = listed.groupBy("board", "bvid").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.min("at.rank").alias("best_rank"), F.min_by("at", when).alias("first"), F.max_by("at", when).alias("last"))
    return history.select("board", "bvid", "snapshots", "first_seen", "last_seen", "best_rank", F.col("first.rank").alias("first_rank"),
                          F.col("last.rank").alias("last_rank"), F.col("first.view").alias("first_view"), F.col("last.view").alias("last_view"))


# Reference SQL (DuckDB) for the ranked-video table; the queries below build on it.
VIDEOS_SQL = """
WITH env AS (
  SELECT snapshot_id, fetched_at, body FROM ranking_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND TRY_CAST(json_extract(body, '$.code') AS BIGINT) = 0
), items AS (
  SELECT snapshot_id, fetched_at, u.pos, u.item
  FROM env, LATERAL (
    SELECT generate_subscripts(l, 1) AS pos, unnest(l) AS item
    FROM (SELECT CAST(json_extract(body, '$.data.list') AS JSON[]) AS l)
  ) u
  WHERE u.pos <= 100
), flat AS (
  SELECT snapshot_id, fetched_at, pos,
         json_extract_string(item, '$.bvid') AS bvid,
         json_extract_string(item, '$.title') AS title,
         json_extract_string(item, '$.owner.name') AS up,
         json_extract_string(item, '$.tname') AS tname,
         TRY_CAST(json_extract(item, '$.stat.view') AS BIGINT) AS "view",
         TRY_CAST(json_extract(item, '$.stat.like') AS BIGINT) AS "like",
         TRY_CAST(json_extract(item, '$.stat.danmaku') AS BIGINT) AS danmaku,
         TRY_CAST(json_extract(item, '$.stat.reply') AS BIGINT) AS reply,
         TRY_CAST(json_extract(item, '$.duration') AS BIGINT) AS duration,
         TRY_CAST(json_extract(item, '$.pubdate') AS BIGINT) AS pubdate
  FROM items
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bvid ORDER BY fetched_at DESC, snapshot_id DESC, pos ASC) AS rn
  FROM flat WHERE bvid IS NOT NULL
), v AS (
  SELECT bvid, title, up, tname, "view", "like", danmaku, reply, duration, pubdate, 'real' AS data_source,
         CASE WHEN "view" = 0 THEN NULL ELSE ("like" + danmaku + reply) * 1.0 / "view" * 100.0 END AS rate
  FROM ranked WHERE rn = 1
)
"""

INGEST_RANKED_VIDEOS_SQL = VIDEOS_SQL + """
SELECT bvid, title, up, tname, "view", "like", danmaku, reply, duration, pubdate, data_source FROM v
"""

CATEGORY_ENGAGEMENT_SQL = VIDEOS_SQL + """
SELECT tname, count(*) AS video_count,
       round_even(count(*) * 1.0 / (SELECT count(*) FROM v) * 100.0 * 10, 0) / 10 AS share_pct,
       round_even(avg("view") * 100, 0) / 100 AS avg_view,
       round_even(avg("like") * 100, 0) / 100 AS avg_like,
       round_even(avg(rate) * 100, 0) / 100 AS avg_rate
FROM v GROUP BY tname
"""

TOP_VIDEOS_SQL = VIDEOS_SQL + """
SELECT row_number() OVER (ORDER BY "view" DESC NULLS LAST, bvid) AS rank, bvid, title, up, tname, "view"
FROM v ORDER BY "view" DESC NULLS LAST, bvid LIMIT 10
"""

UPLOADER_STATS_SQL = VIDEOS_SQL + """
SELECT up, count(*) AS videos, coalesce(sum("view"), 0) AS total_view, avg(rate) AS avg_rate FROM v GROUP BY up
"""

VIDEO_LOG_POINTS_SQL = VIDEOS_SQL + """
SELECT bvid, tname, ln(1 + "view") AS log_view, ln(1 + "like") AS log_like,
       CASE WHEN "view" > 5000000 THEN substr(title, 1, 14) END AS label
FROM v WHERE "view" IS NOT NULL AND "like" IS NOT NULL
"""

PUBLISH_HOUR_BY_CATEGORY_SQL = VIDEOS_SQL + """
, h AS (SELECT tname, CAST(((pubdate % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour FROM v
        WHERE pubdate IS NOT NULL)
SELECT t.tname, hs.hour, count(h.hour) AS videos
FROM (SELECT DISTINCT tname FROM h) t CROSS JOIN (SELECT DISTINCT hour FROM h) hs
LEFT JOIN h ON h.tname IS NOT DISTINCT FROM t.tname AND h.hour = hs.hour
GROUP BY t.tname, hs.hour
"""

VIDEO_METRIC_CORRELATIONS_SQL = VIDEOS_SQL + corr_matrix_sql("v", ["view", "like", "danmaku", "reply", "duration"])

ENGAGEMENT_BOX_BY_CATEGORY_SQL = VIDEOS_SQL + box_stats_sql("v", "tname", "rate") + """
SELECT tname, n, q1, median, q3, low_whisker, high_whisker, outliers,
       CAST(row_number() OVER (ORDER BY median, tname NULLS FIRST) AS INTEGER) AS order_rank
FROM bx
"""

VIDEO_RANK_HISTORY_SQL = VIDEOS_SQL.split("WHERE u.pos <= 100")[0] + """
), listed AS (
  SELECT DISTINCT ON (board, bvid, snapshot_id) board, json_extract_string(item, '$.bvid') AS bvid, snapshot_id, items.fetched_at,
         CAST(pos AS INTEGER) AS rank, TRY_CAST(json_extract(item, '$.stat.view') AS BIGINT) AS "view"
  FROM items JOIN (SELECT DISTINCT snapshot_id, board FROM ranking_payloads) USING (snapshot_id)
  WHERE json_extract_string(item, '$.bvid') IS NOT NULL ORDER BY board, bvid, snapshot_id, pos
), o AS (
  SELECT *, row_number() OVER (PARTITION BY board, bvid ORDER BY fetched_at, snapshot_id) AS up,
         row_number() OVER (PARTITION BY board, bvid ORDER BY fetched_at DESC, snapshot_id DESC) AS down FROM listed
)
SELECT board, bvid, count(*) AS snapshots, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(rank) AS best_rank,
       max(rank) FILTER (up = 1) AS first_rank, max(rank) FILTER (down = 1) AS last_rank,
       max("view") FILTER (up = 1) AS first_view, max("view") FILTER (down = 1) AS last_view
FROM o GROUP BY board, bvid
"""
