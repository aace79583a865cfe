"""Comment study: resolve ids, take the latest hot-comment response per video, then annotate and summarise.

Sentiment comes from a naive Bayes model trained with Spark on the labelled comment table.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import epoch_hour_utc, quality_score, round_half_even, score_band
from strata.functions.rules import classify_intent
from strata.functions.text import char_tokens, clean_tokens, clean_tokens_sql
from strata.operators.relational import latest_per_key
from strata.operators.stats import histogram, histogram_sql, value_shares, zero_filled_counts
from strata.operators.text import explode_tokens, score_naive_bayes, train_naive_bayes
from strata.plans.video import videos, with_rate
from strata.session import output_path
from strata.sources.payloads import REPLY_BODY, explode_replies, flatten_replies, valid_id_lookups, with_envelope
from strata.sources.sinks import write_and_read, write_table
from strata.sources.tables import read_table, table_version

COMMENT_COLUMNS = ["bvid", "reply_pos", "ctime", "like", "uname", "message", "rcount", "data_source"]
SENTIMENT_LABELS = ["正", "中", "负"]


def resolved_ids(id_payloads: DataFrame) -> DataFrame:
    """bvid → aid from the valid lookup row with the latest fetched_at."""
    valid = valid_id_lookups(id_payloads).filter(F.col("outcome") == "accepted")
    return latest_per_key(valid, ["bvid"], ["fetched_at"], ["aid"])


def resolve_video_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map public video ids to internal ids; invalid lookup rows are quarantined."""
    ids = read_table(spark, source_dir, "id_payloads")
    checked = valid_id_lookups(ids)
    write_table(checked.filter(F.col("outcome") != "accepted").select("bvid", "fetched_at", F.col("outcome").alias("reason"), "body"),
                output_path(spark, source_dir, "quarantine/id_payloads"))
    return resolved_ids(ids)


def latest_replies(reply_payloads: DataFrame, max_n: int = 10) -> DataFrame:
    """Per oid, the first ``max_n`` replies of the accepted response with the latest fetched_at.

    Replies are cut to ``max_n`` before the shuffle, so only what is kept travels.
    """
    return latest_per_key(flatten_replies(reply_payloads, max_n), ["oid"], ["fetched_at"], ["replies"])


def hot_comments_from(videos_df: DataFrame, ids: DataFrame, replies: DataFrame) -> DataFrame:
    linked = (videos_df.select("bvid").join(ids, on="bvid", how="inner")
              .join(replies, F.col("aid") == F.col("oid"), "inner"))
    return explode_replies(linked, "replies", ["bvid"]).withColumn("data_source", F.lit("real")).select(*COMMENT_COLUMNS)


def hot_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    return hot_comments_from(videos(spark, source_dir), resolved_ids(read_table(spark, source_dir, "id_payloads")),
                             latest_replies(read_table(spark, source_dir, "reply_payloads")))


def ingest_hot_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hot comments per ranked video, written as the comments table; rejected reply responses are quarantined."""
    raw = read_table(spark, source_dir, "reply_payloads")
    env = with_envelope(raw, REPLY_BODY)
    write_table(env.filter(F.col("outcome") != "accepted").select("oid", "fetched_at", F.col("outcome").alias("reason"), "body"),
                output_path(spark, source_dir, "quarantine/reply_payloads"))
    return write_and_read(spark, hot_comments(spark, source_dir), output_path(spark, source_dir, "comments")) \
        .select(*COMMENT_COLUMNS)


def comment_intent_from(comments: DataFrame) -> DataFrame:
    return comments.select("bvid", "reply_pos", classify_intent("message").alias("intent"))


def comment_intent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question, praise, complaint, suggestion or statement per comment by keyword rules."""
    return comment_intent_from(hot_comments(spark, source_dir))


def comment_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length-and-likes quality score per comment."""
    return hot_comments(spark, source_dir).select("bvid", "reply_pos", quality_score("message", "like").alias("quality"))


def intent_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and percentage of each intent label."""
    return value_shares(comment_intent(spark, source_dir), "intent", "comments", "pct").select("intent", "comments", "pct")


def comment_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments per UTC hour of posting and intent."""
    c = hot_comments(spark, source_dir).filter(F.col("ctime").isNotNull())
    return c.select(epoch_hour_utc("ctime").alias("hour"), classify_intent("message").alias("intent")) \
        .groupBy("hour", "intent").agg(F.count(F.lit(1)).alias("comments"))


def quality_histogram(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of quality scores."""
    return histogram(comment_quality(spark, source_dir), "quality", bins, count_name="comments")


# ---- sentiment -------------------------------------------------------------------------------------------

def _holdout(key: str, fraction: float, seed: int = 42):
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000))
    return bucket < F.lit(int(round(fraction * 10_000)))


def labelled_split(rated: DataFrame, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    rows = rated.filter(F.col("text").isNotNull())
    is_test = _holdout("rating_id", test_fraction)
    return rows.filter(~is_test), rows.filter(is_test)


def sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token log-ratio table of a naive Bayes model trained on the training split of the labelled comments."""
    train, _ = labelled_split(read_table(spark, source_dir, "rated_comments"))
    return train_naive_bayes(train, char_tokens("text"), "positive")


def _model_path(spark: SparkSession, source_dir: str) -> str:
    """Where the model for the present state of the labelled comments is stored."""
    state = repr(table_version(spark, source_dir, "rated_comments"))
    return output_path(spark, source_dir, f"sentiment_model-{hashlib.sha1(state.encode()).hexdigest()[:10]}")


def train_comment_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the sentiment model, persist it, and report holdout accuracy and AUC."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    model = write_and_read(spark, sentiment_model(spark, source_dir), _model_path(spark, source_dir))
    train, test = labelled_split(read_table(spark, source_dir, "rated_comments"))
    scored = score_naive_bayes(test, "rating_id", char_tokens("text"), model, score_name="p") \
        .join(test.select("rating_id", "positive"), on="rating_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", metricName="areaUnderROC",
                                              numBins=0)
    auc = evaluator.evaluate(scored.select("p", F.col("positive").cast("double").alias("label")))
    acc = scored.agg(F.avg(((F.col("p") >= 0.5).cast("int") == F.col("positive")).cast("double"))).scalar()
    return scored.agg(F.count(F.lit(1)).alias("n_test")).select(
        F.lit(train.count()).cast("long").alias("n_train"), F.col("n_test").cast("long"),
        round_half_even(acc, 4).alias("accuracy"), round_half_even(F.lit(float(auc)), 4).alias("auc"))


def comment_analysis_from(comments: DataFrame, model: DataFrame) -> DataFrame:
    message = F.coalesce("message", F.lit(""))
    keyed = comments.select("bvid", "reply_pos", message.alias("message"),
                            classify_intent(message).alias("intent"), quality_score(message, "like").alias("quality"))
    scored = score_naive_bayes(keyed, ["bvid", "reply_pos"], char_tokens("message"), model, score_name="sent_score",
                               carry=["intent", "quality"])
    return scored.select("bvid", "reply_pos", "sent_score", score_band("sent_score").alias("sentiment"), "intent",
                         "quality")


def pretrained_comment_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive probability and band of each hot comment by the pretrained weights of its characters and neighbouring pairs.

    The weights are fixed, so scores don't move when ratings are added, as those of the trained model do. Both classes count
    as equally likely, and a comment without any known token gets 0.5.
    """
    weights = read_table(spark, source_dir, "sentiment_weights").select("token", "log_ratio", F.lit(0.0).alias("prior_log_ratio"), F.lit(1).alias("frequency"))
    scored = score_naive_bayes(hot_comments(spark, source_dir), ["bvid", "reply_pos"], char_tokens("message"), weights, score_name="sent_score")
    return scored.withColumn("sentiment", score_band("sent_score"))


def stored_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model that ``train_comment_sentiment`` stored for the present labelled comments; without one, it is trained and
    stored here."""
    path = _model_path(spark, source_dir)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return write_and_read(spark, sentiment_model(spark, source_dir), path)


def annotated_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    return comment_analysis_from(hot_comments(spark, source_dir), stored_sentiment_model(spark, source_dir))


def comment_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment score and band, intent and quality per comment, written as the annotated comments table."""
    return write_and_read(spark, annotated_comments(spark, source_dir),
                          output_path(spark, source_dir, "comments_annotated"))


def sentiment_by_video(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled sentiment band counts per video."""
    return zero_filled_counts(annotated_comments(spark, source_dir), "bvid", "sentiment", "comments")


def sentiment_by_category(spark: SparkSession, source_dir: str, missing_label: str = "0") -> DataFrame:
    """Sentiment band counts per video category (each band listed, zero-filled)."""
    a = annotated_comments(spark, source_dir).join(videos(spark, source_dir).select("bvid", "tname"), "bvid", "left")
    a = a.withColumn("tname", F.coalesce("tname", F.lit(missing_label)))
    return zero_filled_counts(a, "tname", "sentiment", "comments", SENTIMENT_LABELS)


def video_mean_sentiment(spark: SparkSession, source_dir: str, neutral: float = 0.5) -> DataFrame:
    """Mean comment sentiment per ranked video; videos without comments get ``neutral``."""
    per_video = annotated_comments(spark, source_dir).groupBy("bvid").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("sent_score").alias("_m"))
    v = videos(spark, source_dir).select("bvid").join(per_video, "bvid", "left")
    return v.select("bvid", F.coalesce("_n", F.lit(0)).cast("long").alias("n_comments"),
                    F.coalesce("_m", F.lit(neutral)).alias("mean_sent"))


def video_sentiment_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10(1 + views) against mean comment sentiment per ranked video, with its interaction rate."""
    v = with_rate(videos(spark, source_dir)).select("bvid", F.log10(F.col("view") + F.lit(1.0)).alias("log_view"), "rate")
    return v.join(video_mean_sentiment(spark, source_dir), "bvid").select("bvid", "log_view", "mean_sent", "rate")


def comment_term_counts(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent comment tokens of at least two characters."""
    from strata.operators.relational import top_rows
    c = hot_comments(spark, source_dir)
    toks = explode_tokens(c, ["bvid", "reply_pos"], clean_tokens("message", drop_numbers=False, stop_words=None))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("token_count"))
    return top_rows(counts, [F.col("token_count").desc(), F.col("token").asc()], k) \
        .select(F.col("rank").cast("int"), "token", "token_count")




def _intent_case_sql(col: str) -> str:
    from strata.functions.rules import INTENT_DEFAULT, INTENT_RULES
    arms = []
    for label, words in INTENT_RULES:
        cond = " OR ".join(f"contains({col}, '{w}')" for w in words)
        arms.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(arms) + f" ELSE '{INTENT_DEFAULT}' END"


# Reference SQL (DuckDB) for the hot comments, built on the ranked-video SQL.
def _comments_sql() -> str:
    from strata.plans.video import VIDEOS_SQL
    return VIDEOS_SQL + """
, ids AS (
  SELECT bvid, arg_max(TRY_CAST(json_extract(body, '$.data.aid') AS BIGINT), fetched_at) AS aid
  FROM id_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND TRY_CAST(json_extract(body, '$.code') AS BIGINT) = 0
    AND TRY_CAST(json_extract(body, '$.data.aid') AS BIGINT) IS NOT NULL
  GROUP BY bvid
), rep AS (
  SELECT oid, arg_max(body, fetched_at) AS body FROM reply_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND TRY_CAST(json_extract(body, '$.code') AS BIGINT) = 0
  GROUP BY oid
), lists AS (
  SELECT v.bvid, CAST(json_extract(rep.body, '$.data.replies') AS JSON[]) AS l
  FROM v JOIN ids ON ids.bvid = v.bvid JOIN rep ON rep.oid = ids.aid
), c AS (
  SELECT bvid, u.pos - 1 AS reply_pos, u.r
  FROM lists, LATERAL (SELECT generate_subscripts(l, 1) AS pos, unnest(l) AS r) u WHERE u.pos <= 10
), comments AS (
  SELECT bvid, CAST(reply_pos AS INTEGER) AS reply_pos, TRY_CAST(json_extract(r, '$.ctime') AS BIGINT) AS ctime,
         TRY_CAST(json_extract(r, '$.like') AS BIGINT) AS "like", json_extract_string(r, '$.member.uname') AS uname,
         json_extract_string(r, '$.content.message') AS message, TRY_CAST(json_extract(r, '$.rcount') AS BIGINT) AS rcount,
         'real' AS data_source
  FROM c
), tagged AS (
  SELECT *, """ + _intent_case_sql("coalesce(message, '')") + """ AS intent,
         round_even((0.5 * least(length(coalesce(message, '')) / 30.0, 1.0)
                     + 0.5 * least(ln(1 + coalesce("like", 0)) / ln(1001), 1.0)) * 1000, 0) / 1000 AS quality
  FROM comments
)
"""


COMMENTS_SQL = _comments_sql()

INGEST_HOT_COMMENTS_SQL = COMMENTS_SQL + """
SELECT bvid, reply_pos, ctime, "like", uname, message, rcount, data_source FROM comments
"""

COMMENT_INTENT_SQL = COMMENTS_SQL + """
SELECT bvid, reply_pos, intent FROM tagged
"""

COMMENT_QUALITY_SQL = COMMENTS_SQL + """
SELECT bvid, reply_pos, quality FROM tagged
"""

INTENT_SHARES_SQL = COMMENTS_SQL + """
SELECT intent, count(*) AS comments, round_even(count(*) * 1000.0 / (SELECT count(*) FROM tagged), 0) / 10 AS pct
FROM tagged GROUP BY intent
"""

COMMENT_HOUR_PROFILE_SQL = COMMENTS_SQL + """
SELECT CAST(((ctime % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour, intent, count(*) AS comments
FROM tagged WHERE ctime IS NOT NULL GROUP BY 1, 2
"""

QUALITY_HISTOGRAM_SQL = COMMENTS_SQL + histogram_sql("tagged", "quality", 20, "comments")

COMMENT_TERM_COUNTS_SQL = COMMENTS_SQL + """
, tok AS (SELECT unnest(""" + clean_tokens_sql("message", drop_numbers=False, stop_words=None) + """) AS token FROM comments)
, tc AS (SELECT token, count(*) AS token_count FROM tok GROUP BY token)
, tr AS (SELECT *, row_number() OVER (ORDER BY token_count DESC, token) AS rank FROM tc)
SELECT CAST(rank AS INTEGER) AS rank, token, token_count FROM tr WHERE rank <= 20
"""

PRETRAINED_COMMENT_SENTIMENT_SQL = COMMENTS_SQL + r"""
, chars AS (SELECT bvid, reply_pos, regexp_extract_all(coalesce(message, ''), '(?s).') AS c FROM comments)
, tokens AS (
  SELECT bvid, reply_pos, unnest(c) AS token FROM chars
  UNION ALL
  SELECT bvid, reply_pos, c[i] || c[i + 1] FROM (SELECT *, unnest(range(1, len(c))) AS i FROM chars)
), scores AS (
  SELECT bvid, reply_pos, CASE WHEN count(log_ratio) = 0 THEN 0.5 ELSE 1 / (1 + exp(-sum(log_ratio))) END AS sent_score
  FROM comments LEFT JOIN tokens USING (bvid, reply_pos) LEFT JOIN sentiment_weights USING (token) GROUP BY bvid, reply_pos
)
SELECT bvid, reply_pos, sent_score FROM scores
"""

RESOLVE_VIDEO_IDS_SQL = COMMENTS_SQL + """
SELECT bvid, aid FROM ids
"""
