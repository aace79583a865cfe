"""Stored JSON responses: envelope checks, outcome labels and flattening to rows.

Whether a body is JSON and what its ``code`` says is decided apart from its fields. Lists are read as the texts of
their items and each item is parsed on its own, so a value of an unexpected type becomes NULL and costs nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKING_ITEM = ("aid long, bvid string, title string, tname string, duration long, pubdate long, "
                "owner struct<mid: long, name: string>, "
                "stat struct<view: long, like: long, danmaku: long, reply: long, coin: long>")
RANKING_BODY = "code: long, data: struct<list: array<string>>"
ID_BODY = "code: long, data: struct<aid: string>"
REPLY_ITEM = ("rpid long, ctime long, like long, rcount long, member struct<uname: string>, "
              "content struct<message: string>")
REPLY_BODY = "code: long, data: struct<replies: array<string>>"
CATALOG_ENTRY = ("_id string, id string, modelId string, pipeline_tag string, downloads long, likes long, "
                 "lastModified string, library_name string, tags array<string>")


def _as_list(body: Column | str) -> Column:
    """The body as the only item of a JSON list, which is no longer valid if text follows the first value."""
    return F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit("]"))


def parse_envelope(body: Column | str, schema: str) -> Column:
    """The fields of a JSON object; NULL for a body that is anything else."""
    parsed = F.from_json(_as_list(body), f"array<struct<{schema}>>")
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def envelope_outcome(parsed: Column) -> Column:
    """'accepted' for code 0, 'not_json' when the body is not a JSON object, 'missing_code', or 'code_<n>'."""
    return (F.when(parsed.isNull(), F.lit("not_json"))
            .when(parsed["code"].isNull(), F.lit("missing_code"))
            .when(parsed["code"] == F.lit(0), F.lit("accepted"))
            .otherwise(F.concat(F.lit("code_"), parsed["code"].cast("string"))))


def catalog_outcome(body: Column | str) -> Column:
    """'accepted' for a JSON array, 'not_array' for other valid JSON, 'not_json' otherwise."""
    body = F.col(body) if isinstance(body, str) else body
    valid = F.size(F.from_json(_as_list(body), "array<string>")) == 1
    return (F.when(~F.coalesce(valid, F.lit(False)), F.lit("not_json"))
            .when(F.json_array_length(body).isNotNull(), F.lit("accepted"))
            .otherwise(F.lit("not_array")))


def with_envelope(df: DataFrame, schema: str, body_col: str = "body") -> DataFrame:
    """Add ``payload`` (the parsed body) and ``outcome`` columns."""
    parsed = df.withColumn("payload", parse_envelope(body_col, schema))
    return parsed.withColumn("outcome", envelope_outcome(F.col("payload")))


def flatten_ranking(payloads: DataFrame, top_n: int = 100) -> DataFrame:
    """Accepted ranking responses → one row per listed item (first ``top_n`` in list order).

    Missing fields and NULL parents give NULL; items without bvid are dropped.
    """
    env = with_envelope(payloads, RANKING_BODY).filter(F.col("outcome") == "accepted")
    items = env.select("snapshot_id", "fetched_at",
                       F.posexplode(F.slice(F.col("payload.data.list"), 1, top_n)).alias("pos", "text"))
    items = items.withColumn("item", F.from_json("text", RANKING_ITEM))
    return (items.filter(F.col("item.bvid").isNotNull())
            .select("snapshot_id", "fetched_at", "pos",
                    F.col("item.bvid").alias("bvid"), F.col("item.aid").alias("aid"),
                    F.col("item.title").alias("title"), F.col("item.owner.name").alias("up"),
                    F.col("item.tname").alias("tname"), F.col("item.stat.view").alias("view"),
                    F.col("item.stat.like").alias("like"), F.col("item.stat.danmaku").alias("danmaku"),
                    F.col("item.stat.reply").alias("reply"), F.col("item.duration").alias("duration"),
                    F.col("item.pubdate").alias("pubdate")))


def valid_id_lookups(id_payloads: DataFrame) -> DataFrame:
    """Lookup rows with code 0 and a non-NULL ``data.aid``, with an ``outcome`` column for all rows."""
    env = with_envelope(id_payloads, ID_BODY)
    aid = F.col("payload.data.aid").try_cast("long")
    outcome = F.when((F.col("outcome") == "accepted") & aid.isNull(),
                     F.lit("missing_aid")).otherwise(F.col("outcome"))
    return env.withColumn("outcome", outcome).withColumn("aid", aid)


def flatten_replies(reply_payloads: DataFrame, max_n: int = 10) -> DataFrame:
    """Accepted reply responses keeping the first ``max_n`` replies (NULL when the list is NULL)."""
    env = with_envelope(reply_payloads, REPLY_BODY).filter(F.col("outcome") == "accepted")
    first = F.slice(F.col("payload.data.replies"), 1, max_n)
    return env.select("oid", "fetched_at", F.transform(first, lambda text: F.from_json(text, REPLY_ITEM)).alias("replies"))


def explode_replies(df: DataFrame, replies_col: str = "replies", keys: list[str] | None = None) -> DataFrame:
    """One row per reply with its 0-based ``reply_pos`` and the lifted fields."""
    keys = keys or []
    exploded = df.select(*keys, F.posexplode(F.col(replies_col)).alias("reply_pos", "r"))
    return exploded.select(*keys, F.col("reply_pos").cast("int").alias("reply_pos"),
                           F.col("r.ctime").alias("ctime"), F.col("r.like").alias("like"),
                           F.col("r.member.uname").alias("uname"), F.col("r.content.message").alias("message"),
                           F.col("r.rcount").alias("rcount"))


LICENCE_NAMES = ["apache-2.0", "mit", "openrail", "cc-by-sa-4.0", "other", "gpl-3.0", "llama3", "llama2"]


def entry_model(entry: str) -> Column:
    """The name of a listed model: its modelId, or else its id; NULL if both are missing or empty."""
    return F.coalesce(F.nullif(F.col(f"{entry}.modelId"), F.lit("")), F.nullif(F.col(f"{entry}.id"), F.lit("")))


def flatten_catalog(catalog_payloads: DataFrame) -> DataFrame:
    """Accepted listing responses → one row per entry with model, task, counts, library, licence, tags, arxiv."""
    accepted = catalog_payloads.filter(catalog_outcome("body") == "accepted")
    entries = accepted.select("fetch_id", "direction", "fetched_at",
                              F.posexplode(F.from_json("body", "array<string>")).alias("pos", "text"))
    entries = entries.withColumn("e", F.from_json("text", CATALOG_ENTRY))
    tags = F.col("e.tags")
    lower_tags_pred = (lambda t: F.lower(t).startswith("license:") | F.lower(t).isin(*LICENCE_NAMES))
    return (entries.select(
        "fetch_id", "direction", "fetched_at", "pos",
        entry_model("e").alias("model"),
        F.col("e.pipeline_tag").alias("task"),
        F.coalesce(F.col("e.downloads"), F.lit(0)).alias("downloads"),
        F.coalesce(F.col("e.likes"), F.lit(0)).alias("likes"),
        F.col("e.lastModified").alias("last_modified"),
        F.coalesce(F.nullif(F.col("e.library_name"), F.lit("")), F.get(tags, 0)).alias("library"),
        F.get(F.filter(tags, lower_tags_pred), 0).alias("licence"),
        F.coalesce(F.concat_ws("|", tags), F.lit("")).alias("tags"),
        F.coalesce(F.exists(tags, lambda t: F.lower(t).contains("arxiv")), F.lit(False)).alias("arxiv"),
    ).filter(F.col("model").isNotNull()))
