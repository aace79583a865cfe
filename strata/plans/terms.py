"""Word-cloud term weights for comments and skills, merged the way a cloud renderer merges words:
English stop words and digit-only tokens dropped, case variants folded into their most frequent form,
and a plural folded into its singular when both occur."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import HAN_RANGE, normalize_text
from strata.operators.relational import union_all
from strata.plans.comments import hot_comments
from strata.plans.jobs import normalized

# Common English function words left out of clouds.
ENGLISH_STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "has", "have", "he",
                      "her", "his", "i", "if", "in", "into", "is", "it", "its", "me", "my", "no", "not", "of", "on",
                      "or", "our", "she", "so", "that", "the", "their", "them", "then", "there", "these", "they",
                      "this", "to", "up", "was", "we", "were", "what", "when", "which", "who", "will", "with", "you",
                      "your"]


def cloud_tokens(text) -> F.Column:
    """ASCII words (case kept) and Han bigrams of at least two characters, in order."""
    runs = F.regexp_extract_all(normalize_text(F.coalesce(text, F.lit(""))), F.lit(f"[A-Za-z0-9]+|[{HAN_RANGE}]+"), 0)

    def expand(run):
        bigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(run) - 1, F.lit(1))),
                              lambda i: F.substring(run, i, 2))
        han = F.when(F.length(run) >= 2, bigrams).otherwise(F.array().cast("array<string>"))
        return F.when(run.rlike(f"^[{HAN_RANGE}]"), han).otherwise(F.array(run))

    return F.filter(F.flatten(F.transform(runs, expand)), lambda t: F.length(t) >= 2)


def merged_weights(tokens: DataFrame, k: int = 200) -> DataFrame:
    """Per source, the ``k`` heaviest merged terms with weight = count / largest count."""
    t = tokens.filter(~F.col("token").rlike("^[0-9]+$") & ~F.lower("token").isin(*ENGLISH_STOP_WORDS))
    forms = t.groupBy("source", "token").agg(F.count(F.lit(1)).alias("n")).withColumn("key", F.lower("token"))
    folded = forms.groupBy("source", "key").agg(F.sum("n").alias("n"),
                                                F.max_by("token", F.struct("n", F.col("token"))).alias("term"))
    singular = F.expr("substring(key, 1, length(key) - 1)")
    plural = folded.filter(F.col("key").endswith("s") & ~F.col("key").endswith("ss") & (F.length("key") > 2)) \
        .select("source", "key", singular.alias("target"))
    targets = folded.select("source", F.col("key").alias("target"))
    moves = plural.join(targets, ["source", "target"], "inner")
    remapped = folded.join(moves, ["source", "key"], "left").withColumn("final", F.coalesce("target", "key"))
    merged = remapped.groupBy("source", "final").agg(
        F.sum("n").alias("term_count"),
        F.max_by("term", F.struct(F.col("target").isNull(), "n")).alias("term"))
    w = Window.partitionBy("source").orderBy(F.col("term_count").desc(), F.col("term").asc())
    top = merged.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return top.select("source", "rank", "term", "term_count",
                      (F.col("term_count") / F.max("term_count").over(Window.partitionBy("source"))).alias("weight"))


def comment_word_cloud_weights(spark: SparkSession, source_dir: str, k: int = 200) -> DataFrame:
    """Cloud term weights of hot-comment messages and of posting skills."""
    comments = hot_comments(spark, source_dir).select(F.lit("comments").alias("source"),
                                                      F.explode(cloud_tokens(F.col("message"))).alias("token"))
    skills = normalized(spark, source_dir).select(F.lit("skills").alias("source"),
                                                  F.explode(cloud_tokens(F.col("skills"))).alias("token"))
    return merged_weights(union_all([comments, skills]), k)
