"""Bulletin study: city statistical bulletins → normalised text, tokens, TF-IDF keywords, term weights,
collocations and stored documents.

Tokens come from each bulletin's own row (normalise, split into ASCII runs and Han bigrams, filter), so
tokenising and forming adjacent pairs are narrow; only term statistics shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import HAN_RANGE, KEPT_CLASS, clean_tokens, clean_tokens_sql, keep_token, normalize_text
from strata.operators.segmentation import cut_words
from strata.operators.text import collocations, collocations_sql, explode_tokens, term_weights, tfidf, top_terms
from strata.session import output_path
from strata.sources.sinks import store_texts
from strata.sources.tables import read_table


def bulletins(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "bulletins")


def tokens_of(b: DataFrame) -> DataFrame:
    return explode_tokens(b, "bulletin_id", clean_tokens("text"))


def normalize_bulletin_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text with every character outside Han, ASCII letters, digits and space replaced by a space."""
    return bulletins(spark, source_dir).select("bulletin_id", normalize_text("text").alias("clean_text"))


def bulletin_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned tokens per bulletin with their 0-based positions."""
    return tokens_of(bulletins(spark, source_dir))


def bulletin_keywords(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Top ``k`` TF-IDF keywords per bulletin."""
    b = bulletins(spark, source_dir)
    n_docs = b.agg(F.count(F.lit(1)))  # one row
    return top_terms(tfidf(tokens_of(b), "bulletin_id", n_docs), "bulletin_id", k)


def bulletin_keywords_by_city(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Top ``k`` TF-IDF terms per city, a city's document being all of its bulletins."""
    b = bulletins(spark, source_dir).filter(F.col("city").isNotNull())
    toks = explode_tokens(b, ["city", "bulletin_id"], clean_tokens("text"))
    n_docs = b.agg(F.count_distinct("city"))  # one row
    return top_terms(tfidf(toks, "city", n_docs), "city", k)


def bulletin_term_weights(spark: SparkSession, source_dir: str, k: int = 200) -> DataFrame:
    """The corpus's ``k`` most frequent terms weighted relative to the most frequent."""
    return term_weights(tokens_of(bulletins(spark, source_dir)), k)


def bulletin_collocations(spark: SparkSession, source_dir: str, threshold: float = 30.0) -> DataFrame:
    """Adjacent token pairs within bulletins with G² above ``threshold``."""
    pairs = collocations(bulletins(spark, source_dir), "bulletin_id", clean_tokens("text"), threshold)
    return pairs.select(F.col("a").alias("first_token"), F.col("b").alias("second_token"), "pair_count", "g2")


def store_bulletin_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each bulletin's text under its id (NULL text as an empty document) and return what was stored."""
    path = output_path(spark, source_dir, "bulletin_texts")
    docs = bulletins(spark, source_dir).select("bulletin_id", "city", "year",
                                               F.coalesce("text", F.lit("")).alias("text"))
    store_texts(docs, path, "bulletin_id", "text", extra=["city", "year"])
    stored = spark.read.parquet(path)
    return stored.select("bulletin_id", "city", "year", F.length("text").cast("long").alias("n_chars"))


def read_stored_text(spark: SparkSession, path: str, bulletin_id: int) -> str | None:
    """Fetch one stored document by id; the key filter reaches the Parquet scan."""
    rows = spark.read.parquet(path).filter(F.col("bulletin_id") == F.lit(bulletin_id)).select("text").collect()
    return rows[0][0] if rows else None


def word_tokens(b: DataFrame, words: DataFrame) -> DataFrame:
    """``(bulletin_id, token)``: the listed words that each text's Han characters are cut into, and its runs of ASCII letters
    and digits in lower case, after the length, number and stop-word rules."""
    clean = b.select("bulletin_id", normalize_text(F.coalesce("text", F.lit(""))).alias("clean"))
    runs = lambda pattern: F.explode(F.regexp_extract_all("clean", F.lit(pattern), 0))
    han = clean.select("bulletin_id", runs(f"[{HAN_RANGE}]+").alias("run"))
    found = han.join(cut_words(han, "run", words), "run").select("bulletin_id", F.explode("words").alias("token"))
    ascii_runs = clean.withColumn("clean", F.lower("clean")).select("bulletin_id", runs("[a-z0-9]+").alias("token"))
    return found.unionByName(ascii_runs).filter(keep_token(F.col("token")))


def bulletin_word_keywords(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Top ``k`` TF-IDF keywords per bulletin, over whole words of the word list instead of pairs of characters."""
    b = bulletins(spark, source_dir)
    n_docs = b.agg(F.count(F.lit(1)))  # one row
    return top_terms(tfidf(word_tokens(b, read_table(spark, source_dir, "word_frequencies")), "bulletin_id", n_docs), "bulletin_id", k)


# Reference SQL (DuckDB) for the cleaned text, the tokens and the term statistics built on them.
NORMALIZE_BULLETIN_TEXT_SQL = f"""
SELECT bulletin_id, regexp_replace(text, '[^{KEPT_CLASS}]', ' ', 'g') AS clean_text FROM bulletins
"""

BULLETIN_TOKENS_CTE = f"""
WITH kept AS (SELECT bulletin_id, city, {clean_tokens_sql("text")} AS toks FROM bulletins),
tok AS (
  SELECT bulletin_id, city, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM kept
)
"""

BULLETIN_TOKENS_SQL = BULLETIN_TOKENS_CTE + """
SELECT bulletin_id, pos, token FROM tok
"""


def _tfidf_sql(doc: str, n_docs: str, k: int = 15) -> str:
    return f"""
, tf AS (SELECT {doc} AS doc, token AS term, count(*) AS tf FROM tok WHERE {doc} IS NOT NULL GROUP BY 1, 2)
, dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
, nd AS (SELECT CAST(({n_docs}) AS DOUBLE) AS n)
, w AS (
  SELECT tf.doc, tf.term, tf.tf * (ln((1 + nd.n) / (1 + dfs.df)) + 1) AS w
  FROM tf JOIN dfs ON dfs.term = tf.term CROSS JOIN nd WHERE dfs.df <= 0.9 * nd.n
), normed AS (SELECT doc, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc)) AS weight FROM w)
, ranked AS (
  SELECT doc, term, weight, row_number() OVER (PARTITION BY doc ORDER BY weight DESC, term) AS rank
  FROM normed WHERE weight > 0
)
SELECT doc AS {doc}, CAST(rank AS INTEGER) AS rank, term, weight FROM ranked WHERE rank <= {k}
"""


BULLETIN_KEYWORDS_SQL = BULLETIN_TOKENS_CTE + _tfidf_sql("bulletin_id", "SELECT count(*) FROM bulletins")

BULLETIN_KEYWORDS_BY_CITY_SQL = BULLETIN_TOKENS_CTE + _tfidf_sql(
    "city", "SELECT count(DISTINCT city) FROM bulletins WHERE city IS NOT NULL")

BULLETIN_TERM_WEIGHTS_SQL = BULLETIN_TOKENS_CTE + """
, c AS (SELECT token AS term, count(*) AS term_count FROM tok GROUP BY token)
, r AS (SELECT *, row_number() OVER (ORDER BY term_count DESC, term) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, term, term_count, term_count / max(term_count) OVER () AS weight
FROM r WHERE rank <= 200
"""

BULLETIN_COLLOCATIONS_SQL = BULLETIN_TOKENS_CTE + """
, pairs AS (
  SELECT toks[i] AS a, toks[i + 1] AS b FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM kept WHERE len(toks) >= 2)
)""" + collocations_sql("pairs") + """
SELECT a AS first_token, b AS second_token, pair_count, g2 FROM cl_kept
"""

STORE_BULLETIN_TEXTS_SQL = """
SELECT bulletin_id, city, year, CAST(length(coalesce(text, '')) AS BIGINT) AS n_chars FROM bulletins
"""
