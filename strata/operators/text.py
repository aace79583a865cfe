"""Text analytics over a long token table ``(doc, pos, token)``: TF-IDF, keyword ranking, term weights,
collocations and a multinomial naive Bayes scorer.

Tokens are produced per row from the document's own text, so tokenising and forming adjacent pairs
never shuffles; only the term statistics do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import adjacent_pairs
from strata.operators.relational import lookup_frequent


def explode_tokens(df: DataFrame, doc: Sequence[str] | str, tokens: Column, token_name: str = "token") -> DataFrame:
    """One row per array element with its 0-based ``pos``."""
    keys = [doc] if isinstance(doc, str) else list(doc)
    return df.select(*keys, F.posexplode(tokens).alias("pos", token_name)) \
        .withColumn("pos", F.col("pos").cast("int"))


def tfidf(tokens: DataFrame, doc: str, n_docs: Column | DataFrame, max_df: float = 0.9,
          term: str = "token") -> DataFrame:
    """Smoothed TF-IDF ``count × (ln((1 + N) / (1 + df)) + 1)``, terms with df > max_df·N dropped,
    then each document L2-normalised. ``n_docs`` (N, empty documents included) is a scalar column or a one-row
    DataFrame, which is joined in as a broadcast."""
    tf = tokens.groupBy(doc, term).agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy(term).agg(F.count(F.lit(1)).alias("df"))
    if isinstance(n_docs, DataFrame):
        df_ = df_.crossJoin(F.broadcast(n_docs.select(F.col(n_docs.columns[0]).cast("double").alias("_n_docs"))))
        n_docs = F.col("_n_docs")
    # Terms that most documents hold are looked up before they are dropped, or their rows would meet in one task.
    weighted = lookup_frequent(tf, df_, term, "df").filter(F.col("df") <= F.lit(max_df) * n_docs).withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)))
    norms = weighted.groupBy(doc).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, on=doc, how="inner") \
        .select(doc, F.col(term).alias("term"), (F.col("w") / F.col("norm")).alias("weight"))


def top_terms(weights: DataFrame, doc: str, k: int = 15) -> DataFrame:
    """The ``k`` highest-weighted terms per document, ties by term ascending; rank from 1."""
    w = Window.partitionBy(doc).orderBy(F.col("weight").desc(), F.col("term").asc())
    return weights.filter(F.col("weight") > 0).withColumn("rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("rank") <= k).select(doc, "rank", "term", "weight")


def term_weights(tokens: DataFrame, k: int = 200, term: str = "token") -> DataFrame:
    """The ``k`` most frequent terms (ties by term), weighted by count / largest count."""
    counts = tokens.groupBy(term).agg(F.count(F.lit(1)).alias("term_count"))
    top = counts.orderBy(F.col("term_count").desc(), F.col(term).asc()).limit(k)
    w = Window.orderBy(F.col("term_count").desc(), F.col(term).asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("rank", F.col(term).alias("term"), "term_count",
                         (F.col("term_count") / F.max("term_count").over(Window.partitionBy())).alias("weight"))


def _xlogx(c: Column) -> Column:
    c = c.cast("double")
    return F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0))


def collocations(docs: DataFrame, doc: Sequence[str] | str, tokens: Column, threshold: float = 30.0) -> DataFrame:
    """Adjacent token pairs within each document scored by Dunning's log-likelihood ratio G²; pairs above
    ``threshold`` are returned with their count.

    G² = 2·[Σ k·ln k − Σ row·ln row − Σ col·ln col + N·ln N] over the 2×2 table of (first = a, second = b).
    """
    keys = [doc] if isinstance(doc, str) else list(doc)
    # Materialise the token array once; pairs index into it repeatedly.
    toks = docs.select(*keys, tokens.alias("_toks"))
    pairs = toks.select(*keys, F.explode(adjacent_pairs(F.col("_toks"))).alias("p")) \
        .select(F.col("p.first").alias("a"), F.col("p.second").alias("b"))
    pair_counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("k11"))
    firsts = pair_counts.groupBy("a").agg(F.sum("k11").alias("ra"))
    seconds = pair_counts.groupBy("b").agg(F.sum("k11").alias("cb"))
    total = pair_counts.agg(F.sum("k11").cast("double").alias("_n"))  # one row
    t = pair_counts.join(firsts, on="a").join(seconds, on="b").crossJoin(F.broadcast(total))
    k11 = F.col("k11").cast("double")
    k12 = F.col("ra") - k11
    k21 = F.col("cb") - k11
    n = F.col("_n")
    k22 = n - k11 - k12 - k21
    g2 = F.lit(2.0) * (_xlogx(k11) + _xlogx(k12) + _xlogx(k21) + _xlogx(k22)
                       - _xlogx(F.col("ra")) - _xlogx(n - F.col("ra"))
                       - _xlogx(F.col("cb")) - _xlogx(n - F.col("cb")) + _xlogx(n))
    return t.select("a", "b", F.col("k11").alias("pair_count"), g2.alias("g2")).filter(F.col("g2") > F.lit(threshold))


def train_naive_bayes(docs: DataFrame, tokens: Column, label: str, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes with additive smoothing for a 0/1 label.

    Returns the model as a table ``(token, log_ratio, prior_log_ratio, frequency)`` where ``log_ratio`` is
    ln P(token | 1) − ln P(token | 0) and ``frequency`` is how often the token occurs in ``docs``.
    """
    toks = docs.select(F.col(label).cast("int").alias("_y"), F.explode(tokens).alias("token"))
    counts = toks.groupBy("token").agg(F.count_if(F.col("_y") == 1).alias("c1"), F.count_if(F.col("_y") == 0).alias("c0"))
    # Class token totals, vocabulary size and class document counts: one row, joined back as a broadcast.
    totals = counts.agg(F.sum("c1").cast("double").alias("_t1"), F.sum("c0").cast("double").alias("_t0"),
                        F.count(F.lit(1)).cast("double").alias("_v")).crossJoin(
        docs.agg(F.count_if(F.col(label) == 1).cast("double").alias("_d1"),
                 F.count_if(F.col(label) == 0).cast("double").alias("_d0")))
    a = F.lit(alpha)
    t1, t0, v = F.col("_t1"), F.col("_t0"), F.col("_v")
    log_ratio = (F.log((F.col("c1") + a) / (t1 + a * v)) - F.log((F.col("c0") + a) / (t0 + a * v)))
    return counts.crossJoin(F.broadcast(totals)).select(
        "token", log_ratio.alias("log_ratio"), (F.log(F.col("_d1")) - F.log(F.col("_d0"))).alias("prior_log_ratio"),
        (F.col("c1") + F.col("c0")).alias("frequency"))


def score_naive_bayes(docs: DataFrame, key: Sequence[str] | str, tokens: Column, model: DataFrame,
                      neutral: float = 0.5, score_name: str = "score", carry: Sequence[str] = ()) -> DataFrame:
    """P(label = 1) per document from a model of ``train_naive_bayes``; a document without any known token
    scores ``neutral``. One pass: tokens (kept even when a document has none) are joined to the model and
    summed per document; ``carry`` columns ride along with the key. Tokens that were frequent in training are taken to be
    frequent here, and their rows are spread over many tasks."""
    keys = [key] if isinstance(key, str) else list(key)
    toks = docs.select(*keys, *carry, F.explode_outer(tokens).alias("token"))
    summed = lookup_frequent(toks, model, "token", "frequency").groupBy(*keys, *carry).agg(
        F.sum("log_ratio").alias("_s"), F.max("prior_log_ratio").alias("_p"))
    return summed.select(*keys, *carry, F.when(F.col("_s").isNull(), F.lit(neutral))
                         .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_s") + F.col("_p"))))).alias(score_name))


def collocations_sql(pairs: str, threshold: float = 30.0) -> str:
    """Reference SQL (DuckDB) of ``collocations``: CTEs scoring the pairs ``(a, b)`` of CTE ``pairs``, ending in
    ``cl_scored (a, b, pair_count, g2)`` limited to G² above ``threshold``."""
    def xlogx(e: str) -> str:
        return f"(CASE WHEN {e} > 0 THEN ({e}) * ln({e}) ELSE 0 END)"
    g2 = " + ".join([xlogx("k11"), xlogx("k12"), xlogx("k21"), xlogx("k22"), f"- {xlogx('ra')}", f"- {xlogx('n - ra')}",
                     f"- {xlogx('cb')}", f"- {xlogx('n - cb')}", xlogx("n")]).replace("+ -", "-")
    return f"""
, cl_pc AS (SELECT a, b, count(*) AS k11 FROM {pairs} GROUP BY a, b)
, cl_t AS (
  SELECT a, b, CAST(k11 AS DOUBLE) AS k11, CAST(sum(k11) OVER (PARTITION BY a) AS DOUBLE) AS ra,
         CAST(sum(k11) OVER (PARTITION BY b) AS DOUBLE) AS cb, CAST(sum(k11) OVER () AS DOUBLE) AS n
  FROM cl_pc
), cl_cells AS (SELECT *, ra - k11 AS k12, cb - k11 AS k21, n - ra - cb + k11 AS k22 FROM cl_t)
, cl_scored AS (
  SELECT a, b, CAST(k11 AS BIGINT) AS pair_count, 2 * ({g2}) AS g2 FROM cl_cells
)
, cl_kept AS (SELECT * FROM cl_scored WHERE g2 > {threshold})
"""
