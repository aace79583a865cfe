"""Properties of the study jobs on the small tables: keys, totals, norms and model outputs."""

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import bulletins, catalog, comments, intake, jobs, population, video


def unique(df, *keys):
    return df.count() == df.select(*keys).distinct().count()


def test_panel_keys_and_cleaning(spark, sf001):
    p = population.build_population_panel(spark, sf001)
    assert unique(p, "record_id")
    c = population.clean_population_panel(spark, sf001)
    assert unique(c, "city", "year")
    bad = c.filter((F.col("birth_rate") < 0) | (F.col("birth_rate") > 30) | (F.col("per_capita_gdp") < 0)
                   | (F.col("natural_growth_rate") < -20) | (F.col("urban_rate") > 100))
    assert bad.count() == 0
    assert c.filter(F.col("per_capita_gdp").isNull()).count() == 0


def test_correlation_matrix_is_symmetric(spark, sf001):
    m = {(r.col_a, r.col_b): r.r for r in population.panel_correlations(spark, sf001).collect()}
    assert len(m) == 64
    for (a, b), r in m.items():
        other = m[(b, a)]
        assert (r is None and other is None) or math.isclose(r, other, abs_tol=1e-12)


def test_histograms_sum_to_rows(spark, sf001):
    h = jobs.salary_histogram(spark, sf001)
    assert h.count() == 40
    assert h.agg(F.sum("postings")).collect()[0][0] == jobs.posting_features(spark, sf001).count()
    q = comments.quality_histogram(spark, sf001)
    assert q.agg(F.sum("comments")).collect()[0][0] == comments.comment_quality(spark, sf001).count()


def test_shares_sum_to_one(spark, sf001):
    s = jobs.direction_tier_shares(spark, sf001).groupBy("direction").agg(F.sum("share").alias("t")).collect()
    assert all(math.isclose(r.t, 1.0) for r in s)
    hours = video.publish_hour_by_category(spark, sf001).groupBy("tname").agg(F.sum("videos").alias("n"))
    per_cat = video.videos(spark, sf001).filter(F.col("pubdate").isNotNull()).groupBy("tname").count()
    assert sorted(map(tuple, hours.collect()), key=str) == sorted(map(tuple, per_cat.collect()), key=str)


def test_tfidf_rows_have_unit_norm(spark, sf001):
    b = bulletins.bulletins(spark, sf001)
    from strata.operators.text import tfidf
    w = tfidf(bulletins.tokens_of(b), "bulletin_id", b.agg(F.count(F.lit(1))).scalar())
    norms = w.groupBy("bulletin_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert norms and all(math.isclose(r.n, 1.0) for r in norms)
    top = bulletins.bulletin_keywords(spark, sf001)
    assert top.groupBy("bulletin_id").count().agg(F.max("count")).collect()[0][0] <= 15


def test_tokens_positions_are_dense(spark, sf001):
    t = bulletins.bulletin_tokens(spark, sf001)
    g = t.groupBy("bulletin_id").agg(F.count(F.lit(1)).alias("n"), F.max("pos").alias("m")).collect()
    assert all(r.n == r.m + 1 for r in g)


def test_sentiment_model_follows_its_ratings(spark, tmp_path):
    def rate(rows):
        spark.createDataFrame([(k, text, positive) for k, (text, positive) in enumerate(rows * 20)], "rating_id long, text string, positive int") \
            .write.mode("overwrite").parquet(str(tmp_path / "rated_comments.parquet"))
        return {r.token: r.log_ratio for r in comments.stored_sentiment_model(spark, str(tmp_path)).collect()}

    # Ratings made up for the test.
    assert rate([("x", 1), ("y", 0)])["x"] > 0
    assert rate([("x", 0), ("y", 1), ("y", 1)])["x"] < 0


def test_sentiment_model_quality(spark, sf001):
    r = comments.train_comment_sentiment(spark, sf001).collect()[0]
    assert r.auc >= 0.8 and 0 <= r.accuracy <= 1
    a = comments.comment_analysis(spark, sf001)
    assert a.filter((F.col("sent_score") < 0) | (F.col("sent_score") > 1)).count() == 0
    assert unique(a, "bvid", "reply_pos")


def test_video_mean_sentiment_defaults(spark, sf001):
    m = comments.video_mean_sentiment(spark, sf001)
    assert m.count() == video.videos(spark, sf001).count()
    assert m.filter((F.col("n_comments") == 0) & (F.col("mean_sent") != 0.5)).count() == 0


def test_payload_summary_covers_every_row(spark, sf001):
    s = {r.source: 0 for r in intake.payload_validation_summary(spark, sf001).collect()}
    for r in intake.payload_validation_summary(spark, sf001).collect():
        s[r.source] += r.payloads
    from strata.sources.tables import read_table
    for name, n in s.items():
        assert n == read_table(spark, sf001, name).count()


def test_catalog_top_models_and_medians(spark, sf001):
    top = catalog.top_models_per_task(spark, sf001)
    assert top.groupBy("task").count().agg(F.max("count")).collect()[0][0] <= 5
    assert unique(catalog.clean_catalog(spark, sf001), "model")
    exported = {r.task: r.rows_written for r in catalog.export_catalog_by_task(spark, sf001).collect()}
    counted = {r.task: r["count"] for r in catalog.clean_catalog(spark, sf001).groupBy("task").count().collect()}
    assert exported == counted


@pytest.mark.slow
def test_salary_models_outputs(spark, sf001):
    preds = jobs.salary_model_predictions(spark, sf001)
    metrics = {r.model: r for r in jobs.salary_model(spark, sf001).collect()}
    assert set(metrics) == {"ridge", "ols", "forest", "boosted"}
    ridge = jobs.salary_ridge_model(spark, sf001).first()
    assert all(math.isclose(metrics["ridge"][k], ridge[k], abs_tol=1e-3) for k in ("n_test", "r2", "rmse", "mae"))
    for name, m in metrics.items():
        p = preds.filter(F.col("model") == name)
        sse = p.agg(F.sum((F.col("actual") - F.col("predicted")) ** 2)).collect()[0][0]
        assert math.isclose(round(math.sqrt(sse / p.count()), 4), m.rmse, abs_tol=1e-4)
    imp = jobs.salary_model_importance(spark, sf001).collect()
    assert len(imp) == 15 and all(r.importance >= 0 for r in imp)
    cmp = jobs.compare_salary_models(spark, sf001).collect()
    assert sum(r.best for r in cmp) == 1
    best = next(r.model for r in cmp if r.best)
    filled = jobs.fill_missing_salaries(spark, sf001)
    assert filled.filter(F.col("predicted").isNull() | F.isnan("predicted") | (F.col("model") != best)).count() == 0
    coefficients = jobs.salary_model_coefficients(spark, sf001).collect()
    assert [r.coefficient for r in coefficients] == sorted(r.coefficient for r in coefficients) and "intercept" in {r.feature for r in coefficients}
    sections = {r.section for r in jobs.insight_tables(spark, sf001).collect()}
    assert sections == {"sample", "median_salary", "top_skills", "metrics", "importance"}
