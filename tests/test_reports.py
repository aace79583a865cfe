"""Report tables that rest on fitted models."""

import math

from strata.operators import ml
from strata.plans import catalog, comments, video
from tests.conftest import rows


def test_catalog_report_agrees_with_the_model_queries(spark, sf001, monkeypatch):
    monkeypatch.setattr(catalog, "POPULARITY_MODELS", {"ols": {}, "boosted": {"maxIter": 2}})
    monkeypatch.setattr(ml, "_FITS", {})
    report = catalog.catalog_insights(spark, sf001).collect()
    value = {(r.section, r.key): r.value for r in report}
    assert value["sample", "models"] == catalog.catalog(spark, sf001).filter("task = 'text-generation'").count()
    for r in catalog.popularity_model(spark, sf001).collect():
        assert (value["metrics", f"{r.model}:r2"], value["metrics", f"{r.model}:mae"]) == (r.r2, r.mae)
    splits = sorted((-r.splits, r.feature) for r in catalog.popularity_model_importance(spark, sf001).collect())[:5]
    assert [(r.key, r.value) for r in report if r.section == "importance"] == [(f, -n) for n, f in splits]


def test_models_are_fitted_anew_when_a_table_changes(spark, tmp_path):
    calls = []

    def fitted():
        return ml.fit_once(spark, str(tmp_path), ["numbers"], "count", lambda: calls.append("fit"))

    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    fitted()
    fitted()
    assert len(calls) == 1
    spark.range(4).write.mode("overwrite").parquet(str(tmp_path / "numbers.parquet"))
    fitted()
    assert len(calls) == 2


def test_sentiment_points_cover_every_video(spark, sf001):
    points = comments.video_sentiment_points(spark, sf001)
    means = comments.video_mean_sentiment(spark, sf001)
    assert rows(points, "bvid", "mean_sent") == rows(means, "bvid", "mean_sent")
    views = {r.bvid: r.view for r in video.videos(spark, sf001).collect()}
    for r in points.collect():
        assert r.log_view is None if views[r.bvid] is None else math.isclose(r.log_view, math.log10(views[r.bvid] + 1))
