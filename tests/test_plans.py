"""Physical plans: filters and projections reach the scans, and no Python evaluation appears."""

import pytest

from strata.plans import bulletins, catalog, comments, jobs, population, video

LAZY_JOBS = [video.category_engagement, video.top_videos, video.video_metric_correlations, comments.comment_intent,
             comments.comment_analysis, catalog.clean_catalog, catalog.task_popularity_correlation,
             population.panel_correlations, population.city_population_pivot, jobs.posting_features,
             jobs.salary_by_seniority, jobs.top_skills, jobs.company_postings, jobs.skill_collocations,
             bulletins.bulletin_keywords, bulletins.bulletin_collocations]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_posting_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.posting_features(spark, sf001))
    assert "PushedFilters: [In(job_title_short" in text or "PushedFilters: [IsNotNull(salary_year_avg)" in text
    assert "salary_rate" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_partial_aggregation_before_shuffle(spark, sf001):
    for job in (jobs.posting_label_shares, jobs.top_skills):
        assert "partial_count" in plan_text(job(spark, sf001))


@pytest.mark.parametrize("job", [jobs.company_postings, jobs.salary_by_direction], ids=lambda j: j.__name__)
def test_figures_follow_from_counts_of_one_read(spark, sf001, job):
    """Counts, means and medians come from stored counts by group and value, combined before they are shuffled."""
    text = plan_text(job(spark, sf001))
    assert "FileScan" not in text and "partial_sum" in text


@pytest.mark.parametrize("job", [catalog.licence_shares, population.panel_series], ids=lambda j: j.__name__)
def test_no_median_is_computed_for_figures_without_one(spark, sf001, job, monkeypatch):
    def fail(*args):
        raise AssertionError("a median was computed")
    monkeypatch.setattr("strata.operators.quantiles.exact_median", fail)
    assert job(spark, sf001).count() > 0


def test_top_per_group_limits_each_group_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from strata.operators.relational import top_per_group

    # One group holds most rows; each map task should keep at most k rows per group before exchanging.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(
        (F.col("id") % 10).cast("string")).alias("g"), F.col("id").alias("v"))
    top = top_per_group(df, "g", [F.col("v").desc()], 3)
    top.collect()
    text = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") != text.rindex("WindowGroupLimit")  # a partial and a final limit
    got = {(r["g"], r["v"]) for r in top.collect()}
    hot = sorted(v for v in range(20000) if v % 10 < 7)[-3:]
    assert {v for g, v in got if g == "hot"} == set(hot)


@pytest.mark.parametrize("job", [jobs.salary_density, jobs.salary_histogram, jobs.posting_label_shares,
                                 jobs.company_postings, video.category_engagement, comments.intent_shares,
                                 population.population_change, jobs.skill_collocations, bulletins.bulletin_keywords],
                         ids=lambda j: j.__name__)
def test_denominators_do_not_rescan_inputs(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    # Totals and one-row statistics are joined in, not evaluated as separate scalar subqueries.
    assert "Subquery" not in plan_text(df)
