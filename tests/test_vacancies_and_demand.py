"""Skill demand from a stream of repeated and late postings, skills asked for together, and predicted salaries."""

from datetime import datetime, timedelta

import pytest

from strata.plans import jobs
from strata.plans.premiums import premiums
from strata.sources.bucketed import BucketedTable
from strata.sources.tables import TABLE_SCHEMAS, read_table
from strata.streaming.skill_demand import add_counts, demand_shares, run_skill_demand_stream
from tests.conftest import rows


def _posting(spark, *postings):
    """Made-up postings of (id, family, day, skills)."""
    names = [column.split()[0] for column in TABLE_SCHEMAS["job_postings"].split(", ")]
    data = []
    for key, family, day, skills in postings:
        row = dict.fromkeys(names) | {"posting_id": key, "job_title_short": family, "job_title": family, "job_skills": skills,
                                      "job_posted_date": datetime(2024, 1, 1) + timedelta(days=day)}
        data.append(tuple(row[name] for name in names))
    return spark.createDataFrame(data, TABLE_SCHEMAS["job_postings"])


def test_late_and_repeated_postings_correct_their_month(spark, tmp_path):
    source, state = str(tmp_path / "postings"), str(tmp_path / "state")
    first = _posting(spark, (1, "Data Scientist", 0, "['sql', 'r', 'sql']"), (2, "Data Scientist", 40, "[]"), (3, "Data Analyst", 0, "['sql']"))
    late = _posting(spark, (1, "Data Scientist", 0, "['sql', 'r', 'sql']"), (4, "Machine Learning Engineer", 30, "['sql']"), (5, "Data Scientist", 41, "['r']"))
    first.write.parquet(source)
    demand = run_skill_demand_stream(spark, source, state)
    assert rows(demand) == [("2024-01", "r", 1, 1, 1.0), ("2024-01", "sql", 1, 1, 1.0)]
    late.write.mode("append").parquet(source)
    again = run_skill_demand_stream(spark, source, state, files_per_trigger=1)
    expected = [("2024-01", "r", 1, 2, 0.5), ("2024-01", "sql", 2, 2, 1.0), ("2024-02", "r", 1, 2, 0.5)]
    assert rows(again) == expected
    assert rows(run_skill_demand_stream(spark, source, state)) == expected


def test_a_batch_counts_once_and_only_its_buckets_are_written(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), "month string, skill string, postings long", ["month"], buckets=8)
    new = lambda *counts: spark.createDataFrame(list(counts), "month string, skill string, postings long")
    assert table.read().count() == 0
    table.apply(new(("a", None, 2), ("b", None, 1)), 0, add_counts)
    table.apply(new(("a", None, 5)), 1, add_counts)
    table.apply(new(("a", None, 5)), 1, add_counts)  # the same batch after a restart
    table.apply(new(), 2, add_counts)
    assert rows(table.read()) == [("a", None, 7), ("b", None, 1)]
    assert len(list((tmp_path / "t" / "slot=1").glob("bucket=*"))) == 1
    table.apply(new(("a", "x", 1), ("b", "x", 1), ("c", None, 1)), 3, add_counts)
    assert rows(BucketedTable(spark, str(tmp_path / "t"), table.schema, ["month"], buckets=8).read()) == [
        ("a", "x", 1), ("a", None, 7), ("b", "x", 1), ("b", None, 1), ("c", None, 1)]
    assert demand_shares(table.read()).count() == 2


def test_premium_of_a_level_that_all_rows_have(spark):
    level = lambda factor, name: {"factor": factor, "level": name}
    data = [(v, [level("skill_count", "1"), level("skill", "a")]) for v in (1.0, 5.0, 5.0)] + [(9.0, [level("skill_count", "0"), level("skill", "a")])]
    got = premiums(spark.createDataFrame(data, "v double, levels array<struct<factor: string, level: string>>"), "v")
    assert rows(got) == [("skill", "a", 4, 1.0, 5.0, None, None), ("skill_count", "0", 1, 0.25, 9.0, 5.0, 4.0), ("skill_count", "1", 3, 0.75, 5.0, 9.0, -4.0)]


def test_every_role_posting_gets_a_salary(spark, sf001, monkeypatch):
    few = {"ridge": jobs.SALARY_MODELS["ridge"], "forest": {"numTrees": 10, "maxDepth": 5}}
    monkeypatch.setattr(jobs, "SALARY_MODELS", few)
    monkeypatch.setattr(jobs, "fit_once", lambda spark, source_dir, tables, name, fit: fit())
    got = jobs.fill_missing_salaries(spark, sf001).toPandas()
    roles = read_table(spark, sf001, "job_postings").filter(jobs.F.col("job_title_short").isin(*jobs.AI_TITLES))
    assert len(got) == got["posting_id"].nunique() == roles.select("posting_id").distinct().count()
    assert got["predicted"].notna().all() and got["model"].nunique() == 1
    stated = got[got["stated"].notna()]
    assert len(stated) == jobs.normalized(spark, sf001).count()
    assert ((stated["stated"] - stated["predicted"]) ** 2).mean() ** 0.5 <= 1.1 * stated["stated"].std()
