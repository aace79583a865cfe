"""Raw-posting profiles and approximate quantiles against brute force, and the word-cloud merging rules."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from strata.plans import jobs
from strata.plans.terms import merged_weights


def _folders(data_root):
    return [f for f in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")) if os.path.isdir(f)]


def test_approx_salary_quantiles_within_one_percent_rank(spark, data_root):
    for folder in _folders(data_root):
        raw = pd.read_parquet(os.path.join(folder, "job_postings.parquet"))
        raw = raw[raw["salary_year_avg"].notna()].drop_duplicates("posting_id")
        got = jobs.approx_salary_quantiles(spark, folder).collect()
        families = {k: np.sort(g["salary_year_avg"].to_numpy()) for k, g in raw.groupby("job_title_short", dropna=False)}
        assert {r["job_title_short"] for r in got} == set(families)
        assert len(got) == 9 * len(families)
        for r in got:
            values = families[r["job_title_short"]]
            n = len(values)
            assert r["n"] == n
            below = np.searchsorted(values, r["value"], side="left")
            upto = np.searchsorted(values, r["value"], side="right")
            target = r["p"] * n
            # Some rank of the returned value lies within 1% of n of the target rank.
            assert below - 0.01 * n - 1 <= target <= upto + 0.01 * n, (r, below, upto)


def _as_text(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%dT%H:%M:%S")
    if isinstance(v, (bool, np.bool_)):
        return "true" if v else "false"
    return v


def test_posting_table_profile_matches_pandas(spark, data_root):
    for folder in _folders(data_root):
        raw = pd.read_parquet(os.path.join(folder, "job_postings.parquet"))
        got = {r["column_name"]: r for r in jobs.posting_table_profile(spark, folder).collect()}
        assert set(got) == set(raw.columns)
        for name in raw.columns:
            col = raw[name].dropna()
            row = got[name]
            assert row["rows"] == len(raw)
            assert row["distinct_values"] == col.nunique()
            if col.empty:
                assert row["min_value"] is None and row["max_value"] is None
                continue
            lo, hi = _as_text(col.min()), _as_text(col.max())
            if isinstance(lo, float):
                assert float(row["min_value"]) == pytest.approx(lo) and float(row["max_value"]) == pytest.approx(hi)
            elif isinstance(lo, (int, np.integer)):
                assert int(row["min_value"]) == lo and int(row["max_value"]) == hi
            else:
                assert (row["min_value"], row["max_value"]) == (lo, hi), name


def test_cloud_merges_case_plurals_and_drops_stop_words(spark):
    tokens = ["Model", "Model", "model", "models", "The", "the", "123", "LLM", "LLMs", "class", "class", "PyTorch"]
    df = spark.createDataFrame([("skills", t) for t in tokens], "source string, token string")
    got = {r["term"]: (r["term_count"], r["weight"], r["rank"]) for r in merged_weights(df).collect()}
    # Case variants fold into the most frequent form, and a plural folds into its singular when both occur.
    assert got["Model"][0] == 4
    assert got["LLM"][0] == 2
    assert "class" in got and got["class"][0] == 2  # a word ending in "ss" is not a plural
    assert "The" not in got and "the" not in got and "123" not in got
    assert got["Model"][1] == 1.0 and got["Model"][2] == 1
    assert got["PyTorch"][1] == pytest.approx(0.25)
