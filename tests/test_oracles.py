"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from strata.plans import bulletins, catalog, jobs
from tests.oracle import assert_same_rows


def test_report_summary_sections_match_reference_sql(spark, sf001, data_root):
    for folder in (sf001, os.path.join(data_root, "odd")):
        if os.path.isdir(folder):
            assert_same_rows(jobs.insight_summary_sections(spark, folder), folder, jobs.INSIGHT_SUMMARY_SECTIONS_SQL)
