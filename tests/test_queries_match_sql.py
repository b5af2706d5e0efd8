"""Tests that each named query expressible in SQL returns the same columns and rows as its DuckDB reference."""

import importlib

import pytest

from crosswave.plans.index import named_queries
from tests.support import assert_matches_sql

# These queries are checked against brute-force implementations or error bounds in their own test modules.
QUERIES_WITHOUT_SQL = """
    probe_csv_dialect csv_strict_check csv_permissive_read technology_name_groups approx_respondent_counts
    approx_frequent_tools approx_age_quartiles rake_open_edition pay_gap_model respondent_segments
    predict_missing_level level_model_accuracy weighted_salary_shares landing_manifest
""".split()


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = named_queries()[name]
    sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
