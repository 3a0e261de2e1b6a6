"""Cross-check reports that have a SQL equivalent against DuckDB."""

import pytest

from tests.support.compare import assert_same_rows, run_duckdb
from tillflow.crosscheck import build_duckdb_sql
from tillflow.llm import queries

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.boilerplate_removal,
    queries.near_duplicate_components,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_report_matches_duckdb(spark, corpus, query):
    expected = run_duckdb(corpus, build_duckdb_sql(query.__name__))

    assert_same_rows(query(spark, corpus).toArrow(), expected)
