"""Tests that every query with a SQL equivalent matches DuckDB's result for that SQL."""

import pytest

from tests.support import assert_same_rows, run_duckdb_sql, submit_queries
from tripclock.catalog import QUERIES, get_equivalent_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return submit_queries(spark, data_dir, QUERIES_WITH_SQL)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(name, results, data_dir):
    actual = results[name].result()
    expected = run_duckdb_sql(data_dir, get_equivalent_sql(name))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
