"""Tests for the serving samples when the number of clean trips exceeds their row limit."""

from collections import Counter

import pytest

from tests.support import assert_same_rows, collect_rows, run_duckdb_sql, submit_queries
from tripclock.catalog import get_equivalent_sql
from tripclock.plans.shared_sql import CLEAN_TRIPS_SQL
from tripclock.plans.silver import SERVING_ROWS

QUERIES_WITH_SQL = ("serving_sample", "serving_copy_reports")


@pytest.fixture(scope="module")
def results(spark, large_dir):
    return submit_queries(
        spark, large_dir, (*QUERIES_WITH_SQL, "serving_sample_stratified")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_earliest_trips_sample_matches_equivalent_sql(name, results, large_dir):
    assert_same_rows(
        results[name].result(), run_duckdb_sql(large_dir, get_equivalent_sql(name))
    )


def test_stratified_sample_is_representative(results, large_dir):
    sample = results["serving_sample_stratified"].result()
    population = run_duckdb_sql(large_dir, CLEAN_TRIPS_SQL).select(sample.column_names)
    sample_counts, population_counts = (
        Counter(tuple(row.values()) for row in collect_rows(rows))
        for rows in (sample, population)
    )
    assert sample_counts.total() == SERVING_ROWS and sample_counts <= population_counts

    def summarize_strata(rows):
        groups = rows.to_pandas().groupby(["pickuphour", "payment_type"], dropna=False)
        return groups.duration_minutes.agg(["size", "mean", "std"])

    population_stats = summarize_strata(population)
    sample_stats = summarize_strata(sample).reindex(
        population_stats.index, fill_value=0
    )
    assert (
        abs(
            sample_stats["size"]
            - population_stats["size"] * SERVING_ROWS / population.num_rows
        )
        < 1
    ).all()
    z_scores = (
        abs(sample_stats["mean"] - population_stats["mean"])
        / population_stats["std"]
        * sample_stats["size"] ** 0.5
    )
    assert z_scores[sample_stats["size"] >= 100].max() <= 6
