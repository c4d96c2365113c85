"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import is_within_rank_tolerance, table
from tests.support import (
    assert_same_rows,
    index_rows_by,
    collect_rows,
    run_duckdb_sql,
    submit_queries,
)
from tripclock.functions.numbers import is_floating
from tripclock.operators.quantiles import QUARTILES
from tripclock.plans.analytics import ZONE_QUANTILES
from tripclock.plans.shared_sql import CLEAN_TRIPS_SQL
from tripclock.schemas import TRIPS

QUERY_NAMES = (
    "summary_approx",
    "duration_quantiles_by_zone_approx",
    "column_cardinality_approx",
    "trip_sample",
    "serving_sample_stratified",
)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return submit_queries(spark, data_dir, QUERY_NAMES)


@pytest.fixture(scope="module")
def clean(data_dir):
    return table(data_dir, CLEAN_TRIPS_SQL)


def test_approx_summary_is_exact_except_for_quartiles(results, clean):
    summary = index_rows_by("column_name", results["summary_approx"].result())
    assert len(summary) == 7
    for name, row in summary.items():
        values = clean[name][np.isfinite(clean[name])]
        assert row["value_count"] == len(values)
        if values.empty:
            assert set(row.values()) == {name, 0, None}
            continue
        exact_stats = [
            row[stat] for stat in ("mean", "stddev", "min_value", "max_value")
        ]
        assert exact_stats == pytest.approx(
            list(values.agg(["mean", "std", "min", "max"])), rel=1e-9
        )
        assert all(
            is_within_rank_tolerance(values, row[q], prob, 0.001)
            for q, prob in QUARTILES.items()
        )


def test_zone_quantiles_are_within_rank_tolerance(results, clean):
    groups = clean.fillna({"pickup_zone_id": -1}).groupby(
        ["pickup_zone_id", "pickuphour"]
    )
    rows = collect_rows(results["duration_quantiles_by_zone_approx"].result())
    assert len(rows) == groups.ngroups
    durations = {key: values.to_numpy() for key, values in groups.duration_minutes}
    for row in rows:
        values = durations[row["pickup_zone_id"] or -1, row["pickuphour"]]
        assert row["trips"] == len(values)
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p95"]
        assert all(
            is_within_rank_tolerance(values, row[q], prob, 0.01)
            for q, prob in ZONE_QUANTILES.items()
        )


def test_cardinalities_are_within_five_percent(results, data_dir):
    estimates = index_rows_by(
        "column_name", results["column_cardinality_approx"].result()
    )
    assert list(estimates) == TRIPS.names
    for field in TRIPS:
        value_expr = (
            f"if(isnan({field.name}), NULL, {field.name})"
            if is_floating(field)
            else field.name
        )
        sql = f"SELECT count({value_expr}) AS n, count(DISTINCT {value_expr}) AS kinds FROM bronze_trips"
        [expected], actual = (
            collect_rows(run_duckdb_sql(data_dir, sql)),
            estimates[field.name],
        )
        assert actual["value_count"] == expected["n"]
        assert actual["distinct_estimate"] == pytest.approx(expected["kinds"], rel=0.05)


def test_sample_keeps_all_rows_for_half_of_trip_ids(results, clean, data_dir):
    sample = results["trip_sample"].result()
    sampled_ids = set(sample["trip_id"].to_pylist())
    all_rows = collect_rows(
        run_duckdb_sql(data_dir, CLEAN_TRIPS_SQL).select(sample.column_names)
    )
    assert_same_rows(sample, [row for row in all_rows if row["trip_id"] in sampled_ids])
    for group_key in (np.zeros(len(clean)), "pickuphour", "month", "payment_type"):
        for _, ids in clean.groupby(group_key, dropna=False).trip_id:
            assert abs(
                len(sampled_ids & set(ids)) - ids.nunique() / 2
            ) <= 3 * math.sqrt(ids.nunique())


def test_stratified_sample_keeps_all_rows_of_small_input(results, data_dir):
    sample = results["serving_sample_stratified"].result()
    population = run_duckdb_sql(data_dir, CLEAN_TRIPS_SQL).select(sample.column_names)
    actual, expected = (
        Counter(tuple(row.values()) for row in collect_rows(rows))
        for rows in (sample, population)
    )
    assert actual == expected
