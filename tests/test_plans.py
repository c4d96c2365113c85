"""Tests for the physical plan properties that the reports need in order to scale."""

import re

import pytest

from tripclock.catalog import QUERIES

# Maximum number of shuffles allowed for each query that runs as a single plan.
SHUFFLE_COUNTS = {
    "avg_duration_by_hour": 2,
    "payment_analysis": 1,
    "anomaly_report": 1,
    "missing_values": 1,
    "dedupe": 1,
    "quality_by_vendor_month": 2,
    "distance_duration_grid": 1,
    "duration_by_weekday_hour": 2,
    "route_duration_stats": 2,
    "duration_quantiles_by_zone_approx": 1,
    "column_cardinality_approx": 2,
    "linear_fit_by_zone": 1,
    "trip_sample": 0,
    "rederive_features": 0,
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_scans_once_and_aggregates_before_shuffle(plan_of, name):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(name), re.MULTILINE)
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") <= SHUFFLE_COUNTS[name]
    assert not [op for op in operators if re.search("Python|Pandas|Join|Cartesian", op)]
    if "Exchange" in operators:
        assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")


def test_hourly_report_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("avg_duration_by_hour")
    [read_schema], [pushed_filters] = re.findall(r"ReadSchema: (.*)", plan), re.findall(
        "PushedFilters.*", plan
    )
    assert read_schema.count(":") == 4
    assert "fare_amount" in pushed_filters and "trip_distance" in pushed_filters
