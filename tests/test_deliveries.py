"""Tests for delivery loads, merges and report updates under reordering, replay and failure."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.made_up import make_delivery, to_dataframe, make_trip
from tests.support import (
    list_parquet_files,
    stopped_among_renames,
    stopped_before_commit,
    sorted_column_values,
)
from tripclock.errors import SchemaError
from tripclock.plans.incremental import MonthlySilver
from tripclock.plans.stored_reports import StoredReports
from tripclock.schemas import DELIVERIES
from tripclock.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("large_lookups")

MARCH = datetime(2024, 3, 5, 8)
JANUARY = datetime(2025, 1, 1, 9)
BASE_TRIPS = [
    make_trip(1),
    make_trip(1),
    make_trip(2, payment_type=3),
    make_trip(3),
    make_trip(4, at=MARCH, seconds=300),
]
# Day 1 updates trips 1 and 2 and inserts trip 5. Day 2 refunds trip 2 and updates trip 5 with two identical rows.
DELIVERIES_BY_DAY = {
    1: [
        make_trip(1, seconds=1200, payment_type=None),
        make_trip(2, seconds=900),
        make_trip(5, at=JANUARY),
    ],
    2: [make_trip(2, fare_amount=-12.0), *[make_trip(5, at=JANUARY, seconds=1800)] * 2],
}
EXPECTED_CURRENT_TRIPS = [(1, 20.0), (3, 10.0), (4, 5.0), (5, 30.0), (5, 30.0)]


def deliveries(spark, *days: int):
    return to_dataframe(
        spark,
        [make_delivery(row, day) for day in days for row in DELIVERIES_BY_DAY[day]],
        DELIVERIES,
    )


def march_partition_files(silver: MonthlySilver) -> set[Path]:
    return list_parquet_files(f"{silver.table.path}/pickup_month=2024-03-01")


@pytest.fixture
def silver(spark, tmp_path) -> MonthlySilver:
    silver = MonthlySilver(spark, str(tmp_path))
    silver.start(to_dataframe(spark, BASE_TRIPS))
    return silver


def test_each_delivery_is_loaded_exactly_once(spark, tmp_path, silver):
    files_before = list_parquet_files(tmp_path)
    silver.load(deliveries(spark, 2))
    with stopped_before_commit(tmp_path):
        silver.load(deliveries(spark, 1))
    silver = MonthlySilver(spark, str(tmp_path))
    silver.load(deliveries(spark, 1, 2))
    assert sorted_column_values("trip_id", silver.read()) == [
        1,
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        5,
        5,
    ]
    assert silver.loaded_deliveries().count() == 2
    assert files_before < list_parquet_files(tmp_path)
    with pytest.raises(SchemaError, match="airport_fee"):
        silver.load(deliveries(spark, 1).withColumn("airport_fee", lit(1.25)))


@pytest.mark.parametrize(
    "days", [(1, 2, 2), (2, 1)], ids=["in order, twice", "overtaken"]
)
def test_merge_keeps_latest_delivery_per_trip(spark, tmp_path, silver, days):
    [march_file] = march_partition_files(silver)
    for day in days:
        silver.merge(deliveries(spark, day))
    merged_df = read_table(spark, str(tmp_path))
    assert (
        sorted(merged_df.select("trip_id", "duration_minutes").collect())
        == EXPECTED_CURRENT_TRIPS
    )
    assert march_partition_files(silver) == {march_file}


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, silver
):
    with stopped_before_commit(tmp_path):
        silver.merge(deliveries(spark, 1, 2))
    silver = MonthlySilver(spark, str(tmp_path))
    assert sorted_column_values("trip_id", silver.read()) == [1, 1, 2, 3, 4]
    for day in (1, 2):
        silver.merge(deliveries(spark, day))
    assert (
        sorted(silver.read().select("trip_id", "duration_minutes").collect())
        == EXPECTED_CURRENT_TRIPS
    )


def test_merge_rewrites_only_affected_file_in_partition(spark, tmp_path):
    silver = MonthlySilver(spark, str(tmp_path))
    silver.start(
        to_dataframe(spark, [make_trip(n) for n in range(100, 180)]), file_rows=5
    )
    files_before = list_parquet_files(tmp_path)
    correction_df = to_dataframe(
        spark, [make_delivery(make_trip(140, seconds=1200), 1)], DELIVERIES
    )
    with stopped_among_renames(tmp_path, after=1):
        silver.merge(correction_df)
    MonthlySilver(spark, str(tmp_path)).merge(correction_df)
    assert (
        len(files_before) >= 16
        and len(files_before - list_parquet_files(tmp_path)) == 1
    )
    assert sorted_column_values(
        "duration_minutes", spark.read.parquet(str(tmp_path))
    ) == [10.0] * 79 + [20.0]


def test_stored_reports_recover_from_failure_and_ignore_replays(spark, tmp_path):
    reports = StoredReports(spark, str(tmp_path))
    reports.start(to_dataframe(spark, BASE_TRIPS))
    with stopped_before_commit(tmp_path):
        reports.update(deliveries(spark, 2))
    reports = StoredReports(spark, str(tmp_path))
    reports.update(deliveries(spark, 1, 2))
    assert set(reports.read().collect()) == {
        ("hour", 8, 1, 5.0),
        ("hour", 9, 2, 30.0),
        ("hour", 12, 2, 15.0),
        ("payment", None, 1, 20.0),
        ("payment", 1, 4, 18.8),
    }
    reports.start(to_dataframe(spark, [make_trip()]))
    assert set(reports.read().collect()) == {
        ("hour", 12, 1, 10.0),
        ("payment", 1, 1, 10.0),
    }
