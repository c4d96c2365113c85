"""Edge case tests for the cleaning rules, checked against hand-computed values."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from tests.made_up import (
    INF,
    NAN,
    NOON,
    make_delivery,
    to_dataframe,
    make_edge_case_trips,
    make_trip,
)
from tests.support import (
    assert_same_rows,
    index_rows_by,
    collect_rows,
    sorted_column_values,
)
from tripclock.functions.numbers import rounded_mean
from tripclock.operators.cleaning import (
    clean_trips,
    deduplicate_with_counts,
    derive_features,
    fill_missing,
    imputed_trips,
    plausible_trips,
)
from tripclock.schemas import (
    CALENDAR_COLUMNS,
    DELIVERIES,
    DURATION,
    TRIP_TIMESTAMP_COLUMNS,
)
from tripclock.session import create_small_df


def test_duration_is_wall_clock_minutes_from_timestamps_truncated_to_seconds(spark):
    expected_minutes = {
        (NOON, 61): 1.02,
        (NOON, -30): -0.5,
        (NOON + timedelta(milliseconds=900), 59.2): 1.0,
        (NOON + timedelta(milliseconds=100), 59.8): 0.98,
        (datetime(2024, 3, 10, 1, 30), 7200): 120.0,
        (datetime(1969, 12, 31, 23, 59, 29, 500_000), 60): 1.0,
    }
    trips = [
        make_trip(n, at=pickup, seconds=seconds)
        for n, (pickup, seconds) in enumerate(expected_minutes)
    ]
    rows_by_id = index_rows_by("trip_id", derive_features(to_dataframe(spark, trips)))
    assert [rows_by_id[n][DURATION] for n in range(len(trips))] == list(
        expected_minutes.values()
    )


def test_weeks_begin_on_sunday(spark):
    [row] = collect_rows(
        derive_features(
            to_dataframe(spark, [make_trip(at=datetime(2024, 12, 1, 23, 59))])
        )
    )
    assert [row[name] for name in CALENDAR_COLUMNS] == [23, 1, 12]


def test_tz_aware_timestamps_use_session_time_zone(spark):
    schema = StructType()
    for name in TRIP_TIMESTAMP_COLUMNS:
        schema.add(name, TimestampType())
    [row] = collect_rows(
        derive_features(
            to_dataframe(spark, [make_trip(at=NOON.replace(tzinfo=UTC))], schema)
        )
    )
    assert (row[DURATION], row["pickuphour"]) == (10.0, 8)


def test_cleaning_and_plausibility_filter_boundaries(spark):
    cases = [
        ({"seconds": 0}, False, False),
        ({"seconds": 59}, False, True),
        ({"seconds": 60}, True, True),
        ({"seconds": 14_400}, True, True),
        ({"seconds": 14_401}, False, True),
        ({"fare_amount": 0.0}, False, True),
        ({"fare_amount": None}, False, True),
        ({"fare_amount": NAN}, True, True),
        ({"trip_distance": 0.0}, False, False),
        ({"trip_distance": 200.0}, True, True),
        ({"trip_distance": 200.01}, True, False),
        ({"trip_distance": NAN}, True, False),
        ({"passenger_count": 0}, True, False),
    ]
    trips = to_dataframe(
        spark, [make_trip(n, **overrides) for n, (overrides, *_) in enumerate(cases)]
    )
    for filter_trips, flag_index in ((clean_trips, 1), (plausible_trips, 2)):
        expected_ids = [n for n, case in enumerate(cases) if case[flag_index]]
        assert sorted_column_values("trip_id", filter_trips(trips)) == expected_ids


def test_cleaning_is_idempotent(spark):
    silver_df = clean_trips(to_dataframe(spark, make_edge_case_trips()))
    assert clean_trips(silver_df).columns == silver_df.columns
    assert_same_rows(clean_trips(silver_df), silver_df)


def test_fill_missing_imputes_by_type_regardless_of_column_name(spark):
    ddl = "`a.b` double, `count` int, `the text` string, never float, flag boolean"
    rows = [
        (1.0, 7, " ", None, True),
        (NAN, None, None, NAN, None),
        (INF, 0, "", None, False),
    ]
    filled_df = fill_missing(
        create_small_df(spark, [*rows, (4.0, 1, "x", None, None)], ddl)
    )
    first, second, third, _ = map(tuple, filled_df.collect())
    assert (first, third) == (rows[0], rows[2])
    assert (
        second[:3] == (2.5, -1, "Unknown")
        and math.isnan(second[3])
        and second[4] is None
    )
    assert_same_rows(fill_missing(filled_df), filled_df)


def test_fill_missing_handles_table_without_float_columns(spark):
    assert sorted_column_values(
        "n", fill_missing(create_small_df(spark, [(3,), (None,)], "n int"))
    ) == [-1, 3]


def test_null_passenger_count_is_mean_imputed_if_float_and_dropped_if_integer(spark):
    trips = [
        make_trip(1, passenger_count=None),
        make_trip(2, passenger_count=1),
        make_trip(3, passenger_count=2),
    ]
    deliveries_df = to_dataframe(
        spark, [make_delivery(row, 1) for row in trips], DELIVERIES
    )
    assert sorted_column_values(
        "passenger_count", imputed_trips(to_dataframe(spark, trips))
    ) == [1, 1.5, 2]
    assert sorted_column_values("passenger_count", imputed_trips(deliveries_df)) == [
        1,
        2,
    ]


def test_deduplication_treats_null_and_nan_as_distinct_until_imputed(spark):
    trips = to_dataframe(
        spark,
        [make_trip(tip_amount=tip) for tip in (None, NAN, NAN, 0.0, -0.0, 0.0, 4.0)],
    )
    assert sorted_column_values("copies", deduplicate_with_counts(trips)) == [
        1,
        1,
        2,
        3,
    ]
    assert sorted_column_values("tip_amount", imputed_trips(trips)) == [0.0, 1.0, 4.0]


def test_rounded_mean_rounds_exact_ties_to_even(spark):
    large_count = 10**12
    totals = [
        (1225, 1),
        (1235, 1),
        (115, 1),
        (1225 * large_count + 1, large_count),
        (1235 * large_count - 1, large_count),
    ]
    means = create_small_df(spark, totals, "total long, n long").select(
        rounded_mean(col("total"), col("n"))
    )
    assert [row[0] for row in means.collect()] == [12.2, 12.4, 1.2, 12.3, 12.3]
