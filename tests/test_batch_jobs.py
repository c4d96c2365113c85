"""Tests for the validation, outputs and reports of the ingest, silver and exploration jobs."""

import pytest

from tests.made_up import (
    INF,
    NAN,
    to_dataframe,
    write_parquet_file,
    make_edge_case_trips,
    make_trip,
    make_valid_trips,
)
from tests.support import (
    assert_same_rows,
    index_rows_by,
    list_parquet_files,
    collect_rows,
    stopped_before_commit,
    sorted_column_values,
)
from tripclock.errors import MissingInputError, SchemaError, TripclockError
from tripclock.models.features import BASIC_FEATURES
from tripclock.models.store import ModelStore
from tripclock.plans.analytics import publish_reports
from tripclock.plans.exploration import explore_silver
from tripclock.plans.full_run import ingest_and_train
from tripclock.plans.ingest import ingest_layouts, ingest_trips
from tripclock.plans.silver import build_imputed_silver, build_silver, quarantine_trips
from tripclock.plans.training_data import build_training_table, split_trips
from tripclock.schemas import PICKUP, TRIPS
from tripclock.sources.inputs import read_trips
from tripclock.sources.tables import Table, read_table


def test_ingest_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        ingest_trips(spark, f"{tmp_path}/nowhere", f"{tmp_path}/bronze")


def test_ingest_reports_all_schema_errors_before_writing(spark, tmp_path):
    trips = to_dataframe(spark, [make_trip()]).drop("fare_amount")
    trips.withColumn(PICKUP, trips[PICKUP].cast("string")).write.parquet(
        f"{tmp_path}/raw"
    )
    with pytest.raises(
        SchemaError, match=f"{PICKUP} is string.*fare_amount is missing"
    ):
        ingest_trips(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze")
    assert not (tmp_path / "bronze").exists()


def test_ingest_rejects_schemas_with_conflicting_types(spark, tmp_path):
    trips = to_dataframe(spark, [make_trip()])
    trips.withColumn("vendor_id", trips.vendor_id.cast("string")).write.parquet(
        f"{tmp_path}/new"
    )
    source_paths = [
        write_parquet_file(tmp_path / "old", [make_trip()]),
        f"{tmp_path}/new",
    ]
    with pytest.raises(
        SchemaError, match="vendor_id is bigint in one layout and string"
    ):
        ingest_layouts(spark, source_paths, f"{tmp_path}/bronze")


def test_duplicate_rows_get_the_same_generated_trip_id(spark, tmp_path):
    raw_path = write_parquet_file(
        tmp_path, [make_trip(), make_trip(), make_trip(seconds=601)], TRIPS[1:]
    )
    ids = sorted_column_values("trip_id", read_trips(spark, raw_path))
    assert (len(ids), len(set(ids))) == (3, 2)


def test_builds_silver_and_serving_tables_and_publishes_reports(spark, tmp_path):
    trips = make_valid_trips(30)
    bronze_path = write_parquet_file(
        tmp_path / "bronze", [*trips, make_trip(99, seconds=5)]
    )
    silver_path = f"{tmp_path}/silver"
    serving_path = f"{tmp_path}/serving"
    for _ in range(2):
        report = build_silver(
            spark, bronze_path, silver_path, serving_path, serving_rows=7
        )
        assert report == {"silver_rows": 30, "serving_rows": 7}
    assert (
        spark.read.parquet(silver_path).count(),
        spark.read.parquet(serving_path).count(),
    ) == (30, 7)
    earliest_trips = sorted(trips, key=lambda row: row[PICKUP])[:7]
    assert_same_rows(
        read_table(spark, serving_path).select(TRIPS.names), earliest_trips
    )

    publish_reports(spark, serving_path, f"{tmp_path}/reports")
    reports = read_table(spark, f"{tmp_path}/reports").toPandas()
    assert reports.groupby("report").total_trips.sum().to_dict() == {
        "hour": 7,
        "payment": 7,
    }


def test_every_row_is_written_to_silver_or_quarantine(spark, tmp_path):
    output_paths = f"{tmp_path}/silver", f"{tmp_path}/quarantine"
    quarantine_trips(
        spark,
        write_parquet_file(tmp_path / "bronze", make_edge_case_trips()),
        *output_paths,
    )
    silver_df, quarantine_df = (
        read_table(spark, path).select(TRIPS.names) for path in output_paths
    )
    assert_same_rows(silver_df.union(quarantine_df), make_edge_case_trips())


def test_imputed_silver_report_and_exploration_charts(spark, tmp_path):
    dirty_trips = [
        make_trip(91, tip_amount=NAN),
        make_trip(91, tip_amount=None),
        make_trip(92, fare_amount=-3.0),
    ]
    bronze_path = write_parquet_file(
        tmp_path / "bronze", make_valid_trips(40) + dirty_trips
    )
    silver_path = f"{tmp_path}/silver"
    report = build_imputed_silver(spark, bronze_path, silver_path)
    assert report["bronze_rows"] == 43
    assert report["missing_values"] == dict.fromkeys(TRIPS.names, 0) | {"tip_amount": 2}
    assert [row["value_count"] for row in report["summary"]] == [42] * 6

    anomalies = explore_silver(spark, silver_path, f"{tmp_path}/report")
    assert (anomalies["rows_in"], anomalies["rows_removed"]) == (42, 1)

    def read_chart(name: str) -> list[dict]:
        return collect_rows(read_table(spark, f"{tmp_path}/report/{name}"))

    for name in (
        "duration_histogram",
        "distance_duration_grid",
        "duration_box_by_hour",
    ):
        assert sum(row["trips"] for row in read_chart(name)) == 41
    box_plot_counts = {row["column_name"]: row["trips"] for row in read_chart("boxes")}
    assert box_plot_counts == {"duration_minutes": 41, "trip_distance": 41}
    assert (len(read_chart("duration_density")), len(read_chart("correlations"))) == (
        200,
        25,
    )


def test_summary_and_charts_exclude_trips_with_infinite_passenger_count(
    spark, tmp_path
):
    valid_trips = [make_trip(n, seconds=300 * n) for n in (1, 2, 3)]
    non_finite_trip = make_trip(
        4, seconds=6000, trip_distance=50.0, passenger_count=INF
    )
    silver_path = f"{tmp_path}/silver"
    build_imputed_silver(
        spark,
        write_parquet_file(tmp_path / "bronze", [*valid_trips, non_finite_trip]),
        silver_path,
        summary=False,
    )
    anomalies = explore_silver(spark, silver_path, f"{tmp_path}/report")
    assert (anomalies["rows_in"], anomalies["rows_removed"]) == (4, 1)

    def read_chart(name: str, *columns: str) -> set[tuple]:
        return set(
            read_table(spark, f"{tmp_path}/report/{name}").select(*columns).collect()
        )

    assert read_chart("summary", "value_count", "mean", "max_value") == {
        (3, 10.0, 15.0),
        (3, 12.0, 12.0),
        (3, 2.5, 2.5),
    }
    assert read_chart("boxes", "trips", "median") == {(3, 10.0), (3, 2.5)}
    assert read_chart("duration_box_by_hour", "trips", "q1", "q3") == {(3, 7.5, 12.5)}
    assert read_chart("distance_duration_grid", "duration_from", "trips") == {
        (5, 1),
        (10, 1),
        (15, 1),
    }
    assert max(read_chart("duration_histogram", "bin_end", "trips")) == (15.0, 1)
    assert max(read_chart("duration_density", "duration_minutes")) == (15.0,)
    assert read_chart("correlations", "pair_count") == {(3,)}


def test_training_tables_record_feature_names_and_row_counts(spark, tmp_path):
    incomplete_trips = [
        make_trip(91, passenger_count=None),
        make_trip(92, trip_distance=NAN),
        make_trip(93, vendor_id=None),
    ]
    trips_path = write_parquet_file(
        tmp_path / "trips", make_valid_trips(20) + incomplete_trips
    )
    report = build_training_table(spark, trips_path, f"{tmp_path}/training")
    assert (report["rows"], report["dropped_rows"]) == (21, 2)
    features_field = Table(spark, f"{tmp_path}/training").schema["features"]
    assert features_field.metadata["feature_names"] == list(BASIC_FEATURES)

    row_counts = split_trips(spark, trips_path, f"{tmp_path}/split")
    split_labels = [
        row["side"]
        for row in index_rows_by(
            "trip_id", read_table(spark, f"{tmp_path}/split")
        ).values()
    ]
    assert len(split_labels) == 23
    assert row_counts == {
        "train_rows": split_labels.count("train"),
        "test_rows": split_labels.count("test"),
    }


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path):
    source_path = write_parquet_file(
        tmp_path / "raw", make_valid_trips(60) + make_edge_case_trips()
    )
    root = f"{tmp_path}/root"
    with stopped_before_commit(f"{root}/silver"):
        ingest_and_train(spark, source_path, root, "may")
    assert ModelStore(spark, f"{root}/models").served is None
    bronze_files = list_parquet_files(f"{root}/bronze")

    report = ingest_and_train(spark, source_path, root, "may")
    assert report["bronze_rows"] == 60 + len(make_edge_case_trips())
    assert 60 < report["train_rows"] + report["test_rows"] < report["silver_rows"]
    assert (
        ModelStore(spark, f"{root}/models").entry("v1.0")["metrics"]["rmse"]
        == report["rmse"]
    )
    output_files = list_parquet_files(root)
    assert ingest_and_train(spark, source_path, root, "may") == report
    assert bronze_files < output_files == list_parquet_files(root)
    with pytest.raises(TripclockError, match="was started on"):
        ingest_and_train(spark, f"{tmp_path}/other", root, "may")
