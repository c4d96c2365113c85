"""Tests that job output is fully visible to downstream jobs, streams and plain Parquet readers."""

import pytest

from tests.made_up import (
    make_delivery,
    write_parquet_file,
    make_prediction_log_row,
    make_constant_pace_model,
    make_request,
    make_trip,
    make_valid_trips,
)
from tests.support import (
    list_parquet_files,
    stopped_before_commit,
    sorted_column_values,
)
from tripclock.errors import TripclockError
from tripclock.models.store import ModelStore
from tripclock.plans.accuracy import measure_predictions
from tripclock.plans.incremental import start_monthly_silver
from tripclock.plans.ingest import ingest_trips
from tripclock.plans.scoring import score_request_table
from tripclock.plans.silver import build_silver
from tripclock.schemas import DELIVERIES, LINKS, PREDICTIONS, REQUESTS
from tripclock.streaming.live import run_service
from tripclock.streaming.reports import start_hourly_report, start_prediction_monitor
from tripclock.streaming.sinks import create_report_session
from tripclock.streaming.trips import start_silver_stream


@pytest.fixture
def score(spark, tmp_path):
    """Return a function that scores a named batch of requests into the ``log`` directory."""
    ModelStore(spark, f"{tmp_path}/models").save(make_constant_pace_model(3))

    def score_batch(batch_name: str, batch_size: int) -> str:
        requests_path = write_parquet_file(
            tmp_path / batch_name,
            [make_request(n) for n in range(batch_size)],
            REQUESTS,
        )
        score_request_table(
            spark, requests_path, f"{tmp_path}/models", f"{tmp_path}/log", batch_name
        )
        return f"{tmp_path}/log"

    return score_batch


def test_monitor_reads_prediction_log_incrementally(spark, tmp_path, score):
    report_path = f"{tmp_path}/report"
    for batch_name, batch_size, cumulative_count in (
        ("first", 7, 7),
        ("second", 5, 12),
    ):
        log_path = score(batch_name, batch_size)
        start_prediction_monitor(
            spark, log_path, report_path, f"{tmp_path}/at"
        ).awaitTermination()
        # Each prediction is counted in four sliding windows.
        assert (
            sum(sorted_column_values("calls", spark.read.parquet(report_path)))
            == 4 * cumulative_count
        )


def test_hourly_stream_reads_bronze_but_rejects_restart_after_overwrite(
    spark, tmp_path
):
    source_path = write_parquet_file(tmp_path / "raw", make_valid_trips(25))
    bronze_path = f"{tmp_path}/bronze"
    output_paths = f"{tmp_path}/report", f"{tmp_path}/at"
    for _ in range(2):
        ingest_trips(spark, source_path, bronze_path)
    start_hourly_report(spark, bronze_path, *output_paths).awaitTermination()
    assert (
        sum(sorted_column_values("total_trips", spark.read.parquet(output_paths[0])))
        == 25
    )
    ingest_trips(spark, source_path, bronze_path)
    with pytest.raises(TripclockError, match="was rewritten"):
        start_hourly_report(spark, bronze_path, *output_paths)


@pytest.mark.parametrize("monthly", [False, True], ids=["plain", "by month"])
def test_stream_appends_to_silver_written_by_batch_job(spark, tmp_path, monthly):
    bronze_path = write_parquet_file(tmp_path / "bronze", make_valid_trips(10))
    silver_path = f"{tmp_path}/silver"
    if monthly:
        start_monthly_silver(spark, bronze_path, silver_path)
    else:
        build_silver(spark, bronze_path, silver_path, f"{tmp_path}/serving")
    incoming_rows = [
        make_delivery(row, 1)
        for row in (make_trip(11), make_trip(12), make_trip(13, seconds=5))
    ]
    landing_path = write_parquet_file(tmp_path / "inbox", incoming_rows, DELIVERIES)
    start_silver_stream(
        spark, landing_path, silver_path, f"{tmp_path}/at"
    ).awaitTermination()
    assert sorted(row.trip_id for row in spark.read.parquet(silver_path).collect()) == [
        *range(1, 13)
    ]


def test_scoring_appends_to_existing_plain_parquet_log(spark, tmp_path, score):
    files_before = list_parquet_files(
        write_parquet_file(
            tmp_path / "log",
            [make_prediction_log_row(3), make_prediction_log_row(40)],
            PREDICTIONS,
        )
    )
    log_path = score("first", 2)
    assert sorted_column_values("id", spark.read.parquet(log_path)) == [3, 40, 41, 42]
    assert files_before < list_parquet_files(log_path)


def test_scoring_rejects_log_where_spark_metadata_would_hide_appends(tmp_path, score):
    write_parquet_file(tmp_path / "log", [make_prediction_log_row()], PREDICTIONS)
    (tmp_path / "log" / "_spark_metadata").mkdir()
    with pytest.raises(TripclockError, match="would be hidden"):
        score("first", 1)


def test_logged_predictions_are_evaluated_against_latest_trip_delivery(
    spark, tmp_path, score
):
    trips_by_day = {
        1: [make_trip(7), make_trip(8)],
        2: [make_trip(7, seconds=300), make_trip(7), make_trip(8, fare_amount=-1.0)],
    }
    deliveries = [
        make_delivery(row, day) for day, rows in trips_by_day.items() for row in rows
    ]
    links = [
        {"prediction_id": prediction_id, "trip_id": trip_id}
        for prediction_id, trip_id in ((1, 7), (1, 7), (2, 8))
    ]
    input_paths = write_parquet_file(
        tmp_path / "links", links, LINKS
    ), write_parquet_file(tmp_path / "in", deliveries, DELIVERIES)
    measure_predictions(
        spark, score("first", 3), *input_paths, f"{tmp_path}/each", f"{tmp_path}/report"
    )
    errors_df = spark.read.parquet(f"{tmp_path}/each")
    assert errors_df.select(
        "id", "trip_id", "prediction", "actual", "error"
    ).collect() == [(1, 7, 7.5, 7.5, 0.0)]
    [report] = spark.read.parquet(f"{tmp_path}/report").collect()
    assert (report.calls, report.linked_calls, report.measured_calls, report.r2) == (
        3,
        2,
        1,
        None,
    )


def test_service_resumes_after_failure_and_processes_new_data(spark, tmp_path):
    root, deliveries_path, requests_path = (
        f"{tmp_path}/{name}" for name in ("root", "trips", "requests")
    )
    service_args = (
        spark,
        write_parquet_file(tmp_path / "raw", make_valid_trips(20)),
        deliveries_path,
        requests_path,
        root,
    )

    def write_inputs(record_id: int) -> None:
        write_parquet_file(
            deliveries_path, [make_delivery(make_trip(record_id), 1)], DELIVERIES
        )
        write_parquet_file(requests_path, [make_request(record_id)] * 2, REQUESTS)

    write_parquet_file(f"{root}/log", [make_prediction_log_row()], PREDICTIONS)
    write_inputs(100)
    with stopped_before_commit(f"{root}/log"):
        run_service(*service_args)
    write_inputs(101)
    run_service(*service_args)
    row_counts = [
        spark.read.parquet(f"{root}/{name}").count()
        for name in ("bronze", "silver", "log")
    ]
    report = (
        spark.read.parquet(f"{root}/report")
        .groupBy()
        .sum("trips", "old_calls", "new_calls")
    )
    assert (row_counts, report.first()) == ([20, 22, 5], (22, 1, 4))


def test_report_session_inherits_config_and_is_isolated(spark, many_partitions):
    original_conf = spark.conf.getAll
    report_session = create_report_session(spark)
    assert report_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    report_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert spark.conf.getAll == original_conf
