"""Tests for retraining triggers and model promotion."""

import pytest

from tests.made_up import (
    make_delivery,
    write_parquet_file,
    make_request,
    make_valid_trips,
)
from tests.support import collect_rows, stopped_before_commit
from tripclock.models.boosted import Boosting, fit_boosted
from tripclock.models.features import BASIC_FEATURES, training_rows
from tripclock.models.store import ModelStore
from tripclock.operators.cleaning import filter_model_ready
from tripclock.plans.training import retrain_model
from tripclock.schemas import DELIVERIES, REQUESTS
from tripclock.sources.tables import read_table
from tripclock.streaming import drift_watch


@pytest.fixture
def history(tmp_path) -> str:
    return write_parquet_file(tmp_path / "history", make_valid_trips(3000))


@pytest.fixture
def models(spark, tmp_path, history) -> str:
    training = training_rows(filter_model_ready(read_table(spark, history)))
    initial_model = fit_boosted(
        training, Boosting(BASIC_FEATURES, trees=2, max_depth=3)
    )
    ModelStore(spark, f"{tmp_path}/models").save(initial_model)
    return f"{tmp_path}/models"


def test_candidate_without_test_trips_is_saved_but_not_served(
    spark, tmp_path, history, models
):
    outcome = retrain_model(
        spark, history, write_parquet_file(tmp_path / "new", [], DELIVERIES), models
    )
    assert (outcome["current"]["served"], outcome["candidate"]["served"]) == (
        True,
        False,
    )
    assert list(ModelStore(spark, models).versions) == ["v1.0", "v2.0"]


@pytest.fixture
def arrive(spark, tmp_path, history, models):
    """Return a function that writes new trips and requests, then runs the drift monitor.

    The function returns the latest batch's drifted signals, action and served version.
    """
    input_dirs = (f"{tmp_path}/deliveries", f"{tmp_path}/requests")
    monitor_dir = f"{tmp_path}/watch"

    def run_monitor(
        trips: list[dict] | None, requests: list[dict], **options
    ) -> tuple[set[str], str, str]:
        if trips is not None:
            write_parquet_file(
                input_dirs[0], [make_delivery(row, 1) for row in trips], DELIVERIES
            )
            write_parquet_file(input_dirs[1], requests, REQUESTS)
        stream = drift_watch.start_drift_watch(
            spark, *input_dirs, history, models, monitor_dir, **options
        )
        stream.awaitTermination()
        findings = collect_rows(read_table(spark, f"{monitor_dir}/findings"))
        latest = max(findings, key=lambda row: row["batch"])
        batch_findings = [row for row in findings if row["batch"] == latest["batch"]]
        drifted = {
            f"{row['feed']}.{row['signal']}" for row in batch_findings if row["drifted"]
        }
        return drifted, latest["action"], latest["served_version"]

    return run_monitor


SLOW_TRIPS = make_valid_trips(1200, first_id=6000, pace=4.5)
LONG_DISTANCE_REQUESTS = [make_request(n, trip_distance=15.0) for n in range(100)]


def test_retraining_on_drift_waits_for_min_new_trips(arrive):
    options = {"min_new_trips": 1200}
    assert arrive(make_valid_trips(400, first_id=5000), [], **options) == (
        set(),
        "none",
        "v1.0",
    )
    deferred = arrive(SLOW_TRIPS[:400], [], **options)
    assert deferred == ({"trips.duration_ratio"}, "waiting for trips", "v1.0")
    drifted, *outcome = arrive(SLOW_TRIPS[400:], LONG_DISTANCE_REQUESTS, **options)
    assert "requests.trip_distance" in drifted and outcome == ["promoted", "v2.0"]
    assert arrive([], LONG_DISTANCE_REQUESTS, **options) == (set(), "none", "v2.0")


def test_drift_retrains_exactly_once_regardless_of_history_size(
    spark, tmp_path, models, arrive
):
    ModelStore(spark, models).add_metrics("v1.0", {"train_rows": 10**12})
    with stopped_before_commit(f"{tmp_path}/watch/findings"):
        arrive(SLOW_TRIPS[:150], [])
    assert ModelStore(spark, models).served == "v2.0"
    assert arrive(None, []) == ({"trips.duration_ratio"}, "promoted", "v2.0")
    assert list(ModelStore(spark, models).versions) == ["v1.0", "v2.0"]


def test_request_drift_is_still_reported_after_candidate_is_rejected(arrive):
    # Trip 1 is in the training split, so the test set is empty and the candidate is not promoted.
    drifted, *outcome = arrive(make_valid_trips(1), LONG_DISTANCE_REQUESTS)
    assert "requests.trip_distance" in drifted and outcome == ["kept current", "v1.0"]
    assert arrive([], LONG_DISTANCE_REQUESTS) == (drifted, "waiting for trips", "v1.0")
