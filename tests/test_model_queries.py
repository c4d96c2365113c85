"""Tests for the GBT queries: rows are compared exactly, predictions by held-out accuracy."""

import logging
from logging.handlers import BufferingHandler
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    USABLE_REQUESTS_SQL,
    LeastSquares,
    linear_model_train_test,
    serving_model_train_test,
    split_train_test,
    table,
    validate_request_body,
)
from tests.support import (
    assert_same_rows,
    index_rows_by,
    distance_baseline_rmse,
    rmse,
    collect_rows,
    run_duckdb_sql,
    submit_queries,
)
from tripclock.models.evaluation import evaluate
from tripclock.models.features import BASIC_FEATURES, SERVED_FEATURES, held_out_rows
from tripclock.models.store import ModelStore
from tripclock.operators.cleaning import filter_model_ready
from tripclock.plans.shared_sql import (
    BUCKET_SQL,
    CLEAN_DELIVERIES_SQL,
    CLEAN_TRIPS_SQL,
    IMPUTED_TRIPS_SQL,
    IS_CLEAN_SQL,
    IS_PLAUSIBLE_SQL,
    MODEL_READY_TRIPS_SQL,
    SIDE_SQL,
)
from tripclock.schemas import REQUEST_FIELDS
from tripclock.sources.inputs import read_raw_trips

QUERY_NAMES = (
    "gbt_scaled_predictions",
    "gbt_learning_curve",
    "model_comparison",
    "retrain_on_drift",
    "live_service_run",
    "gbt_tuning",
    "etl_train_run",
    "gbt_predictions",
    "retrain_and_promote",
    "serve_request_bodies",
    "score_request_stream",
    "prediction_log_append",
    "score_requests",
    "score_trips",
    "shadow_scoring",
    "error_by_segment",
    "gbt_feature_importance",
    "model_export",
    "duration_intervals",
    "distance_outliers",
    "linear_predictions",
    "table_profile",
)


@pytest.fixture(scope="module")
def heard():
    logger = logging.getLogger("tripclock")
    handler = BufferingHandler(10_000)
    original_level = logger.level
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    yield handler.buffer
    logger.removeHandler(handler)
    logger.setLevel(original_level)


@pytest.fixture(scope="module")
def results(spark, medium_dir, heard):
    return submit_queries(spark, medium_dir, QUERY_NAMES)


@pytest.fixture(scope="module")
def reported(results, heard):
    """Return a function that looks up the args of captured log records by message prefix."""
    return lambda prefix: [
        record.args for record in heard if record.msg.startswith(prefix)
    ]


@pytest.fixture(scope="module")
def served(results) -> pd.DataFrame:
    """Return the served model's predictions on its test set."""
    return results["gbt_predictions"].result().to_pandas()


def assert_same_rows_ignoring_columns(result, expected, *ignored_columns: str) -> None:
    actual = result.drop_columns(list(ignored_columns))
    assert_same_rows(actual, expected.select(actual.column_names))


def assert_determined_by_features(
    df: pd.DataFrame, features, prediction_col: str
) -> None:
    assert np.isfinite(df[prediction_col]).all()
    assert df.groupby(list(features))[prediction_col].nunique().max() == 1


def assert_plausible_predictions(
    df: pd.DataFrame, prediction_col: str, training: pd.DataFrame
) -> None:
    scored, reference = (
        frame[frame.trip_distance.between(1, 10)] for frame in (df, training)
    )
    assert scored[prediction_col].corr(scored.trip_distance) >= 0.7
    assert scored[prediction_col].mean() == pytest.approx(
        reference.duration_minutes.mean(), rel=0.25
    )


def test_served_model_beats_linear_baseline_on_test_set(served, medium_dir):
    training, test = serving_model_train_test(medium_dir)
    inputs = served.drop(columns="prediction")
    assert_same_rows(inputs.to_dict("records"), test[inputs.columns].to_dict("records"))
    assert_determined_by_features(served, SERVED_FEATURES, "prediction")
    assert rmse(served.duration_minutes, served.prediction) < distance_baseline_rmse(
        training, test
    )


def test_scaled_model_beats_linear_baseline_on_test_set(results, medium_dir):
    sql = f"SELECT *, {SIDE_SQL} AS side FROM {IMPUTED_TRIPS_SQL} WHERE {IS_CLEAN_SQL}"
    result = results["gbt_scaled_predictions"].result()
    assert_same_rows_ignoring_columns(
        result, run_duckdb_sql(medium_dir, f"{sql} AND side = 'test'"), "prediction"
    )
    predictions = result.to_pandas()
    assert_determined_by_features(predictions, BASIC_FEATURES, "prediction")
    model_rmse = rmse(predictions.duration_minutes, predictions.prediction)
    assert model_rmse < distance_baseline_rmse(
        *split_train_test(table(medium_dir, sql))
    )


def test_etl_train_run_reports_row_counts_and_metrics(results, served, medium_dir):
    training, test = serving_model_train_test(medium_dir)
    silver_rows = run_duckdb_sql(medium_dir, CLEAN_TRIPS_SQL).num_rows
    model_rmse = rmse(served.duration_minutes, served.prediction)
    expected = {
        "bronze_rows": run_duckdb_sql(medium_dir, "FROM bronze_trips").num_rows,
        "silver_rows": silver_rows,
        "serving_rows": min(silver_rows, 50_000),
        "train_rows": len(training),
        "test_rows": len(test),
        "rmse": model_rmse,
        "r2": 1 - model_rmse**2 / test.duration_minutes.var(ddof=0),
    }
    assert_same_rows(results["etl_train_run"].result(), [expected])


def test_segment_errors_match_served_model(results, served):
    segments = results["error_by_segment"].result().to_pandas()
    overall_rmse = rmse(served.duration_minutes, served.prediction)
    assert set(segments.dimension) == {"pickuphour", "dayof_week", "pickup_zone_id"}
    for _, group in segments.groupby("dimension"):
        assert group.test_rows.sum() == len(served)
        assert np.average(group.rmse**2, weights=group.test_rows) == pytest.approx(
            overall_rmse**2
        )
    for hour_stats in segments[segments.dimension == "pickuphour"].itertuples():
        rows = served[served.pickuphour == hour_stats.segment]
        assert hour_stats.avg_actual == pytest.approx(rows.duration_minutes.mean())
        assert hour_stats.avg_predicted == pytest.approx(rows.prediction.mean())


def test_distance_has_highest_feature_importance(results, medium_dir):
    ranked = (
        results["gbt_feature_importance"]
        .result()
        .to_pandas()
        .sort_values("importance_rank")
    )
    assert sorted(ranked.feature) == sorted(SERVED_FEATURES)
    assert ranked.feature.iloc[0] == "trip_distance"
    assert ranked.importance.is_monotonic_decreasing and ranked.importance.min() >= 0
    assert ranked.importance.sum() == pytest.approx(1)
    assert set(ranked.train_rows) == {len(serving_model_train_test(medium_dir)[0])}


def test_model_comparison_matches_learning_curve(results, medium_dir):
    training, test = linear_model_train_test(medium_dir)
    models = index_rows_by("model", results["model_comparison"].result())
    baseline = {"model": "linear", "train_rows": len(training)} | LeastSquares(
        training
    ).score(test)
    assert_same_rows([models["linear"]], [baseline])
    assert models["boosted"]["rmse"] < baseline["rmse"]

    curve = results["gbt_learning_curve"].result().to_pandas().sort_values("rounds")
    assert list(curve.rounds) == list(range(1, 101))
    assert set(zip(curve.train_rows, curve.test_rows)) == {(len(training), len(test))}
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.test_rmse.iloc[-1] == pytest.approx(
        models["boosted"]["rmse"], rel=0.01
    )


def test_tuning_selects_lowest_validation_rmse(results, medium_dir):
    trips = table(
        medium_dir, f"SELECT *, {BUCKET_SQL} AS bucket FROM {MODEL_READY_TRIPS_SQL}"
    )
    training = trips[trips.bucket < 60]
    test = trips[trips.bucket >= 80]
    grid = results["gbt_tuning"].result().to_pandas().sort_values("validation_rmse")
    assert set(zip(grid.max_depth, grid.rounds)) == {
        (d, n) for d in (3, 5) for n in (10, 20, 40)
    }
    split_sizes = len(training), len(trips) - len(training) - len(test), len(test)
    assert set(zip(grid.train_rows, grid.validation_rows, grid.test_rows)) == {
        split_sizes
    }
    assert list(grid.chosen) == list(grid.test_rmse.notna()) == [True] + [False] * 5
    assert grid.test_rmse.iloc[0] < distance_baseline_rmse(training, test)


def test_better_model_is_served_after_retraining(results, medium_dir):
    old_training, _ = linear_model_train_test(medium_dir)
    sql = f"SELECT *, {SIDE_SQL} AS side FROM {CLEAN_DELIVERIES_SQL} WHERE {IS_PLAUSIBLE_SQL}"
    new_training, test = split_train_test(table(medium_dir, sql))
    models = index_rows_by("model", results["retrain_and_promote"].result())
    for name, training in (
        ("current", old_training),
        ("candidate", pd.concat([old_training, new_training])),
    ):
        assert (models[name]["train_rows"], models[name]["test_rows"]) == (
            len(training),
            len(test),
        )
        assert models[name]["rmse"] < distance_baseline_rmse(training, test)
    promoted = models["candidate"]["rmse"] < models["current"]["rmse"]
    assert (models["candidate"]["served"], models["current"]["served"]) == (
        promoted,
        not promoted,
    )


def test_delivered_trips_are_scored(results, medium_dir):
    sql = f"""SELECT * REPLACE (coalesce(payment_type, 1) AS payment_type)
        FROM {CLEAN_DELIVERIES_SQL} WHERE isfinite(trip_distance) AND passenger_count IS NOT NULL"""
    result = results["score_trips"].result()
    assert_same_rows_ignoring_columns(
        result, run_duckdb_sql(medium_dir, sql), "predicted_duration"
    )
    scored = result.to_pandas()
    model_rmse = rmse(scored.duration_minutes, scored.predicted_duration)
    assert model_rmse < distance_baseline_rmse(
        serving_model_train_test(medium_dir)[0], scored
    )


def test_usable_requests_are_scored(results, medium_dir):
    result = results["score_requests"].result()
    added_columns = ("predicted_duration", "estimated_duration")
    expected = run_duckdb_sql(
        medium_dir, f"SELECT *, 'v1.0' AS model_version FROM ({USABLE_REQUESTS_SQL})"
    )
    assert_same_rows_ignoring_columns(result, expected, *added_columns)
    scored = result.to_pandas()
    assert_determined_by_features(scored, REQUEST_FIELDS, "predicted_duration")
    assert_plausible_predictions(
        scored, "predicted_duration", serving_model_train_test(medium_dir)[0]
    )
    assert list(scored.estimated_duration) == [
        round(p, 2) for p in scored.predicted_duration
    ]


def test_stream_scoring_matches_batch_scoring(results):
    stream_result = results["score_request_stream"].result()
    batch_result = results["score_requests"].result()
    assert_same_rows_ignoring_columns(stream_result, batch_result, "requested_at")


def test_log_append_preserves_history_and_continues_id_sequence(results, medium_dir):
    log = sorted(
        collect_rows(results["prediction_log_append"].result()),
        key=lambda row: row["id"],
    )
    history = collect_rows(
        run_duckdb_sql(medium_dir, "SELECT *, NULL AS request_id FROM eta_predictions")
    )
    old_rows = log[: len(history)]
    new_rows = log[len(history) :]
    assert_same_rows(old_rows, history)
    sorted_requests = table(
        medium_dir, f"{USABLE_REQUESTS_SQL} ORDER BY requested_at, request_id"
    )
    expected = list(enumerate(sorted_requests.request_id, old_rows[-1]["id"] + 1))
    assert [(row["id"], row["request_id"]) for row in new_rows] == expected
    assert (
        min(row["logged_at"] for row in new_rows) > sorted_requests.requested_at.max()
    )


def test_every_request_gets_a_response(results, medium_dir):
    expected = []
    for raw_request in collect_rows(
        run_duckdb_sql(medium_dir, "FROM eta_request_bodies")
    ):
        fields = validate_request_body(raw_request["body"])
        response = {
            "request_id": raw_request["request_id"],
            "status": 422 if fields["error"] else 200,
        }
        expected.append(response | {"trip_distance": fields["trip_distance"]})
    result = results["serve_request_bodies"].result()
    assert_same_rows(result.drop_columns("estimated_duration"), expected)
    responses = result.to_pandas()
    assert (responses.estimated_duration.notna() == (responses.status == 200)).all()
    assert_plausible_predictions(
        responses, "estimated_duration", serving_model_train_test(medium_dir)[0]
    )


def test_shadow_models_score_each_request_once(results, medium_dir):
    training, _ = linear_model_train_test(medium_dir)
    requests = table(medium_dir, f"SELECT DISTINCT * FROM ({USABLE_REQUESTS_SQL})")
    linear_predictions = LeastSquares(training).predict(requests)
    expected = requests[["request_id", "trip_distance"]].assign(
        linear_prediction=linear_predictions
    )
    result = results["shadow_scoring"].result()
    assert_same_rows(
        result.drop_columns("boosted_prediction"), expected.to_dict("records")
    )
    assert_plausible_predictions(result.to_pandas(), "boosted_prediction", training)


def test_drift_replay_checks_both_feeds_in_both_batches(results):
    findings = results["retrain_on_drift"].result().to_pandas()
    assert findings.groupby(["batch", "feed"]).size().to_dict() == {
        (batch, feed): signal_count
        for batch in (0, 1)
        for feed, signal_count in (("trips", 4), ("requests", 3))
    }
    assert (findings.drifted == (findings.ks_distance > findings.threshold)).all()
    promoted = findings.action == "promoted"
    assert (promoted == (findings.candidate_rmse < findings.current_rmse)).all()
    assert (promoted == (findings.served_version != findings.checked_version)).all()


def test_tuned_model_is_saved_with_hyperparameters_and_features(
    spark, results, medium_dir
):
    [best_trial] = [
        row for row in collect_rows(results["gbt_tuning"].result()) if row["chosen"]
    ]
    model_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob("*/models")
    [model] = [
        store.load()
        for store in (ModelStore(spark, str(model_dir)) for model_dir in model_dirs)
        if "validation_rmse" in store.entry(store.served)["metrics"]
    ]
    assert (
        model.features == BASIC_FEATURES
        and model.settings["max_depth"] == best_trial["max_depth"]
    )
    assert (
        model.settings["trees"]
        == model.pipeline.stages[-1].getNumTrees
        == best_trial["rounds"]
    )
    test = held_out_rows(filter_model_ready(read_raw_trips(spark, medium_dir)))
    assert evaluate(model.predict(test)).rmse == pytest.approx(best_trial["test_rmse"])


def test_linear_model_metrics_are_logged(reported, medium_dir):
    training, test = linear_model_train_test(medium_dir)
    ols = LeastSquares(training)
    [(training_r2,)], [metrics] = reported("Training R2"), reported("Linear model")
    assert training_r2 == pytest.approx(ols.score(training)["r2"])
    assert {name: metrics[name] for name in ols.score(test)} == pytest.approx(
        ols.score(test)
    )


def test_distance_quartiles_and_table_previews_are_logged(reported, medium_dir):
    distances = table(medium_dir, CLEAN_TRIPS_SQL).trip_distance
    [(box_stats,)] = reported("Distances")
    quartiles = distances[np.isfinite(distances)].quantile([0.25, 0.5, 0.75])
    assert [box_stats.q1, box_stats.median, box_stats.q3] == pytest.approx(
        list(quartiles)
    )
    line_counts = {
        name: len(preview.splitlines()) for name, preview in reported("Five rows")
    }
    assert line_counts == {"bronze_trips": 5, "trip_deliveries": 5}


def test_exported_model_predictions_match_served_model(results, medium_dir):
    result = results["model_export"].result()
    requests = run_duckdb_sql(
        medium_dir, f"SELECT DISTINCT * FROM ({USABLE_REQUESTS_SQL})"
    )
    assert_same_rows_ignoring_columns(
        result, requests, "served_prediction", "prediction"
    )
    assert result["prediction"].equals(result["served_prediction"])
    assert_plausible_predictions(
        result.to_pandas(), "prediction", serving_model_train_test(medium_dir)[0]
    )


def test_intervals_have_90_percent_coverage_per_distance_bin(
    results, served, reported, medium_dir
):
    intervals = results["duration_intervals"].result().to_pandas()
    assert_same_rows(
        intervals[served.columns].to_dict("records"), served.to_dict("records")
    )
    low = intervals.duration_low
    high = intervals.duration_high
    assert low.min() > 0 and intervals.prediction.between(low, high).all()
    is_covered = intervals.duration_minutes.between(low, high)
    distance_bins = np.digitize(intervals.trip_distance, [2, 5])
    assert is_covered.groupby(distance_bins).mean().between(0.85, 0.95).all()
    baseline_interval = serving_model_train_test(medium_dir)[
        0
    ].duration_minutes.quantile([0.05, 0.95])
    assert (high - low).mean() <= 0.6 * np.ptp(baseline_interval)
    metrics = {"coverage": is_covered.mean(), "mean_width": (high - low).mean()}
    assert reported("Ranges") == [pytest.approx(metrics)]


def test_live_report_includes_initial_and_streamed_rows(results, medium_dir):
    sql = f"""
    SELECT pickuphour, count(duration_minutes) AS trips, avg(duration_minutes) AS avg_duration,
        count(id) AS old_calls, count(request_id) AS new_calls,
        avg(predicted_duration) FILTER (isfinite(predicted_duration)) AS avg_old_predicted
    FROM ({CLEAN_TRIPS_SQL} UNION ALL BY NAME {CLEAN_DELIVERIES_SQL}
        UNION ALL BY NAME FROM eta_predictions UNION ALL BY NAME ({USABLE_REQUESTS_SQL}))
    GROUP BY 1"""
    result = results["live_service_run"].result()
    assert_same_rows_ignoring_columns(
        result, run_duckdb_sql(medium_dir, sql), "avg_new_predicted"
    )
    predictions_by_hour = (
        results["score_requests"]
        .result()
        .to_pandas()
        .groupby("pickuphour")
        .predicted_duration
    )
    live_means = result.to_pandas().set_index("pickuphour").avg_new_predicted.dropna()
    assert live_means.to_dict() == pytest.approx(predictions_by_hour.mean().to_dict())
