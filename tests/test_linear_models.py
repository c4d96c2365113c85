"""Tests that linear models solved from moments match row-level least squares."""

import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tests.brute_force import LeastSquares, linear_model_train_test, table
from tests.made_up import to_dataframe, make_trip, make_valid_trips, write_tables
from tests.support import assert_same_rows, index_rows_by, submit_queries
from tripclock.models.features import BASIC_FEATURES, held_out_rows, training_rows
from tripclock.models.linear import fit_linear
from tripclock.operators.cleaning import filter_model_ready
from tripclock.plans.linear_models import linear_fit
from tripclock.plans.shared_sql import (
    BUCKET_SQL,
    MODEL_READY_TRIPS_SQL,
    PICKUP_MONTH_SQL,
)

QUERY_NAMES = (
    "linear_fit",
    "linear_predictions",
    "linear_cross_validation",
    "monthly_backtest",
)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return submit_queries(spark, data_dir, QUERY_NAMES)


def test_weights_match_least_squares(results, data_dir):
    train_df, _ = linear_model_train_test(data_dir)
    reference_model = LeastSquares(train_df)
    stddevs = train_df[list(BASIC_FEATURES)].std()
    expected = pd.DataFrame(
        {
            "term": [*BASIC_FEATURES, "intercept"],
            "raw_weight": [*reference_model.weights, reference_model.intercept],
            "scaled_weight": [
                *(reference_model.weights * stddevs),
                train_df.duration_minutes.mean(),
            ],
            "train_rows": len(train_df),
            "train_r2": reference_model.score(train_df)["r2"],
        }
    )
    assert_same_rows(results["linear_fit"].result(), expected.to_dict("records"))


def test_held_out_predictions_match_least_squares(results, data_dir):
    train_df, test_df = linear_model_train_test(data_dir)
    predictions = LeastSquares(train_df).predict(test_df)
    expected = test_df[["trip_id", "trip_distance", "duration_minutes"]].assign(
        prediction=predictions, residual=test_df.duration_minutes - predictions
    )
    assert_same_rows(
        results["linear_predictions"].result(), expected.to_dict("records")
    )


def test_cross_validation_trains_on_remaining_folds(results, data_dir):
    trips = table(
        data_dir, f"SELECT *, {BUCKET_SQL} // 20 AS fold FROM {MODEL_READY_TRIPS_SQL}"
    )
    expected = []
    for fold, test_df in trips.groupby("fold"):
        train_df = trips[trips.fold != fold]
        metrics = LeastSquares(train_df).score(test_df)
        expected.append({"fold": fold, "train_rows": len(train_df)} | metrics)
    assert_same_rows(results["linear_cross_validation"].result(), expected)


def test_monthly_backtest_trains_on_prior_months(results, data_dir):
    trips = table(
        data_dir, f"SELECT *, {PICKUP_MONTH_SQL} AS start FROM {MODEL_READY_TRIPS_SQL}"
    )
    expected = []
    for month_start, test_df in trips.groupby("start"):
        train_df = trips[trips.start < month_start]
        if len(train_df) >= 100:
            metrics = LeastSquares(train_df).score(test_df)
            expected.append(
                {"test_month": month_start, "train_rows": len(train_df)} | metrics
            )
    assert_same_rows(results["monthly_backtest"].result(), expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert not any(
        future.result().num_rows
        for future in submit_queries(spark, empty_dir, QUERY_NAMES).values()
    )


def test_constant_and_collinear_features(spark, tmp_path):
    trips = [
        make_trip(
            n, trip_distance=float(n), passenger_count=2 * n, seconds=120 + 180 * n
        )
        for n in range(1, 30)
    ]
    terms = index_rows_by(
        "term", linear_fit(spark, write_tables(tmp_path, bronze_trips=trips))
    )
    weights = {term: row["raw_weight"] for term, row in terms.items()}
    assert weights["pickuphour"] == weights["dayof_week"] == weights["month"] == 0
    assert weights["trip_distance"] + 2 * weights["passenger_count"] == pytest.approx(3)
    assert weights["intercept"] == pytest.approx(2)
    assert terms["intercept"]["train_r2"] == pytest.approx(1)


def test_metrics_match_spark_ml(spark):
    trips = filter_model_ready(to_dataframe(spark, make_valid_trips(400)))
    features_df = VectorAssembler(
        inputCols=list(BASIC_FEATURES), outputCol="features"
    ).transform(trips)
    reference_model = LinearRegression(labelCol="duration_minutes").fit(
        training_rows(features_df)
    )
    test_summary = reference_model.evaluate(held_out_rows(features_df))
    metrics = fit_linear(trips).metrics
    assert metrics["train_r2"] == pytest.approx(reference_model.summary.r2)
    assert metrics["rmse"] == pytest.approx(test_summary.rootMeanSquaredError)
    assert metrics["r2"] == pytest.approx(test_summary.r2)
