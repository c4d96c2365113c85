"""Tests that aggregating trips into cells preserves the boosted trees and their error metrics."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand

from tests.made_up import (
    INF,
    to_dataframe,
    make_edge_case_trips,
    make_trip,
    make_valid_trips,
)
from tests.support import distance_baseline_rmse, rmse, sorted_column_values
from tripclock.errors import MissingInputError, TrainingError
from tripclock.models.boosted import (
    MAX_BINS,
    Boosting,
    fit_boosted,
    choose_fit_partitions,
    aggregate_trip_cells,
)
from tripclock.models.evaluation import evaluate
from tripclock.models.features import (
    BASIC_FEATURES,
    TEST,
    TRAIN,
    held_out_rows,
    side,
    training_rows,
)
from tripclock.operators.cleaning import clean_trips, filter_model_ready
from tripclock.plans.training import train_scaled_model, train_served_model
from tripclock.schemas import DURATION

SMALL_BOOSTING_CONFIG = Boosting(BASIC_FEATURES, trees=2, max_depth=3)


@pytest.fixture(scope="module")
def trips(spark):
    valid_trips = make_valid_trips(600)
    same_distance_trips = [
        row | {"trip_distance": valid_trips[0]["trip_distance"]}
        for row in valid_trips[:200]
    ]
    same_feature_trips = [make_trip(n, seconds=500 + n) for n in range(400)]
    return filter_model_ready(
        to_dataframe(
            spark,
            valid_trips
            + same_distance_trips
            + same_feature_trips
            + make_edge_case_trips(),
        )
    )


@pytest.fixture(scope="module")
def cells(trips):
    return aggregate_trip_cells(trips, BASIC_FEATURES, side(), [TRAIN, TEST])


@pytest.fixture(scope="module")
def model(cells):
    return cells[0].fit(SMALL_BOOSTING_CONFIG)


def test_model_distinguishes_very_short_distances(spark):
    miles = 0.01 + 0.05 * rand(1)
    trips = spark.range(14_000, numPartitions=2).select(
        col("id").alias("trip_id"),
        miles.alias("trip_distance"),
        *(lit(1).alias(name) for name in BASIC_FEATURES[1:]),
    )
    trips = trips.withColumn(
        DURATION, F.round(1 + 200 * col("trip_distance") + rand(2), 2)
    )
    model = fit_boosted(training_rows(trips), Boosting(BASIC_FEATURES))
    train_df = training_rows(trips).toPandas()
    test_df = model.predict(held_out_rows(trips)).toPandas()
    assert len(train_df) > 10_000
    assert rmse(
        test_df.duration_minutes, test_df.prediction
    ) <= 1.1 * distance_baseline_rmse(train_df, test_df)


def test_large_and_infinite_distances_get_distinct_finite_predictions(spark):
    duration_by_distance = {2.5: 10, 1500.0: 20, 3000.0: 30, INF: 40}
    rows = [
        make_trip(trip_distance=miles, seconds=60 * minutes)
        for miles, minutes in duration_by_distance.items()
    ]
    trips = clean_trips(to_dataframe(spark, rows))
    predictions = (
        fit_boosted(trips, SMALL_BOOSTING_CONFIG)
        .predict(trips)
        .select("trip_distance", "prediction")
    )
    assert dict(predictions.collect()) == pytest.approx(duration_by_distance)


def test_fit_partitions_scale_with_cell_and_core_counts():
    assert [
        choose_fit_partitions(cell_count, 8)
        for cell_count in (1, 100_000, 10**6, 10**9)
    ] == [1, 4, 8, 500]
    assert choose_fit_partitions(20_000_000, 4000) == 800


def test_fit_on_cells_matches_fit_on_rows(trips, cells, model):
    train_cells, _ = cells
    assert train_cells.count < train_cells.size - 300
    assembler = VectorAssembler(inputCols=list(BASIC_FEATURES), outputCol="features")
    features_df = assembler.transform(training_rows(trips)).coalesce(1)
    regressor = GBTRegressor(labelCol=DURATION, maxBins=MAX_BINS)
    reference_model = (
        regressor.setMaxIter(SMALL_BOOSTING_CONFIG.trees)
        .setMaxDepth(SMALL_BOOSTING_CONFIG.max_depth)
        .fit(features_df)
    )
    predictions = model.predict(reference_model.transform(features_df), "pooled")
    assert (
        predictions.agg(
            F.max(F.abs(predictions.pooled - predictions.prediction))
        ).first()[0]
        < 1e-9
    )


def test_metrics_on_cells_match_metrics_on_rows(trips, cells, model):
    _, test_cells = cells
    row_metrics = evaluate(model.predict(held_out_rows(trips)))
    assert test_cells.score(model) == pytest.approx(row_metrics)
    assert test_cells.rmse_by_tree(model)[-1] == pytest.approx(row_metrics.rmse)


def test_scaling_from_cells_matches_standard_scaler_on_training_rows(
    trips, cells, model
):
    scaled_model = cells[0].fit(
        Boosting(BASIC_FEATURES, trees=1, max_depth=1, standardise=True)
    )
    unscaled_df, scaled_df = (
        PipelineModel(fitted.pipeline.stages[:-1]).transform(trips)
        for fitted in (model, scaled_model)
    )
    scaler = StandardScaler(withMean=True, inputCol="_features", outputCol="z")
    expected = (
        scaler.fit(training_rows(unscaled_df))
        .transform(unscaled_df)
        .select("z")
        .collect()
    )
    assert np.allclose(scaled_df.select("_features").collect(), expected, atol=1e-9)


def test_feature_importance_is_fraction_of_error_reduction(spark):
    # The first stump removes all the variance due to distance (9). The second fits a fifth of the
    # passenger count effect (variance 1), which removes 1 - 0.8 ** 2 of that variance.
    rows = [
        make_trip(
            trip_distance=miles,
            passenger_count=passengers,
            seconds=360 * miles + 120 * passengers,
        )
        for miles in (1.0, 2.0)
        for passengers in (1, 2)
    ]
    trips = filter_model_ready(to_dataframe(spark, rows))
    [train_cells] = aggregate_trip_cells(trips, BASIC_FEATURES, lit(TRAIN), [TRAIN])
    importances = train_cells.importances(
        train_cells.fit(Boosting(BASIC_FEATURES, trees=2, max_depth=1))
    )
    assert list(importances.values()) == pytest.approx([9 / 9.36, 0.36 / 9.36, 0, 0, 0])


def test_identical_trips_produce_constant_model(spark):
    trips = filter_model_ready(to_dataframe(spark, [make_trip()] * 3))
    [train_cells] = aggregate_trip_cells(trips, BASIC_FEATURES, lit(TRAIN), [TRAIN])
    model = train_cells.fit(Boosting(BASIC_FEATURES, trees=2, standardise=True))
    assert sorted_column_values("prediction", model.predict(trips)) == [10.0] * 3
    assert set(train_cells.importances(model).values()) == {0.0}


def test_training_raises_on_missing_or_empty_input(spark, tmp_path):
    for train in (train_served_model, train_scaled_model):
        with pytest.raises(MissingInputError):
            train(spark, f"{tmp_path}/silver", f"{tmp_path}/models")
    with pytest.raises(TrainingError, match="no training rows"):
        fit_boosted(filter_model_ready(to_dataframe(spark, [])), SMALL_BOOSTING_CONFIG)
