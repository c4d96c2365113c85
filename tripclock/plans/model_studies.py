"""GBT model analysis: linear model comparison, tuning, feature importance and error by segment."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from tripclock.models.boosted import (
    SCALED_TREES,
    SERVED_TREES,
    Boosting,
    aggregate_trip_cells,
)
from tripclock.models.evaluation import Score, squared_error
from tripclock.models.features import (
    BASIC_FEATURES,
    TEST,
    TRAIN,
    VALIDATION,
    side,
    training_rows,
)
from tripclock.models.intervals import RangeModel, evaluate_intervals
from tripclock.models.linear import Line, regression_moments
from tripclock.models.model import DurationModel
from tripclock.models.store import ModelStore
from tripclock.operators.cleaning import clean_trips, filter_model_ready
from tripclock.plans.training import fit_served_trees, served_model_examples
from tripclock.schemas import DURATION
from tripclock.session import (
    reliable_checkpoint,
    new_workspace_path,
    run_concurrently,
    create_small_df,
)
from tripclock.sources.inputs import RawTablePaths, read_raw_trips, read_trips

log = logging.getLogger(__name__)

CURVE_TREES = 100
TUNING_DEPTHS = (3, 5)
TUNING_TREES = (10, 20, 40)
SEGMENTS = ("pickuphour", "dayof_week", "pickup_zone_id")


def tune_trees(
    spark: SparkSession, trips_path: str, model_path: str, *, serve: bool = True
) -> dict:
    """Grid-search depth and tree count on a validation split, then test and save the best model.

    A smaller ensemble is a prefix of a larger one, so one fit per depth gives every candidate's
    RMSE. Ties are broken by fewer trees, then lower depth.
    """
    trips_df = filter_model_ready(read_trips(spark, trips_path))
    train, validation, test = aggregate_trip_cells(
        trips_df, BASIC_FEATURES, side(validation=True), [TRAIN, VALIDATION, TEST]
    )

    def fit_model(depth: int, num_trees: int = max(TUNING_TREES)) -> DurationModel:
        return train.fit(Boosting(BASIC_FEATURES, trees=num_trees, max_depth=depth))

    models_by_depth = dict(
        zip(TUNING_DEPTHS, run_concurrently(spark, fit_model, TUNING_DEPTHS))
    )
    curves = {
        depth: validation.rmse_by_tree(model)
        for depth, model in models_by_depth.items()
    }
    grid_rmse = {
        (n, depth): curves[depth][n - 1]
        for n in TUNING_TREES
        for depth in TUNING_DEPTHS
    }
    num_trees, depth = min(
        grid_rmse, key=lambda params: (grid_rmse[params] or 0.0, params)
    )

    best_model = (
        models_by_depth[depth]
        if num_trees == max(TUNING_TREES)
        else fit_model(depth, num_trees)
    )
    metrics = {
        "train_rows": train.size,
        "validation_rows": validation.size,
        "test_rows": test.size,
        "validation_rmse": grid_rmse[num_trees, depth],
        "test_rmse": test.score(best_model).rmse,
    }
    store = ModelStore(spark, model_path)
    store.save(
        replace(best_model, version=store.next_version(), metrics=metrics), serve=serve
    )
    candidates = [
        {
            "max_depth": d,
            "trees": n,
            "validation_rmse": rmse,
            "chosen": (n, d) == (num_trees, depth),
        }
        for (n, d), rmse in grid_rmse.items()
    ]
    return metrics | {"candidates": candidates}


def gbt_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of six GBT configurations and the test RMSE of the best one."""
    result = tune_trees(
        spark, RawTablePaths(data_dir).trips, f"{new_workspace_path(spark)}/models"
    )
    split_sizes = [result[f"{split}_rows"] for split in (TRAIN, VALIDATION, TEST)]

    def build_row(
        max_depth: int, trees: int, validation_rmse: float | None, chosen: bool
    ) -> tuple:
        test_rmse = result["test_rmse"] if chosen else None
        return max_depth, trees, *split_sizes, validation_rmse, chosen, test_rmse

    rows = [build_row(**candidate) for candidate in result["candidates"]]
    ddl = """max_depth int, rounds int, train_rows long, validation_rows long, test_rows long,
        validation_rmse double, chosen boolean, test_rmse double"""
    return create_small_df(spark, rows, ddl)


def gbt_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test RMSE after each of 100 boosting rounds to show where error plateaus."""
    trips_df = filter_model_ready(read_raw_trips(spark, data_dir))
    train, test = aggregate_trip_cells(trips_df, BASIC_FEATURES, side(), [TRAIN, TEST])
    model = train.fit(Boosting(BASIC_FEATURES, trees=CURVE_TREES))
    rmse_pairs = zip(
        *run_concurrently(spark, lambda split: split.rmse_by_tree(model), [train, test])
    )
    rows = [
        (num_trees, train.size, test.size, *rmse)
        for num_trees, rmse in enumerate(rmse_pairs, 1)
    ]
    ddl = "rounds int, train_rows long, test_rows long, train_rmse double, test_rmse double"
    return create_small_df(spark, rows, ddl)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test RMSE and R2 of the linear model and a 100-tree GBT on the same split."""
    trips_df = filter_model_ready(read_raw_trips(spark, data_dir))
    train, test = aggregate_trip_cells(trips_df, BASIC_FEATURES, side(), [TRAIN, TEST])
    linear_score = gbt_score = Score(test.size)
    if train.size:
        split_moments = regression_moments(trips_df, side())
        linear_model = Line.fit(split_moments[TRAIN])
        log.info(
            "Training R2 of the linear model: %s",
            linear_model.score(split_moments[TRAIN]).r2,
        )
        linear_score = linear_model.score(split_moments.get(TEST))
        gbt_score = test.score(train.fit(SCALED_TREES))
    rows = [("linear", train.size, *linear_score), ("boosted", train.size, *gbt_score)]
    ddl = "model string, train_rows long, test_rows long, rmse double, r2 double"
    return create_small_df(spark, rows, ddl)


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the served model's six features by importance."""
    train_df = training_rows(
        served_model_examples(clean_trips(read_raw_trips(spark, data_dir)))
    )
    [train] = aggregate_trip_cells(train_df, SERVED_TREES.features, lit(TRAIN), [TRAIN])
    importances = train.importances(train.fit(SERVED_TREES))
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, train.size, importances[name], rank)
        for rank, name in enumerate(ranking, 1)
    ]
    ddl = "feature string, train_rows long, importance double, importance_rank int"
    return create_small_df(spark, rows, ddl)


def duration_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's prediction and 90% interval per test trip, and log the coverage."""
    trips_df = read_raw_trips(spark, data_dir)
    model, test_df = fit_served_trees(trips_df)
    interval_model = RangeModel.fit(
        model, training_rows(served_model_examples(clean_trips(trips_df)))
    )
    columns = (
        "trip_id",
        *model.features,
        DURATION,
        "duration_low",
        "prediction",
        "duration_high",
    )
    predictions_df = reliable_checkpoint(
        interval_model.predict(test_df).select(*columns)
    )
    log.info("Ranges on held-out trips: %s", evaluate_intervals(predictions_df))
    return predictions_df


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's test error per pickup hour, weekday and pickup zone."""
    model, test_df = fit_served_trees(read_raw_trips(spark, data_dir))
    segment_cols = [col(name).cast("long") for name in SEGMENTS]
    avg_actual = avg(DURATION)
    avg_predicted = avg("prediction")
    # Clamp RMSE to at least the absolute bias; rounding can put it lower when all errors are equal.
    rmse = greatest(sqrt(avg(squared_error())), F.abs(avg_actual - avg_predicted))
    return (
        model.predict(test_df)
        .select(DURATION, "prediction", *segment_cols)
        .unpivot([DURATION, "prediction"], SEGMENTS, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("test_rows"),
            avg_actual.alias("avg_actual"),
            avg_predicted.alias("avg_predicted"),
            rmse.alias("rmse"),
        )
    )
