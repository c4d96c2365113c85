"""Linear duration models and simple baselines. Each query's fits share one scan of the trips."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    make_date,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from tripclock.errors import TrainingError
from tripclock.models.features import BASIC_FEATURES, TEST, TRAIN, fold, side
from tripclock.models.linear import Line, fit_linear, regression_moments, score_from_sse
from tripclock.models.store import ModelStore
from tripclock.operators.cleaning import filter_model_ready
from tripclock.operators.moments import merge_moments
from tripclock.plans.shared_sql import MODEL_READY_TRIPS_SQL
from tripclock.schemas import DURATION, PICKUP
from tripclock.session import create_small_df
from tripclock.sources.inputs import read_raw_trips, read_trips

log = logging.getLogger(__name__)

MIN_BACKTEST_HISTORY = 100
_SCORES = "train_rows long, test_rows long, rmse double, r2 double"


def train_linear_model(
    spark: SparkSession,
    trips_path: str,
    model_path: str,
    *,
    version: str = "linear",
    serve: bool = False,
) -> dict:
    """Fit, evaluate and save the linear model, promoting it to serving if ``serve`` is set."""
    model = fit_linear(filter_model_ready(read_trips(spark, trips_path)))
    ModelStore(spark, model_path).save(replace(model, version=version), serve=serve)
    return model.metrics


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's raw and standardised coefficients and its training R2."""
    trips_df = filter_model_ready(read_raw_trips(spark, data_dir))
    train_moments = regression_moments(trips_df, side()).get(TRAIN)
    terms = []
    if train_moments:
        model = Line.fit(train_moments)
        score = model.score(train_moments)
        raw_weights = [*model.weights, model.intercept]
        scaled_weights = [
            *(model.weights * train_moments.deviation[:-1]),
            train_moments.mean[-1],
        ]
        names = [*BASIC_FEATURES, "intercept"]
        terms = [
            (*term, score.rows, score.r2)
            for term in zip(names, raw_weights, scaled_weights)
        ]
    ddl = "term string, raw_weight double, scaled_weight double, train_rows long, train_r2 double"
    return create_small_df(spark, terms, ddl)


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's prediction and residual per test trip, and log RMSE and R2."""
    trips_df = filter_model_ready(read_raw_trips(spark, data_dir))
    try:
        model = fit_linear(trips_df)
    except TrainingError:
        predictions_df = trips_df.filter(lit(False)).withColumn("prediction", lit(0.0))
    else:
        log.info("Linear model: %s", model.metrics)
        predictions_df = model.predict(trips_df.filter(side() == TEST))
    residual = (col(DURATION) - col("prediction")).alias("residual")
    return predictions_df.select(
        "trip_id", "trip_distance", DURATION, "prediction", residual
    )


def linear_fit_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on distance per pickup zone; the slope is in minutes per mile."""
    return _fit_distance_regressions(
        filter_model_ready(read_raw_trips(spark, data_dir)), "pickup_zone_id"
    )


def linear_fit_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on distance city-wide, as a baseline for the per-zone regressions."""
    return _fit_distance_regressions(
        filter_model_ready(read_raw_trips(spark, data_dir))
    )


def eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE and R2 for three baseline predictors.

    The baselines are the mean duration, the mean per pickup hour, and a distance-only regression.
    """
    trips_df = filter_model_ready(read_raw_trips(spark, data_dir))
    groups = regression_moments(
        trips_df, struct(side(), "pickuphour"), ["trip_distance"]
    )
    train_by_hour = {
        hour: moments for (split, hour), moments in groups.items() if split == TRAIN
    }
    test_by_hour = {
        hour: moments for (split, hour), moments in groups.items() if split == TEST
    }
    train_moments = merge_moments(train_by_hour.values())
    test_moments = merge_moments(test_by_hour.values())
    sse_by_baseline = {}
    if train_moments and test_moments:
        sse_by_baseline = {
            "mean": Line.flat(train_moments).squared_error(test_moments),
            "hour_mean": sum(
                Line.flat(train_by_hour.get(hour, train_moments)).squared_error(moments)
                for hour, moments in test_by_hour.items()
            ),
            "distance_line": Line.fit(train_moments).squared_error(test_moments),
        }
    scores = [
        (name, *score_from_sse(sse, test_moments))
        for name, sse in sse_by_baseline.items()
    ]
    return create_small_df(
        spark, scores, "predictor string, test_rows long, rmse double, r2 double"
    )


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation to show how the linear model's scores vary across splits."""
    folds = regression_moments(
        filter_model_ready(read_raw_trips(spark, data_dir)), fold()
    )
    scores = []
    for fold_id, test_moments in folds.items():
        train_moments = merge_moments(
            moments for other_id, moments in folds.items() if other_id != fold_id
        )
        if train_moments:
            scores.append(
                (
                    fold_id,
                    train_moments.count,
                    *Line.fit(train_moments).score(test_moments),
                )
            )
    return create_small_df(spark, scores, f"fold int, {_SCORES}")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: score each month with a linear model fit on all prior months."""
    trips_df = filter_model_ready(read_raw_trips(spark, data_dir))
    train_moments, scores = None, []
    for month, moments in regression_moments(
        trips_df, struct(year(PICKUP), "month")
    ).items():
        if train_moments and train_moments.count >= MIN_BACKTEST_HISTORY:
            scores.append(
                (*month, train_moments.count, *Line.fit(train_moments).score(moments))
            )
        train_moments = train_moments + moments if train_moments else moments
    return (
        create_small_df(spark, scores, f"year int, month int, {_SCORES}")
        .select(make_date("year", "month", lit(1)).alias("test_month"), "*")
        .drop("year", "month")
    )


def _fit_distance_regressions(trips_df: DataFrame, *group_cols: str) -> DataFrame:
    x, y = col("trip_distance"), col(DURATION)
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = covar_pop(x, y)
    slope = when(
        x_varies, when(y_varies, try_divide(covariance, var_pop(x))).otherwise(0.0)
    )
    return trips_df.groupBy(*group_cols).agg(
        count("*").alias("trips"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(y_varies, try_divide(slope * covariance, var_pop(y))).alias("r2"),
    )


_LINE_COLUMNS = """count(*) AS trips,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2"""
_POINTS = f"(SELECT *, trip_distance AS x, duration_minutes AS y FROM {MODEL_READY_TRIPS_SQL})"

LINEAR_FIT_BY_ZONE_SQL = (
    f"SELECT pickup_zone_id, {_LINE_COLUMNS} FROM {_POINTS} GROUP BY 1"
)

LINEAR_FIT_1D_SQL = f"SELECT {_LINE_COLUMNS} FROM {_POINTS}"

EVAL_METRICS_SQL = f"""
WITH points AS {_POINTS},
fit AS (SELECT avg(y) AS mean, {_LINE_COLUMNS} FROM points WHERE side = 'train'),
hours AS (SELECT pickuphour, avg(y) AS hour_mean FROM points WHERE side = 'train' GROUP BY 1),
predicted AS (
    SELECT y, unnest(['mean', 'hour_mean', 'distance_line']) AS predictor,
        unnest([NULL, hour_mean, (SELECT intercept FROM fit) + (SELECT slope FROM fit) * x]) AS own
    FROM points LEFT JOIN hours USING (pickuphour)
    WHERE side = 'test' AND (SELECT trips FROM fit) > 0),
errors AS (SELECT *, pow(y - coalesce(own, (SELECT mean FROM fit)), 2) AS squared FROM predicted)
SELECT predictor, count(*) AS test_rows, sqrt(avg(squared)) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - avg(squared) / var_pop(y) END AS r2
FROM errors GROUP BY 1
"""
