"""Train, evaluate and promote the gradient-boosted tree (GBT) models."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripclock.functions.numbers import is_finite
from tripclock.models.boosted import (
    SCALED_TREES,
    SERVED_TREES,
    Boosting,
    fit_boosted,
    aggregate_trip_cells,
)
from tripclock.models.features import (
    BASIC_FEATURES,
    SERVED_FEATURES,
    TEST,
    TRAIN,
    held_out_rows,
    side,
    training_rows,
)
from tripclock.models.model import FIRST_VERSION, DurationModel
from tripclock.models.promotion import promote_if_better, refit
from tripclock.models.store import ModelStore
from tripclock.operators.cleaning import (
    clean_trips,
    drop_incomplete_rows,
    imputed_trips,
    is_clean,
    filter_model_ready,
)
from tripclock.operators.requests import with_default_payment
from tripclock.schemas import DURATION, require_columns
from tripclock.session import new_workspace_path, run_concurrently, create_small_df
from tripclock.sources.inputs import read_raw_deliveries, read_raw_trips, read_trips
from tripclock.sources.tables import Table, read_table

log = logging.getLogger(__name__)


def train_served_model(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    *,
    version: str = FIRST_VERSION,
) -> dict:
    """Train, evaluate and serve a 10-tree GBT model using silver rows with no missing values."""
    silver = _read_silver(spark, silver_path)
    return _train_and_serve(
        served_model_examples(silver), SERVED_TREES, model_path, version
    ).metrics


def train_scaled_model(
    spark: SparkSession,
    silver_path: str,
    model_path: str,
    *,
    version: str = FIRST_VERSION,
    trees: int = SCALED_TREES.trees,
) -> dict:
    """Train, evaluate and serve a GBT (default 100 trees) on five standardised silver features."""
    silver = _read_silver(spark, silver_path)
    settings = replace(SCALED_TREES, trees=trees)
    return _train_and_serve(
        _scaled_model_examples(silver), settings, model_path, version
    ).metrics


def retrain_model(
    spark: SparkSession, earlier_trips_path: str, new_trips_path: str, model_path: str
) -> dict:
    """Retrain the served model on historical and new trips; promote it if better on new trips."""
    store = ModelStore(spark, model_path)
    current = store.load()
    historical_trips = retraining_examples(read_trips(spark, earlier_trips_path))
    new_trips = retraining_examples(read_trips(spark, new_trips_path))
    return _run_champion_challenger(
        store, current, refit(current, historical_trips.union(new_trips)), new_trips
    )


def served_model_examples(silver: DataFrame) -> DataFrame:
    """Return complete silver rows with a positive duration, to train and test the served model."""
    return drop_incomplete_rows(silver.filter(col(DURATION) > 0))


def retraining_examples(trips: DataFrame) -> DataFrame:
    """Normalize model-ready trips from any trip schema to one with every model's features."""
    model_ready = with_default_payment(filter_model_ready(trips))
    features = (col(name).cast("double") for name in SERVED_FEATURES)
    return model_ready.select("trip_id", DURATION, *features)


def fit_served_trees(trips: DataFrame) -> tuple[DurationModel, DataFrame]:
    """Fit the same model as ``train_served_model`` from raw trips; return it and its test set."""
    examples = served_model_examples(clean_trips(trips))
    return fit_boosted(training_rows(examples), SERVED_TREES), held_out_rows(examples)


def gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the served model on production silver, reload it, and return its test predictions."""
    workspace = new_workspace_path(spark)
    silver_path = f"{workspace}/silver"
    model_path = f"{workspace}/models"
    Table(spark, silver_path).replace(clean_trips(read_raw_trips(spark, data_dir)))
    examples = served_model_examples(_read_silver(spark, silver_path))
    return _test_predictions(
        examples, _train_and_serve(examples, SERVED_TREES, model_path)
    )


def gbt_scaled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 100-tree model on imputed silver, reload it, and return its test predictions."""
    workspace = new_workspace_path(spark)
    silver_path = f"{workspace}/silver"
    model_path = f"{workspace}/models"
    Table(spark, silver_path).replace(imputed_trips(read_raw_trips(spark, data_dir)))
    examples = _scaled_model_examples(_read_silver(spark, silver_path))
    return _test_predictions(
        examples, _train_and_serve(examples, SCALED_TREES, model_path)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 10-tree models trained with and without the deliveries; report which is served."""
    historical_trips = retraining_examples(read_raw_trips(spark, data_dir))
    new_trips = retraining_examples(read_raw_deliveries(spark, data_dir))

    def fit(trips: DataFrame) -> DurationModel:
        return fit_boosted(training_rows(trips), Boosting(BASIC_FEATURES))

    current, candidate = run_concurrently(
        spark, fit, [historical_trips, historical_trips.union(new_trips)]
    )
    store = ModelStore(spark, f"{new_workspace_path(spark)}/models")
    store.save(current)
    results = _run_champion_challenger(store, current, candidate, new_trips)
    rows = [
        (
            role,
            result["train_rows"],
            result["new_test_rows"],
            result["new_rmse"],
            result["served"],
        )
        for role, result in results.items()
    ]
    ddl = "model string, train_rows long, test_rows long, rmse double, served boolean"
    return create_small_df(spark, rows, ddl)


def _run_champion_challenger(
    store: ModelStore,
    current: DurationModel,
    candidate: DurationModel,
    new_trips: DataFrame,
) -> dict:
    models = zip(
        ("current", "candidate"),
        promote_if_better(store, current, candidate, new_trips),
    )
    return {
        role: {"version": model.version, "served": model.version == store.served}
        | model.metrics
        for role, model in models
    }


def _read_silver(spark: SparkSession, path: str) -> DataFrame:
    silver = read_table(spark, path)
    require_columns(
        silver, path, numbers=("trip_id", DURATION, "fare_amount", *SERVED_FEATURES)
    )
    return silver


def _scaled_model_examples(silver: DataFrame) -> DataFrame:
    return silver.filter(
        is_clean() & is_finite("trip_distance") & is_finite("passenger_count")
    )


def _train_and_serve(
    examples: DataFrame,
    settings: Boosting,
    model_path: str,
    version: str = FIRST_VERSION,
) -> DurationModel:
    """Train, evaluate and save a model, then return it as reloaded from the store."""
    train_set, test_set = aggregate_trip_cells(
        examples, settings.features, side(), [TRAIN, TEST]
    )
    model = train_set.fit(settings)
    score = test_set.score(model)
    metrics = model.metrics | {
        "test_rows": score.rows,
        "rmse": score.rmse,
        "r2": score.r2,
    }
    store = ModelStore(examples.sparkSession, model_path)
    saved = store.save(
        replace(model, version=version, metrics=metrics), check_on=test_set.pooled
    )
    log.info("Model %s: %s", version, metrics)
    return saved


def _test_predictions(examples: DataFrame, model: DurationModel) -> DataFrame:
    return model.predict(
        held_out_rows(examples).select("trip_id", *model.features, DURATION)
    )
