"""Score request and trip tables with saved models, and log the predictions."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit, now, when

from tripclock.errors import InvalidRequestError
from tripclock.models.boosted import SERVED_TREES, fit_boosted
from tripclock.models.evaluation import evaluate
from tripclock.models.features import training_rows
from tripclock.models.linear import fit_linear
from tripclock.models.model import DurationModel
from tripclock.models.store import ModelStore, export_model
from tripclock.operators.cleaning import clean_trips, filter_model_ready
from tripclock.operators.requests import (
    is_scorable,
    prepare_scorable_rows,
    validate_bodies,
    with_default_payment,
)
from tripclock.plans.training import fit_served_trees
from tripclock.schemas import DURATION, PREDICTIONS, REQUEST_FIELDS, REQUESTS
from tripclock.session import cached, new_workspace_path, run_concurrently
from tripclock.sources.inputs import (
    RawTablePaths,
    read_raw_requests,
    read_raw_trips,
    read_requests,
    read_trips,
)
from tripclock.sources.prediction_log import (
    AppendResult,
    PredictionLog,
    sort_by_request_time,
)
from tripclock.sources.tables import BatchId, Table, read_table

log = logging.getLogger(__name__)

PREDICTED = "predicted_duration"
# HTTP status codes for successful and invalid requests.
ANSWERED = 200
UNPROCESSABLE = 422


def rounded_prediction() -> Column:
    """Round the prediction half-even to two decimals for the client response."""
    return bround(PREDICTED, 2).alias("estimated_duration")


def score(model: DurationModel, requests: DataFrame) -> DataFrame:
    """Return the scorable requests with the unrounded prediction and the model version."""
    scored = model.predict(prepare_scorable_rows(requests), PREDICTED)
    return scored.withColumn("model_version", lit(model.version))


def log_predictions(
    model: DurationModel,
    requests: DataFrame,
    log_path: str,
    batch: BatchId,
    in_order: bool = False,
) -> AppendResult:
    """Idempotently log a prediction for each scorable request, scanning the input once.

    Ids are assigned in input order, or by request time with ``in_order``, which requires a sort.
    """
    prediction_log = PredictionLog(requests.sparkSession, log_path)
    requests = requests.select(REQUESTS.names)
    append_args = is_scorable(requests), partial(score, model), batch
    if in_order:
        return prediction_log.append(sort_by_request_time(requests), *append_args)
    with cached(requests):
        return prediction_log.append(requests, *append_args)


class Estimator:
    """Loads the served model once and scores single requests, optionally logging predictions."""

    def __init__(
        self, spark: SparkSession, model_path: str, log_path: str | None = None
    ):
        self._spark = spark
        self._log_path = log_path
        self._model = ModelStore(spark, model_path).load()

    def answer(self, request: Mapping[str, object]) -> dict:
        """Return the estimate, the model version and, if logging is on, the log entry's ``id``.

        The request is validated like a raw request body. Raises ``InvalidRequestError`` if invalid.
        """
        request_df = self._spark.range(1, numPartitions=1).select(
            now().alias("requested_at"), lit(json.dumps(dict(request))).alias("body")
        )
        with cached(validate_bodies(request_df)) as validated:
            if error := validated.first()["error"]:
                raise InvalidRequestError(f"The request is invalid: {error}")
            score_fn = partial(score, self._model)
            response = (
                score_fn(validated)
                .select(rounded_prediction(), "model_version")
                .first()
                .asDict()
            )
            if self._log_path:
                prediction_log = PredictionLog(self._spark, self._log_path)
                prediction_log.append(validated, lit(True), score_fn)
                response["id"] = prediction_log.last_id
        return response


def estimate_trip(
    spark: SparkSession,
    model_path: str,
    trip_distance: float,
    passenger_count: int,
    pickuphour: int,
    dayof_week: int,
    month: int,
    *,
    payment_type: int | None = None,
    log_path: str | None = None,
) -> dict:
    """Estimate a trip's duration in minutes with the served model; log to ``log_path`` if set."""
    values = (
        trip_distance,
        passenger_count,
        pickuphour,
        dayof_week,
        month,
        payment_type,
    )
    return Estimator(spark, model_path, log_path).answer(
        dict(zip(REQUEST_FIELDS, values))
    )


def score_request_table(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    log_path: str,
    batch_name: str,
    *,
    in_order: bool = False,
) -> dict:
    """Score a table of requests with the served model and append the predictions to the log.

    Appends are idempotent per ``batch_name``, so a completed or interrupted run is safe to retry.
    With ``in_order``, new ids are assigned by request time.
    """
    model = ModelStore(spark, model_path).load()
    requests = read_requests(spark, requests_path)
    model.require_features(requests)
    report = log_predictions(
        model, requests, log_path, BatchId(batch_name), in_order
    )._asdict()
    log.info("Requests of %s: %s", batch_name, report)
    return report


def import_prediction_log(
    spark: SparkSession, history_path: str, log_path: str
) -> None:
    """Seed the prediction log from a historical log; new ids continue its sequence."""
    PredictionLog(spark, log_path).start_from(read_table(spark, history_path))


def score_trip_table(
    spark: SparkSession, trips_path: str, model_path: str, scored_path: str
) -> dict:
    """Score completed trips with the served model, write them, and report RMSE and R2."""
    model = ModelStore(spark, model_path).load()
    scored = score(model, clean_trips(read_trips(spark, trips_path))).select(
        "trip_id", *REQUEST_FIELDS, DURATION, PREDICTED
    )
    table = Table(spark, scored_path).replace(
        scored, notes={"model_version": model.version}
    )
    metrics = evaluate(table.read(), PREDICTED)._asdict()
    log.info("Model %s on %s: %s", model.version, trips_path, metrics)
    return metrics


def score_model_versions(
    store: ModelStore, versions: list[str], requests: DataFrame
) -> DataFrame:
    """Return the scorable requests with a ``<version>_prediction`` column per model version.

    Each model uses its own stored feature list and raises an error naming any missing features.
    """
    scored = prepare_scorable_rows(requests)
    for model in run_concurrently(requests.sparkSession, store.load, versions):
        scored = model.predict(scored, f"{model.version}_prediction")
    return scored


def score_in_shadow(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    scored_path: str,
    versions: list[str],
) -> None:
    """Write each version's predictions for the distinct requests, bypassing the prediction log."""
    requests = (
        read_requests(spark, requests_path)
        .select("request_id", *REQUEST_FIELDS)
        .distinct()
    )
    scored = score_model_versions(ModelStore(spark, model_path), versions, requests)
    Table(spark, scored_path).replace(scored)


def sort_request_bodies(
    spark: SparkSession, bodies_path: str, requests_path: str, quarantine_path: str
) -> None:
    """Write valid request bodies as typed requests, and quarantine the rest with their errors."""
    is_invalid = col("error").isNotNull()
    validated = validate_bodies(read_table(spark, bodies_path))
    with cached(
        validated.withColumn("body", when(is_invalid, col("body")))
    ) as requests:
        Table(spark, requests_path).replace(
            requests.filter(~is_invalid).drop("body", "error")
        )
        Table(spark, quarantine_path).replace(
            requests.filter(is_invalid).drop(*REQUEST_FIELDS)
        )


def bootstrap_model_store(spark: SparkSession, data_dir: str) -> str:
    """Fit the served GBT model on the raw trips, save it to a new store, and return the path."""
    model_path = f"{new_workspace_path(spark)}/models"
    model, _ = fit_served_trees(read_raw_trips(spark, data_dir))
    ModelStore(spark, model_path).save(model)
    return model_path


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable request with its logged prediction and rounded estimate."""
    model_path = bootstrap_model_store(spark, data_dir)
    log_path = f"{new_workspace_path(spark)}/log"
    score_request_table(
        spark, RawTablePaths(data_dir).requests, model_path, log_path, "requests"
    )
    logged = read_table(spark, log_path)
    return logged.select(
        "request_id", *REQUEST_FIELDS, PREDICTED, rounded_prediction(), "model_version"
    )


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical log with new predictions appended, continuing its id sequence."""
    paths = RawTablePaths(data_dir)
    model_path = bootstrap_model_store(spark, data_dir)
    log_path = f"{new_workspace_path(spark)}/log"
    import_prediction_log(spark, paths.predictions, log_path)
    score_request_table(
        spark, paths.requests, model_path, log_path, "requests", in_order=True
    )
    return read_table(spark, log_path).select(
        "id", "request_id", *PREDICTIONS.names[1:]
    )


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request with both the served model and its exported pipeline."""
    model_path = bootstrap_model_store(spark, data_dir)
    export_path = f"{new_workspace_path(spark)}/published"
    export_model(spark, model_path, export_path)
    requests = (
        read_raw_requests(spark, data_dir)
        .select("request_id", *REQUEST_FIELDS)
        .distinct()
    )
    scored = (
        ModelStore(spark, model_path)
        .load()
        .predict(prepare_scorable_rows(requests), "served_prediction")
    )
    return (
        PipelineModel.load(export_path)
        .transform(scored)
        .select(*scored.columns, "prediction")
    )


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered trips with their actual durations and out-of-sample predictions."""
    model_path = bootstrap_model_store(spark, data_dir)
    scored_path = f"{new_workspace_path(spark)}/scored"
    score_trip_table(spark, RawTablePaths(data_dir).deliveries, model_path, scored_path)
    return read_table(spark, scored_path)


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request with a saved linear model and a saved GBT model."""
    trips = with_default_payment(filter_model_ready(read_raw_trips(spark, data_dir)))
    trainers: dict[str, Callable[[], DurationModel]] = {
        "linear": lambda: fit_linear(trips),
        "boosted": lambda: fit_boosted(training_rows(trips), SERVED_TREES),
    }
    store = ModelStore(spark, f"{new_workspace_path(spark)}/models")
    for model in run_concurrently(
        spark, lambda name: replace(trainers[name](), version=name), list(trainers)
    ):
        store.save(model, serve=model.version == "boosted")
    requests = (
        read_raw_requests(spark, data_dir)
        .select("request_id", *REQUEST_FIELDS)
        .distinct()
    )
    return score_model_versions(store, list(trainers), requests).select(
        "request_id", "trip_distance", "linear_prediction", "boosted_prediction"
    )


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with the default payment type applied and a ``scorable`` flag."""
    requests = read_raw_requests(spark, data_dir)
    return with_default_payment(requests).select(
        "request_id", *REQUEST_FIELDS, is_scorable(requests).alias("scorable")
    )


def validate_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored result for each raw body: its six typed fields or its validation error."""
    workspace = new_workspace_path(spark)
    requests_path = f"{workspace}/requests"
    quarantine_path = f"{workspace}/quarantine"
    sort_request_bodies(
        spark, RawTablePaths(data_dir).request_bodies, requests_path, quarantine_path
    )
    valid = read_table(spark, requests_path)
    invalid = read_table(spark, quarantine_path)
    all_requests = valid.unionByName(invalid, allowMissingColumns=True)
    return all_requests.select("request_id", *REQUEST_FIELDS, "error")


SCORING_INPUT_SQL = """
SELECT request_id, trip_distance, passenger_count, pickuphour, dayof_week, month,
    coalesce(payment_type, 1) AS payment_type,
    coalesce(isfinite(trip_distance), false) AND passenger_count IS NOT NULL
        AND pickuphour IS NOT NULL AND dayof_week IS NOT NULL AND month IS NOT NULL AS scorable
FROM eta_requests
"""
