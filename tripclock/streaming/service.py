"""Streaming prediction service that scores requests, logs predictions and writes responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tripclock.models.store import ModelStore, ServedModel
from tripclock.operators.requests import validate_bodies
from tripclock.plans.scoring import (
    ANSWERED,
    PREDICTED,
    UNPROCESSABLE,
    rounded_prediction,
    log_predictions,
    bootstrap_model_store,
)
from tripclock.schemas import REQUEST_BODIES, REQUEST_FIELDS, REQUESTS
from tripclock.session import cached, new_workspace_path
from tripclock.sources.inputs import RawTablePaths, read_parquet_stream
from tripclock.sources.prediction_log import PredictionLog
from tripclock.sources.tables import BatchId, Table, read_table
from tripclock.streaming.sinks import start_foreach_batch


def start_scoring(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    log_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
    follow_promotions: bool = False,
) -> StreamingQuery:
    """Score incoming requests and append them to the prediction log exactly once.

    The served model is loaded once at startup. With ``follow_promotions``, the running stream
    switches to a newly promoted model between micro-batches.
    """
    served_model = ServedModel(spark, model_path)

    def score_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if follow_promotions:
            served_model.refresh()
        log_predictions(served_model.model, batch_df, log_path, batch_id)

    request_stream = read_parquet_stream(
        spark, requests_path, REQUESTS, checkpoint_path
    )
    served_model.model.require_features(request_stream)
    return start_foreach_batch(request_stream, score_batch, checkpoint_path, every)


def start_service(
    spark: SparkSession,
    bodies_path: str,
    model_path: str,
    replies_path: str,
    log_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Validate raw requests, log a prediction for each valid one, and respond to all of them.

    Log and response writes are each idempotent per micro-batch, so a restart recovers from a
    failure between them. The log is written first so that every returned estimate is logged.
    """
    model = ModelStore(spark, model_path).load()

    def serve_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        is_valid = col("error").isNull()
        # Zero-fill nulls in invalid requests so the whole batch is parsed and scored in one pass.
        requests = (
            validate_bodies(batch_df).drop("body").fillna(0, list(REQUEST_FIELDS))
        )
        requests = model.predict(requests, PREDICTED).withColumn(
            "model_version", lit(model.version)
        )
        with cached(requests):
            PredictionLog(spark, log_path).append(
                requests, is_valid, lambda df: df, batch_id
            )
            responses = requests.select(
                "request_id",
                when(is_valid, ANSWERED).otherwise(UNPROCESSABLE).alias("status"),
                when(is_valid, col("trip_distance")).alias("trip_distance"),
                when(is_valid, rounded_prediction()).alias("estimated_duration"),
                "error",
            )
            Table(spark, replies_path).append(responses, batch=batch_id)

    request_stream = read_parquet_stream(
        spark, bodies_path, REQUEST_BODIES, checkpoint_path
    )
    return start_foreach_batch(request_stream, serve_batch, checkpoint_path, every)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all typed requests through the saved model and return the prediction log."""
    model_path = bootstrap_model_store(spark, data_dir)
    workspace = new_workspace_path(spark)
    source = RawTablePaths(data_dir).requests
    log_path = f"{workspace}/log"
    start_scoring(
        spark, source, model_path, log_path, f"{workspace}/checkpoint"
    ).awaitTermination()
    return read_table(spark, log_path).select(
        *REQUESTS.names, PREDICTED, "model_version"
    )


def serve_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's response to each raw request: 200 with an estimate, or 422."""
    model_path = bootstrap_model_store(spark, data_dir)
    workspace = new_workspace_path(spark)
    source = RawTablePaths(data_dir).request_bodies
    output_paths = (f"{workspace}/{name}" for name in ("replies", "log", "checkpoint"))
    start_service(spark, source, model_path, *output_paths).awaitTermination()
    return read_table(spark, f"{workspace}/replies").drop("error")
