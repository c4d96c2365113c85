"""End-to-end service on shared tables: one-time training, then streaming and reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from tripclock.functions.numbers import exact_mean, finite_or_null, to_hundredths
from tripclock.plans.full_run import ingest_and_train
from tripclock.schemas import DURATION, PREDICTIONS
from tripclock.session import new_workspace_path, run_concurrently
from tripclock.sources.files import StoredState
from tripclock.sources.inputs import (
    RawTablePaths,
    read_raw_predictions,
    read_parquet_stream,
)
from tripclock.sources.prediction_log import PredictionLog
from tripclock.sources.tables import Table, read_table
from tripclock.streaming.service import start_scoring
from tripclock.streaming.sinks import start_complete_report, create_report_session
from tripclock.streaming.trips import start_silver_stream


def start_service_report(
    spark: SparkSession,
    silver_path: str,
    log_path: str,
    report_path: str,
    checkpoint_path: str,
    *,
    last_old_id: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream comparing actual (silver) and predicted (log) durations by pickup hour.

    Predictions with IDs up to ``last_old_id`` are aggregated separately from later ones.
    """
    session = create_report_session(spark)
    silver_df = read_table(spark, silver_path)
    trips = read_parquet_stream(
        session, silver_path, silver_df.schema, checkpoint_path
    ).select("pickuphour", to_hundredths(DURATION).alias("hundredths"))
    predictions = read_parquet_stream(
        session, log_path, PREDICTIONS, checkpoint_path
    ).select(
        "pickuphour",
        when(col("id") > last_old_id, "new").otherwise("old").alias("age"),
        finite_or_null("predicted_duration").alias("predicted"),
    )
    aggs = [
        count("hundredths").alias("trips"),
        exact_mean(F.sum("hundredths"), count("hundredths")).alias("avg_duration"),
    ]
    for age in ("old", "new"):
        matches_age = col("age") == age
        aggs.append(count_if(matches_age).alias(f"{age}_calls"))
        aggs.append(
            avg(when(matches_age, col("predicted"))).alias(f"avg_{age}_predicted")
        )
    report = (
        trips.unionByName(predictions, allowMissingColumns=True)
        .groupBy("pickuphour")
        .agg(*aggs)
    )
    return start_complete_report(report, report_path, checkpoint_path, every)


def run_service(
    spark: SparkSession,
    source_path: str,
    deliveries_path: str,
    requests_path: str,
    root: str,
) -> dict:
    """Ingest, clean and train, then process pending trips and requests and update the report.

    Output is written under ``root``. An existing Parquet prediction log at ``root/log`` is
    appended to. Rerun to resume after an interruption or to process new data; completed stages
    are skipped.
    """
    silver_path = f"{root}/silver"
    log_path = f"{root}/log"
    checkpoint_dir = f"{root}/streams"
    run_summary = ingest_and_train(spark, source_path, root, "service")
    baseline = StoredState(spark, f"{checkpoint_dir}/opening")
    if not baseline.state:
        if not Table(spark, log_path).exists:
            PredictionLog(spark, log_path).start_from(spark.range(0))
        baseline.commit({"last_old_id": PredictionLog(spark, log_path).last_id})
    stream_starters = (
        lambda: start_silver_stream(
            spark, deliveries_path, silver_path, f"{checkpoint_dir}/trips"
        ),
        lambda: start_scoring(
            spark,
            requests_path,
            f"{root}/models",
            log_path,
            f"{checkpoint_dir}/requests",
        ),
    )
    run_concurrently(spark, lambda start: start().awaitTermination(), stream_starters)
    output_paths = f"{root}/report", f"{checkpoint_dir}/report"
    start_service_report(
        spark, silver_path, log_path, *output_paths, **baseline.state
    ).awaitTermination()
    return run_summary


def live_service_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service and return its hourly report of trips and old and new predictions."""
    raw_paths = RawTablePaths(data_dir)
    root = new_workspace_path(spark)
    read_raw_predictions(spark, data_dir).write.parquet(f"{root}/log")
    run_service(spark, raw_paths.trips, raw_paths.deliveries, raw_paths.requests, root)
    return read_table(spark, f"{root}/report")
