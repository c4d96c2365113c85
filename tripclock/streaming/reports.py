"""Streaming reports over trips and predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tripclock.functions.numbers import any_missing, is_finite
from tripclock.functions.times import utc_date
from tripclock.operators.cleaning import clean_trips, derive_features, is_clean
from tripclock.operators.reports import average_duration, hourly_report
from tripclock.plans.shared_sql import (
    CLEAN_DELIVERIES_SQL,
    CLEAN_TRIPS_SQL,
    DERIVED_DELIVERIES_SQL,
    IS_CLEAN_SQL,
    ROUNDED_MEAN_SQL,
)
from tripclock.schemas import (
    DELIVERIES,
    PICKUP,
    PREDICTIONS,
    TRIP_NUMERIC_COLUMNS,
    TRIP_TIMESTAMP_COLUMNS,
    TRIPS,
)
from tripclock.session import new_workspace_path
from tripclock.sources.inputs import RawTablePaths, read_parquet_stream
from tripclock.sources.tables import read_table
from tripclock.streaming.sinks import (
    REPORT_MONTH,
    start_partitioned_report,
    start_complete_report,
    create_report_session,
)

LATE_AFTER_HOURS = 48
MONITOR_WINDOW = "60 minutes"
MONITOR_SLIDE = "15 minutes"


def start_hourly_report(
    spark: SparkSession,
    trips_path: str,
    report_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream aggregating trip count and average duration by pickup hour."""
    trips = read_parquet_stream(
        create_report_session(spark), trips_path, TRIPS, checkpoint_path
    )
    report = hourly_report(clean_trips(trips))
    return start_complete_report(report, report_path, checkpoint_path, every)


def start_payment_report(
    spark: SparkSession,
    deliveries_path: str,
    report_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream aggregating trips by pickup date and payment type, including late data."""
    keys = ["pickup_date", "payment_type"]
    deliveries = read_parquet_stream(
        create_report_session(spark), deliveries_path, DELIVERIES, checkpoint_path
    )
    report = (
        clean_trips(deliveries)
        .withColumn("pickup_date", to_date(PICKUP))
        .groupBy(*keys)
        .agg(count("*").alias("total_trips"), average_duration().alias("avg_duration"))
    )
    date_col = col("pickup_date")
    return start_partitioned_report(
        report, keys, date_col, report_path, checkpoint_path, every
    )


def start_delivery_report(
    spark: SparkSession,
    deliveries_path: str,
    report_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Count rejected, incomplete and late rows per delivery, even if it spans micro-batches."""
    deliveries = read_parquet_stream(
        create_report_session(spark), deliveries_path, DELIVERIES, checkpoint_path
    )
    trips = derive_features(deliveries)
    is_late = col(PICKUP) < col("delivered_at") - expr(
        f"INTERVAL {LATE_AFTER_HOURS} HOURS"
    )
    report = trips.groupBy("delivered_at").agg(
        count("*").alias("row_count"),
        (count("*") - count_if(is_clean())).alias("rejected_rows"),
        count_if(
            any_missing(trips, (*TRIP_TIMESTAMP_COLUMNS, *TRIP_NUMERIC_COLUMNS))
        ).alias("incomplete_rows"),
        count_if(is_late).alias("late_rows"),
    )
    date_col = to_date("delivered_at")
    return start_partitioned_report(
        report, ["delivered_at"], date_col, report_path, checkpoint_path, every
    )


def start_prediction_monitor(
    spark: SparkSession,
    predictions_path: str,
    report_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Track call counts and predicted durations per model version in one-hour sliding windows."""
    prediction = col("predicted_duration")
    valid_prediction = when(
        is_finite("predicted_duration") & (prediction > 0), prediction
    )
    keys = ["window_start", "model_version"]
    log_df = read_parquet_stream(
        create_report_session(spark), predictions_path, PREDICTIONS, checkpoint_path
    )
    window = F.window("logged_at", MONITOR_WINDOW, MONITOR_SLIDE)
    report = (
        log_df.withColumn("window_start", window["start"])
        .groupBy(*keys)
        .agg(
            count("*").alias("calls"),
            count_if(valid_prediction.isNull()).alias("bad_predictions"),
            avg(valid_prediction).alias("avg_predicted"),
            F.max(valid_prediction).alias("max_predicted"),
        )
    )
    date_col = utc_date("window_start")
    return start_partitioned_report(
        report, keys, date_col, report_path, checkpoint_path, every
    )


def stream_avg_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw trips and return the hourly report."""
    return _run_report_stream(spark, start_hourly_report, RawTablePaths(data_dir).trips)


def stream_payment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return the daily payment report."""
    return _run_report_stream(
        spark, start_payment_report, RawTablePaths(data_dir).deliveries
    )


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return the per-delivery data quality report."""
    return _run_report_stream(
        spark, start_delivery_report, RawTablePaths(data_dir).deliveries
    )


def stream_prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return the sliding-window report."""
    return _run_report_stream(
        spark, start_prediction_monitor, RawTablePaths(data_dir).predictions
    )


def _run_report_stream(
    spark: SparkSession, start: Callable, source_path: str
) -> DataFrame:
    workspace = new_workspace_path(spark)
    start(
        spark, source_path, f"{workspace}/report", f"{workspace}/checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{workspace}/report").drop(REPORT_MONTH)


STREAM_AVG_DURATION_BY_HOUR_SQL = f"""
SELECT pickuphour, count(*) AS total_trips, {ROUNDED_MEAN_SQL} AS avgduration
FROM {CLEAN_TRIPS_SQL} GROUP BY 1
"""

STREAM_PAYMENT_BY_DAY_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, payment_type, count(*) AS total_trips,
    avg(duration_minutes) AS avg_duration
FROM {CLEAN_DELIVERIES_SQL} GROUP BY 1, 2
"""

STREAM_DELIVERY_QUALITY_SQL = f"""
SELECT delivered_at, count(*) AS row_count, count(*) FILTER (NOT {IS_CLEAN_SQL}) AS rejected_rows,
    count(*) FILTER (duration_minutes IS NULL OR payment_type IS NULL OR coalesce(
        isnan(trip_distance) OR isnan(passenger_count) OR isnan(fare_amount), true))
        AS incomplete_rows,
    count(*) FILTER (delivered_at > tpep_pickup_datetime + INTERVAL 48 HOUR) AS late_rows
FROM {DERIVED_DELIVERIES_SQL} GROUP BY 1
"""

STREAM_PREDICTION_MONITOR_SQL = """
SELECT to_timestamp((quarter - back) * 900) AS window_start, model_version, count(*) AS calls,
    count(*) - count(sound) AS bad_predictions, avg(sound) AS avg_predicted,
    max(sound) AS max_predicted
FROM (
    SELECT model_version, floor(epoch_us(logged_at) / 9e8) AS quarter, unnest(range(4)) AS back,
        CASE WHEN isfinite(predicted_duration) AND predicted_duration > 0
            THEN predicted_duration END AS sound
    FROM eta_predictions WHERE logged_at IS NOT NULL)
GROUP BY 1, 2
"""
