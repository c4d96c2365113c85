"""Prediction service monitoring: daily log metrics, calibration and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, floor, try_divide, when

from tripclock.functions.numbers import is_finite
from tripclock.functions.times import utc_date
from tripclock.operators.cleaning import clean_trips, has_plausible_distance
from tripclock.operators.drift import compare_distributions
from tripclock.operators.quantiles import (
    count_column_values,
    count_values,
    reindex_by_column_name,
    quantile,
    rank_values,
)
from tripclock.operators.reports import average_duration
from tripclock.operators.requests import with_default_payment
from tripclock.plans.shared_sql import CLEAN_TRIPS_SQL, unpivot_sql, column_names_sql
from tripclock.schemas import REQUEST_FIELDS
from tripclock.sources.inputs import (
    read_raw_predictions,
    read_raw_requests,
    read_raw_trips,
)


def prediction_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts and prediction statistics by UTC date and model version."""
    group_cols = ["log_date", "model_version"]
    log_df = read_raw_predictions(spark, data_dir).withColumn(
        "log_date", utc_date("logged_at")
    )
    value, n = col("value"), col("n")
    return (
        rank_values(count_values(log_df, group_cols, "predicted_duration"), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(n + col("left_out")).alias("calls"),
            F.sum("left_out").alias("missing_predictions"),
            F.sum(when(value <= 0, n).otherwise(0)).alias("nonpositive_predictions"),
            try_divide(F.sum(value * n), F.sum(n)).alias("avg_predicted"),
            quantile(0.5).alias("p50_predicted"),
            quantile(0.95).alias("p95_predicted"),
        )
    )


def prediction_log_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual duration by model version, pickup hour and one-mile bin."""
    mile_bin = floor("trip_distance").cast("int").alias("mile")
    actual_df = (
        clean_trips(read_raw_trips(spark, data_dir))
        .filter(has_plausible_distance())
        .groupBy("pickuphour", mile_bin)
        .agg(count("*").alias("trips"), average_duration().alias("avg_actual"))
    )
    is_comparable = has_plausible_distance() & col("pickuphour").between(0, 23)
    predicted_df = (
        read_raw_predictions(spark, data_dir)
        .filter(is_comparable & is_finite("predicted_duration"))
        .groupBy("model_version", "pickuphour", mile_bin)
        .agg(
            count("*").alias("predictions"),
            avg("predicted_duration").alias("avg_predicted"),
        )
    )
    # Safe to broadcast: at most 24 hours x 201 distance bins.
    return (
        predicted_df.join(broadcast(actual_df), ["pickuphour", "mile"], "left")
        .select(*predicted_df.columns, "trips", "avg_actual")
        .fillna(0, ["trips"])
        .withColumn("bias", col("avg_predicted") - col("avg_actual"))
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's distribution drift between the clean trips and the requests."""
    trips_df = clean_trips(read_raw_trips(spark, data_dir))
    requests_df = with_default_payment(read_raw_requests(spark, data_dir))
    drift_df = compare_distributions(
        count_column_values(trips_df, REQUEST_FIELDS),
        count_column_values(requests_df, REQUEST_FIELDS),
    )
    count_aliases = {
        "expected_values": "trip_values",
        "observed_values": "request_values",
    }
    all_features_df = reindex_by_column_name(
        drift_df, REQUEST_FIELDS, zeros=list(count_aliases)
    )
    return all_features_df.withColumnsRenamed(
        {"column_name": "feature", **count_aliases}
    )


PREDICTION_LOG_DAILY_SQL = """
SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date, model_version, count(*) AS calls,
    count(*) - count(v) AS missing_predictions, count(*) FILTER (v <= 0) AS nonpositive_predictions,
    avg(v) AS avg_predicted, quantile_cont(v, 0.5) AS p50_predicted,
    quantile_cont(v, 0.95) AS p95_predicted
FROM (
    SELECT *, CASE WHEN isfinite(predicted_duration) THEN predicted_duration END AS v
    FROM eta_predictions)
GROUP BY 1, 2
"""

PREDICTION_LOG_CALIBRATION_SQL = f"""
WITH actual AS (
    SELECT pickuphour, floor(trip_distance)::INTEGER AS mile, count(*) AS trips,
        avg(duration_minutes) AS avg_actual
    FROM {CLEAN_TRIPS_SQL} WHERE isfinite(trip_distance) AND trip_distance <= 200 GROUP BY 1, 2),
predicted AS (
    SELECT model_version, pickuphour, floor(trip_distance)::INTEGER AS mile,
        count(*) AS predictions, avg(predicted_duration) AS avg_predicted
    FROM eta_predictions
    WHERE isfinite(predicted_duration) AND pickuphour BETWEEN 0 AND 23
        AND isfinite(trip_distance) AND trip_distance > 0 AND trip_distance <= 200
    GROUP BY 1, 2, 3)
SELECT predicted.*, coalesce(trips, 0) AS trips, avg_actual, avg_predicted - avg_actual AS bias
FROM predicted LEFT JOIN actual USING (pickuphour, mile)
"""

_REQUESTS = (
    "(SELECT * REPLACE (coalesce(payment_type, 1) AS payment_type) FROM eta_requests)"
)
REQUEST_DRIFT_SQL = f"""
WITH sides AS (
    SELECT *, true AS trip FROM {unpivot_sql(CLEAN_TRIPS_SQL, REQUEST_FIELDS)}
    UNION ALL SELECT *, false FROM {unpivot_sql(_REQUESTS, REQUEST_FIELDS)}),
placed AS (
    SELECT *,
        count(*) FILTER (trip) OVER upto / nullif(count(*) FILTER (trip) OVER whole, 0)
            - count(*) FILTER (NOT trip) OVER upto
            / nullif(count(*) FILTER (NOT trip) OVER whole, 0) AS gap,
        v < min(v) FILTER (trip) OVER whole OR v > max(v) FILTER (trip) OVER whole AS outside
    FROM sides WHERE v IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY v))
SELECT column_name AS feature, count(*) FILTER (trip) AS trip_values,
    count(*) FILTER (NOT trip) AS request_values, max(abs(gap)) AS ks_distance,
    CASE WHEN count(gap) > 0 THEN count(*) FILTER (outside) END AS outside_range
FROM {column_names_sql(REQUEST_FIELDS)} LEFT JOIN placed USING (column_name) GROUP BY 1
"""
