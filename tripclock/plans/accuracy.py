"""Evaluate logged predictions against actual trip durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tripclock.functions.numbers import exact_mean, is_finite
from tripclock.functions.times import utc_date
from tripclock.operators.cleaning import derive_features
from tripclock.operators.lookups import Lookup
from tripclock.operators.reports import sum_totals, report_contributions
from tripclock.plans.shared_sql import DERIVED_DELIVERIES_SQL, IS_CLEAN_SQL
from tripclock.schemas import LINKS, require_columns
from tripclock.session import reliable_checkpoint, new_workspace_path
from tripclock.sources.inputs import RawTablePaths, read_deliveries
from tripclock.sources.tables import Table, read_table

_KEYS = ("log_date", "model_version")


def actual_durations(deliveries: DataFrame) -> DataFrame:
    """Return each trip's ``actual`` minutes, averaged over the clean rows of its latest delivery.

    Trips whose latest delivery has no clean rows are dropped.
    """
    contributions = derive_features(deliveries).withColumns(report_contributions())
    mean = exact_mean(col("total_hundredths"), col("total_trips"))
    totals_by_trip = sum_totals(contributions, "trip_id", "delivered_at").groupBy(
        "trip_id"
    )
    return totals_by_trip.agg(max_by(mean, "delivered_at").alias("actual")).dropna()


def measure_predictions(
    spark: SparkSession,
    log_path: str,
    links_path: str,
    deliveries_path: str,
    measured_path: str,
    report_path: str,
) -> None:
    """Write predictions joined to actual durations, and error metrics by day and model version.

    A trip may be linked to any number of predictions (e.g. the health probe's dummy trip).
    """
    links = read_table(spark, links_path)
    require_columns(links, links_path, numbers=LINKS.names)
    links = (
        links.select(col("prediction_id").alias("id"), "trip_id").dropna().distinct()
    )
    prediction_log = read_table(spark, log_path).select(
        "id",
        utc_date("logged_at").alias("log_date"),
        "model_version",
        col("predicted_duration").alias("prediction"),
    )
    predictions = reliable_checkpoint(prediction_log.join(links, "id", "left"))
    actuals = actual_durations(read_deliveries(spark, deliveries_path))
    actuals_lookup = Lookup(reliable_checkpoint(actuals), "trip_id")
    errors = actuals_lookup.join(
        predictions.filter(is_finite("prediction")), "inner"
    ).select(
        *predictions.columns,
        "actual",
        (col("prediction") - col("actual")).alias("error"),
    )
    measured = Table(spark, measured_path).replace(errors).read()

    error, actual = col("error"), col("actual")
    variance = when(F.min(actual) < F.max(actual), var_pop(actual))
    report = (
        predictions.unionByName(
            measured.select(*_KEYS, "actual", "error"), allowMissingColumns=True
        )
        .groupBy(*_KEYS)
        .agg(
            count("id").alias("calls"),
            count("trip_id").alias("linked_calls"),
            count(error).alias("measured_calls"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            (1 - try_divide(avg(error * error), variance)).alias("r2"),
        )
    )
    Table(spark, report_path).replace(report)


def prediction_log_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias, MAE, RMSE and R2 of the logged predictions by day and model version."""
    raw_paths = RawTablePaths(data_dir)
    workspace = new_workspace_path(spark)
    output_paths = f"{workspace}/measured", f"{workspace}/report"
    measure_predictions(
        spark,
        raw_paths.predictions,
        raw_paths.links,
        raw_paths.deliveries,
        *output_paths,
    )
    return read_table(spark, output_paths[1])


PREDICTION_LOG_ACCURACY_SQL = f"""
WITH latest AS (
    SELECT * FROM {DERIVED_DELIVERIES_SQL}
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY trip_id)),
actuals AS (
    SELECT trip_id, avg(round(duration_minutes * 100)) / 100 AS actual
    FROM latest WHERE {IS_CLEAN_SQL} GROUP BY 1),
calls AS (
    SELECT *, CASE WHEN isfinite(predicted_duration) THEN predicted_duration - actual END AS missed
    FROM eta_predictions
    LEFT JOIN (SELECT DISTINCT * FROM prediction_trips) AS links ON prediction_id = id
    LEFT JOIN actuals USING (trip_id))
SELECT make_timestamp(epoch_us(logged_at))::DATE AS log_date, model_version, count(*) AS calls,
    count(trip_id) AS linked_calls, count(missed) AS measured_calls, avg(missed) AS bias,
    avg(abs(missed)) AS mae, sqrt(avg(missed * missed)) AS rmse,
    CASE WHEN count(DISTINCT actual) FILTER (missed IS NOT NULL) > 1
        THEN 1 - avg(missed * missed) / var_pop(actual) FILTER (missed IS NOT NULL) END AS r2
FROM calls GROUP BY 1, 2
"""
