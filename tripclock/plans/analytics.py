"""The service's analytics reports, computed over all clean trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from tripclock.functions.numbers import to_hundredths
from tripclock.operators.cleaning import clean_trips, has_plausible_distance
from tripclock.operators.quantiles import (
    count_durations,
    mean_duration,
    quantile,
    rank_durations,
)
from tripclock.operators.reports import (
    REPORT_KEY,
    SERVICE_REPORTS,
    hourly_report,
    payment_report,
    report_contributions,
    service_reports,
)
from tripclock.operators.sampling import earliest_trips
from tripclock.plans.shared_sql import (
    CLEAN_TRIPS_SQL,
    ROUNDED_MEAN_SQL,
    service_reports_sql,
)
from tripclock.plans.silver import SERVING_ROWS, SERVING_SAMPLE_SQL
from tripclock.schemas import DURATION, require_columns
from tripclock.sources.inputs import read_raw_trips
from tripclock.sources.tables import Table, read_table

ZONE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A zone's quantile has a rank error of at most n / ZONE_ACCURACY.
ZONE_ACCURACY = 250


def publish_reports(spark: SparkSession, silver_path: str, reports_path: str) -> None:
    """Write the hourly and payment reports from a single scan of a silver or serving table."""
    silver = read_table(spark, silver_path)
    required_cols = (
        DURATION,
        "fare_amount",
        "trip_distance",
        *SERVICE_REPORTS.values(),
    )
    require_columns(silver, silver_path, numbers=required_cols)
    reports = service_reports(silver.withColumns(report_contributions()))
    Table(spark, reports_path).replace(
        reports.select(*REPORT_KEY, "total_trips", "avg_duration")
    )


def avg_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average trip duration for each pickup hour, sorted by hour."""
    report = hourly_report(clean_trips(read_raw_trips(spark, data_dir)))
    return report.select("pickuphour", "avgduration").orderBy("pickuphour")


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average duration for each payment type."""
    return payment_report(clean_trips(read_raw_trips(spark, data_dir)))


def serving_copy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving copy's hourly and payment reports with those for all clean trips.

    This shows how far a service that reads only the copy deviates from the full dataset.
    """
    silver = clean_trips(read_raw_trips(spark, data_dir))
    full_reports, serving_reports = (
        service_reports(trips.withColumns(report_contributions()))
        for trips in (silver, earliest_trips(silver, SERVING_ROWS))
    )
    metric_renames = {
        "total_trips": "serving_trips",
        "avg_duration": "serving_avg_duration",
    }
    return (
        full_reports.unionByName(
            serving_reports.withColumnsRenamed(metric_renames), allowMissingColumns=True
        )
        .groupBy(*REPORT_KEY)
        .agg(
            *(
                F.max(metric).alias(metric)
                for metric in (*metric_renames, *metric_renames.values())
            )
        )
        .fillna(0, ["serving_trips"])
    )


def duration_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, mean and median duration, and average speed by weekday and hour."""
    keys = ["dayof_week", "pickuphour"]
    has_valid_distance = has_plausible_distance()
    counts = count_durations(
        clean_trips(read_raw_trips(spark, data_dir)),
        keys,
        F.sum(when(has_valid_distance, col("trip_distance"))).alias("miles"),
        F.sum(when(has_valid_distance, to_hundredths(DURATION))).alias("hundredths"),
    )
    return (
        rank_durations(counts, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("trips"),
            mean_duration().alias("avg_duration"),
            quantile(0.5).alias("median_duration"),
            (60 * F.sum("miles") / (F.sum("hundredths") / 100)).alias("avg_speed_mph"),
        )
    )


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean, median and p90 duration by pickup and dropoff zone."""
    route_keys = ["pickup_zone_id", "dropoff_zone_id"]
    counts = count_durations(clean_trips(read_raw_trips(spark, data_dir)), route_keys)
    return (
        rank_durations(counts, route_keys)
        .groupBy(*route_keys)
        .agg(
            F.sum("n").alias("trips"),
            mean_duration().alias("avg_duration"),
            quantile(0.5).alias("median_duration"),
            quantile(0.9).alias("p90_duration"),
        )
    )


def duration_quantiles_by_zone_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate duration quantiles for each pickup zone and hour.

    Each task shuffles one small sketch per group, so high-volume zones do not cause skew.
    """
    percentiles = percentile_approx(
        DURATION, list(ZONE_QUANTILES.values()), ZONE_ACCURACY
    )
    return (
        clean_trips(read_raw_trips(spark, data_dir))
        .groupBy("pickup_zone_id", "pickuphour")
        .agg(
            count("*").alias("trips"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(ZONE_QUANTILES)
            ),
        )
    )


AVG_DURATION_BY_HOUR_SQL = f"""
SELECT pickuphour, {ROUNDED_MEAN_SQL} AS avgduration FROM {CLEAN_TRIPS_SQL} GROUP BY 1 ORDER BY 1
"""

PAYMENT_ANALYSIS_SQL = f"""
SELECT payment_type, count(*) AS total_trips, {ROUNDED_MEAN_SQL} AS avg_duration
FROM {CLEAN_TRIPS_SQL} GROUP BY 1
"""

SERVING_COPY_REPORTS_SQL = f"""
SELECT whole.*, coalesce(served.total_trips, 0) AS serving_trips,
    served.avg_duration AS serving_avg_duration
FROM {service_reports_sql(CLEAN_TRIPS_SQL)} AS whole
LEFT JOIN {service_reports_sql(f"({SERVING_SAMPLE_SQL})")} AS served
    ON whole.report = served.report AND whole.group_value IS NOT DISTINCT FROM served.group_value
"""

DURATION_BY_WEEKDAY_HOUR_SQL = f"""
SELECT dayof_week, pickuphour, count(*) AS trips, avg(duration_minutes) AS avg_duration,
    quantile_cont(duration_minutes, 0.5) AS median_duration,
    60 * sum(trip_distance) FILTER (trip_distance <= 200)
        / sum(duration_minutes) FILTER (trip_distance <= 200) AS avg_speed_mph
FROM {CLEAN_TRIPS_SQL} GROUP BY 1, 2
"""

ROUTE_DURATION_STATS_SQL = f"""
SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips, avg(duration_minutes) AS avg_duration,
    quantile_cont(duration_minutes, 0.5) AS median_duration,
    quantile_cont(duration_minutes, 0.9) AS p90_duration
FROM {CLEAN_TRIPS_SQL} GROUP BY 1, 2
"""
