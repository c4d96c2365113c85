"""Aggregations shared by the batch, incremental and streaming reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, when

from tripclock.functions.numbers import exact_mean, to_hundredths, rounded_mean
from tripclock.operators.cleaning import (
    MAX_MINUTES,
    MIN_MINUTES,
    rule_violation_flags,
    is_clean,
)
from tripclock.schemas import DURATION

# Maps each service report to its grouping column.
SERVICE_REPORTS = {"hour": "pickuphour", "payment": "payment_type"}
REPORT_KEY = ("report", "group_value")
# Per-group trip count and total duration in hundredths of a minute.
TOTALS = ("total_trips", "total_hundredths")


def average_duration() -> Column:
    """Return an order-independent aggregate expression for the mean duration of clean trips."""
    return exact_mean(F.sum(to_hundredths(DURATION)), count("*"))


def rounded_average_duration() -> Column:
    """Return an aggregate for the mean clean trip duration, rounded half-even to one decimal."""
    return rounded_mean(F.sum(to_hundredths(DURATION)), count("*"))


def hourly_report(silver: DataFrame) -> DataFrame:
    """Return the trip count and average duration for each pickup hour."""
    return silver.groupBy("pickuphour").agg(
        count("*").alias("total_trips"), rounded_average_duration().alias("avgduration")
    )


def payment_report(silver: DataFrame) -> DataFrame:
    """Return the trip count and average duration for each payment type, including null."""
    return silver.groupBy("payment_type").agg(
        count("*").alias("total_trips"),
        rounded_average_duration().alias("avg_duration"),
    )


def report_contributions() -> dict[str, Column]:
    """Return expressions for a row's contribution to the report totals, or zero if not clean."""
    contributions = (lit(1).cast("long"), to_hundredths(DURATION))
    return {
        name: when(is_clean(), expr).otherwise(0)
        for name, expr in zip(TOTALS, contributions)
    }


def sum_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``TOTALS`` columns by ``keys``. The sums are exact, even with negative values."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in TOTALS))


def service_reports(
    contributions: DataFrame, previous_reports: DataFrame | None = None
) -> DataFrame:
    """Build the hourly and payment reports as one table from ``report_contributions`` columns.

    If ``previous_reports`` is given, the contributions are added to its totals. Groups with no
    remaining trips are dropped.
    """
    group_cols = [
        col(name).cast("long").alias(report) for report, name in SERVICE_REPORTS.items()
    ]
    totals = sum_totals(contributions, *SERVICE_REPORTS.values()).unpivot(
        TOTALS, group_cols, *REPORT_KEY
    )
    if previous_reports is not None:
        totals = totals.unionByName(previous_reports.drop("avg_duration"))
    total_trips, total_hundredths = map(col, TOTALS)
    reports = sum_totals(totals, *REPORT_KEY).filter(total_trips > 0)
    return reports.withColumn(
        "avg_duration", rounded_mean(total_hundredths, total_trips)
    )


def count_anomalies(
    trips: DataFrame, valid_condition: Column | None = None
) -> DataFrame:
    """Return one row counting the trips removed by the production rules and the NaNs retained.

    ``trips`` must include the duration column. A job with additional rules passes its complete
    filter as ``valid_condition``.
    """
    duration = col(DURATION)
    violations = rule_violation_flags()
    is_valid = is_clean() if valid_condition is None else valid_condition
    return trips.agg(
        count("*").alias("rows_in"),
        count_if(is_valid).alias("rows_kept"),
        (count("*") - count_if(is_valid)).alias("rows_removed"),
        count_if(duration.isNull()).alias("no_duration"),
        count_if(duration < MIN_MINUTES).alias("too_short"),
        count_if(duration > MAX_MINUTES).alias("too_long"),
        count_if(violations["bad_fare"]).alias("bad_fare"),
        count_if(violations["bad_distance"]).alias("bad_distance"),
        count_if(is_valid & isnan("fare_amount")).alias("kept_nan_fare"),
        count_if(is_valid & isnan("trip_distance")).alias("kept_nan_distance"),
    )
