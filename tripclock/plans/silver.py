"""Build silver tables from bronze, and the size-limited serving table from silver."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest

from tripclock.operators.cleaning import (
    rule_violation_flags,
    clean_trips,
    deduplicate_with_counts,
    derive_features,
    fill_missing,
    finite_means,
    imputed_trips,
    plausible_trips,
)
from tripclock.operators.profiling import missing_counts
from tripclock.operators.quantiles import exact_summary
from tripclock.operators.sampling import earliest_trips, sample_by_strata
from tripclock.plans.shared_sql import (
    CLEAN_TRIPS_SQL,
    DERIVED_DELIVERIES_SQL,
    DERIVED_TRIPS_SQL,
    FILLED_DELIVERIES_SQL,
    IMPUTED_TRIPS_SQL,
    IS_CLEAN_SQL,
    IS_PLAUSIBLE_SQL,
    derived_sql,
)
from tripclock.schemas import CALENDAR_COLUMNS, DROPOFF, DURATION, PICKUP
from tripclock.session import new_workspace_path
from tripclock.sources.inputs import (
    RawTablePaths,
    read_raw_deliveries,
    read_raw_trips,
    read_trips,
)
from tripclock.sources.tables import Table, read_table, replace_tables

log = logging.getLogger(__name__)

SERVING_ROWS = 50_000
SUMMARY_COLUMNS = ("trip_distance", DURATION, "passenger_count", *CALENDAR_COLUMNS)


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    serving_path: str,
    *,
    serving_rows: int = SERVING_ROWS,
) -> dict:
    """Overwrite silver with clean bronze trips, and the serving table with the earliest of them."""
    silver = (
        Table(spark, silver_path)
        .replace(clean_trips(read_trips(spark, bronze_path)))
        .read()
    )
    serving = (
        Table(spark, serving_path).replace(earliest_trips(silver, serving_rows)).read()
    )
    return {"silver_rows": silver.count(), "serving_rows": serving.count()}


def build_imputed_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, *, summary: bool = True
) -> dict:
    """Overwrite silver with imputed, deduplicated and filtered bronze trips of any trip schema.

    Returns the input's row and missing-value counts, computed in the same scan as the means.
    With ``summary``, also returns summary statistics for the output.
    """
    bronze = read_trips(spark, bronze_path)
    row_count, missing, means = bronze.agg(
        count("*"), missing_counts(bronze), finite_means(bronze)
    ).first()
    silver = Table(spark, silver_path).replace(imputed_trips(bronze, means)).read()
    report = {"bronze_rows": row_count, "missing_values": missing.asDict()}
    if summary:
        statistics = exact_summary(silver, SUMMARY_COLUMNS)
        report["summary"] = [row.asDict() for row in statistics.collect()]
    log.info("Imputed silver: %s", report)
    return report


def quarantine_trips(
    spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str
) -> None:
    """Overwrite silver with clean trips and the quarantine with rejected trips, flagged by rule."""
    bronze = read_trips(spark, bronze_path)
    flags = rule_violation_flags()
    rejected = derive_features(bronze).withColumns(flags).filter(greatest(*flags))
    replace_tables(spark, {silver_path: clean_trips(bronze), quarantine_path: rejected})


def publish_stratified_copy(
    spark: SparkSession,
    trips_path: str,
    serving_path: str,
    *,
    serving_rows: int = SERVING_ROWS,
) -> None:
    """Overwrite the serving table with a sample of clean trips stratified by hour and payment type.

    The earliest trips cover only one season; a proportional sample keeps reports close to silver's.
    """
    clean = clean_trips(read_trips(spark, trips_path))
    sample = sample_by_strata(clean, ["pickuphour", "payment_type"], serving_rows)
    Table(spark, serving_path).replace(sample)


def silver_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back production silver: clean trips with duration and calendar columns."""
    workspace = new_workspace_path(spark)
    build_silver(
        spark,
        RawTablePaths(data_dir).trips,
        f"{workspace}/silver",
        f"{workspace}/serving",
    )
    return read_table(spark, f"{workspace}/silver")


def serving_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a serving table of the 50,000 earliest clean trips."""
    earliest = earliest_trips(
        clean_trips(read_raw_trips(spark, data_dir)), SERVING_ROWS
    )
    serving = Table(spark, f"{new_workspace_path(spark)}/serving").replace(earliest)
    return serving.read().select(
        "trip_id", PICKUP, "payment_type", DURATION, "pickuphour"
    )


def serving_sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a sample of 50,000 clean trips, stratified by hour and payment type."""
    serving_path = f"{new_workspace_path(spark)}/serving"
    publish_stratified_copy(spark, RawTablePaths(data_dir).trips, serving_path)
    serving = read_table(spark, serving_path)
    return serving.select("trip_id", PICKUP, "payment_type", "pickuphour", DURATION)


def silver_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build imputed silver: fill missing values by type, deduplicate, and drop implausible rows."""
    silver_path = f"{new_workspace_path(spark)}/silver"
    build_imputed_silver(spark, RawTablePaths(data_dir).trips, silver_path)
    return read_table(spark, silver_path)


def silver_notebook_new_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build imputed silver from the deliveries.

    Missing passenger counts are imputed as -1, so those rows are dropped as implausible.
    """
    silver_path = f"{new_workspace_path(spark)}/silver"
    build_imputed_silver(
        spark, RawTablePaths(data_dir).deliveries, silver_path, summary=False
    )
    return read_table(spark, silver_path)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by cleaning, with their rule violation flags."""
    workspace = new_workspace_path(spark)
    quarantine_path = f"{workspace}/quarantine"
    quarantine_trips(
        spark, RawTablePaths(data_dir).trips, f"{workspace}/silver", quarantine_path
    )
    return read_table(spark, quarantine_path).select(
        "trip_id",
        PICKUP,
        "fare_amount",
        "trip_distance",
        DURATION,
        *rule_violation_flags(),
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the deliveries by column type."""
    return fill_missing(read_raw_deliveries(spark, data_dir))


def dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw trips and count the occurrences of each record."""
    return deduplicate_with_counts(read_raw_trips(spark, data_dir))


def rederive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive duration and calendar columns for the deliveries, replacing their month label."""
    derived = derive_features(read_raw_deliveries(spark, data_dir))
    return derived.select("trip_id", PICKUP, DROPOFF, DURATION, *CALENDAR_COLUMNS)


def clean_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production silver rows from the raw trips without writing a table."""
    return clean_trips(read_raw_trips(spark, data_dir))


def clean_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plausible raw trips, without imputation or deduplication."""
    return plausible_trips(read_raw_trips(spark, data_dir))


SILVER_ETL_SQL = f"SELECT * FROM {CLEAN_TRIPS_SQL}"

SERVING_SAMPLE_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, payment_type, duration_minutes, pickuphour
FROM {CLEAN_TRIPS_SQL}
ORDER BY tpep_pickup_datetime, trip_id, duration_minutes, payment_type NULLS LAST LIMIT 50000
"""

SILVER_NOTEBOOK_SQL = f"SELECT * FROM {IMPUTED_TRIPS_SQL}"

_DISTINCT_FILLED_DELIVERIES = derived_sql(
    f"(SELECT * EXCLUDE (month) FROM (SELECT DISTINCT * FROM {FILLED_DELIVERIES_SQL}))"
)
SILVER_NOTEBOOK_NEW_LAYOUT_SQL = f"""
SELECT * FROM {_DISTINCT_FILLED_DELIVERIES} WHERE {IS_PLAUSIBLE_SQL}
"""

REJECTED_TRIPS_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, fare_amount, trip_distance, duration_minutes,
    coalesce(duration_minutes < 1 OR duration_minutes > 240, true) AS bad_duration,
    coalesce(fare_amount <= 0, true) AS bad_fare,
    coalesce(trip_distance <= 0, true) AS bad_distance
FROM {DERIVED_TRIPS_SQL} WHERE NOT {IS_CLEAN_SQL}
"""

IMPUTE_MISSING_SQL = f"SELECT * FROM {FILLED_DELIVERIES_SQL}"

DEDUPE_SQL = "SELECT *, count(*) AS copies FROM bronze_trips GROUP BY ALL"

REDERIVE_FEATURES_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, duration_minutes,
    pickuphour, dayof_week, month
FROM {DERIVED_DELIVERIES_SQL}
"""

CLEAN_ETL_SQL = SILVER_ETL_SQL

CLEAN_NOTEBOOK_SQL = f"SELECT * FROM {DERIVED_TRIPS_SQL} WHERE {IS_PLAUSIBLE_SQL}"
