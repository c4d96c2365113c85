"""Data quality reports on the raw trips and on the effect of each cleaning rule set."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tripclock.functions.numbers import (
    any_missing,
    exact_mean,
    to_hundredths,
    is_floating,
)
from tripclock.functions.times import month_start
from tripclock.operators.cleaning import (
    deduplicate_with_counts,
    derive_features,
    imputed_trips,
    is_clean,
)
from tripclock.operators.profiling import (
    count_missing,
    describe_columns,
    estimate_cardinalities,
    preview,
)
from tripclock.operators.reports import count_anomalies
from tripclock.plans.shared_sql import (
    CLEAN_TRIPS_SQL,
    DERIVED_TRIPS_SQL,
    IMPUTED_TRIPS_SQL,
    IS_CLEAN_SQL,
    IS_COMPLETE_SQL,
    PICKUP_MONTH_SQL,
)
from tripclock.schemas import DELIVERIES, DURATION, PICKUP, TRIPS
from tripclock.sources.inputs import RawTablePaths, read_raw_trips
from tripclock.sources.tables import read_table

log = logging.getLogger(__name__)


def profile_table(spark: SparkSession, table_path: str) -> dict:
    """Return a table's column names, types and counts, along with a five-row preview."""
    df = read_table(spark, table_path)
    columns = [row.asDict() for row in describe_columns(df).collect()]
    return {"columns": columns, "preview": preview(df)}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types and counts for both raw trip tables, and log five rows of each."""

    def profile(table_name: str, path: str) -> DataFrame:
        df = read_table(spark, path)
        log.info("Five rows of %s:\n%s", table_name, "\n".join(preview(df)))
        return describe_columns(df).select(lit(table_name).alias("table_name"), "*")

    paths = RawTablePaths(data_dir)
    return profile("bronze_trips", paths.trips).union(
        profile("trip_deliveries", paths.deliveries)
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in each column of the raw trips."""
    return count_missing(read_table(spark, RawTablePaths(data_dir).trips))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to distinguish categorical columns from measures."""
    return estimate_cardinalities(read_table(spark, RawTablePaths(data_dir).trips))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the production rules reject, by reason, and the NaN values that pass."""
    return count_anomalies(derive_features(read_raw_trips(spark, data_dir)))


def quality_by_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and clean rows by meter vendor and pickup month."""
    trips = read_raw_trips(spark, data_dir)
    deduplicated = deduplicate_with_counts(trips).withColumn(
        "incomplete", any_missing(trips, trips.columns)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        derive_features(deduplicated)
        .groupBy("vendor_id", month_start(PICKUP).alias("pickup_month"))
        .agg(
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - count("*")).alias("duplicate_rows"),
            count_rows_where(col("incomplete")).alias("incomplete_rows"),
            count_rows_where(is_clean()).alias("clean_rows"),
        )
        .withColumn("clean_share", col("clean_rows") / col("row_count"))
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct trip count and mean duration under each rule set.

    Each row is flagged for every rule set it passes, so all five share one shuffle on ``trip_id``.
    """
    raw = read_raw_trips(spark, data_dir)
    trips, clean = derive_features(raw), is_clean()
    rules = {
        "bronze": lit(True),
        "etl": clean,
        "train_all": clean & ~any_missing(trips, trips.columns),
        "train_subset": clean
        & ~any_missing(trips, ["trip_distance", "passenger_count"]),
    }
    rule_sets = [*rules, "notebook"]
    flagged = trips.withColumns(rules).select("trip_id", DURATION, *rules)
    imputed = imputed_trips(raw).select(
        "trip_id", DURATION, lit(True).alias("notebook")
    )

    def aggregate_per_trip(rule_set: str) -> Column:
        # Cast to double: stuck clocks give decades-long durations whose sum could overflow bigint.
        duration = when(col(rule_set), to_hundredths(DURATION).cast("double"))
        return struct(
            count_if(rule_set).alias("rows"),
            count(duration).alias("timed"),
            F.sum(duration).alias("hundredths"),
        ).alias(rule_set)

    def aggregate_totals(rule_set: str) -> Column:
        trip_stats = col(rule_set)
        return struct(
            lit(rule_set).alias("rule_set"),
            coalesce(F.sum(trip_stats["rows"]), lit(0)).alias("row_count"),
            count_if(trip_stats["rows"] > 0).alias("trip_count"),
            exact_mean(
                F.sum(trip_stats["hundredths"]), F.sum(trip_stats["timed"])
            ).alias("avg_duration"),
        )

    return (
        flagged.unionByName(imputed, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(*map(aggregate_per_trip, rule_sets))
        .agg(array(*map(aggregate_totals, rule_sets)).alias("totals"))
        .select(inline("totals"))
    )


_NAN_COUNTS = {
    (table, field.name): (
        f"count(*) FILTER (isnan({field.name}))" if is_floating(field) else "0"
    )
    for table, schema in (("bronze_trips", TRIPS), ("trip_deliveries", DELIVERIES))
    for field in schema
}

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count({field.name}) - {_NAN_COUNTS[table, field.name]} AS non_null_count
    FROM {table}"""
    for table, schema in (("bronze_trips", TRIPS), ("trip_deliveries", DELIVERIES))
    for position, field in enumerate(schema, 1)
)

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        ({_NAN_COUNTS["bronze_trips", name]})::BIGINT AS nan_count,
        null_count + nan_count AS missing_count,
        missing_count / nullif(count(*), 0) AS missing_share
    FROM bronze_trips""" for name in TRIPS.names
)

ANOMALY_REPORT_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (clean) AS rows_kept,
    count(*) FILTER (NOT clean) AS rows_removed,
    count(*) FILTER (duration_minutes IS NULL) AS no_duration,
    count(*) FILTER (duration_minutes < 1) AS too_short,
    count(*) FILTER (duration_minutes > 240) AS too_long,
    count(*) FILTER (fare_amount IS NULL OR fare_amount <= 0) AS bad_fare,
    count(*) FILTER (trip_distance IS NULL OR trip_distance <= 0) AS bad_distance,
    count(*) FILTER (clean AND isnan(fare_amount)) AS kept_nan_fare,
    count(*) FILTER (clean AND isnan(trip_distance)) AS kept_nan_distance
FROM (SELECT *, {IS_CLEAN_SQL} AS clean FROM {DERIVED_TRIPS_SQL})
"""

QUALITY_BY_VENDOR_MONTH_SQL = f"""
SELECT vendor_id, {PICKUP_MONTH_SQL} AS pickup_month, count(*) AS row_count,
    count(*) - count(DISTINCT trips) AS duplicate_rows,
    count(*) FILTER (NOT {IS_COMPLETE_SQL}) AS incomplete_rows,
    count(*) FILTER ({IS_CLEAN_SQL}) AS clean_rows, clean_rows / row_count AS clean_share
FROM {DERIVED_TRIPS_SQL} AS trips GROUP BY 1, 2
"""

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule_set}' AS rule_set, count(*) AS row_count,
        count(DISTINCT trip_id) AS trip_count, avg(duration_minutes) AS avg_duration
    FROM {source}"""
    for rule_set, source in {
        "bronze": DERIVED_TRIPS_SQL,
        "etl": CLEAN_TRIPS_SQL,
        "train_all": f"{CLEAN_TRIPS_SQL} WHERE {IS_COMPLETE_SQL}",
        "train_subset": f"""{CLEAN_TRIPS_SQL}
            WHERE NOT isnan(trip_distance) AND NOT isnan(passenger_count)""",
        "notebook": IMPUTED_TRIPS_SQL,
    }.items()
)
