"""Incremental updates to the silver table as deliveries arrive.

Silver is partitioned by pickup month and uses a merged schema for both source layouts. There are
two update modes: *load* appends every clean delivered row, and *merge* upserts each trip's latest
delivery. Both take complete deliveries and are idempotent, so retries and reruns are safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tripclock.functions.times import month_start
from tripclock.operators.cleaning import clean_trips
from tripclock.operators.corrections import select_delivery_rows, get_latest_deliveries
from tripclock.operators.layouts import merge_schemas, conform_to_schema
from tripclock.operators.lookups import Lookup
from tripclock.operators.ranking import cluster_by_range
from tripclock.operators.reports import average_duration
from tripclock.operators.sampling import split_at_time_midpoint
from tripclock.plans.shared_sql import (
    CLEAN_DELIVERIES_SQL,
    CLEAN_TRIPS_SQL,
    CURRENT_ROWS_SQL,
    PICKUP_MONTH_SQL,
)
from tripclock.schemas import CALENDAR_COLUMNS, DELIVERIES, DURATION, PICKUP
from tripclock.session import reliable_checkpoint, new_workspace_path
from tripclock.sources.inputs import (
    read_raw_deliveries,
    read_raw_trips,
    read_deliveries,
    read_trips,
)
from tripclock.sources.tables import Table, list_source_files, source_file

MONTH = "pickup_month"
# Updating a trip rewrites its whole file (copy-on-write). Rows per file default to this fraction
# of the initial trip count, clamped to these bounds; the upper bound is about 25 MB.
FILE_SHARE = 0.002
MIN_FILE_ROWS = 1_000
MAX_FILE_ROWS = 1_000_000


class MonthlySilver:
    """An incremental silver table, partitioned by pickup month and clustered by ``trip_id``.

    It contains only clean trips and is read like any other table. Processed deliveries are tracked
    in companion log tables. Log entries are written first but take effect only once the silver
    commit references their run number, so the tables stay consistent if a run fails at any point.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = Table(spark, path, partition_by=MONTH)

    def read(self) -> DataFrame:
        """Read the clean trips."""
        return self.table.read()

    def start(self, trips_df: DataFrame, file_rows: int | None = None) -> None:
        """Overwrite the table with the clean rows of ``trips_df``, adding the delivery columns."""
        if file_rows is None:
            file_rows = min(
                max(int(FILE_SHARE * trips_df.count()), MIN_FILE_ROWS), MAX_FILE_ROWS
            )
        silver_df = cluster_by_range(
            _to_silver_rows(trips_df, merge_schemas(trips_df.schema, DELIVERIES)),
            MONTH,
            "trip_id",
        )
        self.table = Table(self._spark, self.table.path, MONTH, file_rows).replace(
            silver_df
        )

    def loaded_deliveries(self) -> DataFrame | None:
        """Return the ``delivered_at`` of every loaded delivery, or None before the first load."""
        return self._recorded("loads")

    def load(self, deliveries_df: DataFrame) -> None:
        """Append the clean rows of deliveries not yet loaded, without rewriting existing files."""
        schema = self._layout()
        loaded_df = self.loaded_deliveries()
        if loaded_df is not None:
            deliveries_df = Lookup(loaded_df, "delivered_at").join(
                deliveries_df, "left_anti"
            )
        new_df = cluster_by_range(
            _to_silver_rows(deliveries_df, schema), MONTH, "trip_id"
        )
        metadata = self._record(
            "loads", deliveries_df.select("delivered_at").distinct()
        )
        self.table.append(new_df, notes=metadata)

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert each trip's latest delivery, unless its stored rows are at least as recent.

        Only files containing a replaced row are rewritten. Finding them scans only ``trip_id``,
        pruned to the delivered ID ranges. Applied deliveries are logged because silver keeps no
        tombstones, so a replay would otherwise reinsert a deleted trip.
        """
        schema = self._layout()
        latest_df = reliable_checkpoint(
            get_latest_deliveries(deliveries_df, self._recorded("merges"))
        )
        latest_lookup = Lookup(latest_df, "trip_id")
        files = list_source_files(
            latest_lookup.join(
                self.read().select("trip_id", source_file()), "left_semi"
            )
        )
        unchanged_df = latest_lookup.join(self.table.read(files), "left_anti")
        merged_df = _to_silver_rows(
            select_delivery_rows(deliveries_df, latest_lookup), schema
        ).unionByName(unchanged_df)
        metadata = self._record("merges", latest_df)
        self.table.append(
            cluster_by_range(merged_df, MONTH, "trip_id"),
            replacing=files,
            notes=metadata,
        )

    def _recorded(self, log_name: str) -> DataFrame | None:
        """Return the log entries of committed runs, first rolling back any uncommitted ones."""
        log_table = self.table.companion(log_name)
        last_run = self.table.notes.get(log_name, 0)
        if log_table.notes.get("run", 0) > last_run:
            stale_files = list_source_files(
                log_table.read().filter(col("run") > last_run).select(source_file())
            )
            log_table.append(
                log_table.read(files=[]), replacing=stale_files, notes={"run": last_run}
            )
        return log_table.read().drop("run") if last_run else None

    def _record(self, log_name: str, df: DataFrame) -> dict:
        """Write the next run's log entries and return the metadata needed to commit them."""
        run = self.table.notes.get(log_name, 0) + 1
        self.table.companion(log_name).append(
            df.withColumn("run", lit(run)), notes={"run": run}
        )
        return {log_name: run}

    def _layout(self) -> StructType:
        derived_cols = (DURATION, *CALENDAR_COLUMNS, MONTH)
        return StructType(
            [field for field in self.table.schema if field.name not in derived_cols]
        )


def _to_silver_rows(trips_df: DataFrame, schema: StructType) -> DataFrame:
    """Conform raw trips to ``schema``, clean them and add the partition column."""
    return clean_trips(conform_to_schema(trips_df, schema)).withColumn(
        MONTH, month_start(PICKUP)
    )


def start_monthly_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    file_rows: int | None = None,
) -> None:
    """Run the initial load: overwrite silver with the clean bronze trips, partitioned by month."""
    MonthlySilver(spark, silver_path).start(read_trips(spark, bronze_path), file_rows)


def load_deliveries(
    spark: SparkSession, deliveries_path: str, silver_path: str
) -> None:
    """Append the clean rows of new deliveries to monthly silver."""
    MonthlySilver(spark, silver_path).load(read_deliveries(spark, deliveries_path))


def merge_deliveries(
    spark: SparkSession, deliveries_path: str, silver_path: str
) -> None:
    """Merge deliveries into monthly silver: insert new trips, update or delete existing ones."""
    MonthlySilver(spark, silver_path).merge(read_deliveries(spark, deliveries_path))


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries in two batches and return row counts and mean duration per pickup month."""
    silver = MonthlySilver(spark, f"{new_workspace_path(spark)}/silver")
    silver.start(read_raw_trips(spark, data_dir))
    for batch_df in split_at_time_midpoint(
        read_raw_deliveries(spark, data_dir), "delivered_at"
    ):
        silver.load(batch_df)
    return (
        silver.read()
        .groupBy(MONTH)
        .agg(
            count_if(col("delivered_at").isNull()).alias("base_rows"),
            count("delivered_at").alias("added_rows"),
            average_duration().alias("avg_duration"),
        )
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries in two batches and return the current clean rows of every trip."""
    silver = MonthlySilver(spark, f"{new_workspace_path(spark)}/silver")
    silver.start(read_raw_trips(spark, data_dir))
    for batch_df in split_at_time_midpoint(
        read_raw_deliveries(spark, data_dir), "delivered_at"
    ):
        silver.merge(batch_df)
    return silver.read().select(
        "trip_id",
        PICKUP,
        "trip_distance",
        "fare_amount",
        "payment_type",
        DURATION,
        "delivered_at",
    )


SILVER_INCREMENTAL_LOAD_SQL = f"""
SELECT {PICKUP_MONTH_SQL} AS pickup_month, count(*) - count(delivered_at) AS base_rows,
    count(delivered_at) AS added_rows, avg(duration_minutes) AS avg_duration
FROM (SELECT * FROM {CLEAN_TRIPS_SQL} UNION ALL BY NAME SELECT * FROM {CLEAN_DELIVERIES_SQL})
GROUP BY 1
"""

SILVER_UPSERT_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, trip_distance, fare_amount, payment_type, duration_minutes,
    delivered_at
FROM {CURRENT_ROWS_SQL}
"""
