"""Streaming jobs that clean and deduplicate trip deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tripclock.functions.times import month_start
from tripclock.operators.cleaning import clean_trips
from tripclock.operators.layouts import COLUMN_RENAMES, conform_to_table
from tripclock.operators.lookups import Lookup
from tripclock.operators.ranking import cluster_by_range
from tripclock.plans.incremental import MONTH
from tripclock.plans.shared_sql import CLEAN_DELIVERIES_SQL
from tripclock.schemas import DELIVERIES, PICKUP
from tripclock.session import reliable_checkpoint, new_workspace_path
from tripclock.sources.inputs import RawTablePaths, read_parquet_stream
from tripclock.sources.tables import BatchId, Table, read_table
from tripclock.streaming.sinks import start_foreach_batch

# Delivery metadata columns, which are not part of the record's payload.
ENVELOPE = ("month", "delivered_at")


def start_silver_stream(
    spark: SparkSession,
    deliveries_path: str,
    silver_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Clean incoming deliveries and append them to the silver table exactly once.

    The query is stateless and needs no shuffle. If the silver table exists, rows are conformed
    to its schema and extra columns are dropped.
    """

    def append_clean_trips(batch_df: DataFrame, batch_id: BatchId) -> None:
        silver_table = Table(batch_df.sparkSession, silver_path)
        clean_df = clean_trips(batch_df)
        if silver_table.exists:
            normalized_df = batch_df.withColumnsRenamed(COLUMN_RENAMES).withColumn(
                MONTH, month_start(PICKUP)
            )
            clean_df = conform_to_table(clean_trips(normalized_df), silver_table.schema)
        silver_table.append(clean_df, batch=batch_id)

    deliveries = read_parquet_stream(
        spark, deliveries_path, DELIVERIES, checkpoint_path
    )
    return start_foreach_batch(deliveries, append_clean_trips, checkpoint_path, every)


def start_dedupe_stream(
    spark: SparkSession,
    deliveries_path: str,
    records_path: str,
    checkpoint_path: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and append incoming records, regardless of how late a duplicate arrives.

    Tracking every record would grow the state store without bound, so batches are deduplicated
    against the output table. Its files are sorted by ``trip_id``, so a batch reads only the
    Parquet pages near its IDs and shuffles only existing records with matching IDs.
    """

    def append_new_records(batch_df: DataFrame, batch_id: BatchId) -> None:
        table = Table(batch_df.sparkSession, records_path)
        records = batch_df.drop(*ENVELOPE)
        if table.has(batch_id):
            return
        combined_df = records.withColumn("stored", lit(False))
        if table.exists:
            id_lookup = Lookup(
                reliable_checkpoint(records.select("trip_id").distinct()), "trip_id"
            )
            existing_df = id_lookup.join(table.read(), "left_semi")
            combined_df = combined_df.unionByName(
                existing_df.withColumn("stored", lit(True))
            )
        # Unlike an anti join, groupBy collapses duplicates map-side before the shuffle.
        deduped_df = combined_df.groupBy(*records.columns).agg(
            F.max("stored").alias("stored")
        )
        new_df = deduped_df.filter(~col("stored")).drop("stored")
        table.append(cluster_by_range(new_df, "trip_id"), batch=batch_id)

    deliveries = read_parquet_stream(
        spark, deliveries_path, DELIVERIES, checkpoint_path
    )
    return start_foreach_batch(deliveries, append_new_records, checkpoint_path, every)


def stream_silver_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and clean all deliveries and return the resulting silver table."""
    workspace = new_workspace_path(spark)
    source = RawTablePaths(data_dir).deliveries
    silver_path = f"{workspace}/silver"
    start_silver_stream(
        spark, source, silver_path, f"{workspace}/checkpoint"
    ).awaitTermination()
    return read_table(spark, silver_path)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return the deduplicated records."""
    workspace = new_workspace_path(spark)
    source = RawTablePaths(data_dir).deliveries
    records_path = f"{workspace}/records"
    start_dedupe_stream(
        spark, source, records_path, f"{workspace}/checkpoint"
    ).awaitTermination()
    return read_table(spark, records_path)


STREAM_SILVER_ETL_SQL = f"SELECT * FROM {CLEAN_DELIVERIES_SQL}"

STREAM_DEDUPE_SQL = (
    "SELECT DISTINCT * EXCLUDE (month, delivered_at) FROM trip_deliveries"
)
