"""Ingestion of raw trip files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tripclock.functions.times import month_start
from tripclock.operators.layouts import union_sources
from tripclock.plans.shared_sql import PICKUP_MONTH_SQL
from tripclock.schemas import PICKUP
from tripclock.session import new_workspace_path
from tripclock.sources.inputs import RawTablePaths, read_trips
from tripclock.sources.tables import Table, read_table


def ingest_trips(spark: SparkSession, source_path: str, bronze_path: str) -> dict:
    """Validate the required columns and overwrite bronze with the unmodified raw trips."""
    bronze_table = Table(spark, bronze_path).replace(read_trips(spark, source_path))
    return {"bronze_rows": bronze_table.read().count()}


def ingest_layouts(
    spark: SparkSession, source_paths: list[str], bronze_path: str
) -> None:
    """Overwrite bronze with the union of all sources, merging schemas and tagging each source."""
    sources = [
        (
            path.rstrip("/").rpartition("/")[2].removesuffix(".parquet"),
            read_trips(spark, path),
        )
        for path in source_paths
    ]
    Table(spark, bronze_path).replace(union_sources(sources))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw trips and report row and distinct trip counts per pickup month."""
    bronze_path = f"{new_workspace_path(spark)}/bronze"
    ingest_trips(spark, RawTablePaths(data_dir).trips, bronze_path)
    return (
        read_table(spark, bronze_path)
        .groupBy(month_start(PICKUP).alias("pickup_month"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("trip_id").alias("trip_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def bronze_union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trips in the original and delivery schemas into one bronze table and return it."""
    raw_paths = RawTablePaths(data_dir)
    bronze_path = f"{new_workspace_path(spark)}/bronze"
    ingest_layouts(spark, [raw_paths.trips, raw_paths.deliveries], bronze_path)
    return read_table(spark, bronze_path)


BRONZE_INGEST_SQL = f"""
SELECT {PICKUP_MONTH_SQL} AS pickup_month, count(*) AS row_count,
    count(DISTINCT trip_id) AS trip_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM bronze_trips GROUP BY 1
"""

BRONZE_UNION_LAYOUTS_SQL = """
SELECT *, NULL::DOUBLE AS ehail_fee, NULL::VARCHAR AS billing_month,
    NULL::TIMESTAMP AS delivered_at, 'bronze_trips' AS source_table
FROM bronze_trips
UNION ALL SELECT *, 'trip_deliveries' FROM trip_deliveries
"""
