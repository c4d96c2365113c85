"""Batch and streaming readers for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from tripclock.errors import MissingInputError, TripclockError
from tripclock.functions.numbers import column
from tripclock.schemas import (
    REQUEST_FIELDS,
    TRIP_NUMERIC_COLUMNS,
    TRIP_TIMESTAMP_COLUMNS,
    require_columns,
)
from tripclock.sources.files import HadoopPath, StoredState
from tripclock.sources.tables import get_table_generation, read_table

# Process backlogs in micro-batches of about this size to limit reprocessing after a restart.
MICRO_BATCH_BYTES = 256 * 2**30


class RawTablePaths:
    """Paths to the six raw tables in a data directory. Each is a Parquet file or directory."""

    def __init__(self, data_dir: str):
        self.trips = f"{data_dir}/bronze_trips.parquet"
        self.deliveries = f"{data_dir}/trip_deliveries.parquet"
        self.requests = f"{data_dir}/eta_requests.parquet"
        self.request_bodies = f"{data_dir}/eta_request_bodies.parquet"
        self.predictions = f"{data_dir}/eta_predictions.parquet"
        self.links = f"{data_dir}/prediction_trips.parquet"


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trips with any schema and validate the columns required by all jobs.

    If the source has no ``trip_id`` column, derive one by hashing the whole record.
    """
    trips = read_table(spark, path)
    require_columns(
        trips, path, times=TRIP_TIMESTAMP_COLUMNS, numbers=TRIP_NUMERIC_COLUMNS
    )
    if "trip_id" in trips.columns:
        return trips
    return trips.withColumn("trip_id", xxhash64(*map(column, trips.columns)))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read trip updates, which also require a ``trip_id`` key and a ``delivered_at`` timestamp."""
    deliveries = read_table(spark, path)
    require_columns(
        deliveries,
        path,
        times=(*TRIP_TIMESTAMP_COLUMNS, "delivered_at"),
        numbers=(*TRIP_NUMERIC_COLUMNS, "trip_id"),
    )
    return deliveries


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read typed prediction requests. Only the ``payment_type`` column is optional."""
    requests = read_table(spark, path)
    if "payment_type" not in requests.columns:
        requests = requests.withColumn("payment_type", lit(None).cast("int"))
    require_columns(
        requests, path, times=["requested_at"], numbers=("request_id", *REQUEST_FIELDS)
    )
    return requests


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip records in ``data_dir`` and validate their required columns."""
    return read_trips(spark, RawTablePaths(data_dir).trips)


def read_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily incremental trip deliveries in ``data_dir``."""
    return read_deliveries(spark, RawTablePaths(data_dir).deliveries)


def read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed prediction requests in ``data_dir``."""
    return read_requests(spark, RawTablePaths(data_dir).requests)


def read_raw_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical prediction log in ``data_dir``."""
    return read_table(spark, RawTablePaths(data_dir).predictions)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, checkpoint_path: str
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream.

    Resuming on a rewritten table raises an error, since its rows would be processed twice.
    """
    source_path = HadoopPath(spark, path)
    if not source_path.exists():
        raise MissingInputError(f"No input at {path}")
    source_generations = StoredState(spark, f"{checkpoint_path}/inputs")
    generation = get_table_generation(spark, path)
    if source_path.uri not in source_generations.state:
        source_generations.commit(
            source_generations.state | {source_path.uri: generation}
        )
    if source_generations.state[source_path.uri] != generation:
        raise TripclockError(
            f"{path} was rewritten since the stream at {checkpoint_path} began"
        )
    if source_path.is_file():
        # File streams accept only directories and globs, so use a glob matching just this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    return reader.parquet(path)
