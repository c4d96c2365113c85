"""Training datasets: row filtering, feature vectors, train/test splits and feature scaling."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    when,
)

from tripclock.functions.numbers import any_missing, overflow_safe_agg
from tripclock.models.features import BASIC_FEATURES, TEST, TRAIN, side, training_rows
from tripclock.operators.cleaning import (
    clean_trips,
    drop_incomplete_rows,
    filter_model_ready,
)
from tripclock.plans.shared_sql import (
    CLEAN_TRIPS_SQL,
    IS_COMPLETE_SQL,
    MODEL_READY_TRIPS_SQL,
    SIDE_SQL,
)
from tripclock.schemas import DURATION
from tripclock.session import new_workspace_path
from tripclock.sources.inputs import RawTablePaths, read_raw_trips, read_trips
from tripclock.sources.tables import Table, read_table

log = logging.getLogger(__name__)


def build_training_table(
    spark: SparkSession, trips_path: str, training_path: str
) -> dict:
    """Write a feature vector and label for each clean trip with no missing features.

    The feature names are stored in the vector column's metadata and in the table's ``notes``.
    """
    clean_df = clean_trips(read_trips(spark, trips_path))
    has_missing = any_missing(clean_df, BASIC_FEATURES)
    observation = Observation()
    # The write has no shuffle, so task retries do not inflate the observed counts.
    observed_df = clean_df.observe(
        observation,
        count_if(~has_missing).alias("rows"),
        count_if(has_missing).alias("dropped_rows"),
    )
    metadata = {"feature_names": list(BASIC_FEATURES)}
    vector = array(*(col(name).cast("double") for name in BASIC_FEATURES))
    examples = observed_df.filter(~has_missing).select(
        "trip_id",
        vector.alias("features", metadata=metadata),
        col(DURATION).alias("label"),
    )
    Table(spark, training_path).replace(examples, notes=metadata)
    report = metadata | observation.get
    log.info("Training table: %s", report)
    return report


def split_trips(spark: SparkSession, trips_path: str, split_path: str) -> dict:
    """Write the clean trips partitioned by train/test split and return each split's row count."""
    split_df = clean_trips(read_trips(spark, trips_path)).withColumn("side", side())
    stored_df = Table(spark, split_path, partition_by="side").replace(split_df).read()
    count_exprs = (
        count_if(col("side") == name).alias(f"{name}_rows") for name in (TRAIN, TEST)
    )
    report = stored_df.agg(*count_exprs).first().asDict()
    log.info("Split: %s", report)
    return report


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the training table: five unscaled features and a duration label per trip."""
    training_path = f"{new_workspace_path(spark)}/training"
    build_training_table(spark, RawTablePaths(data_dir).trips, training_path)
    return read_table(spark, training_path)


def train_rows_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's training and test data: clean trips with no missing values."""
    return drop_incomplete_rows(
        clean_trips(read_raw_trips(spark, data_dir))
    ).withColumn("side", side())


def train_rows_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with all five basic features, allowing missing values in other columns."""
    clean_df = clean_trips(read_raw_trips(spark, data_dir))
    return drop_incomplete_rows(clean_df, BASIC_FEATURES).withColumn("side", side())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 80/20 train/test split and return each trip's assigned split and row count."""
    split_path = f"{new_workspace_path(spark)}/split"
    split_trips(spark, RawTablePaths(data_dir).trips, split_path)
    split_df = read_table(spark, split_path)
    return split_df.groupBy("trip_id", "side").agg(count("*").alias("row_count"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise features in both splits using the training mean and standard deviation."""
    trips = filter_model_ready(read_raw_trips(spark, data_dir))

    def compute_stats(name: str) -> Column:
        sample_stddev = overflow_safe_agg(
            col(name), lambda scale: stddev_samp(col(name) / scale)
        )
        stddev = when(F.min(name) < F.max(name), sample_stddev)
        return array(avg(name), stddev).alias(name)

    train_stats = training_rows(trips).agg(*map(compute_stats, BASIC_FEATURES)).first()

    def standardise(name: str) -> Column:
        mean, stddev = train_stats[name]
        return ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(f"z_{name}")

    return trips.select(
        "trip_id", side().alias("side"), *map(standardise, BASIC_FEATURES)
    )


FEATURE_ROWS_SQL = f"""
SELECT trip_id,
    [trip_distance, passenger_count, pickuphour, dayof_week, month]::DOUBLE[] AS features,
    duration_minutes AS label
FROM {CLEAN_TRIPS_SQL} WHERE NOT isnan(trip_distance) AND NOT isnan(passenger_count)
"""

TRAIN_ROWS_ALL_SQL = (
    f"SELECT *, {SIDE_SQL} AS side FROM {CLEAN_TRIPS_SQL} WHERE {IS_COMPLETE_SQL}"
)

TRAIN_ROWS_SUBSET_SQL = f"""
SELECT *, {SIDE_SQL} AS side FROM {CLEAN_TRIPS_SQL}
WHERE NOT isnan(trip_distance) AND NOT isnan(passenger_count)
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT trip_id, {SIDE_SQL} AS side, count(*) AS row_count FROM {CLEAN_TRIPS_SQL} GROUP BY 1
"""

_Z_SCORES = ", ".join(f"""coalesce(({name} - (SELECT avg({name}) FROM training)) / (
        SELECT stddev_samp({name}) FROM training HAVING min({name}) < max({name})
    ), 0) AS z_{name}""" for name in BASIC_FEATURES)
SCALED_FEATURES_SQL = f"""
WITH trips AS {MODEL_READY_TRIPS_SQL}, training AS (SELECT * FROM trips WHERE side = 'train')
SELECT trip_id, side, {_Z_SCORES} FROM trips
"""
