"""Model feature lists and deterministic train/validation/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from tripclock.functions.hashing import percent_bucket
from tripclock.functions.numbers import integer_divide
from tripclock.schemas import CALENDAR_COLUMNS

BASIC_FEATURES = ("trip_distance", "passenger_count", *CALENDAR_COLUMNS)
SERVED_FEATURES = (
    "passenger_count",
    "trip_distance",
    *CALENDAR_COLUMNS,
    "payment_type",
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
# A trip's hash bucket (0 to 99) determines its split; these are the inclusive lower bounds.
VALIDATION_START_BUCKET = 60
TEST_START_BUCKET = 80
NUM_FOLDS = 5


def side(*, validation: bool = False) -> Column:
    """Return a trip's label in the 80/20 split, or in the 60/20/20 split with ``validation``.

    The label depends only on ``trip_id``, so duplicates of a training trip never leak into the
    test set, and assignments stay stable as the table grows.
    """
    bucket = percent_bucket("trip_id")
    if not validation:
        return when(bucket < TEST_START_BUCKET, TRAIN).otherwise(TEST)
    holdout_split = when(bucket < TEST_START_BUCKET, VALIDATION).otherwise(TEST)
    return when(bucket < VALIDATION_START_BUCKET, TRAIN).otherwise(holdout_split)


def fold() -> Column:
    """Return a trip's cross-validation fold (0 to 4). The last fold is the test set."""
    return integer_divide(percent_bucket("trip_id") * NUM_FOLDS, 100).cast("int")


def training_rows(trips: DataFrame) -> DataFrame:
    """Return the training set of the 80/20 split."""
    return trips.filter(percent_bucket("trip_id") < TEST_START_BUCKET)


def held_out_rows(trips: DataFrame) -> DataFrame:
    """Return the test set of the 80/20 split."""
    return trips.filter(percent_bucket("trip_id") >= TEST_START_BUCKET)
