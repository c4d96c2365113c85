"""Validate raw prediction request bodies and select the rows a model can score."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tripclock.functions import strict_json
from tripclock.functions.numbers import any_missing, is_finite
from tripclock.schemas import CALENDAR_COLUMNS, REQUEST_FIELDS

# Requests without a payment type default to card.
DEFAULT_PAYMENT_TYPE = 1
MALFORMED = "malformed"


def with_default_payment(df: DataFrame) -> DataFrame:
    """Replace a null ``payment_type`` with the default."""
    return df.withColumn(
        "payment_type", coalesce("payment_type", lit(DEFAULT_PAYMENT_TYPE))
    )


def is_scorable(df: DataFrame) -> Column:
    """Return a non-null predicate for rows with a finite distance and all other required fields."""
    required_cols = ("trip_distance", "passenger_count", *CALENDAR_COLUMNS)
    return ~any_missing(df, required_cols) & is_finite("trip_distance")


def prepare_scorable_rows(df: DataFrame) -> DataFrame:
    """Filter to scorable rows and apply the default payment type. Value ranges are not checked."""
    return with_default_payment(df.filter(is_scorable(df)))


def validate_bodies(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into the six typed request fields and add an ``error`` column.

    ``error`` is null for a valid body, 'malformed' if the body is not a single strict JSON
    object, and otherwise the name of the first missing or invalid field. All request fields are
    null for invalid bodies.

    Cache the result before filtering it, or predicate pushdown will parse the body once per field.
    """
    parsed = col("_parsed")
    error = coalesce(
        when(~strict_json.is_object(parsed), MALFORMED),
        *(when(col(name).isNull(), name) for name in REQUEST_FIELDS),
    )
    is_valid = col("error").isNull()
    return (
        requests.withColumn("_parsed", strict_json.parse_object("body", REQUEST_FIELDS))
        .withColumns({name: _typed_field(parsed, name) for name in REQUEST_FIELDS})
        .withColumn("error", error)
        .withColumns({name: when(is_valid, col(name)) for name in REQUEST_FIELDS})
        .drop("_parsed")
    )


def _typed_field(parsed: Column, name: str) -> Column:
    """Return the field as its declared type, or null if it is invalid or required but missing."""
    value = strict_json.number(parsed, name)
    if name == "trip_distance":
        return when(F.abs(value) < math.inf, value)
    int_value = when(strict_json.is_integral(parsed, name), value.try_cast("int"))
    if name == "payment_type":
        return when(strict_json.has_value(parsed, name), int_value).otherwise(
            DEFAULT_PAYMENT_TYPE
        )
    return int_value
