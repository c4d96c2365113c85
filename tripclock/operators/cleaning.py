"""Transform raw meter records into silver: derived columns, imputation and validation rules.

*Clean* trips pass the production rules. *Plausible* trips pass the imputation job's rules, which
ignore fares but limit distance and require a passenger. *Model-ready* trips pass both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, struct, when
from pyspark.sql.types import IntegralType, StringType, StructField

from tripclock.functions.numbers import (
    any_missing,
    column,
    finite_or_null,
    is_finite,
    is_floating,
    is_missing,
    is_positive_or_nan,
)
from tripclock.functions.times import pickup_calendar_features, trip_duration_minutes
from tripclock.schemas import CALENDAR_COLUMNS, DURATION

# Inclusive bounds on valid trip duration and distance.
MIN_MINUTES = 1
MAX_MINUTES = 240
MAX_MILES = 200

# Sentinel values for missing integers and strings.
INTEGER_FILL_VALUE = -1
STRING_FILL_VALUE = "Unknown"


def derive_features(trips: DataFrame) -> DataFrame:
    """Append duration and calendar columns, replacing any existing columns with the same names."""
    derived_cols = {DURATION: trip_duration_minutes(), **pickup_calendar_features()}
    return trips.drop(DURATION, *CALENDAR_COLUMNS).withColumns(derived_cols)


def _production_rules() -> dict[str, Column]:
    return {
        "duration": col(DURATION).between(MIN_MINUTES, MAX_MINUTES),
        "fare": is_positive_or_nan("fare_amount"),
        "distance": is_positive_or_nan("trip_distance"),
    }


def is_clean() -> Column:
    """Check for a 1 to 240 minute duration and positive fare and distance (NaN passes, not null)."""
    rules = _production_rules()
    return rules["fare"] & rules["distance"] & rules["duration"]


def rule_violation_flags() -> dict[str, Column]:
    """Return the non-null flags ``bad_duration``, ``bad_fare`` and ``bad_distance``."""
    return {
        f"bad_{name}": ~rule.eqNullSafe(True)
        for name, rule in _production_rules().items()
    }


def has_plausible_distance() -> Column:
    """Check that the distance is above 0 and at most 200 miles. NaN fails."""
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_MILES)


def is_plausible() -> Column:
    """Check for a plausible distance, a positive duration and a positive or NaN passenger count."""
    return (
        has_plausible_distance()
        & is_positive_or_nan("passenger_count")
        & (col(DURATION) > 0)
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """Build production silver: clean rows with derived columns, keeping duplicates and nulls."""
    return derive_features(trips).filter(is_clean())


def plausible_trips(trips: DataFrame) -> DataFrame:
    """Add derived columns and filter to plausible rows."""
    return derive_features(trips).filter(is_plausible())


def filter_model_ready(trips: DataFrame) -> DataFrame:
    """Return clean, plausible rows with finite features, as required by linear models."""
    return clean_trips(trips).filter(is_plausible() & is_finite("passenger_count"))


def imputed_trips(trips: DataFrame, means: Row | None = None) -> DataFrame:
    """Build imputed silver: impute missing values, deduplicate, then filter to plausible rows.

    Order matters: imputation can create duplicates, and the means include duplicate rows.
    """
    return plausible_trips(fill_missing(trips, means).distinct())


def drop_incomplete_rows(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with null or NaN in any ``subset`` column (all columns by default)."""
    return df.filter(~any_missing(df, subset or df.columns))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``, with partial aggregation before the shuffle."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias("copies"))


def fill_missing(df: DataFrame, means: Row | None = None) -> DataFrame:
    """Impute floats with their finite mean, integers with -1 and strings with 'Unknown'.

    Other types are unchanged. Pass precomputed ``finite_means`` as ``means`` to avoid a scan.
    """
    if means is None:
        means = df.agg(finite_means(df), count("*")).first()[0]

    def impute_column(field: StructField) -> Column:
        if isinstance(field.dataType, IntegralType):
            fill_value = INTEGER_FILL_VALUE
        elif isinstance(field.dataType, StringType):
            fill_value = STRING_FILL_VALUE
        else:
            fill_value = means[field.name] if is_floating(field) else None
        value = column(field.name)
        if fill_value is None:
            return value
        fill_literal = lit(fill_value).cast(field.dataType)
        return when(is_missing(field), fill_literal).otherwise(value).alias(field.name)

    return df.select(*map(impute_column, df.schema))


def finite_means(df: DataFrame) -> Column:
    """Return an aggregate struct with the mean of each floating-point column's finite values."""

    def clamped_mean(name: str) -> Column:
        # Clamp to [min, max] so rounding error cannot add a second value to a constant column.
        value = finite_or_null(name)
        return least(greatest(avg(value), F.min(value)), F.max(value)).alias(name)

    return struct(
        *(clamped_mean(field.name) for field in df.schema if is_floating(field))
    )
