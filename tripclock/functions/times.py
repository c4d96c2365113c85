"""Durations and calendar fields. No time zone conversion is applied to wall-clock times."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    month,
    rint,
    timestamp_seconds,
    trunc,
    unix_seconds,
)
from pyspark.sql.types import DataType, TimestampType

from tripclock.functions.numbers import quoted
from tripclock.schemas import DROPOFF, PICKUP

_SECONDS_PER_DAY = 86_400


def epoch_seconds(name: str) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down to the whole second."""
    seconds = f"unix_timestamp({quoted(name)})"
    # unix_timestamp truncates toward zero, which rounds pre-1970 timestamps up.
    rounded_up = f"{seconds} <= 0 AND pmod({seconds}, 60) != second({quoted(name)})"
    return expr(f"{seconds} - IF({rounded_up}, 1, 0)")


def timestamp_literal(seconds: int, data_type: DataType) -> Column:
    """Build a literal of the given timestamp type from Unix epoch ``seconds``."""
    if isinstance(data_type, TimestampType):
        return timestamp_seconds(lit(seconds))
    return expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '{seconds:d}' SECOND")


def trip_duration_minutes() -> Column:
    """Compute dropoff minus pickup in minutes, to two decimals; null if either time is null.

    Whole seconds never fall halfway between two hundredths of a minute, so ``rint`` matches
    ``round`` and avoids a decimal conversion for every row.
    """
    seconds = epoch_seconds(DROPOFF) - epoch_seconds(PICKUP)
    return rint(seconds * 100 / 60) / 100


def pickup_calendar_features() -> dict[str, Column]:
    """Return the pickup hour (0-23), day of week (1 = Sunday, 7 = Saturday) and month (1-12)."""
    return {
        "pickuphour": hour(PICKUP),
        "dayof_week": dayofweek(PICKUP),
        "month": month(PICKUP),
    }


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(timestamp, "month")


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(name) / _SECONDS_PER_DAY).cast("int"))
