"""Column names, raw table schemas and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType, TimestampNTZType, TimestampType

from tripclock.errors import SchemaError

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DURATION = "duration_minutes"
CALENDAR_COLUMNS = ("pickuphour", "dayof_week", "month")

TRIP_TIMESTAMP_COLUMNS = (PICKUP, DROPOFF)
TRIP_NUMERIC_COLUMNS = (
    "trip_distance",
    "passenger_count",
    "fare_amount",
    "payment_type",
)
REQUEST_FIELDS = ("trip_distance", "passenger_count", *CALENDAR_COLUMNS, "payment_type")


def _layout(column_types: dict[str, str]) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


_TRIP_FIELDS = {
    "trip_id": "long",
    "vendor_id": "long",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "rate_code": "double",
    "store_and_fwd_flag": "string",
    "pickup_zone_id": "long",
    "dropoff_zone_id": "long",
    "payment_type": "long",
    "fare_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "congestion_surcharge": "double",
    "total_amount": "double",
    "meter_note": "string",
}
_REQUEST_METADATA_FIELDS = {"request_id": "long", "requested_at": "timestamp"}

TRIPS = _layout(_TRIP_FIELDS)
DELIVERIES = _layout(
    {
        **_TRIP_FIELDS,
        "passenger_count": "long",
        "rate_code": "integer",
        "congestion_surcharge": "float",
        "ehail_fee": "double",
        "month": "string",
        "delivered_at": "timestamp_ntz",
    }
)
REQUESTS = _layout(
    {
        **_REQUEST_METADATA_FIELDS,
        **dict.fromkeys(REQUEST_FIELDS, "integer"),
        "trip_distance": "double",
    }
)
REQUEST_BODIES = _layout({**_REQUEST_METADATA_FIELDS, "body": "string"})
PREDICTIONS = _layout(
    {
        "id": "long",
        "logged_at": "timestamp",
        "trip_distance": "double",
        "passenger_count": "integer",
        "pickuphour": "integer",
        "predicted_duration": "double",
        "model_version": "string",
    }
)
LINKS = _layout({"prediction_id": "long", "trip_id": "long"})


def require_columns(
    df: DataFrame,
    source_name: str,
    *,
    numbers: Iterable[str] = (),
    times: Iterable[str] = (),
) -> None:
    """Raise a ``SchemaError`` listing all required columns that are missing or of the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    type_checks = (
        (times, (TimestampType, TimestampNTZType), "a timestamp"),
        (numbers, NumericType, "a number"),
    )
    errors = []
    for names, accepted_types, expected in type_checks:
        for name in names:
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif not isinstance(actual_types[name], accepted_types):
                errors.append(
                    f"column {name} is {actual_types[name].simpleString()}, not {expected}"
                )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
