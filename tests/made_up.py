"""Test data factories for the raw tables. All data is synthetic, including the malformed text."""

import json
import math
import random
import uuid
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripclock.models.linear import Line
from tripclock.models.model import DurationModel
from tripclock.schemas import (
    DELIVERIES,
    DROPOFF,
    LINKS,
    PICKUP,
    PREDICTIONS,
    REQUEST_BODIES,
    REQUEST_FIELDS,
    REQUESTS,
    TRIPS,
)

NAN, INF = math.nan, math.inf
NOON = datetime(2024, 5, 14, 12)
APRIL = datetime(2025, 4, 1, tzinfo=UTC)
TABLE_SCHEMAS = {
    "bronze_trips": TRIPS,
    "trip_deliveries": DELIVERIES,
    "eta_requests": REQUESTS,
    "eta_request_bodies": REQUEST_BODIES,
    "eta_predictions": PREDICTIONS,
    "prediction_trips": LINKS,
}


def make_trip(
    trip_id: int = 1, *, at: datetime = NOON, seconds: float = 600, **overrides
) -> dict:
    """Build a valid, fully populated trip record with optional field overrides."""
    return {
        "trip_id": trip_id,
        "vendor_id": 1,
        PICKUP: at,
        DROPOFF: at + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "rate_code": 1,
        "store_and_fwd_flag": "N",
        "pickup_zone_id": 77,
        "dropoff_zone_id": 12,
        "payment_type": 1,
        "fare_amount": 12.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "congestion_surcharge": 2.5,
        "total_amount": 16.5,
        "meter_note": "",
    } | overrides


def make_delivery(trip: dict, day_of_year: int) -> dict:
    """Build a delivery row for a trip record delivered on the given day of 2025."""
    delivered_at = datetime(2025, 1, 1, 2, 30) + timedelta(days=day_of_year - 1)
    return (
        {"ehail_fee": None}
        | trip
        | {"month": f"{delivered_at:%Y-%m}", "delivered_at": delivered_at}
    )


def make_request(request_id: int = 1, **overrides) -> dict:
    """Build a valid ETA request with optional field overrides."""
    fields = dict(zip(REQUEST_FIELDS, (2.5, 1, 14, 3, 5, 1)))
    requested_at = APRIL + timedelta(minutes=request_id)
    return {"request_id": request_id, "requested_at": requested_at} | fields | overrides


def make_raw_request(request_id: int, body: str | None) -> dict:
    """Build a raw request row with the given body."""
    return {"request_id": request_id, "requested_at": APRIL, "body": body}


def to_request_body(request: dict) -> str:
    """Serialize a request to the JSON body a client would send."""
    return json.dumps({name: request[name] for name in REQUEST_FIELDS})


def make_prediction_log_row(row_id: int = 1, **overrides) -> dict:
    """Build a historical prediction log row with optional field overrides."""
    return {
        "id": row_id,
        "logged_at": datetime(2025, 3, 9, tzinfo=UTC) + timedelta(minutes=7 * row_id),
        "trip_distance": 2.5,
        "passenger_count": 1,
        "pickuphour": 12,
        "predicted_duration": 11.0,
        "model_version": "v1.0",
    } | overrides


def make_valid_trips(count: int, *, first_id: int = 1, pace: float = 3.0) -> list[dict]:
    """Generate valid trips across 2024 at about ``pace`` minutes per mile, slower at rush hour."""
    rng = random.Random(first_id)

    def make_random_trip(trip_id: int) -> dict:
        pickup_at = datetime(2024, 1, 1) + timedelta(
            seconds=rng.randrange(366 * 86_400)
        )
        miles = round(0.3 + min(rng.expovariate(0.35), 20), 2)
        minutes = (2 + pace * miles + 4 * (16 <= pickup_at.hour <= 18)) * rng.uniform(
            0.85, 1.15
        )
        return make_trip(
            trip_id,
            at=pickup_at,
            seconds=round(minutes * 60),
            trip_distance=miles,
            fare_amount=round(3 + 2.5 * miles, 2),
            passenger_count=rng.choice((1, 1, 1, 2, 4)),
            payment_type=rng.choice((1, 1, 2, 3)),
            pickup_zone_id=rng.choice((77, 77, 3, 5, 8)),
            vendor_id=rng.choice((1, 2)),
        )

    return [make_random_trip(first_id + i) for i in range(count)]


def make_edge_case_trips() -> list[dict]:
    """Build one trip record per edge case, including records with duplicate trip IDs."""
    measure_columns = ("trip_distance", "fare_amount", "tip_amount")
    edge_cases = [
        *({name: None} for name in TRIPS.names[1:]),
        *(
            {name: value}
            for name in measure_columns
            for value in (NAN, INF, -INF, 0.0, -0.0, -4.5)
        ),
        *(
            {"trip_distance": miles}
            for miles in (1e-9, 1.0, 200.0, 200.01, 98_765.4, 1e20)
        ),
        *(
            {"seconds": duration}
            for duration in (-600, 0, 1, 59, 60, 14_400, 14_401, 86_400)
        ),
        *({"passenger_count": count} for count in (0, -2, 9)),
        *({"payment_type": code} for code in (0, -1, 2**40)),
        *({"store_and_fwd_flag": flag} for flag in ("", " N", "n", "Unknown")),
        {"at": NOON + timedelta(milliseconds=900), "seconds": 59.2},
        {"at": NOON + timedelta(milliseconds=100), "seconds": 59.8},
        {"at": datetime(2024, 3, 10, 1, 50), "seconds": 2400},
        {"at": datetime(2024, 3, 10, 2, 30)},
        {"at": datetime(2024, 11, 3, 1, 30), "seconds": 3600},
        {"at": datetime(2024, 12, 31, 23, 59, 59, 999_000)},
        {"at": datetime(1969, 12, 31, 23, 59, 29, 500_000), "seconds": 60},
        {"at": datetime(1970, 1, 1)},
        {"at": datetime(2071, 2, 28, 23, 55)},
        {"at": datetime(1582, 10, 10)},
        {"at": datetime(9999, 12, 31, 23)},
        {PICKUP: datetime(1970, 1, 1)},
        {PICKUP: None, DROPOFF: None},
    ]
    notes = ("café", "cafe\u0301", "CAFÉ", "café ", "two\nlines", "x" * 20_000)
    id_edge_case_trips = [
        *(make_trip(-7, meter_note=note) for note in (*notes, None, "Unknown")),
        *(make_trip(-8, tip_amount=tip) for tip in (None, NAN, NAN, 0.0, -0.0)),
        *(make_trip(2**62, fare_amount=fare) for fare in (12.0, -12.0)),
        *(make_trip(trip_id) for trip_id in (2**63 - 1, -(2**63))),
    ]
    return [
        make_trip(1000 + i, **overrides) for i, overrides in enumerate(edge_cases)
    ] + id_edge_case_trips


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all six tables with valid and edge-case rows; about a third duplicate a single row."""
    valid_trips = make_valid_trips(300)
    bad_passenger_count_trips = [
        make_trip(900 + i, passenger_count=n) for i, n in enumerate((NAN, INF, 1.5))
    ]
    deliveries = [
        *(
            make_delivery(row, 1 + i % 90)
            for i, row in enumerate(make_edge_case_trips())
        ),
        *(
            make_delivery(row, 1 + row["trip_id"] % 90)
            for row in make_valid_trips(150, first_id=2000)
        ),
        *(
            make_delivery(row | {"payment_type": 4}, day)
            for row in valid_trips[:9]
            for day in (5, 68)
        ),
        *(make_delivery(row | {"fare_amount": -1.0}, 40) for row in valid_trips[5:20]),
        *(
            make_delivery(
                make_trip(3000 + s, at=datetime(2025, 3, 8, 2, 29, 59 - s)), 69
            )
            for s in (0, 1)
        ),
        make_delivery(make_trip(3002, at=datetime(2025, 3, 8, 2, 30)), 69),
        make_delivery(make_trip(3003, congestion_surcharge=NAN), 3),
    ]
    request_edge_cases = [
        *({name: None} for name in REQUEST_FIELDS),
        *({"trip_distance": miles} for miles in (NAN, INF, -3.0, 0.0, 1e30)),
        {"pickuphour": 24, "month": 13, "passenger_count": -(2**31)},
    ]
    requests = [
        make_request(n, trip_distance=n / 8, pickuphour=n % 24) for n in range(1, 90)
    ]
    requests += [
        make_request(100 + i, **overrides)
        for i, overrides in enumerate(request_edge_cases)
    ]
    prediction_edge_cases = [
        *({name: None} for name in PREDICTIONS.names[1:]),
        *({"predicted_duration": value} for value in (NAN, INF, -INF, 0.0, -2.0)),
        *({"trip_distance": miles} for miles in (NAN, 0.0, 200.0, 200.5)),
        *({"model_version": version} for version in ("V1.0", "v1.0 ", "v" * 5000)),
        {"pickuphour": 24},
        {"logged_at": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)},
        {"logged_at": datetime(2025, 3, 1, tzinfo=UTC), "predicted_duration": NAN},
    ]
    predictions = [
        make_prediction_log_row(n, predicted_duration=n / 7, trip_distance=n % 9)
        for n in range(1, 400, 2)
    ]
    predictions += [
        make_prediction_log_row(500 + i, **overrides)
        for i, overrides in enumerate(prediction_edge_cases)
    ]
    raw_requests = [
        make_raw_request(row["request_id"], to_request_body(row)) for row in requests
    ]
    raw_requests += [
        make_raw_request(200 + i, body)
        for i, body in enumerate((None, "", "{", "[]", "a=1"))
    ]
    linked_trip_ids = [
        None,
        99_999,
        *range(1, 21),
        *(row["trip_id"] for row in deliveries),
    ]
    links = [
        {"prediction_id": row["id"], "trip_id": n}
        for row, n in zip(predictions[::-1], linked_trip_ids)
    ]
    links += [{"prediction_id": 1000 + n, "trip_id": 1} for n in range(120)]
    return {
        "prediction_trips": links + links[:30],
        "bronze_trips": valid_trips
        + make_edge_case_trips()
        + bad_passenger_count_trips
        + [valid_trips[0]] * 200,
        "trip_deliveries": deliveries + [make_delivery(valid_trips[0], 68)] * 130,
        "eta_requests": requests + [requests[0]] * 50,
        "eta_request_bodies": raw_requests + [raw_requests[0]] * 50,
        "eta_predictions": predictions
        + [make_prediction_log_row(1) | {"id": 1000 + n} for n in range(110)],
    }


def make_constant_pace_model(pace: float, version: str = "v1.0") -> DurationModel:
    """Build a model that predicts ``pace`` minutes per mile and needs no training."""
    model = Line(np.array([pace], dtype=float), 0.0).as_model(["trip_distance"], {})
    return replace(model, version=version)


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def to_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = TRIPS
) -> DataFrame:
    """Convert rows to a DataFrame with the given schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet_file(
    directory: Path | str, rows: list[dict], schema: StructType = TRIPS
) -> str:
    """Atomically write rows to a new Parquet file in ``directory`` and return the directory."""
    filename = f"{uuid.uuid4().hex}.parquet"
    temp_path = Path(directory) / f".{filename}"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), temp_path, row_group_size=100)
    temp_path.rename(temp_path.with_name(filename))
    return str(directory)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write two Parquet files per table under ``data_dir``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        for part in (rows[::2], rows[1::2]):
            write_parquet_file(data_dir / f"{name}.parquet", part, schema)
    return str(data_dir)
