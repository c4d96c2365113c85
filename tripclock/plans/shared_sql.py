"""Shared DuckDB SQL fragments used to build each query's reference SQL.

They deliberately reimplement the rules without sharing code with the Spark implementation, so
a bug in either one shows up as a mismatch between their results.
"""

_FLOAT_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "total_amount",
)
_INTEGER_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_type",
)
# Floating-point in the bronze trips schema, integer in the deliveries schema.
_COUNT_COLUMNS = ("passenger_count", "rate_code")
_STRING_COLUMNS = ("store_and_fwd_flag", "meter_note")
_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

IS_CLEAN_SQL = """coalesce(duration_minutes BETWEEN 1 AND 240
    AND (fare_amount > 0 OR isnan(fare_amount))
    AND (trip_distance > 0 OR isnan(trip_distance)), false)"""

IS_PLAUSIBLE_SQL = """coalesce(trip_distance > 0 AND trip_distance <= 200
    AND duration_minutes > 0 AND passenger_count > 0, false)"""

IS_COMPLETE_SQL = "({})".format(
    " AND ".join(
        [
            f"coalesce(NOT isnan({name}), false)"
            for name in (*_FLOAT_COLUMNS, *_COUNT_COLUMNS)
        ]
        + [
            f"{name} IS NOT NULL"
            for name in (*_INTEGER_COLUMNS, *_STRING_COLUMNS, *_TIMESTAMP_COLUMNS)
        ]
    )
)

BUCKET_SQL = "(('0x' || substr(md5(trip_id::VARCHAR), 1, 8))::BIGINT % 100)"
SIDE_SQL = f"CASE WHEN {BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END"
PICKUP_MONTH_SQL = "date_trunc('month', tpep_pickup_datetime)::DATE"

_TOTAL_HUNDREDTHS_SQL = "sum(round(duration_minutes * 100)::BIGINT)"
ROUNDED_MEAN_SQL = f"""(({_TOTAL_HUNDREDTHS_SQL} + 5 * count(*)) // (10 * count(*))
    - ({_TOTAL_HUNDREDTHS_SQL} % (20 * count(*)) = 5 * count(*))::INTEGER)::DOUBLE / 10"""


def derived_sql(source: str) -> str:
    """Build a subquery that adds duration and calendar columns to ``source``."""
    return f"""(SELECT *,
        round(date_diff('second', date_trunc('second', tpep_pickup_datetime),
                        date_trunc('second', tpep_dropoff_datetime)) / 60, 2) AS duration_minutes,
        hour(tpep_pickup_datetime)::INTEGER AS pickuphour,
        (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS dayof_week,
        month(tpep_pickup_datetime)::INTEGER AS month
    FROM {source})"""


def unpivot_sql(source: str, columns: tuple[str, ...]) -> str:
    """Build a subquery unpivoting ``columns`` to ``column_name`` and ``v`` (null if not finite)."""
    selects = (
        f"""SELECT '{name}' AS column_name,
            CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS v FROM source_rows"""
        for name in columns
    )
    return (
        f"(WITH source_rows AS (SELECT * FROM {source}) {' UNION ALL '.join(selects)})"
    )


def column_names_sql(columns: tuple[str, ...]) -> str:
    """Build a subquery with one ``column_name`` row per entry in ``columns``."""
    return f"(SELECT unnest({list(columns)}) AS column_name)"


def service_reports_sql(source: str) -> str:
    """Build a subquery for the hourly and payment reports over the clean rows in ``source``."""
    return f"""(WITH reported AS (SELECT * FROM {source})
        SELECT 'hour' AS report, pickuphour::BIGINT AS group_value, count(*) AS total_trips,
            {ROUNDED_MEAN_SQL} AS avg_duration
        FROM reported GROUP BY pickuphour
        UNION ALL
        SELECT 'payment', payment_type, count(*), {ROUNDED_MEAN_SQL}
        FROM reported GROUP BY payment_type)"""


def _filled_sql(
    table: str,
    float_types: dict[str, str],
    integer_columns: tuple,
    string_columns: tuple,
) -> str:
    fill_exprs = [f"""CASE WHEN NOT isnan({name}) THEN {name} ELSE coalesce(
            (SELECT avg({name}) FROM {table} WHERE isfinite({name}))::{sql_type}, {name})
        END AS {name}""" for name, sql_type in float_types.items()]
    fill_exprs += [f"coalesce({name}, -1) AS {name}" for name in integer_columns]
    fill_exprs += [f"coalesce({name}, 'Unknown') AS {name}" for name in string_columns]
    return f"(SELECT * REPLACE ({', '.join(fill_exprs)}) FROM {table})"


FILLED_TRIPS_SQL = _filled_sql(
    "bronze_trips",
    dict.fromkeys((*_FLOAT_COLUMNS, *_COUNT_COLUMNS), "DOUBLE"),
    _INTEGER_COLUMNS,
    _STRING_COLUMNS,
)
FILLED_DELIVERIES_SQL = _filled_sql(
    "trip_deliveries",
    dict.fromkeys((*_FLOAT_COLUMNS, "ehail_fee"), "DOUBLE")
    | {"congestion_surcharge": "FLOAT"},
    (*_INTEGER_COLUMNS, *_COUNT_COLUMNS),
    (*_STRING_COLUMNS, "month"),
)

DERIVED_TRIPS_SQL = derived_sql("bronze_trips")
DERIVED_DELIVERIES_SQL = derived_sql("(SELECT * EXCLUDE (month) FROM trip_deliveries)")
CLEAN_TRIPS_SQL = f"(SELECT * FROM {DERIVED_TRIPS_SQL} WHERE {IS_CLEAN_SQL})"
CLEAN_DELIVERIES_SQL = f"(SELECT * FROM {DERIVED_DELIVERIES_SQL} WHERE {IS_CLEAN_SQL})"

_DISTINCT_FILLED_TRIPS = derived_sql(f"(SELECT DISTINCT * FROM {FILLED_TRIPS_SQL})")
IMPUTED_TRIPS_SQL = f"(SELECT * FROM {_DISTINCT_FILLED_TRIPS} WHERE {IS_PLAUSIBLE_SQL})"

MODEL_READY_TRIPS_SQL = f"""(SELECT *, {SIDE_SQL} AS side FROM {CLEAN_TRIPS_SQL}
    WHERE {IS_PLAUSIBLE_SQL} AND isfinite(passenger_count))"""

CURRENT_ROWS_SQL = f"""(
    SELECT * FROM {CLEAN_TRIPS_SQL} WHERE trip_id NOT IN (SELECT trip_id FROM trip_deliveries)
    UNION ALL BY NAME
    SELECT * FROM {CLEAN_DELIVERIES_SQL} AS delivered
    WHERE delivered_at = (
        SELECT max(delivered_at) FROM trip_deliveries WHERE trip_id = delivered.trip_id))"""
