"""A stream that is cut, stopped and restarted ends where the SQL over the whole table does."""

import pytest

from tests.made_up import TABLE_SCHEMAS, write_parquet_file, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    uncommit_last_batch,
    run_duckdb_sql,
    run_concurrently,
)
from tripclock.errors import MissingInputError
from tripclock.sources.tables import read_table
from tripclock.streaming import reports, trips

STREAMS = {
    trips.start_silver_stream: ("trip_deliveries", trips.STREAM_SILVER_ETL_SQL),
    trips.start_dedupe_stream: ("trip_deliveries", trips.STREAM_DEDUPE_SQL),
    reports.start_hourly_report: (
        "bronze_trips",
        reports.STREAM_AVG_DURATION_BY_HOUR_SQL,
    ),
    reports.start_payment_report: (
        "trip_deliveries",
        reports.STREAM_PAYMENT_BY_DAY_SQL,
    ),
    reports.start_delivery_report: (
        "trip_deliveries",
        reports.STREAM_DELIVERY_QUALITY_SQL,
    ),
    reports.start_prediction_monitor: (
        "eta_predictions",
        reports.STREAM_PREDICTION_MONITOR_SQL,
    ),
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    tables = make_edge_case_tables()

    def replay(start):
        rows = tables[STREAMS[start][0]]
        layout = TABLE_SCHEMAS[STREAMS[start][0]]
        folder = root / start.__name__
        inbox, output, checkpoint = (
            f"{folder}/{name}" for name in ("in", "out", "checkpoint")
        )

        def run() -> None:
            start(spark, inbox, output, checkpoint).awaitTermination()

        write_parquet_file(inbox, rows[20::2], layout)
        run()
        write_parquet_file(inbox, rows[21::2], layout)
        run()
        uncommit_last_batch(checkpoint)
        write_parquet_file(inbox, rows[:20], layout)
        run()
        run()
        return read_table(spark, output).toArrow()

    return run_concurrently(spark, replay, STREAMS)


@pytest.mark.parametrize("start", STREAMS)
def test_no_row_is_lost_or_counted_twice(start, outputs, odd_dir):
    expected = run_duckdb_sql(odd_dir, STREAMS[start][1])
    assert_same_rows(outputs[start].result().select(expected.column_names), expected)


def test_a_stream_needs_its_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        trips.start_silver_stream(
            spark, *(f"{tmp_path}/{name}" for name in ("in", "out", "state"))
        )
