"""Test helpers for running queries, comparing results and injecting job failures."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import TABLE_SCHEMAS
from tripclock.catalog import QUERIES
from tripclock.sources.files import HadoopPath, StoredState, maintenance_dir


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable
) -> dict[object, Future]:
    """Run ``func`` on each item in a thread pool, since Spark is mostly idle on small tables."""
    with ThreadPoolExecutor(8) as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }


def submit_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named queries concurrently and return futures that resolve to Arrow tables."""
    return run_concurrently(
        spark, lambda name: QUERIES[name](spark, data_dir).toArrow(), names
    )


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dictionaries without converting timestamps to the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else table


def sorted_column_values(column: str, df: DataFrame) -> list:
    """Return a column's values in ascending order, keeping duplicates. Assumes no nulls."""
    return sorted(df.select(column).toArrow()[column].to_pylist())


def index_rows_by(key: str, result: DataFrame | pa.Table) -> dict[object, dict]:
    """Index rows by the ``key`` column, asserting that its values are unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring order and floating-point rounding errors."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    float_cols = {
        k for row in actual + expected for k, v in row.items() if isinstance(v, float)
    }

    def row_sort_key(row: dict) -> list:
        return [
            _sort_key(row[name])
            for name in sorted(row, key=lambda n: (n in float_cols, n))
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            k: (v, expected_row[k])
            for k, v in actual_row.items()
            if not _values_match(v, expected_row[k])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0,) if value is None else (2, value)


def _values_match(one, other) -> bool:
    if isinstance(one, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and other is not None:
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def rmse(actual, predicted) -> float:
    """Compute the root mean squared error."""
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def distance_baseline_rmse(train_df: pd.DataFrame, test_df: pd.DataFrame) -> float:
    """Return the test RMSE of a linear fit on distance capped at 30 miles; trees should beat it."""
    coefficients = np.polyfit(
        train_df.trip_distance.clip(upper=30), train_df.duration_minutes, 1
    )
    return rmse(
        test_df.duration_minutes,
        np.polyval(coefficients, test_df.trip_distance.clip(upper=30)),
    )


@contextmanager
def stopped_before_commit(folder: str) -> Iterator[None]:
    """Inject and expect a failure after files are written, just before the commit to ``folder``."""
    original_commit = StoredState.commit
    state_prefixes = (f"{folder}/_state", f"{maintenance_dir(str(folder))}/staged/")

    def failing_commit(stored_state: StoredState, state: dict) -> None:
        if stored_state.path.startswith(state_prefixes):
            raise RuntimeError("stopped on purpose")
        original_commit(stored_state, state)

    with _inject_failure(StoredState, "commit", failing_commit):
        yield


@contextmanager
def stopped_among_renames(folder: str, after: int) -> Iterator[None]:
    """Inject and expect a failure once ``after`` files or directories are moved into ``folder``."""
    original_move = HadoopPath.move_to
    move_counter = count()

    def failing_move(source: HadoopPath, path: str) -> None:
        if path.startswith(str(folder)) and next(move_counter) == after:
            raise RuntimeError("stopped on purpose")
        original_move(source, path)

    with _inject_failure(HadoopPath, "move_to", failing_move):
        yield


@contextmanager
def _inject_failure(owner: type, method: str, die: Callable) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, die)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def list_parquet_files(folder: Path | str) -> set[Path]:
    """List Parquet files recursively, including those in hidden directories."""
    return set(Path(folder).rglob("*.parquet"))


def uncommit_last_batch(checkpoint_path: str) -> None:
    """Delete a checkpoint's latest commit to simulate a crash just after the batch was written."""
    last_commit = max(
        Path(checkpoint_path).glob("commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
