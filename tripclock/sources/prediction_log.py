"""Append-only log of all predictions made by the service."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, now
from pyspark.sql.types import StructType

from tripclock.errors import TripclockError
from tripclock.operators.layouts import cast_to_schema
from tripclock.operators.ranking import sort_and_checkpoint, add_row_numbers_unsorted
from tripclock.schemas import PREDICTIONS, REQUESTS
from tripclock.sources.tables import BatchId, Table

LOG_SCHEMA = StructType(
    [*PREDICTIONS, *(f for f in REQUESTS if f.name not in PREDICTIONS.names)]
)

# Adds ``predicted_duration`` and ``model_version`` to every input row.
Scorer = Callable[[DataFrame], DataFrame]

_HISTORY_BATCH = BatchId("imported history")


class AppendResult(NamedTuple):
    """Counts of logged and invalid requests for one append."""

    logged: int = 0
    unusable: int = 0


def sort_by_request_time(requests: DataFrame) -> DataFrame:
    """Sort and checkpoint requests so that an append assigns IDs in request time order."""
    return sort_and_checkpoint(requests, ["requested_at", "request_id"])


class PredictionLog:
    """A table with one row per prediction: ID, timestamp, scored request, value and model version.

    Any Parquet directory of historical predictions can serve as the initial log. Each append
    commits the last ID together with the rows, so later appends do not scan the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    @property
    def last_id(self) -> int:
        """The highest prediction ID, or 0 if the log is empty."""
        if "last_id" in self._table.notes:
            return self._table.notes["last_id"]
        return _get_max_id(self._table.read()) if self._table.exists else 0

    def start_from(self, history: DataFrame) -> None:
        """Initialise the log from historical predictions, filling missing columns with nulls."""
        if self._table.has(_HISTORY_BATCH):
            return
        if self._table.exists:
            raise TripclockError(
                "History can only start a log: its ids could clash with others"
            )
        predictions = cast_to_schema(history, LOG_SCHEMA)
        self._table.append(
            predictions, batch=_HISTORY_BATCH, notes={"last_id": _get_max_id(history)}
        )

    def append(
        self,
        requests: DataFrame,
        is_valid: Column,
        scorer: Scorer,
        batch: BatchId | None = None,
    ) -> AppendResult:
        """Score requests matching ``is_valid`` and log them with sequential IDs, without a shuffle.

        ``requests`` is read twice and must be cached or materialised. The log is created if it does
        not exist. Batches that are already committed are skipped.
        """
        if batch and self._table.has(batch):
            return AppendResult()
        last_id = self.last_id
        numbered_df, valid_count, invalid_count = add_row_numbers_unsorted(
            requests, "id", is_valid
        )
        predictions = scorer(numbered_df).withColumns(
            {"id": col("id") + last_id, "logged_at": now()}
        )
        notes = {"last_id": last_id + valid_count}
        self._table.append(
            cast_to_schema(predictions, LOG_SCHEMA),
            batch=batch,
            notes=notes,
            new_columns=True,
        )
        return AppendResult(valid_count, invalid_count)


def _get_max_id(predictions: DataFrame) -> int:
    return predictions.agg(coalesce(F.max("id"), lit(0))).first()[0]
