"""Hourly and payment reports, updated incrementally as deliveries add, correct or retract trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripclock.operators.cleaning import clean_trips, derive_features
from tripclock.operators.corrections import select_delivery_rows, get_latest_deliveries
from tripclock.operators.lookups import Lookup
from tripclock.operators.ranking import cluster_by_range
from tripclock.operators.reports import (
    REPORT_KEY,
    SERVICE_REPORTS,
    TOTALS,
    sum_totals,
    report_contributions,
    service_reports,
)
from tripclock.operators.sampling import split_at_time_midpoint
from tripclock.plans.shared_sql import CURRENT_ROWS_SQL, service_reports_sql
from tripclock.session import reliable_checkpoint, new_workspace_path
from tripclock.sources.inputs import (
    read_raw_deliveries,
    read_raw_trips,
    read_deliveries,
    read_trips,
)
from tripclock.sources.tables import Table

_ENTRY_KEY = ("trip_id", "delivered_at", *SERVICE_REPORTS.values())


class StoredReports:
    """Both reports materialized in one table, backed by a ledger of each trip's contributions.

    A correction appends entries that reverse the trip's previous contribution and add its new one.
    The ledger is append-only and the reports aggregate only unprocessed entries, so an update's
    write volume is proportional to its deliveries. The ledger is clustered by ``trip_id``, so an
    update also reads only the pages around the delivered ids. Totals are integers, so the result
    exactly matches a full recomputation.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._reports = Table(spark, path)
        self._ledger = self._reports.companion("ledger")

    def read(self) -> DataFrame:
        """Return the trip count and average duration for each report and group."""
        return self._reports.read().select(*REPORT_KEY, "total_trips", "avg_duration")

    def start(self, trips: DataFrame) -> None:
        """Reset the ledger and reports to the clean ``trips``, which any delivery can supersede."""
        baseline = clean_trips(trips).withColumn(
            "delivered_at", lit(None).cast("timestamp_ntz")
        )
        entries, metadata = self._booked(_entries(baseline))
        self._ledger.replace(
            entries, notes=metadata | {"first_booking": metadata["booking"]}
        )
        self._catch_up()

    def update(self, deliveries: DataFrame) -> None:
        """Apply complete deliveries, ignoring any that are already applied or superseded."""
        ledger = self._ledger.read()
        applied = ledger.filter(col("booking") > self._ledger.notes["first_booking"])
        latest_deliveries = Lookup(
            reliable_checkpoint(get_latest_deliveries(deliveries, applied)), "trip_id"
        )
        superseded = latest_deliveries.join(
            ledger.drop("delivered_at", "booking"), "inner"
        )
        reversals = superseded.withColumns({name: -col(name) for name in TOTALS})
        additions = _entries(
            derive_features(select_delivery_rows(deliveries, latest_deliveries))
        )
        deltas = reliable_checkpoint(
            sum_totals(additions.unionByName(reversals), *_ENTRY_KEY)
        )
        entries, metadata = self._booked(deltas)
        self._ledger.append(entries, notes=metadata)
        self._catch_up()

    def _booked(self, entries: DataFrame) -> tuple[DataFrame, dict]:
        batch_number = self._ledger.notes.get("booking", 0) + 1
        batch_entries = entries.withColumn("booking", lit(batch_number))
        return cluster_by_range(batch_entries, "trip_id"), {"booking": batch_number}

    def _catch_up(self) -> None:
        """Apply pending ledger batches to the reports, including any from an interrupted run."""
        watermark = self._reports.notes.get("booking", 0)
        previous = (
            self._reports.read()
            if watermark >= self._ledger.notes["first_booking"]
            else None
        )
        reports = service_reports(
            self._ledger.read().filter(col("booking") > watermark), previous
        )
        self._reports.replace(reports, notes={"booking": self._ledger.notes["booking"]})


def _entries(trips: DataFrame) -> DataFrame:
    """Convert trips to ledger entries.

    A row that fails cleaning contributes nothing, but acts as a tombstone for older deliveries.
    """
    key_casts = {
        name: col(name).cast("long") for name in ("trip_id", *SERVICE_REPORTS.values())
    }
    return trips.withColumns(report_contributions() | key_casts).select(
        *_ENTRY_KEY, *TOTALS
    )


def start_reports(spark: SparkSession, bronze_path: str, reports_path: str) -> None:
    """Initialize the incremental hourly and payment reports from the clean bronze trips."""
    StoredReports(spark, reports_path).start(read_trips(spark, bronze_path))


def update_reports(
    spark: SparkSession, deliveries_path: str, reports_path: str
) -> None:
    """Update the stored reports with the new, corrected and retracted trips in the deliveries."""
    StoredReports(spark, reports_path).update(read_deliveries(spark, deliveries_path))


def analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hourly and payment reports after applying the deliveries in two batches."""
    reports = StoredReports(spark, f"{new_workspace_path(spark)}/reports")
    reports.start(read_raw_trips(spark, data_dir))
    for deliveries in split_at_time_midpoint(
        read_raw_deliveries(spark, data_dir), "delivered_at"
    ):
        reports.update(deliveries)
    return reports.read()


ANALYTICS_REFRESH_SQL = f"SELECT * FROM {service_reports_sql(CURRENT_ROWS_SQL)}"
