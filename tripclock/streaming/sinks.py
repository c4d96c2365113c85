"""Helpers for starting streaming queries and writing aggregations to report tables."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripclock.functions.times import month_start
from tripclock.session import cached
from tripclock.sources.files import HadoopPath
from tripclock.sources.tables import BatchId, Table, list_source_files, source_file

# Report state holds one row per group, not per trip. Each state partition writes files in every
# micro-batch, so use one partition per core within these bounds, regardless of other shuffles.
MIN_STATE_PARTITIONS = 4
MAX_STATE_PARTITIONS = 256

REPORT_MONTH = "report_month"


def create_report_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's config and shuffle partitions sized for report state."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(max(num_cores, MIN_STATE_PARTITIONS), MAX_STATE_PARTITIONS)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. '1 minute'), or availableNow if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch with a batch ID that is stable across restarts.

    The batch ID includes the query ID, which is tied to the checkpoint. A query with a new
    checkpoint numbers its batches from 0 again, and these must not be mistaken for replays.
    """
    query_id = Future()
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, epoch_id: process_batch(
            batch_df, BatchId(query_id.result(), epoch_id)
        )
    )
    query = start_stream(writer, checkpoint_path, every)
    query_id.set_result(query.id)
    return query


def start_complete_report(
    report: DataFrame, report_path: str, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Write a small streaming aggregation in complete mode, overwriting it every micro-batch."""

    def overwrite_report(batch_df: DataFrame, _: int) -> None:
        table = Table(batch_df.sparkSession, report_path)
        existing_files = HadoopPath(
            batch_df.sparkSession, f"{report_path}/*.parquet"
        ).matches()
        table.append(batch_df.repartition(1), replacing=existing_files)

    writer = report.writeStream.outputMode("complete").foreachBatch(overwrite_report)
    return start_stream(writer, checkpoint_path, every)


def start_partitioned_report(
    report: DataFrame,
    keys: Sequence[str],
    date_col: Column,
    report_path: str,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table partitioned by the month of ``date_col``.

    Only changed partitions are rewritten. There is no watermark, so late data is always counted
    and a bad future timestamp cannot cause other rows to be dropped. Each updated group carries
    its full totals, so replaying a micro-batch is idempotent.
    """

    def upsert_report(batch_df: DataFrame, _: int) -> None:
        table = Table(batch_df.sparkSession, report_path, partition_by=REPORT_MONTH)
        with cached(
            batch_df.withColumn(REPORT_MONTH, month_start(date_col))
        ) as updates_df:
            if not table.exists:
                table.append(updates_df)
                return
            months = [
                month
                for (month,) in updates_df.select(REPORT_MONTH).distinct().collect()
            ]
            month = col(REPORT_MONTH)
            join_key = struct(*keys).alias("_group")
            partition_filter = month.isin(months) | (
                month.isNull() & lit(None in months)
            )
            files = list_source_files(
                table.read().filter(partition_filter).select(source_file())
            )
            existing_df = table.read(files).select("*", join_key)
            unchanged_df = existing_df.join(
                updates_df.select(join_key), "_group", "left_anti"
            ).drop("_group")
            table.append(updates_df.unionByName(unchanged_df), replacing=files)

    writer = report.writeStream.outputMode("update").foreachBatch(upsert_report)
    return start_stream(writer, checkpoint_path, every)
