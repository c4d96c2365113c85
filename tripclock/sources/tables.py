"""Plain Parquet tables with crash-safe writes, so interrupted jobs can be rerun safely."""

import uuid
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripclock.errors import MissingInputError, SchemaError, TripclockError
from tripclock.functions.numbers import column
from tripclock.session import run_concurrently
from tripclock.sources.files import (
    HadoopPath,
    StoredState,
    recover_pending_swap,
    unique_run_name,
    replace_folder,
    archive_path,
    staging,
    maintenance_dir,
)


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing for each writer."""

    writer: str
    number: int = 0


class Table:
    """A single-writer handle to a Parquet directory that any Parquet reader can read directly.

    Writes go to a staging directory first. An overwrite then swaps it in. An append is committed
    to ``_state`` with its batch ID before its files are moved in. Opening a table completes any
    renames left pending by an interrupted run. Files have at most ``file_rows`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_rows: int = 0,
    ):
        recover_pending_swap(spark, path)
        self._spark = spark
        self.path = path
        self._stored = StoredState(spark, f"{path}/_state")
        self._partition_by = partition_by or self._stored.state.get("partition_by")
        self._file_rows = file_rows or self._stored.state.get("file_rows", 0)
        self._move_files()

    @property
    def exists(self) -> bool:
        """Whether the table has been written, by this library or an external writer."""
        return (
            bool(self._stored.state)
            or HadoopPath(self._spark, f"{self.path}/[^_.]*").exists()
        )

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return self.read().schema

    @property
    def notes(self) -> dict:
        """Custom metadata committed together with the rows."""
        return self._stored.state.get("notes", {})

    def has(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has been committed."""
        return (
            self._stored.state.get("batches", {}).get(batch.writer, -1) >= batch.number
        )

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given files."""
        if not self._stored.state:
            conflicting_glob = "*.parquet" if self._partition_by else "*=*"
            if HadoopPath(
                self._spark, f"{self.path}/{{_spark_metadata,{conflicting_glob}}}"
            ).exists():
                raise TripclockError(
                    f"{self.path} is laid out so that added files would be hidden"
                )
        return _read(self._spark, self.path, self._stored.state, files)

    def companion(self, name: str) -> "Table":
        """Return an auxiliary metadata table stored outside this table's directory."""
        return Table(
            self._spark,
            f"{maintenance_dir(self.path)}/{name}",
            file_rows=self._file_rows,
        )

    def replace(self, rows: DataFrame, *, notes: dict | None = None) -> "Table":
        """Overwrite the table with ``rows``. Readers see the old data until the write completes."""
        return self._swap(rows, {"notes": notes or {}})

    def compact(self) -> "Table":
        """Compact the small files produced by frequent appends."""
        rows = self.read().hint("rebalance", *filter(None, [self._partition_by]))
        return self._swap(rows, self._stored.state | {"moves": None})

    def append(
        self,
        rows: DataFrame,
        *,
        replacing: Collection[str] = (),
        batch: BatchId | None = None,
        notes: dict | None = None,
        new_columns: bool = False,
    ) -> "Table":
        """Append ``rows`` and remove the files listed in ``replacing``.

        The table is created if it does not exist. An already committed ``batch`` is skipped.
        """
        if batch and self.has(batch):
            return self
        if self.exists:
            self._require_fit(rows, new_columns)
        with staging(self._spark, self.path) as staging_dir:
            self._write(rows, staging_dir)
        state = (
            self._stored.state
            | self._layout(rows)
            | {"notes": self.notes | (notes or {})}
        )
        state["moves"] = {
            "in": staging_dir.rpartition("/")[2],
            "out": [*map(self._within, replacing)],
        }
        if batch:
            state["batches"] = state.get("batches", {}) | {batch.writer: batch.number}
        if replacing:
            state["generation"] = uuid.uuid4().hex
        self._stored.commit(state)
        self._move_files()
        return self

    def _write(self, rows: DataFrame, output_dir: str) -> None:
        writer = rows.write.option("maxRecordsPerFile", self._file_rows)
        writer.parquet(output_dir, partitionBy=self._partition_by)

    def _layout(self, rows: DataFrame) -> dict:
        schema = rows.schema.jsonValue()
        return {
            "schema": schema,
            "partition_by": self._partition_by,
            "file_rows": self._file_rows,
        }

    def _swap(self, rows: DataFrame, state: dict) -> "Table":
        def write_replacement(staging_dir: str) -> None:
            self._write(rows, staging_dir)
            new_state = state | self._layout(rows) | {"generation": uuid.uuid4().hex}
            StoredState(self._spark, f"{staging_dir}/_state").commit(new_state)

        replace_folder(self._spark, self.path, write_replacement)
        self._stored = StoredState(self._spark, f"{self.path}/_state")
        return self

    def _move_files(self) -> None:
        """Apply the latest append. Its staging directory marks it pending and is removed last."""
        moves = self._stored.state.get("moves")
        staging_dir = moves and f"{maintenance_dir(self.path)}/staged/{moves['in']}"
        if not moves or not HadoopPath(self._spark, staging_dir).exists():
            return
        pattern = "*/*.parquet" if self._partition_by else "*.parquet"
        for file in HadoopPath(self._spark, f"{staging_dir}/{pattern}").matches():
            *partition, _ = self._within(file).split("/")
            target = "/".join(
                [self.path, *partition, f"part-{unique_run_name()}.parquet"]
            )
            HadoopPath(self._spark, file).move_to(target)
        for path in (*(f"{self.path}/{file}" for file in moves["out"]), staging_dir):
            obsolete_path = HadoopPath(self._spark, path)
            if obsolete_path.is_own:
                obsolete_path.discard()
            elif obsolete_path.exists():
                archive_path(obsolete_path, self.path)

    def _within(self, file: str) -> str:
        return "/".join(file.split("/")[-2 if self._partition_by else -1 :])

    def _require_fit(self, rows: DataFrame, new_columns: bool) -> None:
        existing = set(self.read().dtypes)
        incoming = set(rows.dtypes)
        mismatched = sorted(
            {
                name
                for name, _ in (
                    existing - incoming if new_columns else existing ^ incoming
                )
            }
        )
        if mismatched:
            raise SchemaError(
                f"{self.path}: new rows differ in {', '.join(mismatched)}"
            )


def source_file() -> Column:
    """Return each row's source path as ``file``. Requires rows read directly from a table."""
    return col("_metadata.file_path").alias("file")


def list_source_files(rows: DataFrame) -> list[str]:
    """Collect the distinct ``file`` paths. The result is bounded by the table's file listing."""
    return [unquote(file) for (file,) in rows.select("file").distinct().collect()]


def _read(
    spark: SparkSession, path: str, state: dict, files: Collection[str] | None
) -> DataFrame:
    """Read with the stored schema, if any, to skip inference and support tables with no files."""
    reader = spark.read
    if state:
        reader = reader.schema(schema := StructType.fromJson(state["schema"]))
    elif not HadoopPath(spark, path).exists():
        raise MissingInputError(f"No table at {path}")
    rows = (
        reader.option("basePath", path).parquet(*files)
        if files
        else reader.parquet(path)
    )
    if files is not None and not files:
        rows = rows.filter(lit(False))
    return (
        rows.select(*map(column, schema.names)) if state.get("partition_by") else rows
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory; raise ``MissingInputError`` if it does not exist."""
    pending_path = f"{maintenance_dir(path)}/next"
    if (
        not HadoopPath(spark, path).exists()
        and HadoopPath(spark, pending_path).exists()
    ):
        path = pending_path
    return _read(spark, path, StoredState(spark, f"{path}/_state").state, None)


def get_table_generation(spark: SparkSession, path: str) -> str | None:
    """Return the table's generation ID, which changes on rewrites but not on plain appends."""
    return StoredState(spark, f"{path}/_state").state.get("generation")


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Overwrite the tables at the given paths concurrently. Each commits independently."""
    run_concurrently(
        spark, lambda path: Table(spark, path).replace(tables[path]), list(tables)
    )


def show_table(
    spark: SparkSession,
    table_path: str,
    *,
    sql: str = "SELECT * FROM {table}",
    rows: int = 50,
) -> None:
    """Print the schema and first rows of a table, or of a SQL query that uses it as ``{table}``."""
    result_df = spark.sql(sql, table=read_table(spark, table_path))
    result_df.printSchema()
    result_df.show(rows)


def compact_table(spark: SparkSession, table_path: str) -> None:
    """Compact a table's small files without changing its rows."""
    Table(spark, table_path).compact()
