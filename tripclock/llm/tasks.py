"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tripclock
from tripclock.functions.numbers import column
from tripclock.llm.ragged import STRETCH_BYTES, Ragged, slice_by_size
from tripclock.session import new_workspace_path
from tripclock.sources.files import HadoopPath

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

_ARCHIVE_NAME = "tripclock-sources.zip"
_distribution_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so they do not need it installed."""
    package_dir = Path(tripclock.__file__).parent
    sc = spark.sparkContext
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        archive_path = HadoopPath(spark, f"{new_workspace_path(spark)}/{_ARCHIVE_NAME}")
        archive_path.write(buffer.getvalue())
        sc.addPyFile(archive_path.uri)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns`` using the names and types in ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, names=schema.names)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield plain columns in ``schema`` order."""
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (to_record_batch(cols, arrow_schema) for cols in func(batches)),
        schema,
    )


def sanitize_text(name: str) -> Column:
    """Coerce a column to valid UTF-8: nulls become empty and invalid sequences become U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def iter_text_slices(batches: Batches) -> Iterator[tuple[list[pa.Array], Ragged]]:
    """Slice batches by the byte size of their last column, yielding (other columns, texts)."""
    for batch in batches:
        *passthrough, texts = batch.columns
        for row_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), STRETCH_BYTES
        ):
            yield [values[row_slice] for values in passthrough], Ragged.from_binary(
                texts[row_slice]
            )


def prepare_text_input(
    df: DataFrame, text: Column, schema: str, keep: Sequence[str]
) -> tuple[DataFrame, StructType, list[str]]:
    """Return a task's input DataFrame, output schema and final output column names.

    The ``keep`` columns get positional aliases so that any name is safe; ``_text`` comes last.
    """
    result_schema = StructType.fromDDL(schema)
    keep_names = [
        name for name in dict.fromkeys(keep) if name.lower() not in result_schema.names
    ]
    aliased_cols = (column(name).alias(f"_{i}") for i, name in enumerate(keep_names))
    input_df = df.select(*aliased_cols, text.alias("_text"))
    return (
        input_df,
        StructType([*input_df.schema.fields[:-1], *result_schema]),
        [*keep_names, *result_schema.names],
    )


def map_text_column(
    df: DataFrame,
    text: Column,
    func: Callable[[Ragged], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to ``text`` without a shuffle; return each row's ``keep`` columns and results.

    No other columns are read. A result column replaces a ``keep`` column of the same name.
    """
    input_df, output_schema, output_names = prepare_text_input(df, text, schema, keep)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for passthrough, texts in iter_text_slices(batches):
            yield [*passthrough, *func(texts)]

    return map_batches(input_df, process_partition, output_schema).toDF(*output_names)


def rebatch_by_key(batches: Batches, target_rows: int) -> Iterator[list[np.ndarray]]:
    """Rebatch to about ``target_rows`` rows without splitting a key across batches.

    The input must be sorted by its first column, which is the key.
    """
    buffered, new_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        new_rows += batch.num_rows
        if new_rows >= target_rows:
            merged = pa.concat_batches(buffered)
            keys = merged.column(0).to_numpy()
            last_key_start = int(np.searchsorted(keys, keys[-1]))
            buffered, new_rows = [merged.slice(last_key_start)], 0
            if last_key_start:
                yield [
                    values.to_numpy()
                    for values in merged.slice(0, last_key_start).columns
                ]
    if buffered:
        yield [values.to_numpy() for values in pa.concat_batches(buffered).columns]
