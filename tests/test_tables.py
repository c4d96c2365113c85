"""Tests that tables are plain Parquet and interrupted writes never lose or duplicate rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    list_parquet_files,
    stopped_among_renames,
    stopped_before_commit,
    sorted_column_values,
)
from tripclock.errors import (
    ConcurrentWriteError,
    MissingInputError,
    SchemaError,
    TripclockError,
)
from tripclock.session import create_small_df
from tripclock.sources.files import HadoopPath, StoredState, maintenance_dir
from tripclock.sources.jdbc import export_to_database
from tripclock.sources.tables import (
    BatchId,
    Table,
    compact_table,
    list_source_files,
    read_table,
    source_file,
)


@pytest.fixture
def path(tmp_path) -> str:
    return f"{tmp_path}/a table"


def ids(spark, *values: int):
    return create_small_df(spark, [(value,) for value in values], "id long")


def test_replace_keeps_old_rows_until_commit(spark, path):
    Table(spark, path).replace(ids(spark, 1))
    with stopped_before_commit(path):
        Table(spark, path).replace(ids(spark, 2))
    assert sorted_column_values("id", read_table(spark, path)) == [1]

    Table(spark, path).replace(read_table(spark, path).union(ids(spark, 3)))
    assert sorted_column_values("id", spark.read.parquet(path)) == [1, 3]
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_parquet_files(path)) == 2
    )
    assert not list_parquet_files(f"{maintenance_dir(path)}/staged")


def test_replace_recovers_from_crash_between_renames(spark, path):
    Table(spark, path).replace(ids(spark, 1))
    with stopped_among_renames(path, after=0):
        Table(spark, path).replace(ids(spark, 2))
    assert sorted_column_values("id", read_table(spark, path)) == [2]
    Table(spark, path).append(ids(spark, 3))
    assert sorted_column_values("id", spark.read.parquet(path)) == [2, 3]


def test_partially_published_batch_is_recovered_without_duplicates(spark, path):
    with stopped_among_renames(path, after=1):
        Table(spark, path).append(spark.range(3, numPartitions=3), batch=BatchId("one"))
    Table(spark, path).append(spark.range(3), batch=BatchId("one"))
    assert sorted_column_values("id", spark.read.parquet(path)) == [0, 1, 2]


def test_only_files_created_by_current_run_are_deleted(spark, path):
    ids(spark, 1).coalesce(1).write.parquet(path)
    for row_id in (2, 3, 4):
        table = Table(spark, path)
        table.append(
            ids(spark, row_id),
            replacing=list_source_files(table.read().select(source_file())),
        )
    assert sorted_column_values("id", spark.read.parquet(path)) == [4]
    [archived_file] = list_parquet_files(maintenance_dir(path))
    assert pq.read_table(archived_file)["id"].to_pylist() == [1]
    assert len(list(Path(path, "_state").iterdir())) == 2
    with pytest.raises(TripclockError, match="not made by this run"):
        HadoopPath(spark, path).discard()


def test_truncated_state_file_falls_back_to_previous_state(spark, path):
    state_store = StoredState(spark, path)
    for step in (1, 2, 3):
        state_store.commit({"step": step})
    Path(path, "1.json").write_text('[3, {"st')
    assert StoredState(spark, path).state == {"step": 2}


def test_table_does_not_exist_before_first_commit(spark, path):
    with pytest.raises(MissingInputError):
        read_table(spark, path)
    with stopped_before_commit(path):
        Table(spark, path).replace(ids(spark, 1))
    with pytest.raises(MissingInputError):
        read_table(spark, path)


def test_batch_append_is_idempotent_after_compaction(spark, path):
    Table(spark, path).append(ids(spark, 1), batch=BatchId("one"))
    Table(spark, path).append(ids(spark, 2), batch=BatchId("other"))
    compact_table(spark, path)
    table = Table(spark, path).append(ids(spark, 1), batch=BatchId("one"))
    assert sorted_column_values("id", table.read()) == [1, 2]
    assert len(list_parquet_files(path)) == 1


def test_stale_writer_raises_concurrent_write_error(spark, path):
    stale_writer = Table(spark, path)
    Table(spark, path).append(ids(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(ids(spark, 2))
    assert sorted_column_values("id", read_table(spark, path)) == [1]


def test_append_rejects_schema_mismatch(spark, path):
    table = Table(spark, path).append(ids(spark, 1))
    with pytest.raises(SchemaError, match="differ in id"):
        table.append(create_small_df(spark, [("2",)], "id string"))


def test_append_replaces_only_specified_files(spark, path):
    ddl = "id long, day date"
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    table = Table(spark, path, partition_by="day")
    table.replace(create_small_df(spark, [(1, may), (2, june), (3, None)], ddl))
    updates_df = create_small_df(spark, [(20, june), (30, None)], ddl)
    stale_files = list_source_files(table.read().filter("id > 1").select(source_file()))
    table.append(updates_df, replacing=stale_files)
    assert dict(read_table(spark, path).collect()) == {1: may, 20: june, 30: None}


def test_export_calls_jdbc_writer(spark, path, monkeypatch):
    df, calls = ids(spark, 1), []
    Table(spark, path).replace(df)
    monkeypatch.setattr(
        type(df.write), "jdbc", lambda _, *args, mode: calls.append((*args, mode))
    )
    # The JDBC URL is a placeholder; no connection is opened.
    export_to_database(spark, path, "jdbc:example://nowhere")
    assert calls == [("jdbc:example://nowhere", "serving_trips", "overwrite")]
