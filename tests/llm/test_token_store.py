"""Tests for the ORC token store: lossless round trips and the file layout that speeds up reads."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col, repeat
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import collect_rows
from tripclock.errors import MissingInputError
from tripclock.llm.queries import STORE_TOKENIZER
from tripclock.llm.token_store import read_manifest, read_token_store, write_token_store
from tripclock.llm.vocabularies import vocabulary_file


@pytest.fixture(scope="module")
def even_store(spark, tmp_path_factory) -> str:
    """Write a single-shard store of 12,000 short documents with even IDs, using small stripes."""
    path = f"{tmp_path_factory.mktemp('tokens')}/store"
    text_col = repeat((col("id") * 7919).cast("string"), 4).alias("text")
    documents_df = spark.range(0, 24_000, 2).select(col("id").alias("doc_id"), text_col)
    tokenizer_path = vocabulary_file(STORE_TOKENIZER)
    write_token_store(
        documents_df, path, tokenizer_path, 1, shards=1, stripe_bytes=2**16
    )
    return path


def test_round_trip_orders_documents_by_id_with_start_offsets(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file(STORE_TOKENIZER))
    path = f"{tmp_path}/store"
    tokenizer.encode_special_tokens = True
    documents_df = make_documents_df(spark, make_edge_case_rows()[::-1])
    write_token_store(documents_df, path, vocabulary_file(STORE_TOKENIZER), 1, shards=3)
    stored = collect_rows(read_token_store(spark, path).orderBy("start"))
    expected = [
        (doc_id, *tokenizer.encode(text or "").ids, 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((row["doc_id"], *row["ids"]) for row in stored) == Counter(expected)
    assert [row["doc_id"] for row in stored] == [
        None,
        0,
        1,
        2,
        3,
        3,
        4,
        4,
        5,
        6,
        7,
        8,
        9,
    ]
    lengths = [len(row["ids"]) for row in stored]
    assert [row["n_tokens"] for row in stored] == lengths
    assert [row["start"] for row in stored] == list(accumulate(lengths[:-1], initial=0))
    assert read_manifest(spark, path).count() == 3


def test_shard_count_scales_with_input_partitions(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    path = f"{tmp_path}/store"
    documents_df = spark.range(
        50 * num_partitions, numPartitions=num_partitions
    ).selectExpr("id AS doc_id", "'a' AS text")
    write_token_store(documents_df, path, vocabulary_file(STORE_TOKENIZER), 1)
    assert read_manifest(spark, path).count() == num_partitions
    assert (
        read_token_store(spark, path).filter("start = 2 * doc_id").count()
        == 50 * num_partitions
    )


def test_files_have_stripes_rle_row_indexes_and_bloom_filters(spark, even_store):
    [orc_file], apache = Path(even_store).glob("*.orc"), spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(orc_file)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {(s.getColumn(), s.getKind().toString()) for s in footer.getStreamsList()}
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1000
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(reader.getSchema().getMaximumId()).getKind().toString()
        == "DIRECT_V2"
    )


@pytest.mark.parametrize(
    ("doc_id", "found", "scanned"), [(5000, 1, 1000), (5001, 0, 0)]
)
def test_point_lookup_scans_at_most_one_row_group(
    spark, even_store, doc_id, found, scanned
):
    assert read_token_store(spark, even_store, [doc_id]).count() == found
    filtered_df = spark.read.orc(even_store).filter(col("doc_id") == doc_id)
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == scanned


def test_allows_empty_store_but_rejects_missing_store_and_overwrite(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        f"{tmp_path}/store",
        vocabulary_file(STORE_TOKENIZER),
        1,
    )
    with pytest.raises(MissingInputError):
        read_token_store(spark, f"{tmp_path}/store")
    write_token_store(*write_args)
    assert read_token_store(spark, f"{tmp_path}/store").collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_store(*write_args)
