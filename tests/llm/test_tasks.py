"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.llm.corpus import many_examples, ragged, tricky_texts, words_of
from tests.support import assert_same_rows, sorted_column_values
from tripclock.llm import frames
from tripclock.llm.ragged import slice_by_size, to_code_points, split_words
from tripclock.llm.tasks import map_text_column, sanitize_text, rebatch_by_key


@many_examples
@given(tricky_texts)
def test_words_and_code_points_match_pure_python(texts):
    words, offsets = split_words(ragged(texts))
    decoded = [word.tobytes().decode()[:-1] for word in words]
    assert [decoded[a:b] for a, b in zip(offsets, offsets[1:])] == list(
        map(words_of, texts)
    )
    assert ["".join(map(chr, row)) for row in to_code_points(ragged(texts))] == texts


def test_slice_by_size_limits_slices_without_splitting_rows():
    slices = slice_by_size(np.array([3, 3, 20, 0, 5, 1, 1]), 6)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch([keys], ["key"])
        for keys in ([1, 1], [1, 1], [1, 2], [2, 3], [3])
    ]
    assert [keys.tolist() for (keys,) in rebatch_by_key(batches, 2)] == [
        [1] * 5,
        [2, 2],
        [3, 3],
    ]


def test_handles_arbitrary_passthrough_column_names_and_invalid_utf8(spark):
    df = spark.range(1).select(
        lit(7).alias("a.b"),
        lit("old").alias("Size"),
        lit(b"a\xff").cast("string").alias("t"),
    )
    result_df = map_text_column(
        df, sanitize_text("t"), lambda t: [t.lengths], "size long", ["a.b", "Size"]
    )
    assert result_df.first().asDict() == {"a.b": 7, "size": 4}


def test_large_lookup_spreads_hot_key_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    skewed_df = spark.range(3000).withColumn(
        "key", expr("IF(id % 3 = 0, 0, nullif(id, 1))")
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = frames.skew_safe_lookup(skewed_df, lookup_df, "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            sorted_column_values(
                "count", joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 500
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        sorted_column_values(
            "id",
            frames.bounded_sample(spark.range(5000, numPartitions=n), col("id"), 40),
        )
        for n in (1, 5)
    )
    assert (
        single_partition_ids == multi_partition_ids and len(single_partition_ids) == 40
    )
