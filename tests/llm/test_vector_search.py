"""Tests for exact top-k vector search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tripclock.llm import vector_search
from tripclock.llm.vector_search import Shard, build_index, quantize, search_top_k
from tripclock.session import create_small_df


def make_quantized_vectors(spark, rows: list[tuple]):
    embeddings_df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(embeddings_df).coalesce(2), 1024)


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def quantized_dot(left: list, right: list) -> int:
        return sum(
            math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right)
        )

    neighbours = []
    for query_id, query in queries:
        scored = sorted(
            (-quantized_dot(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


def test_matches_brute_force_on_clusters_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCK_CELLS", 40)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 5))[rng.integers(6, size=900)]
    points = (points + rng.normal(0, 0.1, points.shape)) * rng.uniform(
        0.5, 1.5, (900, 1)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(
        make_quantized_vectors(spark, rows), pivots=8, shard_vectors=100
    )
    assert {size for _, size in index.rows.groupBy("shard").count().collect()} == {100}
    neighbours_df = search_top_k(index, make_quantized_vectors(spark, rows[::20]), 10)
    assert sorted(neighbours_df.collect()) == brute_force_knn(rows, rows[::20], 10)


def test_handles_edge_case_vectors_and_skips_invalid_ones(spark):
    valid_rows = [
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (3, []),
        (4, [1e6 + 0.001, 1e6, 3.0]),
    ]
    valid_rows += [(5, [-1e6, 1e6 + 0.003]), (-(2**63), [0.0, 0.0])]
    invalid_vectors = [None, [1.0, None], [math.nan], [1.0, -math.inf], [1e30]]
    vectors_df = make_quantized_vectors(
        spark,
        [*valid_rows, valid_rows[0], *enumerate(invalid_vectors, 10), (None, [1.0])],
    )
    neighbours_df = search_top_k(build_index(vectors_df), vectors_df, 10)
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        [*valid_rows, valid_rows[0]], valid_rows, 10
    )


def test_search_prunes_annuli_that_cannot_improve_top_k(monkeypatch):
    angles = np.linspace(0, np.pi, 20_000)
    points = np.rint(
        10_000 * np.stack([np.cos(angles), np.sin(angles)], axis=1)
    ).astype(np.int64)
    pivot_columns = {
        "pivot": np.zeros(len(points), int),
        "distance": np.hypot(*(points - points[0]).T),
    }
    vector_columns = {
        "vec_id": np.arange(len(points)),
        "vector": list(points),
        "norm2": (points**2).sum(1),
    }
    score_calls, original_score = [], Shard._score
    monkeypatch.setattr(
        Shard,
        "_score",
        lambda *args: score_calls.append(args[-1]) or original_score(*args),
    )
    query_table = pa.table(
        {"query_id": [-1], "vector": [points[5000]], "to_beat": [-(2**62)]}
    )
    hits = Shard(
        pa.table(vector_columns | pivot_columns), points[:1].astype(float)
    ).search(query_table, 3)
    assert hits["score"].to_pylist() == sorted(points @ points[5000], reverse=True)[:3]
    assert len(score_calls) <= 3


def test_empty_index_returns_no_results_and_zero_k_raises(spark):
    index = build_index(make_quantized_vectors(spark, []))
    assert (
        search_top_k(index, make_quantized_vectors(spark, [(1, [1.0])]), 3).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        search_top_k(index, make_quantized_vectors(spark, []), 0)
