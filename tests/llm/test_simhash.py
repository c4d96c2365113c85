"""Tests for SimHash fingerprints, similarity edges and connected components against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_documents_df,
    many_examples,
    make_edge_case_rows,
    generate_prose,
    ragged,
    tricky_texts,
)
from tripclock.llm import frames, simhash
from tripclock.llm.components import connected_components
from tripclock.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    shard_masks,
    compute_simhashes,
    find_near_pairs,
)
from tripclock.session import create_small_df


def fingerprint_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def hamming_adjacency_matrix(
    fingerprints: np.ndarray, max_distance: int = 3
) -> np.ndarray:
    return (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )


def propagate_min_labels(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while not np.array_equal(
        labels, updated := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = updated
    return labels


def make_clustered_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 6)) for n in range(count)
    )
    fingerprints = np.array(
        [rng.choice(centres) ^ mask for mask in flip_masks], np.uint64
    )
    return np.unique(fingerprints.view(np.int64))


@many_examples
@given(tricky_texts)
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(texts):
    assert compute_simhashes(ragged(texts), 3).tolist() == list(
        map(fingerprint_of, texts)
    )


@pytest.mark.parametrize("distance", range(8))
def test_count_filtering_finds_all_near_pairs(monkeypatch, distance):
    monkeypatch.setattr(simhash, "_TALLIED_AT_ONCE", 5000)
    fingerprints = make_clustered_fingerprints(400)
    actual = set()
    for mask in shard_masks(distance):
        sorted_fingerprints = fingerprints[
            np.lexsort((fingerprints, fingerprints & mask))
        ]
        for left, right in find_near_pairs(
            np.full(len(fingerprints), mask), sorted_fingerprints, distance
        ):
            actual |= set(zip(left, right))
    pairs = np.argwhere(hamming_adjacency_matrix(fingerprints, distance))
    assert actual == {(fingerprints[a], fingerprints[b]) for a, b in pairs if a < b}


def test_splitting_oversized_shards_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 25)
    fingerprints = make_clustered_fingerprints(1500)
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    roots = dict(
        connected_components(link_fingerprints(fingerprints_df.coalesce(2))).collect()
    )
    expected = propagate_min_labels(
        fingerprints, hamming_adjacency_matrix(fingerprints)
    )
    assert [roots.get(value, value) for value in fingerprints] == list(expected)


def test_path_and_star_graphs_each_form_one_component(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    path_nodes = random.Random(4).sample(range(200), 200)
    edges = [*zip(path_nodes, path_nodes[1:]), *((1200, n) for n in range(1000, 1400))]
    edges += [(5000, 5000), (7, None)]
    roots = connected_components(
        create_small_df(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(roots) == [
        (n, n // 1000 * 1000) for n in (*range(1, 200), *range(1001, 1400))
    ]


def test_groups_edge_case_duplicate_and_edited_texts(spark):
    original = generate_prose(1, 2000)
    edited = [
        original.upper(),
        f"{original} more",
        original.replace(" ", "\n"),
        original[9:],
    ]
    rows = [
        *make_edge_case_rows()[:-1],
        *enumerate([*edited, original, generate_prose(2, 2000)], 20),
    ]
    rows += [(n, "a third of all rows") for n in range(40, 50)]
    fingerprints = np.array([fingerprint_of(text) for _, text in rows])
    ids = [doc_id for doc_id, _ in rows]
    expected = Counter(
        zip(
            ids,
            fingerprints,
            propagate_min_labels(np.array(ids), hamming_adjacency_matrix(fingerprints)),
        )
    )
    expected[None, fingerprint_of("no id"), None] += 1
    groups_df = near_duplicate_groups(
        make_documents_df(spark, [*rows, (None, "no id")])
    )
    assert Counter(groups_df.collect()) == expected
    assert groups_df.filter(col("component_id") == 20).count() == 5


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  B"),
        (None, "a b"),
        (2, "other"),
        (None, "no id"),
    ]
    documents_df = make_documents_df(spark, [*rows, (5, None), (6, " ")])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [(2, "a b"), (2, "other"), (None, "no id"), (5, None)]
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
