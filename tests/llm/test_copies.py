"""Tests for MinHash-based text deduplication."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose, ragged
from tests.support import sorted_column_values
from tripclock.llm import frames
from tripclock.llm.copies import compute_minhashes, find_duplicates, deduplicate_texts


def test_minhashes_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    unbatched = [compute_minhashes(ragged([text])).items.tolist() for text in texts]
    assert [
        signature.tolist() for signature in compute_minhashes(ragged(texts))
    ] == unbatched


@pytest.mark.parametrize(
    "limit", [frames.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_removes_duplicates_but_keeps_texts_sharing_one_line(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    distinct_texts = [
        f"{generate_prose(0, 15)}\n{generate_prose(n)}" for n in range(1, 100)
    ]
    near_duplicates = [f"{generate_prose(100)} {n}" for n in range(50)]
    docs = make_documents_df(
        spark,
        list(
            enumerate([*distinct_texts, *distinct_texts[:9] * 3, *near_duplicates * 2])
        ),
    )
    texts = sorted_column_values("text", deduplicate_texts(docs, find_duplicates(docs)))
    assert [text for text in texts if text not in near_duplicates] == sorted(
        distinct_texts
    )
    assert len(texts) == len(distinct_texts) + 1
