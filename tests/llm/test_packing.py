"""Tests for cached tokenisation, packing plans and sequence packing."""

import bisect
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpus import (
    make_documents_df,
    many_examples,
    make_edge_case_rows,
    generate_prose,
    ragged,
    tricky_texts,
)
from tests.support import collect_rows
from tripclock.llm import vocabularies
from tripclock.llm.packing import assemble_sequences, pack_documents
from tripclock.llm.packing_plan import (
    enumerate_exact_patterns,
    fit_repeats,
    plan_packing,
)
from tripclock.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from tripclock.llm.token_ids import broadcast_encoder
from tripclock.llm.vocabularies import FragmentCache, vocabulary_file


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, STORE_TOKENIZER])
def encoder(spark, request):
    return broadcast_encoder(spark, vocabulary_file(request.param)).value


@many_examples
@given(texts=tricky_texts)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.by_words
        and [ids.tolist() for ids in encoder(ragged(texts))] == expected
    )


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/spaced.json")
    [ids] = broadcast_encoder(spark, f"{tmp_path}/spaced.json").value(ragged(["a, b"]))
    assert ids.tolist() == tokenizer.encode("a, b").ids


def test_encoding_is_exact_with_length_changing_normalizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file(PACKING_TOKENIZER))
    tokenizer.normalizer = normalizers.NFD()
    tokenizer.save(f"{tmp_path}/decomposed.json")
    texts = [" café au lait", " lait"]
    encoded = broadcast_encoder(spark, f"{tmp_path}/decomposed.json").value(
        ragged(texts)
    )
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_full_cache_still_returns_correct_results(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_FRAGMENTS", 4)
    cache_misses = []
    cache = FragmentCache(
        lambda fragments: cache_misses.extend(fragments)
        or [text * 4 for text in fragments]
    )
    for letters in ("abab", "abcdef", "af"):
        assert cache(ragged(list(letters))).items.tobytes()[::4] == letters.encode()
    assert b"".join(cache_misses) == b"abcdeff"


def test_least_squares_recovers_pattern_counts_from_histogram():
    histogram = np.bincount([7, 3] * 50 + [4, 4, 2] * 20 + [10] * 5, minlength=11)
    patterns = enumerate_exact_patterns(histogram)
    pattern_counts = dict(
        zip(map(tuple, patterns.T.tolist()), fit_repeats(patterns, histogram))
    )
    expected = {(10, 0, 0): 5, (7, 3, 0): 50, (4, 4, 2): 20, (4, 3, 3): 0}
    assert pattern_counts == pytest.approx(expected, abs=1e-6)


@many_examples
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_assigns_every_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


@pytest.mark.parametrize("usual", [30, 150, 300])
def test_plan_uses_no_more_sequences_than_best_fit_decreasing(usual):
    lengths = (
        np.random.default_rng(0)
        .lognormal(np.log(usual), 0.6, 5000)
        .astype(int)
        .clip(1, 512)
    )
    free_space = []
    for length in sorted(lengths.tolist(), reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else 512)
            - length,
        )
    assert plan_packing(np.bincount(lengths, minlength=513)).total() <= len(free_space)


def test_packed_sequences_contain_all_tokens_without_gaps(spark, many_partitions):
    tokenizer_path = vocabulary_file(PACKING_TOKENIZER)
    seq_len = 512
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    rows = (
        make_edge_case_rows()
        + [(n, generate_prose(n, n)) for n in range(20, 120)]
        + [(200, "the same")] * 60
    )
    rows += [(201, " a" * (seq_len - 1)), (202, " a" * seq_len)]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        for piece, end in enumerate(
            range(len(ids) % seq_len or seq_len, len(ids) + 1, seq_len)
        ):
            start = max(end - seq_len, 0)
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1

    packed_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path, 0, seq_len
    )
    pieces = collect_rows(packed_df.orderBy("sequence_id", "offset"))
    columns = ("doc_id", "piece", "start", "length", "ids")
    assert Counter(tuple(map(piece.get, columns)) for piece in pieces) == expected
    sequences = {}
    for piece in pieces:
        prefix = sequences.get(piece["sequence_id"], b"")
        assert len(prefix) == 4 * piece["offset"] <= 4 * (seq_len - piece["length"])
        sequences[piece["sequence_id"]] = prefix + piece["ids"]
    assert len(sequences) <= sum(map(len, sequences.values())) / (4 * seq_len) + 2
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    } == sequences


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), vocabulary_file(PACKING_TOKENIZER), 0
        ).count()
        == 0
    )
