"""Tests for byte-level BPE against the reference regex and tiktoken."""

import sys

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    make_documents_df,
    many_examples,
    make_edge_case_rows,
    ragged,
    tricky_texts,
)
from tests.support import collect_rows
from tripclock.llm.byte_bpe import (
    BytePairCodec,
    decode_ids,
    encode_texts,
    read_ranks,
    token_span,
)
from tripclock.llm.pretokenizer import split_matches
from tripclock.llm.queries import BYTE_RANKS
from tripclock.llm.vocabularies import vocabulary_file
from tripclock.session import create_small_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(vocabulary_file(BYTE_RANKS))


@many_examples
@given(tricky_texts)
def test_pretokenizer_matches_reference_regex(texts):
    matches, offsets = split_matches(ragged(texts))
    decoded = [match.tobytes().decode() for match in matches]
    actual = [decoded[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000
    )
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = [
        bytes(
            make_tiktoken_encoding(single_byte_ranks, pattern).encode_ordinary(
                all_chars
            )
        ).decode()
        for pattern in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]")
    ]
    assert split_matches(ragged(char_classes))[1].tolist() == [0, 1, 2, 3, 4]


def test_ids_and_offsets_match_tiktoken_and_round_trip(spark, ranks):
    encoded_df = encode_texts(
        make_documents_df(spark, make_edge_case_rows()), ranks, keep=["text"]
    )
    rows = collect_rows(decode_ids(encoded_df, ranks, keep=encoded_df.columns))
    reference = make_tiktoken_encoding(ranks)
    assert [row["text"] for row in rows] == [text for _, text in make_edge_case_rows()]
    for row in rows:
        ids = reference.encode_ordinary(row["text"] or "")
        end_offsets = np.cumsum(list(map(len, reference.decode_tokens_bytes(ids))))
        assert (np.frombuffer(row["ids"], "<u4").tolist(), row["n_tokens"]) == (
            ids,
            len(ids),
        )
        assert np.array_equal(np.frombuffer(row["ends"], "<u4"), end_offsets)
        assert row["decoded"] == (row["text"] or "").encode()


def test_token_span_slices_text_by_token_range(spark, ranks):
    encoded_df = encode_texts(
        make_documents_df(spark, [(1, "a" + " b" * 200 + " end")]), ranks, keep=["text"]
    )
    token_ranges = [(0, 2), (200, 999), (5, 5), (300, 400)]
    spans = [
        token_span(col("text"), col("ends"), *map(lit, bounds))
        for bounds in token_ranges
    ]
    assert encoded_df.select(*spans).first() == (b"a b", b" b end", b"", b"")


def test_handles_invalid_ids_and_empty_input(spark, ranks):
    id_bytes = np.array([ranks[b"a"], 2**32 - 1], "<u4").tobytes()
    df = create_small_df(
        spark, [(1, None), (2, id_bytes), (3, id_bytes[:6])], "doc_id long, ids binary"
    )
    assert dict(decode_ids(df, ranks).collect()) == {1: b"", 2: "a�".encode(), 3: b"a"}
    assert encode_texts(make_documents_df(spark, []), ranks).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
