"""Tests that long texts processed in chunks still produce whole-document results."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given

from tests.llm.corpus import (
    make_documents_df,
    many_examples,
    generate_prose,
    ragged,
    tricky_texts,
)
from tripclock.llm.byte_bpe import BytePairCodec, read_ranks
from tripclock.llm.language_id import fit_language_model, identify_languages
from tripclock.llm.queries import BYTE_RANKS, PACKING_TOKENIZER, STORE_TOKENIZER
from tripclock.llm.ragged import STRETCH_BYTES, iter_chunks
from tripclock.llm.simhash import compute_simhashes
from tripclock.llm.token_counts import count_tokens
from tripclock.llm.token_ids import broadcast_encoder
from tripclock.llm.vocabularies import vocabulary_file


def patch_chunk_size(size: int):
    return patch("tripclock.llm.ragged.STRETCH_BYTES", size)


@pytest.fixture(scope="module")
def results_of(spark):
    """Return a function computing a text's token IDs (3 vocabularies), offsets and SimHashes."""
    codec = BytePairCodec(read_ranks(vocabulary_file(BYTE_RANKS)))
    tokenizer_paths = map(vocabulary_file, (PACKING_TOKENIZER, STORE_TOKENIZER))
    encoders = [broadcast_encoder(spark, path).value for path in tokenizer_paths]

    def encode_and_fingerprint(text: str) -> list[list[int]]:
        texts = ragged([text])
        encodings = [*codec.encode(texts), *(encode(texts) for encode in encoders)]
        fingerprints = [
            compute_simhashes(texts, shingle_size) for shingle_size in (1, 3, 5)
        ]
        return [
            values.tolist() for values in (*(row for [row] in encodings), *fingerprints)
        ]

    return encode_and_fingerprint


@pytest.mark.parametrize(
    ("overlap", "parts"),
    [
        (0, [b"   a", b" bb ", b"\nc", b" d "]),
        (1, [b"   a bb", b" bb \nc", b"\nc d", b" d "]),
    ],
)
def test_chunks_split_before_leading_whitespace_of_word(overlap, parts):
    with patch_chunk_size(1):
        chunks = iter_chunks(ragged(["   a bb \nc d "]), overlap)
        assert [chunk.items.tobytes() for chunk in chunks] == parts


@many_examples
@given(texts=tricky_texts)
def test_ids_offsets_and_fingerprints_are_independent_of_chunk_size(results_of, texts):
    expected = results_of("".join(texts))
    for chunk_size in (0, 7):
        with patch_chunk_size(chunk_size):
            assert results_of("".join(texts)) == expected


def test_token_counts_are_summed_across_chunks(spark):
    long_text_df = spark.range(1).selectExpr(
        f"repeat('aa b ', {STRETCH_BYTES}) AS text"
    )
    counts = count_tokens(long_text_df, ["a", "##a"], keep=[]).first()
    assert tuple(counts) == (2 * STRETCH_BYTES, 3 * STRETCH_BYTES, STRETCH_BYTES)


def test_language_id_treats_long_text_as_single_document(spark):
    aa_text, bb_text = (
        (generate_prose(1, 500, lang) * 2000)[: STRETCH_BYTES + 999]
        for lang in ("aa", "bb")
    )
    model = fit_language_model(
        make_documents_df(spark, [(1, aa_text, "aa"), (2, bb_text[:9000], "bb")])
    )
    assert np.exp(model.log_priors) == pytest.approx([0.5, 0.5])
    mixed_df = make_documents_df(
        spark, [(3, f"{aa_text} {'1 ' * STRETCH_BYTES}{bb_text} {bb_text}")]
    )
    shares = dict(identify_languages(mixed_df, model).first()["languages"])
    assert shares == pytest.approx({"aa": 1 / 3, "bb": 2 / 3}, abs=0.01)
