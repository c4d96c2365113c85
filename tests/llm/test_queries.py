"""End-to-end tests of the corpus queries and pipeline against libraries and brute force."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_byte_bpe import make_tiktoken_encoding
from tests.llm.test_quality import measures_of
from tests.llm.test_simhash import (
    fingerprint_of,
    propagate_min_labels,
    hamming_adjacency_matrix,
)
from tests.llm.test_token_counts import make_wordpiece_tokenizer
from tests.support import assert_same_rows, run_concurrently
from tripclock.llm import queries
from tripclock.llm.byte_bpe import read_ranks
from tripclock.llm.quality import METRIC_COLUMNS
from tripclock.llm.token_counts import read_wordpiece_vocab
from tripclock.llm.vocabularies import vocabulary_file

QUERIES = (
    corpus_pipeline.run,
    queries.document_quality,
    queries.page_texts,
    queries.near_duplicates,
    queries.nearest_neighbours,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.document_languages,
    queries.byte_pair_round_trip,
    queries.token_counts,
)


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return run_concurrently(
        spark, lambda query: query(spark, small_dir).toArrow(), QUERIES
    )


@pytest.fixture(scope="module")
def with_documents(results, small_dir):
    """Return a function that joins a query result to documents and labels, sorted by ``doc_id``."""
    documents_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    documents_pdf = documents_pdf.merge(
        pd.read_parquet(f"{small_dir}/labels.parquet"), how="left"
    )

    def join_documents(query, expect_all_docs: bool = True) -> pd.DataFrame:
        pdf = results[query].result().to_pandas().merge(documents_pdf, on="doc_id")
        assert not expect_all_docs or set(pdf.doc_id) == set(documents_pdf.doc_id)
        return pdf.sort_values("doc_id", ignore_index=True)

    return join_documents


def expected_token_ids(
    tokenizer_name: str, texts: pd.Series, eos_id: int
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(vocabulary_file(tokenizer_name))
    return [np.array([*tokenizer.encode(text).ids, eos_id], "<u4") for text in texts]


def test_token_counts(with_documents):
    pdf = with_documents(queries.token_counts)
    tokenizer = make_wordpiece_tokenizer(
        read_wordpiece_vocab(vocabulary_file(queries.WORD_PIECES))
    )
    assert list(pdf.n_tokens) == [len(tokenizer.encode(text)) for text in pdf.text]


def test_language_accuracy_on_held_out_documents(with_documents):
    pdf = with_documents(queries.document_languages)
    assert list(pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() >= 0.97


def test_quality_assessments_match_labels(with_documents):
    pdf = with_documents(queries.document_quality)
    assert list(pdf[list(METRIC_COLUMNS)].itertuples(index=False)) == list(
        map(measures_of, pdf.text)
    )
    assert not pdf.kept[pdf.base_failed | (pdf.quality == 0)].any()
    assert pdf.kept[~pdf.base_failed & (pdf.quality == 1)].all()


def test_page_texts_extracts_article_blocks(results, small_dir):
    expected = []
    for page in pd.read_parquet(f"{small_dir}/pages.parquet").itertuples():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append(
            dict(page_id=page.page_id, url=page.url, text=text, n_chars=len(text))
        )
    assert_same_rows(results[queries.page_texts].result(), expected)


@pytest.mark.parametrize("query", [queries.packed_pieces, corpus_pipeline.run])
def test_sequence_packing_is_near_optimal(with_documents, query):
    pdf = with_documents(query, expect_all_docs=query is queries.packed_pieces)
    ids = expected_token_ids(queries.PACKING_TOKENIZER, pdf.text, 0)
    spans = zip(ids, pdf.start, pdf.start + pdf.length)
    assert list(pdf.ids_crc32) == [
        zlib.crc32(tokens[start:end]) for tokens, start, end in spans
    ]
    assert list(pdf.groupby("doc_id").length.transform("sum")) == list(map(len, ids))
    pdf = pdf.sort_values("offset")
    assert (pdf.groupby("sequence_id").length.cumsum() == pdf.offset + pdf.length).all()
    assert (pdf.offset + pdf.length).max() == 2048
    assert pdf.sequence_id.nunique() <= pdf.length.sum() / 2048 + 2


def test_stored_tokens(with_documents):
    pdf = with_documents(queries.stored_tokens)
    ids = expected_token_ids(queries.STORE_TOKENIZER, pdf.text, 1)
    assert list(pdf.ids_crc32) == list(map(zlib.crc32, ids))
    assert list(pdf.start + pdf.n_tokens) == list(accumulate(map(len, ids)))


def test_byte_pair_round_trip(with_documents):
    pdf = with_documents(queries.byte_pair_round_trip)
    reference_encoding = make_tiktoken_encoding(
        read_ranks(vocabulary_file(queries.BYTE_RANKS))
    )
    for row in pdf.itertuples():
        ids = np.array(reference_encoding.encode_ordinary(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_nearest_neighbours_match_reference_sql(results, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_NEIGHBOURS_SQL).to_arrow_table()
    assert_same_rows(results[queries.nearest_neighbours].result(), expected)


def test_near_duplicates(with_documents):
    pdf = with_documents(queries.near_duplicates)
    fingerprints = np.array(list(map(fingerprint_of, pdf.text)))
    assert list(pdf.fingerprint) == [
        f"{value:016x}" for value in fingerprints.view(np.uint64)
    ]
    assert list(pdf.component_id) == list(
        propagate_min_labels(
            pdf.doc_id.to_numpy(), hamming_adjacency_matrix(fingerprints)
        )
    )


def test_pipeline_packs_filtered_and_deduplicated_documents(with_documents):
    assessed_pdf = with_documents(queries.document_quality)
    filtered_pdf = assessed_pdf[
        assessed_pdf.kept & (with_documents(queries.document_languages).score >= 0.5)
    ]
    fingerprints = np.array(list(map(fingerprint_of, filtered_pdf.text)))
    expected = set(
        propagate_min_labels(
            filtered_pdf.doc_id.to_numpy(), hamming_adjacency_matrix(fingerprints)
        )
    )
    assert (
        set(with_documents(corpus_pipeline.run, expect_all_docs=False).doc_id)
        == expected
    )
    assert len(expected) < len(filtered_pdf) < len(assessed_pdf)
