"""Tests for language identification: held-out accuracy, mixed languages and undetermined texts."""

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import index_rows_by, collect_rows, sorted_column_values
from tripclock.llm.language_id import (
    fit_language_model,
    fit_mixtures,
    identify_languages,
    filter_identified_documents,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, language=lang), lang)
        for n in range(10)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (1, None, "no text"),
        (2, "1 2 3", "no letter"),
        (3, generate_prose(0), None),
    ]
    return fit_language_model(make_documents_df(spark, rows + invalid_rows))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == tuple(SYLLABLES)


def test_identifies_short_held_out_texts(spark, model):
    rows = [
        (n, generate_prose(n, 3, lang).upper(), lang)
        for n in range(100, 150)
        for lang in SYLLABLES
    ]
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, rows), model, keep=["lang"])
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.9 for row in predictions
    )


def test_estimates_language_proportions_in_mixed_text(spark, model):
    majority_text = generate_prose(50, 300, "bb")
    minority_text = generate_prose(51, 100, "aa")
    mixed_df = make_documents_df(
        spark, [(1, f"{minority_text}\n{majority_text}"), (2, majority_text)]
    )
    predictions = index_rows_by("doc_id", identify_languages(mixed_df, model))
    expected_share = len(majority_text) / len(majority_text + minority_text)
    assert [component["lang"] for component in predictions[1]["languages"]] == [
        "bb",
        "aa",
    ]
    assert (
        predictions[1]["score"]
        == predictions[1]["languages"][0]["share"]
        == pytest.approx(expected_share, abs=0.02)
    )
    assert predictions[2]["languages"] == [{"lang": "bb", "share": 1.0}]
    high_penalty_predictions = index_rows_by(
        "doc_id", identify_languages(mixed_df, model, penalty=1000)
    )
    assert high_penalty_predictions[1]["languages"] == [{"lang": "bb", "share": 1.0}]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((2, 40)) ** 6
    weights, log_likelihood = fit_mixtures(
        likelihoods, np.array([40]), np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(np.stack([grid, 1 - grid], axis=1) @ likelihoods).sum(axis=1)
    assert (weights[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.002
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    rows = [*make_edge_case_rows(), (20, "12 + 3 ́ 🙂")]
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, rows), model, keep=["text"])
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letters else ["und"])
        assert 0 < row["score"] <= 1 if has_letters else row["score"] == 0


def test_filter_keeps_rows_with_dominant_language_and_preserves_schema(spark, model):
    multilingual_text = " ".join(generate_prose(1, language=lang) for lang in SYLLABLES)
    docs = make_documents_df(
        spark,
        [
            (1, generate_prose(1)),
            (2, multilingual_text),
            (3, None),
            (4, generate_prose(1, language="cc")),
        ],
    )
    filtered_df = filter_identified_documents(docs, model)
    assert filtered_df.dtypes == docs.dtypes and sorted_column_values(
        "doc_id", filtered_df
    ) == [1, 4]
    assert sorted_column_values(
        "doc_id", filter_identified_documents(docs, model, languages=["cc"])
    ) == [4]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert identify_languages(
        make_documents_df(spark, [(1, "a")]), model
    ).collect() == [(1, "und", 0, [])]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
