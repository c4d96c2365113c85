"""Tests for quality metrics and the Kneser-Ney model against references, and quality filtering."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from tests.llm.corpus import (
    make_documents_df,
    many_examples,
    make_edge_case_rows,
    generate_prose,
    ragged,
    words_of,
)
from tests.support import index_rows_by, collect_rows, sorted_column_values
from tripclock.llm import frames, kneser_ney
from tripclock.llm.kneser_ney import SortedHashArrays, fit_kneser_ney, score_perplexity
from tripclock.llm.quality import (
    METRIC_COLUMNS,
    assess_quality,
    fit_prose_model,
    filter_quality_documents,
    compute_text_metrics,
    compute_perplexity_bounds,
)

NGRAM_ORDER = 4
TRAINING_TEXTS = [
    *(generate_prose(n, 12, language) for n in range(6) for language in ("aa", "bb")),
    "",
    "one",
]


def measures_of(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_ngrams(text: str | None) -> list[bytes]:
    normalized = "".join(f"{word} " for word in words_of(text))
    padded = b"\xfe" * (NGRAM_ORDER - 1) + normalized.encode() + b"\xff"
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney, implemented directly from its recursive definition."""

    def __init__(self, texts: list[str]):
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in reference_ngrams(text))
        for order in range(NGRAM_ORDER, 0, -1):
            count_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[order] = (0, 0.5, 1, 1.5)
            if all(count_of_counts[n] for n in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                estimates = [
                    n - (n + 1) * y * count_of_counts[n + 1] / count_of_counts[n]
                    for n in (1, 2, 3)
                ]
                self.discounts[order] = (
                    (0, *estimates) if min(estimates) > 0 else self.discounts[order]
                )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xfe" else 1
            counts = lower_order_counts

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        counts = self.following.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count - discounts[min(ngram_count, 3)] + backoff_mass * backoff_prob
        ) / sum(counts.values())

    def perplexity(self, text: str | None) -> float | None:
        ngrams = Counter(reference_ngrams(text))
        log_prob = sum(
            count * math.log(self.probability(ngram)) for ngram, count in ngrams.items()
        )
        return math.exp(-log_prob / ngrams.total()) if words_of(text) else None


@pytest.fixture(scope="module")
def small_model(spark):
    return fit_kneser_ney(
        make_documents_df(spark, list(enumerate(TRAINING_TEXTS))), order=NGRAM_ORDER
    )


@many_examples
@given(st.lists(st.text("ab  \n\n\t|é ", max_size=60), min_size=1))
def test_text_metrics_match_brute_force(texts):
    texts += [text * 3 for text in texts]
    assert list(zip(*compute_text_metrics(ragged(texts)))) == list(
        map(measures_of, texts)
    )


@pytest.mark.parametrize(
    "limit", [kneser_ney.BROADCAST_ENTRIES, 0], ids=["broadcast", "in blocks"]
)
def test_perplexity_matches_reference_model(spark, monkeypatch, small_model, limit):
    monkeypatch.setattr(kneser_ney, "BROADCAST_ENTRIES", limit)
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 100_000)
    rows = [*make_edge_case_rows(), (20, TRAINING_TEXTS[0]), (21, generate_prose(99))]
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS)
    assert reference.discounts[NGRAM_ORDER][1] != 0.5
    scored = collect_rows(
        score_perplexity(make_documents_df(spark, rows), small_model, keep=["text"])
    )
    assert Counter(row["text"] for row in scored) == Counter(text for _, text in rows)
    for row in scored:
        expected = reference.perplexity(row["text"])
        assert row["perplexity"] == (expected and pytest.approx(expected, rel=1e-5))


def test_probabilities_sum_to_one_for_each_context(small_model):
    arrays = SortedHashArrays(small_model.entries.toArrow(), NGRAM_ORDER)
    for context in (b"\xfe\xfe\xfe", b"kal", b"zzk", b"qqq"):
        ngrams = [
            int.from_bytes(b"\x01" + context + bytes([n]))
            for n in range(256)
            if n != 0xFE
        ]
        assert np.exp(
            arrays.log_probabilities(np.array(ngrams))
        ).sum() == pytest.approx(1, abs=1e-5)


def test_perplexity_bounds_are_per_language_and_robust_to_outliers(spark):
    scored_df = spark.range(200).select(
        when(col("id") < 100, "aa").alias("language"),
        expr("CASE WHEN id < 30 THEN 900 WHEN id < 100 THEN 4 ELSE 40 END").alias(
            "perplexity"
        ),
    )
    actual = {
        language: bounds
        for language, *bounds in compute_perplexity_bounds(scored_df).collect()
    }
    assert actual == {
        "aa": pytest.approx([2, 8], rel=0.01),
        None: pytest.approx([20, 80], rel=0.01),
    }


def test_keeps_prose_and_rejects_each_type_of_low_quality_text(spark):
    bad_texts = {
        100: generate_prose(100, 49),
        101: f"{generate_prose(101, 30)} " * 3,
        102: generate_prose(102).replace(" ", "$$$ "),
        103: " ".join("z" * n for n in range(20, 90)),
    }
    good_rows = [(n, generate_prose(n), "aa") for n in (20, *range(20, 60))] + [
        (60, generate_prose(60, 50))
    ]
    rows = good_rows + [(n, text, "aa") for n, text in bad_texts.items()]
    rows += [(*row, "odd") for row in make_edge_case_rows()]
    documents_df = make_documents_df(spark, rows)
    model = fit_prose_model(documents_df)
    assessed = collect_rows(
        assess_quality(documents_df, model, keep=["doc_id", "text"])
    )
    assert len(assessed) == len(rows)
    assert all(
        tuple(map(row.get, METRIC_COLUMNS)) == measures_of(row["text"])
        for row in assessed
    )
    assert all(row["kept"] is (row["doc_id"] in range(20, 61)) for row in assessed)
    rejected = index_rows_by(
        "doc_id", [row for row in assessed if row["doc_id"] in bad_texts]
    )
    assert [rejected[n]["base_failed"] for n in bad_texts] == [True, True, False, False]
    assert rejected[102]["perplexity"] > rejected[102]["max_perplexity"]
    assert rejected[103]["perplexity"] < rejected[103]["min_perplexity"]

    filtered_df = filter_quality_documents(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sorted_column_values("doc_id", filtered_df) == sorted(
        doc_id for doc_id, *_ in good_rows
    )


def test_upper_bound_uses_observed_spread_given_enough_samples(spark):
    scored_df = spark.range(220).select(
        when(col("id") < 200, "many").otherwise("few").alias("language"),
        expr("exp(1 + 0.01 * (id % 5 - 2))").alias("perplexity"),
    )
    log_upper_bounds = {
        language: math.log(upper)
        for language, _, upper in compute_perplexity_bounds(scored_df).collect()
    }
    assert log_upper_bounds == pytest.approx({"many": 1 + 7 * 0.02, "few": 1 + 7 * 0.1})


def test_rejects_frequent_spam_regardless_of_separator(spark):
    # The keyword lists and symbol spam are synthetic test data.
    separators = [" / ", " • ", " - ", "@@@ ", "~^= ", "{}+ ", "!! ", "? ", "★ "]
    spam_texts = [
        sep.join(dict.fromkeys(generate_prose(n).split()))
        for n, sep in enumerate(separators * 4, 2000)
    ]
    sentences = [
        f"{generate_prose(n, 4)}, {generate_prose(-n - 5000, 8)}." for n in range(1500)
    ]
    good_texts = [" ".join(sentences[n::150]) for n in range(150)]
    assessed = collect_rows(
        assess_quality(
            make_documents_df(spark, list(enumerate(good_texts + spam_texts)))
        )
    )
    assert not any(row["base_failed"] for row in assessed)
    assert sorted(row["doc_id"] for row in assessed if row["kept"]) == list(
        range(len(good_texts))
    )


def make_bilingual_rows() -> list[tuple]:
    languages = ["aa"] * 160 + ["bb"] * 40
    return [
        (n, generate_prose(n, language=language), language)
        for n, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def without_copies(spark):
    return index_rows_by(
        "doc_id",
        collect_rows(assess_quality(make_documents_df(spark, make_bilingual_rows()))),
    )


@pytest.mark.parametrize(
    "limit", [frames.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_exact_duplicates_do_not_affect_scores_or_bounds(
    spark, monkeypatch, without_copies, limit
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    rows = make_bilingual_rows()
    rows += [(n, rows[199][1], "bb") for n in (199, *range(201, 300))]
    assessed = collect_rows(assess_quality(make_documents_df(spark, rows)))
    assert len(assessed) == len(rows)
    for row in assessed:
        assert row["kept"]
        baseline = without_copies[min(row["doc_id"], 199)]
        assert row == pytest.approx(baseline | {"doc_id": row["doc_id"]})


def test_near_duplicates_do_not_skew_language_bounds(spark, without_copies):
    rows = make_bilingual_rows()
    for n in range(200, 300):
        words = rows[199][1].split()
        words[n % 120], words[n * 7 % 120] = generate_prose(n, 2, "bb").split()
        rows.append((n, " ".join(words), "bb"))
    assessed = index_rows_by(
        "doc_id", collect_rows(assess_quality(make_documents_df(spark, rows)))
    )
    assert [n for n in range(300) if not assessed[n]["kept"]] == []
    for column in ("perplexity", "min_perplexity", "max_perplexity"):
        assert assessed[199][column] == pytest.approx(
            without_copies[199][column], rel=0.03
        )


def test_language_with_only_duplicates_has_bounds(spark):
    rows = [
        (n, f"{generate_prose(0)} {'ka' * (n // 2)}", f"language {n}") for n in range(4)
    ]
    assert sorted_column_values(
        "doc_id", filter_quality_documents(make_documents_df(spark, rows))
    ) == [0, 1, 2, 3]


def test_empty_input_returns_no_assessments(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
