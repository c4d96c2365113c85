"""Identify the languages in a text and estimate their proportions.

A text is modelled as a sequence of short single-language spans, each scored by its character
n-grams. Expectation-maximisation (EM) estimates the proportions, and a language is added to the
mixture only if its log-likelihood gain exceeds a penalty. The model follows "Automatic
Detection and Language Identification of Multilingual Documents" (Lui, Lau and Baldwin, 2014).
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tripclock.errors import TrainingError
from tripclock.functions.numbers import column
from tripclock.llm.ragged import (
    Ragged,
    slice_by_size,
    to_code_points,
    factorize,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    sliding_ngrams,
    iter_chunks,
)
from tripclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_text_column,
    sanitize_text,
    iter_text_slices,
)
from tripclock.session import reliable_checkpoint

UNDETERMINED = "und"
NGRAM_ORDER = 4
BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS
# Limits the size of the collected and broadcast model, which takes 0.5 MB per language.
MAX_LANGUAGES = 256
SPAN_CHARACTERS = 32
EM_ITERATIONS = 12
SMOOTHING = 0.01

# Clip span log-likelihoods to this far below the best, so no single span can rule out a language.
_SPAN_EVIDENCE = 25.0
_MAX_SPAN_CELLS = 2**21
_SYMBOL_BITS = 16
_SEPARATOR_SYMBOL = 0
# Combining marks map to symbols below this value; letters map to this value and above.
_FIRST_LETTER_SYMBOL = 1024
# Extra bucket holding the document count for each language.
_DOC_COUNT_BUCKET = NUM_BUCKETS


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log-probabilities of hashed 1- to 4-grams."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@cache
def _build_symbol_table() -> np.ndarray:
    """Map code points to case-folded 16-bit symbols; all but letters and marks are separators."""
    symbols = np.full(sys.maxunicode + 1, _SEPARATOR_SYMBOL, np.uint16)
    for code_point in range(len(symbols)):
        category = unicodedata.category(chr(code_point))[0]
        if category == "L":
            folded = ord(chr(code_point).lower()[0])
            symbols[code_point] = _FIRST_LETTER_SYMBOL + folded % (
                2**_SYMBOL_BITS - _FIRST_LETTER_SYMBOL
            )
        elif category == "M":
            symbols[code_point] = 1 + code_point % (_FIRST_LETTER_SYMBOL - 1)
    return symbols


def _encode_ngrams(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return a code for the 4-gram ending at each character, and each code's suffix hash buckets.

    Texts with no letters produce no n-grams.
    """
    code_points = to_code_points(texts)
    symbols = Ragged(
        _build_symbol_table().take(code_points.items), code_points.offsets
    ).padded(after=[_SEPARATOR_SYMBOL])
    is_separator = symbols.items == _SEPARATOR_SYMBOL
    has_letters = (
        np.maximum.reduceat(symbols.items, symbols.offsets[:-1]) >= _FIRST_LETTER_SYMBOL
    )
    words = symbols.where(
        ~(is_separator & np.roll(is_separator, 1))
        & np.repeat(has_letters, symbols.lengths)
    )
    ngrams = sliding_ngrams(
        words.padded(before=[_SEPARATOR_SYMBOL] * (NGRAM_ORDER - 1)), NGRAM_ORDER
    )
    codes, uniques = factorize(ngrams.items)
    buckets = []
    for length in range(1, NGRAM_ORDER + 1):
        hashes = (
            uniques.to_numpy() & (2 ** (_SYMBOL_BITS * length) - 1)
        ) * 0x9E3779B97F4A7C15
        buckets.append(
            ((hashes ^ (hashes >> 32)) + length) * 0xC2B2AE3D27D4EB4F
            >> 64 - BUCKET_BITS
        )
    return Ragged(codes, ngrams.offsets), np.stack(buckets).astype(np.intp)


def _count_buckets(labels: pa.Array, texts: Ragged) -> Iterator[tuple[str, np.ndarray]]:
    """Yield (language, bucket counts) for each language in each chunk of the texts."""
    codes, languages = factorize(labels)
    uncounted = np.ones(len(texts), bool)
    for ngrams, buckets in map(_encode_ngrams, iter_chunks(texts)):
        ngram_lists = ngrams.to_lists()
        for code, language in enumerate(languages.to_pylist()):
            in_language = (codes == code) & (ngrams.lengths > 0)
            ngram_counts = np.bincount(
                ngram_lists.filter(in_language).flatten(), minlength=buckets.shape[1]
            )
            bucket_counts = np.bincount(
                buckets.ravel(), np.tile(ngram_counts, NGRAM_ORDER), NUM_BUCKETS + 1
            )
            bucket_counts[_DOC_COUNT_BUCKET] = (in_language & uncounted).sum()
            uncounted &= ~in_language
            yield language, bucket_counts


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    """Aggregate one partition into (language, bucket, count) rows."""
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS + 1))
    for (labels,), texts in iter_text_slices(batches):
        for language, bucket_counts in _count_buckets(labels, texts):
            counts[language] += bucket_counts
            if len(counts) > MAX_LANGUAGES:
                raise TrainingError(f"More than {MAX_LANGUAGES} languages")
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield [
            pa.repeat(language, len(nonzero)),
            nonzero,
            bucket_counts[nonzero].astype(np.int64),
        ]


def fit_language_model(
    labelled_df: DataFrame, *, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Fit a model in one scan over the full text of each labelled row that contains a letter."""
    examples = labelled_df.filter(column(language).isNotNull())
    examples = examples.select(
        column(language).cast("string"), sanitize_text(text)
    ).toDF("lang", "text")
    partial_counts = map_batches(
        examples, _count_ngrams, "lang string, bucket int, n long"
    )
    totals = reliable_checkpoint(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    if totals.filter(col("bucket") == _DOC_COUNT_BUCKET).count() > MAX_LANGUAGES:
        raise TrainingError(f"More than {MAX_LANGUAGES} languages")
    table = totals.toArrow()
    languages = pc.unique(table["lang"]).sort()
    counts = np.zeros((len(languages), NUM_BUCKETS + 1))
    language_ids = pc.index_in(table["lang"], languages).to_numpy()
    counts[language_ids, table["bucket"].to_numpy()] = table["n"].to_numpy()
    doc_counts = counts[:, _DOC_COUNT_BUCKET]
    counts = counts[:, :NUM_BUCKETS]
    # Smooth towards the mean over all languages so unseen n-grams do not favour any language.
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = frequencies.sum(axis=0) / max(len(languages), 1) + 1 / NUM_BUCKETS
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        np.log(frequencies + SMOOTHING * background).astype(np.float32),
    )


def fit_mixtures(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's EM mixture weights over the allowed languages, and its log-likelihood.

    ``likelihoods`` has shape (languages, spans) and ``allowed`` has shape (languages, texts). Text
    ``t`` covers the next ``span_counts[t]`` spans. The iteration count is fixed so that a text's
    result does not depend on the rest of the batch.
    """
    starts = lengths_to_offsets(span_counts)[:-1]
    weights = allowed / allowed.sum(axis=0)
    for _ in range(EM_ITERATIONS):
        responsibilities = np.repeat(weights, span_counts, axis=1) * likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        weights = np.add.reduceat(responsibilities, starts, axis=1) / span_counts
    marginals = (np.repeat(weights, span_counts, axis=1) * likelihoods).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginals), starts)


def select_languages(
    log_likelihoods: np.ndarray,
    span_counts: np.ndarray,
    log_priors: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's weights over its selected languages, and the top language's confidence.

    Greedy forward selection starts from the most probable single language, then tries the others
    in descending order of their weight in the full mixture. The full mixture's log-likelihood is
    also used to stop early when no candidate's gain can exceed the penalty.
    """
    relative_loglik = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_SPAN_EVIDENCE
    )
    likelihoods = np.exp(relative_loglik)
    single_loglik = np.add.reduceat(
        relative_loglik, lengths_to_offsets(span_counts)[:-1], axis=1
    )
    log_posterior = single_loglik + log_priors[:, None]
    top_lang = log_posterior.argmax(axis=0)
    text_ids = np.arange(len(span_counts))
    confidence = 1 / np.exp(log_posterior - log_posterior[top_lang, text_ids]).sum(
        axis=0
    )
    weights = np.zeros(single_loglik.shape)
    loglik = single_loglik[top_lang, text_ids]
    weights[top_lang, text_ids] = 1

    full_weights, full_loglik = fit_mixtures(
        likelihoods, span_counts, np.ones(single_loglik.shape, bool)
    )
    full_weights[top_lang, text_ids] = -1
    for candidates in np.argsort(-full_weights, axis=0, kind="stable")[:-1]:
        can_improve = (full_loglik - loglik > penalties) & (
            full_weights[candidates, text_ids] * span_counts > 0.1
        )
        active = np.flatnonzero(can_improve)
        if not len(active):
            break
        allowed = weights[:, active] > 0
        allowed[candidates[active], np.arange(len(active))] = True
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, span_counts), axis=1
        )
        new_weights, new_loglik = fit_mixtures(
            active_likelihoods, span_counts[active], allowed
        )
        accepted = new_loglik - loglik[active] > penalties[active]
        updated = active[accepted]
        weights[:, updated], loglik[updated], confidence[updated] = (
            new_weights[:, accepted],
            new_loglik[accepted],
            1,
        )
    return weights, confidence


class _SpanScores(NamedTuple):
    """Row indices, n-gram counts, span counts and per-span log-likelihoods for a batch of texts."""

    rows: np.ndarray
    sizes: np.ndarray
    spans: np.ndarray
    by_span: np.ndarray


def _score_spans(texts: Ragged, model: LanguageModel) -> Iterator[_SpanScores]:
    ngrams, buckets = _encode_ngrams(texts)
    scorable_rows = np.flatnonzero(ngrams.lengths if model.languages else [])
    # Each character ends one n-gram of every length, so average them to count its evidence once.
    scores = [log_probs[buckets].mean(axis=0) for log_probs in model.log_probabilities]
    for row_slice in slice_by_size(
        ngrams.lengths[scorable_rows] * len(scores), _MAX_SPAN_CELLS * SPAN_CHARACTERS
    ):
        rows = scorable_rows[row_slice]
        codes = ngrams.items[ngrams.offsets[rows[0]] : ngrams.offsets[rows[-1] + 1]]
        sizes = ngrams.lengths[rows]
        span_counts = np.maximum(1, sizes // SPAN_CHARACTERS)
        text_ids = offsets_to_row_ids(lengths_to_offsets(span_counts))
        starts = (
            lengths_to_offsets(sizes)[text_ids]
            + concat_ranges(0, span_counts) * sizes[text_ids] // span_counts[text_ids]
        )
        span_logliks = np.array(
            [
                np.add.reduceat(lang_scores.take(codes), starts)
                for lang_scores in scores
            ],
            float,
        )
        yield _SpanScores(rows, sizes, span_counts, span_logliks)


def _score_texts(texts: Ragged, model: LanguageModel) -> Iterator[_SpanScores]:
    """Yield span scores for all texts that contain a letter, merging the chunks of a long text."""
    span_scores = (
        scores for chunk in iter_chunks(texts) for scores in _score_spans(chunk, model)
    )
    if len(texts) > 1:
        yield from span_scores
    elif chunk_scores := list(span_scores):
        rows, sizes, span_counts, span_logliks = zip(*chunk_scores)
        yield _SpanScores(
            rows[0], sum(sizes), sum(span_counts), np.hstack(span_logliks)
        )


def _predict_languages(texts: Ragged, model: LanguageModel, penalty: float) -> Columns:
    weights = np.zeros((len(texts), len(model.languages) + 1))
    confidence = np.zeros(len(texts))
    for rows, sizes, span_counts, span_logliks in _score_texts(texts, model):
        batch_weights, confidence[rows] = select_languages(
            span_logliks, span_counts, model.log_priors, penalty * np.log1p(sizes)
        )
        weights[rows, 1:] = batch_weights.T

    labels = pa.array([UNDETERMINED, *model.languages])
    text_ids, language_ids = np.nonzero(weights)
    order = np.lexsort((-weights[text_ids, language_ids], text_ids))
    fields = [
        labels.take(language_ids[order]),
        pa.array(weights[text_ids, language_ids][order]),
    ]
    mixture = pa.ListArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(weights, axis=1)).astype(np.int32),
        pa.StructArray.from_arrays(fields, ["lang", "share"]),
    )
    score = np.minimum(weights.max(axis=1) * confidence, 1.0)
    return [labels.take(weights.argmax(axis=1)), score, mixture]


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 1.0,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and each full text's ``lang_pred``, ``score`` and ``languages``.

    ``languages`` lists the selected languages by descending share, with ties broken by name, and
    ``lang_pred`` is the first. ``score`` is its share, or its posterior probability if it is the
    only language. Each additional language is penalised by ``penalty`` times the log text length.

    The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
    Every input row is returned, including duplicates. Predictions use only the text column.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

    def predict_batch(texts: Ragged) -> Columns:
        return _predict_languages(texts, broadcast_model.value, penalty)

    return map_text_column(documents, sanitize_text(text), predict_batch, schema, keep)


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose top language is in ``languages`` (default: any) and meets ``min_score``.

    Rows are returned unchanged. If ``languages`` is None and the model is empty, every row whose
    text contains a letter is kept.
    """
    if languages is None and not model.languages:
        return documents.filter(sanitize_text(text).rlike(r"\p{L}"))
    wrapped = documents.select(struct("*").alias("row"), column(text).alias("text"))
    predictions = identify_languages(wrapped, model, keep=["row"])
    is_allowed = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions.filter(is_allowed & (col("score") >= min_score)).select("row.*")
