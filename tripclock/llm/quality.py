"""Quality filtering: length and repetition rules, followed by per-language perplexity bounds.

Text above the upper bound is noise or markup; text below the lower bound is more predictable than
prose. The bounds are outlier fences around each language's median, so they are robust to a minority
of low-quality documents and drop nothing from a clean corpus. Exact and near duplicates count once,
in both the model and the bounds, so heavily duplicated text cannot skew a language's statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    min_by,
    percentile,
    rint,
    struct,
    when,
)

from tripclock.functions.numbers import column
from tripclock.llm.copies import content_hash, find_duplicates, deduplicate_texts
from tripclock.llm.frames import skew_safe_lookup, stored
from tripclock.llm.kneser_ney import (
    KneserNeyModel,
    SortedHashArrays,
    fit_kneser_ney,
    map_with_model,
)
from tripclock.llm.marks import blank_ornaments
from tripclock.llm.ragged import (
    Ragged,
    factorize,
    is_whitespace,
    offsets_to_row_ids,
    row_sums,
    split_words,
    is_char_start,
)
from tripclock.llm.tasks import Columns, sanitize_text
from tripclock.session import reliable_checkpoint

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_NEWLINE = 0x0A
# Quartiles are computed from a histogram of log-perplexity with this bin width.
_HISTOGRAM_BIN_WIDTH = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Fences are multiples of the spread around the median log-perplexity.

    The spread is twice the distance from the median to the nearer quartile, so one-sided outliers
    cannot inflate it. The upper fence uses the observed spread unless it is 0 or based on fewer
    than ``min_texts`` texts, in which case it is floored at ``min_spread``. The lower fence always
    applies that floor, because prose that quotes a common passage has unusually low perplexity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    lower_fence: float = 7.0
    upper_fence: float = 7.0
    min_spread: float = 0.1
    min_texts: int = 100


def _count_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct ``(left, right)`` pair."""
    return factorize(left * (right.max(initial=0) + 1) + right)[0]


def _count_duplicate_lines(texts: Ragged) -> np.ndarray:
    terminated = texts.padded(after=[_NEWLINE])
    line_ends = np.flatnonzero(terminated.items == _NEWLINE)
    lines = Ragged(terminated.items, np.concatenate([[0], line_ends + 1]))
    non_blank = ~np.logical_and.reduceat(is_whitespace(lines.items), lines.offsets[:-1])
    row_ids = offsets_to_row_ids(np.searchsorted(line_ends, terminated.offsets))[
        non_blank
    ]
    _, first_indices = np.unique(
        _factorize_pairs(row_ids, factorize(lines.to_binary())[0][non_blank]), True
    )
    return np.bincount(np.delete(row_ids, first_indices), minlength=len(texts))


def _count_repeated_words(words: Ragged, offsets: np.ndarray) -> np.ndarray:
    word_codes = factorize(words.to_binary())[0]
    row_ids = offsets_to_row_ids(offsets)
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    ngram_codes = row_ids[starts]
    for position in range(3):
        # A trigram can repeat only if its prefix does, so most candidates are pruned early.
        ngram_codes = _factorize_pairs(ngram_codes, word_codes[starts + position])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    covered = np.zeros(len(words), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return _count_per_row(covered, offsets)


def compute_text_metrics(texts: Ragged) -> Columns:
    """Compute ``METRIC_COLUMNS`` per text. Words and lines are compared exactly, not by hash."""
    words, offsets = split_words(texts)
    continuation_counts = _count_per_row(~is_char_start(texts.items), texts.offsets)
    is_symbol = np.frombuffer(texts.items.tobytes().translate(_IS_SYMBOL), bool)
    return [
        np.diff(offsets),
        row_sums(words.lengths - 1, offsets) - continuation_counts,
        _count_per_row(is_symbol, texts.offsets),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, offsets),
    ]


def compute_perplexity_bounds(
    scored: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``min_perplexity`` and ``max_perplexity`` per ``language`` from all of its rows.

    Each task pre-aggregates rows into histogram bins, so large languages do not skew the shuffle.
    """
    binned = rint(log("perplexity") / _HISTOGRAM_BIN_WIDTH) * _HISTOGRAM_BIN_WIDTH
    q1, median, q3 = (percentile(binned, [0.25, 0.5, 0.75])[i] for i in range(3))
    observed_spread = 2 * least(median - q1, q3 - median)
    clamped_spread = greatest(observed_spread, lit(rules.min_spread))
    is_reliable = (observed_spread > 0) & (count("perplexity") >= rules.min_texts)
    upper_spread = when(is_reliable, observed_spread).otherwise(clamped_spread)
    return scored.groupBy("language").agg(
        exp(median - rules.lower_fence * clamped_spread).alias("min_perplexity"),
        exp(median + rules.upper_fence * upper_spread).alias("max_perplexity"),
    )


def _deduplicate_scores(scored: DataFrame, copies: DataFrame) -> DataFrame:
    """Return one ``perplexity`` per ``language`` and group of duplicate texts."""
    texts = scored.groupBy("language", "digest").agg(
        F.min("perplexity").alias("perplexity")
    )
    groups = skew_safe_lookup(texts, copies, "digest").groupBy(
        "language", coalesce("original", "digest")
    )
    return groups.agg(min_by("perplexity", "digest").alias("perplexity"))


def fit_prose_model(
    documents: DataFrame, *, text: str = "text", copies: DataFrame | None = None
) -> KneserNeyModel:
    """Fit a Kneser-Ney model on deduplicated full texts, ignoring separators and decorative marks.

    Without this cleanup, the model would assign low perplexity to the corpus's most common noise.
    Pass ``copies`` if ``find_duplicates`` has already been run on these documents.
    """
    copies = copies or find_duplicates(documents, text=text)
    return fit_kneser_ney(
        deduplicate_texts(documents, copies, text=text), prepare=blank_ornaments
    )


def _compute_quality_signals(arrays: SortedHashArrays, texts: Ragged) -> Columns:
    return [*compute_text_metrics(texts), arrays.perplexities(texts)]


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < max(rules.min_words, 1)) | is_repetitive


def assess_quality(
    documents: DataFrame,
    model: KneserNeyModel | None = None,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    language: str = "lang",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, text metrics, perplexity, bounds and ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts characters in ``SYMBOLS``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by repeated trigrams. Short or
    repetitive texts are flagged ``base_failed``; the rest are kept if their perplexity is within
    their language's bounds. If ``model`` is omitted, ``fit_prose_model`` fits one on the input.

    Null or empty texts have zero metrics and no perplexity, and are not kept. A null language forms
    its own group. Bounds are inclusive. Exact and near duplicates count once in the statistics, but
    each row is evaluated on its own text. Empty input yields no rows; other columns are ignored.
    """
    copies = find_duplicates(documents, text=text)
    model = model or fit_prose_model(documents, text=text, copies=copies)
    result_cols = [
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    ]
    keep_cols = [
        column(name) for name in dict.fromkeys(keep) if name.lower() not in result_cols
    ]
    input_df = documents.select(
        struct(*keep_cols, lit(0).alias("kept")).alias("row"),
        struct(column(language).cast("string").alias("name")).alias("language"),
        content_hash(text),
        sanitize_text(text).alias("text"),
    )
    schema = ", ".join(
        [*(f"{name} long" for name in METRIC_COLUMNS), "perplexity double"]
    )
    scored = map_with_model(
        input_df,
        col("text"),
        model,
        _compute_quality_signals,
        schema,
        input_df.columns[:-1],
    )
    scored = stored(scored.withColumn("base_failed", _fails_base_rules(rules)))
    bounds = reliable_checkpoint(
        compute_perplexity_bounds(_deduplicate_scores(scored, copies), rules)
    )
    in_bounds = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    assessed = skew_safe_lookup(scored, bounds, "language").withColumn(
        "kept", ~col("base_failed") & in_bounds
    )
    keep_names = input_df.schema["row"].dataType.names[:-1]
    return assessed.select(
        *(col("row")[name].alias(name) for name in keep_names), *result_cols
    )


def filter_quality_documents(
    documents: DataFrame,
    model: KneserNeyModel | None = None,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged. No text is shuffled."""
    input_df = documents.select(
        struct("*").alias("document"),
        column(text).alias("text"),
        column(language).alias("lang"),
    )
    return (
        assess_quality(input_df, model, rules, keep=["document"])
        .filter("kept")
        .select("document.*")
    )
