"""Train and score an interpolated modified Kneser-Ney byte n-gram model with Spark.

Estimation follows Chen and Goodman (1998), stored in back-off form as in Heafield et al. (2013).
All n-grams are counted, with no pruning. Using bytes supports every script without a tokenizer and
limits each context to 255 continuations, which prevents skew when partitioning by context.

An n-gram is encoded as an integer: a sentinel bit followed by its bytes. Dropping the last byte
gives its context.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    least,
    lit,
    log,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tripclock.llm.frames import stored
from tripclock.llm.ragged import (
    Ragged,
    factorize,
    lengths_to_offsets,
    row_sums,
    sliding_ngrams,
    split_words,
)
from tripclock.llm.tasks import (
    Batches,
    Columns,
    to_record_batch,
    map_batches,
    map_text_column,
    distribute_package,
    sanitize_text,
    iter_text_slices,
    prepare_text_input,
)
from tripclock.session import reliable_checkpoint

# Text boundary markers, using two bytes that never occur in UTF-8. BEGIN is never predicted.
BEGIN, END = 0xFE, 0xFF
SYMBOLS = 255
# Discounts for counts 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Broadcast threshold, at 12 bytes per entry. Larger models use a shuffle join instead.
BROADCAST_ENTRIES = 4_000_000
BLOCK_BYTES = 32 * 2**20

_COMBINED_GRAMS = 2_000_000
# Per-row overhead added to the text size, so empty texts also count towards the block size.
_ROW_BYTES = 64
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: a DataFrame of (``key``, ``value``) entries and the maximum n-gram length.

    Log-probabilities are keyed by the hash of the n-gram, and log back-off weights by the hash of
    the negated context. The hash is bijective on 64-bit integers, so keys never collide.
    """

    entries: DataFrame
    order: int


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers, matching Spark's ``xxhash64``."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    lane = values.view(np.uint64) * prime2
    state = (lane << 31 | lane >> 33) * prime1 ^ (42 + prime5 + 8)
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return (state ^ state >> 32).view(np.int64)


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (256**length - 1) | 256**length


class SortedHashArrays:
    """Model entries stored as parallel key and value arrays, sorted by key for binary search."""

    def __init__(self, entries: pa.Table, order: int):
        entries = entries.sort_by("key")
        self._keys = entries["key"].to_numpy()
        self._values = entries["value"].to_numpy()
        self._order = order

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each n-gram's last byte given its context."""
        log_probs = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self._order if len(self._keys) else 0, 0, -1):
            suffixes = _ngram_suffixes(ngrams[pending], length)
            values, found = self._find(suffixes)
            log_probs[pending] += values
            pending = pending[~found]
            log_probs[pending] += self._find(-(suffixes[~found] >> 8))[0]
        log_probs[pending] -= math.log(SYMBOLS)
        return log_probs

    def perplexities(self, texts: Ragged) -> pa.Array:
        """Return the per-byte perplexity of each text, or null if it has no words."""
        ngrams = extract_ngrams(texts, self._order)
        codes, uniques = factorize(ngrams.items)
        totals = row_sums(
            self.log_probabilities(uniques.to_numpy()).take(codes), ngrams.offsets
        )
        return pa.array(np.exp(-totals / ngrams.lengths), mask=ngrams.lengths == 1)

    def _find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = hash_integers(ngrams)
        # Look up keys in sorted order to improve CPU cache locality in the binary search.
        order = np.argsort(keys)
        indices = np.empty_like(order)
        indices[order] = np.searchsorted(self._keys[:-1], keys[order])
        found = self._keys[indices] == keys
        return np.where(found, self._values[indices], 0.0), found


def extract_ngrams(texts: Ragged, order: int) -> Ragged:
    """Return the n-grams ending at each byte and at END, with one space after every word."""
    words, offsets = split_words(texts)
    normalized = Ragged(words.items, words.offsets[offsets])
    ngrams = sliding_ngrams(normalized.padded([BEGIN] * (order - 1), [END]), order)
    return Ragged(ngrams.items.view(np.int64) | 256**order, ngrams.offsets)


def count_ngrams(
    documents: DataFrame,
    order: int,
    prepare: Callable[[Ragged], Ragged] | None,
    text: str,
) -> DataFrame:
    """Count the highest-order n-grams, with map-side aggregation before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("gram", use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns(["gram", "n"])

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for _, texts in iter_text_slices(batches):
            ngrams = extract_ngrams(prepare(texts) if prepare else texts, order)
            counts = np.unique(ngrams.items, return_counts=True)
            buffer.append(pa.table(counts, names=["gram", "n"]))
            if sum(map(len, buffer)) > _COMBINED_GRAMS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _COMBINED_GRAMS // 2:
                    yield from (batch.columns for batch in buffer.pop().to_batches())
        if buffer:
            yield from (batch.columns for batch in merge_counts(buffer).to_batches())

    partial_counts = map_batches(
        documents.select(sanitize_text(text).alias("text")),
        count_partition,
        "gram long, n long",
    )
    return partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))


def _suffix_column(length: int) -> Column:
    return col("gram").bitwiseAND(256**length - 1).bitwiseOR(256**length)


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for all lower orders.

    A continuation count is the number of distinct preceding bytes. N-grams at the start of a text
    are only ever preceded by padding, so they keep their raw counts.
    """
    levels = [counts.withColumn("length", lit(order))]
    for length in range(order - 1, 0, -1):
        at_start = shiftright("gram", 8 * (length - 1)) == 256 + BEGIN
        by_suffix = (
            levels[-1].select(_suffix_column(length).alias("gram"), "n").groupBy("gram")
        )
        adjusted = by_suffix.agg(
            F.sum(when(at_start, col("n")).otherwise(1)).alias("n")
        )
        levels.append(adjusted.withColumn("length", lit(length)))
    return reduce(DataFrame.unionByName, levels)


def estimate_discounts(count_freqs: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        n - (n + 1) * ratio * count_freqs[n] / count_freqs[n - 1] for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _discount_column(adjusted: DataFrame, order: int) -> Column:
    freq_rows = adjusted.filter(col("n") <= 4).groupBy("length", "n").count().collect()
    count_freqs = {(length, n): num_ngrams for length, n, num_ngrams in freq_rows}
    discounts = [
        discount
        for length in range(1, order + 1)
        for discount in estimate_discounts(
            [count_freqs.get((length, n), 0) for n in (1, 2, 3, 4)]
        )
    ]
    index = 3 * (col("length") - 1) + least("n", lit(3))
    return element_at(lit(discounts), index.cast("int"))


def fit_kneser_ney(
    documents: DataFrame,
    *,
    order: int = 5,
    prepare: Callable[[Ragged], Ragged] | None = None,
    text: str = "text",
) -> KneserNeyModel:
    """Fit a model of order 1 to 7 on all texts, untruncated, and persist it to shared storage.

    ``prepare`` is applied before counting, so anything it masks gets probability mass only from
    smoothing. Null texts are treated as empty. With no input, the model is uniform over bytes.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")
    adjusted = reliable_checkpoint(
        _adjusted_counts(count_ngrams(documents, order, prepare, text), order)
    )
    discount = _discount_column(adjusted, order)
    context_window = Window.partitionBy("context")
    context_total = F.sum("n").over(context_window)
    weighted = reliable_checkpoint(
        adjusted.withColumn("context", shiftright("gram", 8)).withColumns(
            {
                "own": (col("n") - discount) / context_total,
                "backoff": F.sum(discount).over(context_window) / context_total,
                "eldest": col("gram") == F.min("gram").over(context_window),
            }
        )
    )
    entry_dfs = [weighted.filter("eldest").select(-col("context"), "backoff")]
    for length in range(1, order + 1):
        level = weighted.filter(col("length") == length)
        if length == 1:
            level = level.withColumn("lower", lit(1 / SYMBOLS))
        else:
            lower_order = entry_dfs[-1].toDF("suffix", "lower")
            level = level.withColumn("suffix", _suffix_column(length - 1)).join(
                lower_order, "suffix"
            )
        entry_dfs.append(
            level.select("gram", col("own") + col("backoff") * col("lower"))
        )
    entries = reduce(DataFrame.union, entry_dfs).toDF("gram", "weight")
    entries = entries.select(
        xxhash64("gram").alias("key"), log("weight").cast("float").alias("value")
    )
    return KneserNeyModel(
        stored(entries.hint("rebalance").sortWithinPartitions("key")), order
    )


def score_perplexity(
    documents: DataFrame,
    model: KneserNeyModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and each full text's per-byte ``perplexity`` (null if no words)."""

    def score(lookup: SortedHashArrays, texts: Ragged) -> Columns:
        return [lookup.perplexities(texts)]

    return map_with_model(
        documents, sanitize_text(text), model, score, "perplexity double", keep
    )


def _assign_blocks(source: DataFrame, size: int) -> DataFrame:
    """Assign adjacent rows to a ``block`` of about ``size`` bytes and persist without a shuffle."""

    def add_block_ids(batches: Batches) -> Iterator[Columns]:
        bytes_seen = 0
        for batch in batches:
            base_ids, *columns = batch.columns
            offsets = bytes_seen + lengths_to_offsets(
                Ragged.from_binary(columns[-1]).lengths + _ROW_BYTES
            )
            yield [base_ids.to_numpy() + offsets[:-1] // size, *columns]
            bytes_seen = offsets[-1]

    base_block_id = shiftleft(spark_partition_id().cast("long"), 32).alias("block")
    source = source.select(base_block_id, "*")
    return stored(map_batches(source, add_block_ids, source.schema))


def _required_keys_by_block(blocks: DataFrame, order: int) -> DataFrame:
    """Return every model ``key`` that scoring each ``block`` may need, without shuffling text.

    A block split across two tasks can emit duplicate keys, which is harmless for binary search.
    """

    def iter_distinct_ngrams(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for (block_ids,), texts in iter_text_slices(batches):
            ngrams = extract_ngrams(texts, order)
            for block_id in block_ids.unique().to_pylist():
                in_block = np.repeat(block_ids.to_numpy() == block_id, ngrams.lengths)
                yield block_id, np.unique(ngrams.items[in_block])

    def iter_required_keys(batches: Batches) -> Iterator[Columns]:
        for block_id, group in groupby(iter_distinct_ngrams(batches), itemgetter(0)):
            ngrams = reduce(np.union1d, map(itemgetter(1), group))
            ngrams = np.concatenate(
                [np.unique(_ngram_suffixes(ngrams, n + 1)) for n in range(order)]
            )
            keys = hash_integers(np.concatenate([ngrams, -np.unique(ngrams >> 8)]))
            yield [np.full(len(keys), block_id), keys]

    return map_batches(
        blocks.select("block", "_text"), iter_required_keys, "block long, key long"
    )


def map_with_model(
    df: DataFrame,
    text: Column,
    model: KneserNeyModel,
    func: Callable[[SortedHashArrays, Ragged], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` like ``map_text_column``, also passing it the model entries for its texts.

    Models with up to ``BROADCAST_ENTRIES`` entries are broadcast to avoid shuffling the texts.
    Larger models are never fully loaded into one process: texts are split into blocks, and each
    block is cogrouped with only the entries it may need. Both strategies give the same results.
    """
    spark, order = df.sparkSession, model.order
    if model.entries.count() <= BROADCAST_ENTRIES:
        broadcast_lookup = spark.sparkContext.broadcast(
            SortedHashArrays(model.entries.toArrow(), order)
        )
        return map_text_column(
            df, text, lambda texts: func(broadcast_lookup.value, texts), schema, keep
        )

    distribute_package(spark)
    source, output_schema, output_names = prepare_text_input(df, text, schema, keep)
    arrow_schema = to_arrow_schema(output_schema)
    blocks = _assign_blocks(source, BLOCK_BYTES)

    def process_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        lookup = SortedHashArrays(entries, order)
        slices = iter_text_slices(block.to_batches())
        batches = [
            to_record_batch([*keep_cols, *func(lookup, texts)], arrow_schema)
            for (_, *keep_cols), texts in slices
        ]
        return pa.Table.from_batches(batches)

    block_entries = (
        _required_keys_by_block(blocks, order).hint("merge").join(model.entries, "key")
    )
    cogrouped = blocks.groupBy("block").cogroup(block_entries.groupBy("block"))
    return cogrouped.applyInArrow(process_block, output_schema).toDF(*output_names)
