"""Near-duplicate detection using SimHash and an inverted index keyed by (position, byte).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index holds a posting list per (position, byte). Matching bytes are counted for each pair from those
lists, and the Hamming distance is verified only for pairs that reach the threshold.

A single global index would generate 1/32 of all pairs as candidates. It is therefore sharded by
sets of byte positions, chosen so that every near-duplicate pair matches on all bytes of some set
and lands in the same shard. Those bytes implicitly count as matches. Oversized shards are
recursively split on additional bits using the same pigeonhole argument, so no pair is missed.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, xxhash64

from tripclock.functions.numbers import column
from tripclock.llm.components import connected_components, find_component_roots
from tripclock.llm.frames import skew_safe_lookup
from tripclock.llm.ragged import (
    Ragged,
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    split_words,
    iter_chunks,
)
from tripclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_text_column,
    sanitize_text,
    rebatch_by_key,
)
from tripclock.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
POSITIONS = 8
SHARD_FINGERPRINTS = 2048

_INDEXED_AT_ONCE = 65_536
_TALLIED_AT_ONCE = 1_000_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _bit_vote_margins(
    texts: Ragged, shingle_words: int, fewest_words: int
) -> np.ndarray:
    """For each text and bit, count the shingle hashes with the bit set minus those without."""
    lowercased = np.frombuffer(texts.items.tobytes().lower(), np.uint8)
    words, offsets = split_words(Ragged(lowercased, texts.offsets))
    widths = np.minimum(np.diff(offsets), shingle_words)
    n_shingles = np.where(widths >= fewest_words, np.diff(offsets) - widths + 1, 0)
    row_ids = offsets_to_row_ids(lengths_to_offsets(n_shingles))
    starts = concat_ranges(offsets[:-1], n_shingles)
    slices = map(
        slice,
        words.offsets[starts].data,
        (words.offsets[starts + widths[row_ids]] - 1).data,
    )
    shingles = map(words.items.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    votes = [
        np.bincount(256 * row_ids + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, POSITIONS).T
    ]
    return 2 * np.hstack(votes) - n_shingles[:, None]


def compute_simhashes(texts: Ragged, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    first, *rest = iter_chunks(texts, overlap=shingle_words - 1)
    margins = _bit_vote_margins(first, shingle_words, fewest_words=1)
    for chunk in rest:
        margins += _bit_vote_margins(chunk, shingle_words, fewest_words=shingle_words)
    return np.packbits(margins > 0, bitorder="little").view("<i8")


def fingerprint_texts(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the SimHash ``fingerprint`` of each full text.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are space-joined
    and weighted by frequency; a text with fewer than ``shingle_words`` words is one shingle. A bit
    is set if it is set in the XXH64 hash of more than half the shingles, so ties give 0. Null and
    blank texts have fingerprint 0.
    """

    def fingerprint_batch(texts: Ragged) -> Columns:
        return [compute_simhashes(texts, shingle_words)]

    return map_text_column(
        documents, sanitize_text(text), fingerprint_batch, "fingerprint long", keep
    )


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def shard_masks(max_distance: int) -> list[int]:
    """Return bit masks for the sets of byte positions used as shard keys.

    Near-duplicate fingerprints differ by at most ``max_distance // 2`` bits in one of their halves.
    """
    half = POSITIONS // 2
    return [
        _to_signed_int64(sum(0xFF << 8 * position for position in positions))
        for start in (0, half)
        for positions in combinations(
            range(start, start + half), half - max_distance // 2
        )
    ]


def refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each of ``max_distance + 1`` disjoint sets of unused bits.

    A near-duplicate pair matches on at least one of these sets.
    """
    unused_bits = [bit for bit in range(64) if not mask >> bit & 1]
    bit_groups = np.array_split(unused_bits, max_distance + 1)
    return [
        mask | _to_signed_int64(sum(1 << int(bit) for bit in group))
        for group in bit_groups
    ]


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Return (``shard``, ``mask``, ``fingerprint``) rows, with at most ``max_rows`` per shard."""

    def split_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            masks, values = (array.to_numpy() for array in batch.columns)
            unique_masks, codes = np.unique(masks, return_inverse=True)
            refined = np.array(
                [refine_mask(mask, max_distance) for mask in unique_masks.tolist()]
            )
            yield [refined[codes].ravel(), np.repeat(values, max_distance + 1)]

    shard = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("shard")
    masks = explode(lit(shard_masks(max_distance)).cast("array<long>")).alias("mask")
    entries = fingerprints.select(masks, "fingerprint")
    assigned = []
    while True:
        entries = entries.select(shard, "mask", "fingerprint")
        oversized = reliable_checkpoint(
            entries.groupBy("shard").count().filter(col("count") > max_rows)
        )
        if oversized.count() == 0:
            return reduce(DataFrame.union, assigned, entries)
        joined = skew_safe_lookup(entries, oversized, "shard")
        assigned.append(joined.filter(col("count").isNull()).drop("count"))
        to_split = joined.filter(col("count").isNotNull()).select("mask", "fingerprint")
        entries = map_batches(to_split, split_shards, "mask long, fingerprint long")
        entries = reliable_checkpoint(entries.distinct())


def _build_posting_lists(
    terms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build concatenated posting lists by sorting row indices by term.

    Also return, for each row, the start offset and count of later postings with the same term.
    """
    postings = np.argsort(terms, kind="stable")
    next_offsets = np.empty_like(postings)
    next_offsets[postings] = np.arange(1, len(terms) + 1)
    return (
        postings,
        next_offsets,
        np.searchsorted(terms[postings], terms, "right") - next_offsets,
    )


def find_near_pairs(
    masks: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate pairs in contiguous shards, checking candidates in bounded batches."""
    n_rows = len(fingerprints)
    shard_ids = np.cumsum(
        (np.diff(masks, prepend=0) | np.diff(fingerprints & masks, prepend=0)) != 0
    )
    fingerprint_bytes = (
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, POSITIONS).T
    )
    in_shard_key = masks.astype("<i8").view(np.uint8).reshape(-1, POSITIONS).T == 0xFF
    min_matches = POSITIONS - max_distance
    # Shard key bytes match without a lookup, but one match must come from the posting lists for a
    # pair to become a candidate.
    implicit_matches = in_shard_key & (np.cumsum(in_shard_key, axis=0) < min_matches)
    required_matches = min_matches - implicit_matches.sum(axis=0)
    index = []
    for byte, is_implicit in zip(fingerprint_bytes, implicit_matches):
        postings, starts, counts = _build_posting_lists(256 * shard_ids + byte)
        index.append((postings, starts, np.where(is_implicit, 0, counts)))
    for batch in slice_by_size(sum(counts for _, _, counts in index), _TALLIED_AT_ONCE):
        row_offsets = n_rows * np.arange(batch.start, batch.stop)
        candidates = [
            np.repeat(row_offsets, counts[batch])
            + postings[concat_ranges(starts[batch], counts[batch])]
            for postings, starts, counts in index
        ]
        pair_ids, match_counts = np.unique(
            np.concatenate(candidates), return_counts=True
        )
        pair_ids = pair_ids[match_counts >= required_matches[pair_ids // n_rows]]
        left = fingerprints[pair_ids // n_rows]
        right = fingerprints[pair_ids % n_rows]
        within_distance = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        yield left[within_distance], right[within_distance]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values into near-duplicate components.

    Each task reduces its verified pairs to a spanning forest, which preserves connectivity and
    keeps the edge count linear.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(f"max_distance must be from 0 to {POSITIONS - 1}")

    def build_edges(batches: Batches) -> Iterator[Columns]:
        for _, masks, values in rebatch_by_key(batches, _INDEXED_AT_ONCE):
            forest = values[:0], values[:0]
            for pairs in find_near_pairs(masks, values, max_distance):
                forest = find_component_roots(*np.hstack([forest, pairs]))
            yield forest

    # A shard with more than 2 ** max_distance members always has enough unused bits to split on.
    entries = _assign_shards(
        fingerprints, max_distance, max(SHARD_FINGERPRINTS, 2**max_distance)
    )
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    sort_keys = ["shard", "mask", masked_bits, "fingerprint"]
    shards = entries.repartition("shard").sortWithinPartitions(*sort_keys)
    return map_batches(shards, build_edges, "one long, other long")


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    identity: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are deduplicated first, so exact duplicates add no search cost. Null and blank
    texts share fingerprint 0, which is matched like any other. Duplicate rows are preserved. A
    ``component_id`` is null only if all ids in the component are null. Empty input yields no rows;
    other columns are ignored.
    """
    df = documents.select(column(identity).alias("id"), column(text).alias("text"))
    df = reliable_checkpoint(
        fingerprint_texts(df, shingle_words=shingle_words, keep=["id"])
    )
    unique_fingerprints = reliable_checkpoint(
        df.groupBy("fingerprint").agg(
            F.min("id").alias("least"), count("*").alias("copies")
        )
    )
    edges = link_fingerprints(unique_fingerprints.select("fingerprint"), max_distance)
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = roots.union(roots.select("root", "root").distinct())
    duplicates = reliable_checkpoint(
        unique_fingerprints.join(members, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("fingerprint", coalesce("root", "fingerprint").alias("root"), "least")
    )
    component_ids = duplicates.groupBy("root").agg(F.min("least").alias("component_id"))
    lookup = reliable_checkpoint(
        skew_safe_lookup(duplicates, component_ids, "root").select(
            "fingerprint", "component_id"
        )
    )
    return skew_safe_lookup(df, lookup, "fingerprint").select(
        col("id").alias(identity),
        "fingerprint",
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    identity: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the minimum id (nulls last) in each near-duplicate group, unchanged.

    Ties on id are broken by a hash of the text.
    """
    sort_key = struct(
        column(identity).isNull().alias("anonymous"),
        column(identity).alias("id"),
        xxhash64(sanitize_text(text)).alias("content"),
    )
    keyed = documents.select(
        struct("*").alias("document"), sort_key.alias("key"), column(text).alias("text")
    )
    groups = near_duplicate_groups(
        keyed, shingle_words=shingle_words, max_distance=max_distance, identity="key"
    )
    canonical_keys = (
        groups.filter(col("key") == col("component_id")).select("key").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed.select("document", "key", row_number.alias("place")).filter(
        col("place") == 1
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("document.*")
