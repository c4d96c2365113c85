"""Exact and near-duplicate removal, so that corpus statistics count each text once.

Near-duplicates are detected with MinHash (Broder, 1997): each hash function selects one shingle of
a text, and similar texts mostly select the same ones. SimHash is unsuitable here, because changing
one word in a short text flips more bits than its index can search.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    max_by,
    struct,
    xxhash64,
)

from tripclock.llm import frames
from tripclock.llm.frames import skew_safe_lookup
from tripclock.llm.kneser_ney import hash_integers
from tripclock.llm.ragged import Ragged, factorize, split_words
from tripclock.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sanitize_text,
    iter_text_slices,
)
from tripclock.session import reliable_checkpoint

SHINGLE_WORDS = 5
NUM_MINHASHES = 16

_HASH_MULTIPLIERS = hash_integers(np.arange(NUM_MINHASHES)) | 1


def content_hash(text: str) -> Column:
    """Hash the text for exact deduplication, treating null as empty."""
    return xxhash64(sanitize_text(text)).alias("digest")


def compute_minhashes(texts: Ragged) -> Ragged:
    """Compute each text's minimum shingle hash under each of ``NUM_MINHASHES`` hash functions."""
    words, offsets = split_words(texts)
    codes, unique_words = factorize(words.to_binary())
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, unique_words.to_pylist()), np.uint64
    )
    # Padding separates the texts and ensures that even an empty text has a shingle.
    padded = Ragged(word_hashes.view(np.int64)[codes], offsets).padded(
        after=[0] * SHINGLE_WORDS
    )
    shingle_hashes = np.zeros_like(padded.items)
    for shift in range(SHINGLE_WORDS):
        shingle_hashes = hash_integers(shingle_hashes ^ np.roll(padded.items, -shift))
    is_shingle_start = padded.items != 0
    is_shingle_start[padded.offsets[:-1]] = True
    shingles = Ragged(shingle_hashes, padded.offsets).where(is_shingle_start)
    minhashes = [
        np.minimum.reduceat(shingles.items * m, shingles.offsets[:-1])
        for m in _HASH_MULTIPLIERS
    ]
    return Ragged(
        np.stack(minhashes, axis=1).ravel(), NUM_MINHASHES * np.arange(len(texts) + 1)
    )


def _minhash_batches(batches: Batches) -> Iterator[Columns]:
    for (digests,), texts in iter_text_slices(batches):
        yield [digests, compute_minhashes(texts).to_lists()]


def find_duplicates(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Return the ``digest`` of each exact or near-duplicate text and that of its ``original``.

    Each MinHash value is owned by the smallest digest whose signature contains it. A text is a
    near-duplicate if other texts own more than half of its values, and its original is the one that
    owns the most. Owners of a single value are ignored as chance matches, since common phrases
    would otherwise add up. Any other duplicated text is its own original. Only hashes are shuffled,
    and the result does not depend on ids or row order.
    """
    texts = documents.select(content_hash(text), sanitize_text(text).alias("text"))
    signatures = map_batches(
        texts, _minhash_batches, "digest long, passages array<long>"
    )
    signature_counts = reliable_checkpoint(
        signatures.groupBy("digest", "passages").count()
    )
    hashes = signature_counts.select("digest", explode("passages").alias("passage"))
    owners = hashes.groupBy("passage").agg(
        F.min("digest").alias("owner"), count("*").alias("n")
    )
    shared = reliable_checkpoint(owners.filter(col("n") > 1).drop("n"))
    matches = skew_safe_lookup(hashes, shared, "passage").filter(
        col("owner") != col("digest")
    )
    candidate_pairs = (
        matches.groupBy("digest", "owner").count().filter(col("count") > 1)
    )
    near_dups = candidate_pairs.groupBy("digest").agg(
        max_by("owner", struct("count", "owner")).alias("original"),
        F.sum("count").alias("draws"),
    )
    near_dups = near_dups.filter(2 * col("draws") > NUM_MINHASHES).drop("draws")
    exact_dups = signature_counts.filter(col("count") > 1).select("digest", "digest")
    duplicates = (
        near_dups.union(exact_dups)
        .groupBy("digest")
        .agg(F.min("original").alias("original"))
    )
    return reliable_checkpoint(duplicates)


def deduplicate_texts(
    documents: DataFrame, duplicates: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Return each distinct ``text`` once, excluding near-duplicates.

    ``duplicates`` is the output of ``find_duplicates``. If it is small enough to broadcast, only
    repeated texts are shuffled; otherwise all texts are. Either way, each task deduplicates its
    texts before the shuffle.
    """
    texts = documents.select(content_hash(text), sanitize_text(text).alias("text"))
    is_original = col("original") == col("digest")
    if duplicates.count() > frames.BROADCAST_ROWS:
        near_dups = duplicates.filter(~is_original)
        return (
            texts.dropDuplicates(["digest"])
            .join(near_dups, "digest", "left_anti")
            .select("text")
        )
    unique_texts = texts.join(broadcast(duplicates), "digest", "left_anti")
    repeated_texts = texts.join(
        broadcast(duplicates.filter(is_original)), "digest", "left_semi"
    )
    return unique_texts.select("text").union(repeated_texts.select("text").distinct())
