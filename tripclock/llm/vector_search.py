"""Exact top-k inner product search using a pivot-based distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, as in iDistance (Jagadish
et al., 2005). Sorted by key, consecutive vectors form annuli around a pivot, and consecutive annuli
form shards. The triangle inequality gives an upper bound on the scores in each annulus. A query
first searches its primary shard, the one covering its own key, then only shards that could beat its
k-th score. Within a shard, annuli are scanned in descending order of upper bound until the rest can
be pruned. The choice of pivots affects performance but never the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tripclock.functions.numbers import column
from tripclock.llm.frames import bounded_sample
from tripclock.llm.ragged import Ragged, concat_ranges
from tripclock.llm.tasks import Batches, Columns, map_batches
from tripclock.operators.ranking import add_row_numbers
from tripclock.session import reliable_checkpoint

PIVOTS = 64
PIVOT_SAMPLE = 4096
ANNULUS_VECTORS = 256
# Target number of vector components per shard, and per block of queries routed to it.
BLOCK_CELLS = 2**22
# Caps the shard directory, which is collected and broadcast. Past this limit, shards get larger.
MAX_SHARDS = 500_000

_BOUNDS_AT_ONCE = 2**20
_QUERIES_AT_ONCE = 4096
_NO_SCORE, _NO_ID = -(2**63) + 1, 2**63 - 1
_VISITS = "shard long, query_id long, vector array<long>, to_beat long"
_HITS = "query_id long, vec_id long, score long"


class Annuli(NamedTuple):
    """Per-annulus metadata: pivot, inner and outer radius, and maximum squared norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm2: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors with their keys and shards, plus one annulus per (shard, pivot) pair."""

    rows: DataFrame
    pivots: np.ndarray
    directory: Annuli
    shard_of_annulus: np.ndarray


def quantize(
    df: DataFrame, scale: int, *, identity: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantized as ``floor(scale * x)`` so scores are exact.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough for a score to overflow 64 bits. Other columns are ignored.
    """
    scaled = transform(column(vector), lambda x: x.cast("double") * scale)
    norm2 = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return df.filter(column(identity).isNotNull() & (norm2 < 2.0**62)).select(
        column(identity).cast("long").alias("vec_id"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert integer vectors to a float64 matrix, zero-padded or truncated to ``dim`` columns."""
    rows = Ragged.from_lists(pa.chunked_array(vectors).combine_chunks())
    if (rows.lengths == dim).all():
        return rows.items.reshape(len(rows), dim).astype(float)
    matrix = np.zeros((len(rows), dim))
    col_indices = concat_ranges(0, rows.lengths)
    in_bounds = col_indices < dim
    matrix[rows.owners()[in_bounds], col_indices[in_bounds]] = rows.items[in_bounds]
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        _squared_norms(vectors)[:, None]
        - 2 * vectors @ pivots.T
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_pivots(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Return k-means centroids after ``rounds`` iterations, or the origin for an empty sample."""
    pivots = (
        np.unique(sample[:count], axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(rounds):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots


def _annulus_distances(
    queries: np.ndarray, pivots: np.ndarray, annuli: Annuli
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's minimum distance to each annulus, and its distance to that pivot."""
    to_pivot = _pairwise_distances(queries, pivots)[:, annuli.pivot]
    return (
        np.maximum(np.maximum(to_pivot - annuli.outer, annuli.inner - to_pivot), 0),
        to_pivot,
    )


def score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: Annuli
) -> np.ndarray:
    """Return an upper bound on the score for each (query, annulus) pair.

    Uses the tighter of the bounds from ``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2`` and
    ``q.x = q.p + q.(x - p)``, plus a margin for floating-point error in the distances.
    """
    query_norm2 = _squared_norms(queries)[:, None]
    distance_bound = (
        query_norm2 + annuli.norm2 - _annulus_distances(queries, pivots, annuli)[0] ** 2
    ) / 2
    direction_bound = (queries @ pivots.T)[:, annuli.pivot] + np.sqrt(
        query_norm2
    ) * annuli.outer
    margin = 1e-5 * (query_norm2 + annuli.norm2 + _squared_norms(pivots)[annuli.pivot])
    return np.minimum(distance_bound, direction_bound) + margin


def build_index(
    vectors: DataFrame,
    *,
    pivots: int = PIVOTS,
    pivot_sample: int = PIVOT_SAMPLE,
    shard_vectors: int | None = None,
) -> PivotIndex:
    """Index the output of ``quantize``, fitting pivots on at most ``pivot_sample`` rows.

    Shards are evenly sized regardless of duplicate vectors or pivot skew. Shorter vectors are
    treated as zero-padded.
    """
    sc = vectors.sparkSession.sparkContext
    vectors = reliable_checkpoint(vectors.select("vec_id", "vector"))
    total, dim = vectors.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    sample = bounded_sample(vectors, col("vec_id"), pivot_sample).toArrow()["vector"]
    pivots_bc = sc.broadcast(_fit_pivots(_to_matrix(sample, dim), pivots))

    def assign_pivots(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            points = _to_matrix(batch["vector"], dim)
            distances = _pairwise_distances(points, pivots_bc.value)
            yield [
                *batch.columns,
                distances.argmin(axis=1),
                distances.min(axis=1),
                _squared_norms(points),
            ]

    schema = "vec_id long, vector array<long>, pivot int, distance double, norm2 double"
    df, _ = add_row_numbers(
        map_batches(vectors, assign_pivots, schema),
        ["pivot", "distance", "vec_id"],
        "n",
    )
    shard_size = shard_vectors or min(
        BLOCK_CELLS // dim, math.ceil(total / sc.defaultParallelism)
    )
    shard_size = max(shard_size, math.ceil(total / MAX_SHARDS), 1)
    df = df.withColumn("shard", expr(f"(n - 1) div {shard_size}")).drop("n")
    annulus_aggs = F.min("distance"), F.max("distance"), F.max("norm2")
    directory = df.groupBy("shard", "pivot").agg(*annulus_aggs).toArrow()
    directory = directory.sort_by([("shard", "ascending"), ("pivot", "ascending")])
    shard_ids, *annuli = (values.to_numpy() for values in directory.columns)
    return PivotIndex(df, pivots_bc.value, Annuli(*annuli), shard_ids)


class Shard:
    """The vectors of one shard, sorted by key and grouped into annuli."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray):
        rows = rows.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        pivot, distance, norm2 = (
            rows[name].to_numpy() for name in ("pivot", "distance", "norm2")
        )
        pivot_counts = np.unique(pivot, return_counts=True)[1]
        starts = np.flatnonzero(concat_ranges(0, pivot_counts) % ANNULUS_VECTORS == 0)
        self._offsets = np.append(starts, len(rows))
        outer = distance[self._offsets[1:] - 1]
        max_norm2 = np.maximum.reduceat(norm2, starts)
        self._annuli = Annuli(pivot[starts], distance[starts], outer, max_norm2)
        self._pivots = pivots
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], pivots.shape[1])

    def search(self, probes: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` hits in this shard that score at least ``to_beat``."""
        queries = _to_matrix(probes["vector"], self._pivots.shape[1])
        query_ids = probes["query_id"].to_numpy()
        thresholds = probes["to_beat"].to_numpy().copy()
        top_scores = np.full((len(queries), k), _NO_SCORE)
        top_ids = np.full((len(queries), k), _NO_ID)
        bounds = score_upper_bounds(queries, self._pivots, self._annuli)
        # Queries run in lockstep, each in its own annulus order; annuli per round double each time.
        rounds = np.log2(1 + np.argsort(np.argsort(-bounds))).astype(int)
        for round_idx in range(rounds.max() + 1):
            scan_mask = (rounds == round_idx) & (bounds >= thresholds[:, None])
            if not scan_mask.any():
                break
            for annulus in np.flatnonzero(scan_mask.any(axis=0)):
                active = np.flatnonzero(scan_mask[:, annulus])
                scores, ids = self._score(queries[active], annulus)
                excluded = (scores < thresholds[active, None]) | (
                    ids == query_ids[active, None]
                )
                has_hits = ~excluded.all(axis=1)
                active = active[has_hits]
                scores = np.where(excluded, _NO_SCORE, scores)[has_hits]
                all_scores = np.hstack([top_scores[active], scores])
                all_ids = np.hstack(
                    [top_ids[active], np.broadcast_to(ids, scores.shape)]
                )
                top_indices = np.lexsort((all_ids, -all_scores))[:, :k]
                top_scores[active] = np.take_along_axis(all_scores, top_indices, axis=1)
                top_ids[active] = np.take_along_axis(all_ids, top_indices, axis=1)
                thresholds[active] = np.maximum(
                    thresholds[active], top_scores[active, -1]
                )
        is_valid = top_scores > _NO_SCORE
        hits = [
            np.repeat(query_ids, is_valid.sum(axis=1)),
            top_ids[is_valid],
            top_scores[is_valid],
        ]
        return pa.table(hits, names=["query_id", "vec_id", "score"])

    def _score(
        self, queries: np.ndarray, annulus: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact inner products, in float64 if all partial sums fit 53 bits, else int64."""
        span = slice(*self._offsets[annulus : annulus + 2])
        vectors = self._vectors[span]
        if _squared_norms(queries).max() * self._annuli.norm2[annulus] >= 2.0**104:
            queries = queries.astype(np.int64)
            vectors = vectors.astype(np.int64)
        return (queries @ vectors.T).astype(np.int64), self._ids[span]


def _search_shards(index: PivotIndex, probes: DataFrame, k: int) -> DataFrame:
    """Run routed queries against their shards in blocks, replicating hot shards once per block."""
    pivots_bc = probes.sparkSession.sparkContext.broadcast(index.pivots)

    def search_block(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
            )
        shard = Shard(rows, pivots_bc.value)
        starts = range(0, len(queries), _QUERIES_AT_ONCE)
        return pa.concat_tables(
            shard.search(queries.slice(n, _QUERIES_AT_ONCE), k) for n in starts
        )

    num_blocks = ceil(F.count("*") * index.pivots.shape[1] / BLOCK_CELLS).alias(
        "blocks"
    )
    block_counts = broadcast(
        reliable_checkpoint(probes.groupBy("shard").agg(num_blocks))
    )
    queries = probes.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("query_id"), col("blocks"))
    )
    replicas = index.rows.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    cogrouped = queries.groupBy("shard", "block").cogroup(
        replicas.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_block, _HITS)


def _route_queries(
    index: PivotIndex, queries: DataFrame, to_primary: bool
) -> DataFrame:
    """Route each query to its primary shard, or to all others that could reach ``to_beat``."""
    routing_bc = queries.sparkSession.sparkContext.broadcast(
        (index.pivots, index.directory, index.shard_of_annulus)
    )

    def route(batches: Batches) -> Iterator[Columns]:
        pivots, annuli, shard_ids = routing_bc.value
        step = max(1, _BOUNDS_AT_ONCE // (len(shard_ids) * pivots.shape[1]))
        shard_starts = np.unique(shard_ids, return_index=True)[1]
        for chunk in (
            b.slice(start, step) for b in batches for start in range(0, len(b), step)
        ):
            points = _to_matrix(chunk["vector"], pivots.shape[1])
            if to_primary:
                query_idx = np.arange(len(chunk))
                shard = shard_ids[
                    sum(_annulus_distances(points, pivots, annuli)).argmin(axis=1)
                ]
            else:
                annulus_mask = (
                    score_upper_bounds(points, pivots, annuli)
                    >= chunk["to_beat"].to_numpy()[:, None]
                )
                shard_mask = np.logical_or.reduceat(annulus_mask, shard_starts, axis=1)
                shard_mask[np.arange(len(chunk)), chunk["shard"].to_numpy()] = False
                query_idx, shard = np.nonzero(shard_mask)
            yield [
                shard,
                *chunk.select(["query_id", "vector", "to_beat"])
                .take(query_idx)
                .columns,
            ]

    return map_batches(queries, route, _VISITS)


def search_top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` must come from ``quantize``. Rows with the query's own id are excluded, and ties are
    broken by the smaller ``vec_id``. If there are fewer than ``k`` candidates, all are returned.
    Duplicate index rows count as separate candidates. Queries are deduplicated by id, keeping the
    lexicographically smallest vector. An empty index or query set produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector"), lit(_NO_SCORE).alias("to_beat")
    )
    probes = reliable_checkpoint(
        _route_queries(
            index, queries.filter(lit(len(index.shard_of_annulus) > 0)), True
        )
    )
    primary_hits = reliable_checkpoint(_search_shards(index, probes, k))
    kth_scores = primary_hits.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("kth")
    )
    bounded_probes = probes.join(kth_scores, "query_id", "left").withColumn(
        "to_beat", coalesce("kth", "to_beat")
    )
    hits = primary_hits.union(
        _search_shards(
            index, _route_queries(index, reliable_checkpoint(bounded_probes), False), k
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
