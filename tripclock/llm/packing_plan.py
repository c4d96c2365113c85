"""Compute sequence packing patterns and their repeat counts from a length histogram.

Patterns of up to three pieces that fill a sequence exactly are fitted to the histogram by
non-negative least squares, as in "Efficient Sequence Packing without Cross-contamination" (Krell et
al., 2021). Runtime depends on the sequence length, not on the number of pieces.

``histogram[n]`` is the number of pieces of length ``n``; the last index is the sequence length.
"""

from collections import Counter
from collections.abc import Iterable

import numpy as np

PackingPlan = Counter[tuple[int, ...]]

# Covers every pattern for 2,048-token sequences. Patterns for longer ones are subsampled evenly.
MAX_PATTERNS = 400_000
SOLVER_ITERATIONS = 150


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return exact-fit patterns as columns of three available lengths, descending and 0-padded."""
    capacity = len(histogram) - 1
    is_available = histogram > 0
    is_available[0] = True
    stride = 1 + capacity**2 // (12 * MAX_PATTERNS)
    valid_patterns = []
    for shortest in np.flatnonzero(is_available[: capacity // 3 + 1]):
        middle = np.arange(
            shortest, (capacity - shortest) // 2 + 1, stride if shortest else 1
        )
        patterns = np.stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        valid_patterns.append(patterns[:, is_available[patterns].all(axis=0)])
    return np.hstack(valid_patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent, with each pattern's step size set by its
    curvature bound.
    """

    def to_histogram(repeats: np.ndarray) -> np.ndarray:
        counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        counts[0] = 0
        return counts

    def sum_by_pattern(values: np.ndarray) -> np.ndarray:
        return values.take(patterns).sum(axis=0)

    repeats = extrapolated = np.zeros(patterns.shape[1])
    step = 1 / sum_by_pattern(to_histogram(repeats + 1))
    for iteration in range(SOLVER_ITERATIONS):
        updated = np.maximum(
            extrapolated
            - step * sum_by_pattern(to_histogram(extrapolated) - histogram),
            0,
        )
        repeats, extrapolated = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def round_repeats(repeats: np.ndarray) -> np.ndarray:
    """Round repeat counts, carrying remainders forward so small values are not all lost."""
    return np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)


def _add_pattern(
    plan: PackingPlan, remaining: np.ndarray, lengths: Iterable[int], max_repeats: float
) -> None:
    """Add a pattern to the plan up to ``max_repeats`` times, consuming ``remaining`` pieces."""
    pattern = tuple(sorted(filter(None, lengths), reverse=True))
    length_counts = Counter(pattern)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // n for length, n in length_counts.items()),
        )
    )
    if repeats:
        plan[pattern] += repeats
        for length, n in length_counts.items():
            remaining[length] -= repeats * n


def _best_fit(remaining: np.ndarray, look_ahead: bool) -> list[int]:
    """Fill one sequence greedily, longest piece first; ``look_ahead`` prefers exact-fit pairs."""
    available = remaining.copy()
    capacity = len(remaining) - 1
    lengths = []
    while len(candidates := np.flatnonzero(available[: capacity + 1])):
        length = int(candidates[-1])
        if look_ahead and lengths and length < capacity:
            pair_counts = np.minimum(
                available[candidates], available[capacity - candidates]
            ) >> (2 * candidates == capacity)
            if pair_counts.any():
                length = int(candidates[pair_counts.argmax()])
        lengths.append(length)
        available[length] -= 1
        capacity -= length
    return lengths


def _build_plan(
    patterns: np.ndarray, histogram: np.ndarray, look_ahead: bool
) -> PackingPlan:
    """Fit and round the repeat counts, then pack the remaining pieces by best fit."""
    plan = Counter()
    remaining = histogram.astype(np.int64)
    repeats = round_repeats(fit_repeats(patterns, histogram))
    for pattern_id in np.flatnonzero(repeats):
        _add_pattern(
            plan, remaining, patterns[:, pattern_id].tolist(), repeats[pattern_id]
        )
    while remaining.any():
        _add_pattern(plan, remaining, _best_fit(remaining, look_ahead), np.inf)
    return plan


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return patterns and repeat counts that pack every piece exactly once.

    Three-piece patterns exhaust short pieces too quickly when those are scarce, so a second plan
    is fitted with at most two pieces per pattern. The plan with fewer sequences is returned.
    """
    patterns = enumerate_exact_patterns(histogram)
    three_piece_plan = _build_plan(patterns, histogram, look_ahead=True)
    two_piece_plan = _build_plan(
        patterns[:, patterns[2] == 0], histogram, look_ahead=False
    )
    return min(three_piece_plan, two_piece_plan, key=Counter.total)
