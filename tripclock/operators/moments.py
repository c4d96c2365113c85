"""Column means and covariances, computed in one scan and mergeable across groups.

These are sufficient statistics for correlations, standardisation, least-squares fits and their
errors, so all cross-validation folds or backtest months need only a single pass over the trips.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, covar_pop, lit, var_pop, when

from tripclock.functions.numbers import (
    OVERFLOW_THRESHOLD,
    OVERFLOW_SCALE,
    finite_or_null,
    is_finite,
)
from tripclock.session import create_small_df


@dataclass(frozen=True)
class Moments:
    """Column moments, where ``scatter[i, j]`` sums the products of mean-centred columns i and j.

    The scatter matrix uses extended precision so that squaring a double cannot overflow.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant columns. Uses min and max, as variance has rounding error."""
        return self.low < self.high

    @property
    def deviation(self) -> np.ndarray:
        """Sample standard deviations, exactly 0 for constant columns."""
        variance = np.where(self.varies, np.diag(self.scatter), 0) / max(
            self.count - 1, 1
        )
        return np.sqrt(variance).astype(float)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(np.longdouble(delta), delta) * (
            self.count * other.count / count
        )
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        denominator = np.sqrt(self.scatter[i, i]) * np.sqrt(self.scatter[j, j])
        if not (self.varies[i] and self.varies[j] and denominator > 0):
            return None
        return (
            1.0 if i == j else float(np.clip(self.scatter[i, j] / denominator, -1, 1))
        )


def merge_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge partial moments, or return None if the input is empty."""
    partials = list(partials)
    return sum(partials[1:], partials[0]) if partials else None


def moments_by(
    df: DataFrame, key: Column, columns: Sequence[str]
) -> dict[object, Moments]:
    """Compute moments of finite columns grouped by ``key``, in ascending key order.

    One row per group is collected, so the key must have low cardinality (split, fold or month).
    If a column's values are large enough to risk overflow, the scan is repeated with it rescaled.
    """
    groups = _scaled_moments_by(np.ones(len(columns)), df, key, columns)
    rescale = np.any(
        [np.maximum(-m.low, m.high) > OVERFLOW_THRESHOLD for m in groups.values()],
        axis=0,
    )
    return (
        _scaled_moments_by(np.where(rescale, OVERFLOW_SCALE, 1.0), df, key, columns)
        if rescale.any()
        else groups
    )


def _scaled_moments_by(
    scales: np.ndarray, df: DataFrame, key: Column, columns: Sequence[str]
) -> dict[object, Moments]:
    values = [
        col(name).cast("double") / scale
        for name, scale in zip(columns, scales.tolist())
    ]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    cov_exprs = [
        var_pop(values[i]) if i == j else covar_pop(values[i], values[j])
        for i, j in pairs
    ]
    group_stats = df.groupBy(key).agg(
        F.count("*"),
        array(*map(F.sum, values)),
        array(*cov_exprs),
        array(*map(F.min, values)),
        array(*map(F.max, values)),
    )
    groups = {}
    for key_value, count, sums, covariances, low, high in sorted(group_stats.collect()):
        scatter = np.zeros((len(columns), len(columns)), np.longdouble)
        for (i, j), cov in zip(pairs, covariances):
            scatter[i, j] = scatter[j, i] = (
                np.longdouble(cov) * count * scales[i] * scales[j]
            )
        mean = np.clip(np.array(sums) / count, low, high)
        groups[key_value] = Moments(
            count, scales * mean, scatter, scales * low, scales * high
        )
    return groups


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over rows where both are finite.

    Rows are grouped by a bitmask of their finite values, with one bit per column. A pair's moments
    are then merged from the groups that have both of its bits set.
    """
    bits = [
        when(is_finite(name), 1 << index).otherwise(0)
        for index, name in enumerate(columns)
    ]
    filled_df = df.select(
        sum(bits).alias("_finite"),
        *(coalesce(finite_or_null(name), lit(0.0)).alias(name) for name in columns),
    )
    groups = moments_by(filled_df, col("_finite"), columns)
    records = []
    for i, j in product(range(len(columns)), repeat=2):
        pair_mask = 1 << i | 1 << j
        moments = merge_moments(
            m for mask, m in groups.items() if mask & pair_mask == pair_mask
        )
        stats = (moments.count, moments.correlation(i, j)) if moments else (0, None)
        records.append((columns[i], columns[j], *stats))
    ddl = "column_a string, column_b string, pair_count long, correlation double"
    return create_small_df(df.sparkSession, records, ddl)
