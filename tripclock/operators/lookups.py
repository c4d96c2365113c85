"""Skew-aware lookup joins, where a single key may account for a third of the rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, lit
from pyspark.sql.types import IntegralType

# At this row count, a lookup with a few numeric columns takes about 100 MB of memory.
BROADCAST_ROWS = 2_000_000
# Keys with more rows than this are hot. They are detected by sampling, which cannot affect results.
HOT_ROWS = 100_000
HOT_SAMPLE = 0.001
MAX_HOT_KEYS = 10_000
# Lookup IDs are grouped into ID_STEPS equal-width bins, then merged into at most ID_RANGES ranges.
ID_STEPS = 4096
ID_RANGES = 48


class Lookup:
    """A narrow, materialised table with one row per ``key``, for joining with larger tables.

    Small lookups are broadcast in full. For large lookups, only rows matching the other side's hot
    keys are broadcast, and the rest are shuffled. Adaptive query execution alone is not enough: it
    detects skew by compressed size, and heavily duplicated rows compress well.
    """

    def __init__(self, lookup_df: DataFrame, key: str):
        self._entries = lookup_df
        self._key = key
        has_integer_key = isinstance(lookup_df.schema[key].dataType, IntegralType)
        bound_exprs = [F.min(key), F.max(key)] if has_integer_key else []
        self._size, *bounds = lookup_df.agg(count("*"), *bound_exprs).first()
        self._nearby = (
            self._id_ranges(*bounds) if bounds and self._size else lit(self._size > 0)
        )

    def join(
        self, df: DataFrame, how: str, *, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``df`` (left) with the lookup (right) using an inner, semi or anti join."""
        join_keys = [self._key, *also_on]
        if how != "left_anti":
            # Predicate pushdown lets the scan skip row groups and pages outside the ID ranges.
            df = df.filter(self._nearby)
        if self._size <= BROADCAST_ROWS:
            return df.join(broadcast(self._entries), join_keys, how)
        hot_keys = self._hot_keys(df)
        if not hot_keys:
            return df.join(self._entries, join_keys, how)
        is_hot = col(self._key).isin(hot_keys).eqNullSafe(True)
        hot_df = df.filter(is_hot).join(
            broadcast(self._entries.filter(is_hot)), join_keys, how
        )
        return hot_df.union(df.filter(~is_hot).join(self._entries, join_keys, how))

    def _id_ranges(self, low: int, high: int) -> Column:
        """Build a range predicate covering all lookup IDs and excluding the widest gaps."""
        key = col(self._key)
        bin_id = floor((key.cast("double") - low) / ((high - low) / ID_STEPS + 1))
        bins = sorted(
            self._entries.groupBy(bin_id).agg(F.min(key), F.max(key)).collect()
        )
        widest_gaps = sorted(
            range(1, len(bins)), key=lambda i: bins[i - 1][2] - bins[i][1]
        )
        splits = [0, *sorted(widest_gaps[: ID_RANGES - 1]), len(bins)]
        return reduce(
            or_, (key.between(bins[a][1], bins[b - 1][2]) for a, b in pairwise(splits))
        )

    def _hot_keys(self, df: DataFrame) -> list:
        counts = (
            df.select(self._key).sample(HOT_SAMPLE, seed=0).groupBy(self._key).count()
        )
        hot_key_counts = counts.filter(col("count") > HOT_ROWS * HOT_SAMPLE)
        return [
            key for key, _ in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
        ]
