"""Reproduce the feature binning used by Spark ML's decision trees.

Spark ML picks each feature's candidate split thresholds before fitting the first tree, based on the
rows, their weights, their partitioning and order, and the seed. Labels and other features have no
effect, and no tree can distinguish two values in the same bin.

A low-cardinality feature whose values are all frequent gets a threshold between each adjacent pair,
so its thresholds can be inferred from value counts. Any other feature requires fitting a separate
tree, which takes multiple passes over the data.
"""

import math
import re
import sys
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise

from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tripclock.errors import TrainingError
from tripclock.functions.numbers import quoted
from tripclock.operators.lookups import Lookup
from tripclock.operators.ranking import add_row_numbers

# The maximum tree depth that Spark ML supports.
_MAX_TREE_DEPTH = 30
# Spark ML computes thresholds from a sample. A value with this expected count in the sample is
# missed once in 1e17 fits.
_MIN_EXPECTED_SAMPLES = 40


def count_feature_values(
    df: DataFrame, features: Sequence[str], input_cols: Sequence[str]
) -> DataFrame:
    """Count ``rows`` by ``feature``, raw ``value`` and scaled ``input``."""
    structs = [
        struct(
            lit(name).alias("feature"),
            col(name).alias("value"),
            col(input_col).alias("input"),
        )
        for name, input_col in zip(features, input_cols)
    ]
    unpivoted_df = df.select(inline(array(*structs)))
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("rows"))


def infer_thresholds_from_counts(
    counts: DataFrame, total_rows: int, max_bins: int, integer_cols: Collection[str]
) -> dict[str, list[float]]:
    """Return split thresholds for the features whose value ``counts`` fully determine them."""
    min_count = _MIN_EXPECTED_SAMPLES * max(1, total_rows / max_bins**2)
    frequent_values: dict[str, list[Row]] = {}
    for entry in sorted(counts.filter(col("rows") >= min_count).collect()):
        frequent_values.setdefault(entry.feature, []).append(entry)

    def infer_threshold(low: Row, high: Row) -> float | None:
        # Spark ML may treat zero as an extra value, which matters if a value can fall in this gap.
        is_consecutive = low.feature in integer_cols and high.value - low.value == 1
        if low.input < 0 < high.input and not is_consecutive:
            return None
        midpoint = (low.input + high.input) / 2
        return midpoint if low.input <= midpoint < high.input else None

    candidates = {
        name: [infer_threshold(*pair) for pair in pairwise(entries)]
        for name, entries in frequent_values.items()
        if len(entries) < max_bins
        and sum(entry.rows for entry in entries) == total_rows
    }
    return {
        name: thresholds
        for name, thresholds in candidates.items()
        if None not in thresholds
    }


def with_ranks(
    df: DataFrame, counts: DataFrame, rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add an integer rank column, ascending by value, for each feature in ``rank_cols``."""
    ranked_values, _ = add_row_numbers(
        counts.select("value").distinct(), ["value"], "rank"
    )
    for name, rank_col in rank_cols.items():
        df = Lookup(ranked_values.toDF(name, rank_col), name).join(df, "inner")
    return df


def build_binning_stages(
    input_cols: list[str], thresholds: Sequence[list[float]], bin_cols: list[str]
) -> list[Transformer]:
    """Build pipeline stages that map ``input_cols`` to bin indices using ``thresholds``."""

    def to_splits(cut_points: list[float]) -> list[float]:
        # Trees put a value equal to a threshold in the lower bin, but Bucketizer uses the upper.
        # Bucketizer also requires at least two buckets.
        inner = [math.nextafter(point, math.inf) for point in cut_points]
        return [-math.inf, *(inner or [-sys.float_info.max]), math.inf]

    bucket_cols = [f"{name}_bucket" for name in bin_cols]
    # Adding zero drops the Bucketizer metadata that would make trees treat the bins as categorical.
    projection = ", ".join(
        f"{quoted(old)} + 0D AS {quoted(new)}"
        for old, new in zip(bucket_cols, bin_cols)
    )
    return [
        Bucketizer(
            inputCols=input_cols,
            outputCols=bucket_cols,
            splitsArray=[*map(to_splits, thresholds)],
        ),
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
    ]


def extract_tree_thresholds(
    regressor: GBTRegressor, df: DataFrame, input_col: str, rank_col: str
) -> list[float]:
    """Return the sorted candidate split thresholds that ``regressor`` would use for ``input_col``.

    Spark ML does not expose them, but a full-depth tree trained on ``rank_col`` uses them all.
    Raw values are unsuitable labels: variance is numerically unstable for huge or very close ones.
    """
    tree = DecisionTreeRegressor(
        featuresCol="_value",
        labelCol=rank_col,
        weightCol=regressor.getWeightCol(),
        maxBins=regressor.getMaxBins(),
        seed=regressor.getSeed(),
        maxDepth=_MAX_TREE_DEPTH,
    ).fit(VectorAssembler(inputCols=[input_col], outputCol="_value").transform(df))
    thresholds = re.findall(r"If \(feature 0 <= (\S+)\)", tree.toDebugString)
    if len(thresholds) != tree.numNodes // 2:
        raise TrainingError(
            f"The thresholds of {input_col} cannot be read from their tree"
        )
    return sorted(map(float, thresholds))
