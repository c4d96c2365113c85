"""Row numbers and running totals over groups of any size.

A standard window sorts each group in one task. This module range-partitions the rows instead,
which distributes even a heavily skewed group. Each partition is ranked independently and offset by
the totals of the preceding partitions. Range bounds are sampled, so the partitioned data is
checkpointed to ensure that both passes, and any retried task, see the same boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tripclock.session import reliable_checkpoint, create_small_df

# The low bits of a monotonically increasing id hold the row index within its partition.
_ROW_INDEX_BITS = 33


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums of ``weight_cols``, grouped by ``keys`` and ordered by ``order_col``.

    For each weight column ``w``, add ``w_through``, the sum up to and including the row, and
    ``w_total``, the group total. Rows must be unique on ``keys`` and ``order_col``.
    """
    partitioned = reliable_checkpoint(
        df.repartitionByRange(*keys, order_col).withColumns(
            {
                "_slice": spark_partition_id(),
                "_group": struct(*keys) if keys else lit(0),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            "_group",
            "_slice",
            *(
                coalesce(F.sum(w).over(preceding_window), lit(0)).alias(f"{w}_through")
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols),
        )
    )
    cumulative_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        f"{w}_through": col(f"{w}_through") + F.sum(w).over(cumulative_window)
        for w in weight_cols
    }
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(cumulative_sums)
        .drop("_group", "_slice")
    )


def sort_and_checkpoint(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Sort the rows globally and checkpoint the result."""
    return reliable_checkpoint(cluster_by_range(df, *order_cols))


def cluster_by_range(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort rows into balanced range partitions so each file or row group covers few keys.

    The source partition id breaks ties, so heavily duplicated keys are also spread across
    partitions.
    """
    salted = df.withColumn("_origin", spark_partition_id())
    return (
        salted.repartitionByRange(*order_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_cols)
    )


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively from 1 in the given order, and the row count."""
    numbered, row_count, _ = add_row_numbers_unsorted(
        sort_and_checkpoint(df, order_cols), output_col, lit(True)
    )
    return numbered, row_count


def add_row_numbers_unsorted(
    df: DataFrame, output_col: str, condition: Column
) -> tuple[DataFrame, int, int]:
    """Number the rows matching ``condition`` from 1 in their existing order.

    Return the numbered rows, their count and the count of excluded rows. ``df`` must be cached or
    checkpointed so that both passes see the same partitions.
    """
    with_partition_id = df.withColumn("_slice", spark_partition_id())
    # One row per partition regardless of input size, so it is safe to collect and broadcast.
    partition_counts = sorted(
        with_partition_id.groupBy("_slice")
        .agg(count_if(condition), count("*"))
        .collect()
    )
    offsets = list(
        accumulate((matched for _, matched, _ in partition_counts), initial=0)
    )
    offsets_df = create_small_df(
        df.sparkSession,
        [
            (partition_id, offset + 1)
            for (partition_id, _, _), offset in zip(partition_counts, offsets)
        ],
        "_slice int, _shift long",
    )
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
    numbered = (
        with_partition_id.filter(condition)
        .withColumn("_serial", row_index)
        .join(broadcast(offsets_df), "_slice")
        .withColumn(output_col, col("_serial") + col("_shift"))
    )
    excluded_count = sum(total for _, _, total in partition_counts) - offsets[-1]
    return numbered.drop("_slice", "_serial", "_shift"), offsets[-1], excluded_count
