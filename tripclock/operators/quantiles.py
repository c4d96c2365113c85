"""Exact quantiles and summary statistics, computed from value counts rather than raw rows.

*Value counts* have key columns, ``value`` and ``n``, the number of rows with that value. They are
pre-aggregated before the shuffle, so skewed keys or values add no cost. *Ranked* counts also have
``n_through``, the cumulative count including the value, and ``n_total``, the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tripclock.functions.numbers import (
    exact_mean,
    finite_or_null,
    to_hundredths,
    overflow_safe_agg,
)
from tripclock.operators.ranking import running_totals
from tripclock.schemas import DURATION
from tripclock.session import create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def count_values(df: DataFrame, keys: Sequence[str], col_name: str) -> DataFrame:
    """Return the value counts of a column for each key.

    Null and non-finite values are counted in ``left_out``, on a row with a null ``value`` and
    ``n`` set to 0.
    """
    row_count = count("*")
    is_valid = col("value").isNotNull()
    return (
        df.select(*keys, finite_or_null(col_name).alias("value"))
        .groupBy(*keys, "value")
        .agg(
            when(is_valid, row_count).otherwise(0).alias("n"),
            when(is_valid, 0).otherwise(row_count).alias("left_out"),
        )
    )


def count_column_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return value counts for several columns in a single scan, keyed by ``column_name``."""
    exploded = posexplode(array(*(col(name).cast("double") for name in col_names)))
    # Group by column index and look up the name afterwards to avoid hashing a string per cell.
    counts = count_values(df.select(exploded.alias("place", "cell")), ["place"], "cell")
    return counts.select(
        get(lit(list(col_names)), "place").alias("column_name"), "*"
    ).drop("place")


def count_durations(
    trips: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return value counts of clean trip durations, with any additional aggregates."""
    grouped = trips.groupBy(*keys, col(DURATION).alias("value"))
    return grouped.agg(count("*").alias("n"), *extra_aggs)


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative and total counts, scaling to any number of distinct values per key."""
    return running_totals(counts, keys, "value", ["n"])


def rank_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return ranked counts for several columns, with each column's sum as ``amount_total``."""
    counts = count_column_values(df, col_names).withColumn(
        "amount", col("value") * col("n")
    )
    return running_totals(counts, ["column_name"], "value", ["n", "amount"])


def rank_durations(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative and total counts to clean duration counts using a standard window.

    There are only 14,341 whole seconds from 1 to 240 minutes, which bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_through": F.sum("n").over(cumulative_window),
            "n_total": F.sum("n").over(full_window),
        }
    )


def quantile(probability: float) -> Column:
    """Return an aggregate expression for an exact quantile of ranked counts.

    The value is linearly interpolated at position ``probability * (n_total - 1)``.
    """
    position = (col("n_total") - 1) * probability

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("n_through") > index, col("value")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def mean_duration() -> Column:
    """Return an aggregate expression for the exact mean duration from duration counts."""
    return exact_mean(F.sum(to_hundredths("value") * col("n")), F.sum("n"))


def reindex_by_column_name(
    results: DataFrame, col_names: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Return one row per name in ``col_names``, filling nulls in the ``zeros`` columns with 0.

    ``results`` must have at most one row per ``column_name``.
    """
    names_df = create_small_df(
        results.sparkSession, [(name,) for name in col_names], "column_name string"
    )
    return names_df.join(broadcast(results), "column_name", "left").fillna(
        0, list(zeros)
    )


def exact_summary(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, range and exact quartiles of finite values per column."""
    return summarise_ranked(rank_columns(df, col_names), col_names)


def summarise_ranked(ranked_counts: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute the ``exact_summary`` statistics from the output of ``rank_columns``."""
    value, n = col("value"), col("n")
    mean = try_divide("amount_total", "n_total")

    def compute_stddev(scale: float) -> Column:
        return sqrt(F.sum(n * ((value - mean) / scale) ** 2) / (F.sum(n) - 1))

    stddev = when(
        F.min(value) < F.max(value), overflow_safe_agg(value, compute_stddev)
    ).otherwise(0.0)
    summary = ranked_counts.groupBy("column_name").agg(
        F.sum(n).alias("value_count"),
        F.max(mean).alias("mean"),
        when(F.sum(n) > 1, stddev).alias("stddev"),
        F.min(value).alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max(value).alias("max_value"),
        F.sum("left_out").alias("left_out"),
    )
    return reindex_by_column_name(summary, col_names, zeros=["value_count", "left_out"])
