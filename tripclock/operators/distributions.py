"""Aggregations for histograms, density curves, box plots and scatter plots."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    when,
)

from tripclock.functions.numbers import to_hundredths, is_finite, integer_divide
from tripclock.operators.quantiles import count_durations, quantile, rank_durations
from tripclock.schemas import DURATION
from tripclock.session import reliable_checkpoint, create_small_df

IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
DENSITY_FLOOR = 1e-12
# Beyond this many bandwidths a Gaussian kernel is under 1e-31 of its peak, far below DENSITY_FLOOR.
KERNEL_CUTOFF = 12
GRID_MINUTES = 5


class DurationDistribution:
    """Value counts of clean trip durations (at most 14,341 distinct values), built in one scan.

    Optionally group ``by`` a calendar column to get its box-plot statistics from the same scan.
    """

    def __init__(self, trips: DataFrame, by: str | None = None):
        self._spark = trips.sparkSession
        self._key = by
        self._keyed = self._counts = reliable_checkpoint(
            count_durations(trips, [by] if by else [])
        )
        if by:
            self._counts = self._keyed.groupBy("value").agg(F.sum("n").alias("n"))
        value, n = to_hundredths("value"), col("n")
        self._trips, self._low, self._high, self._sum, self._squares = self._keyed.agg(
            F.sum(n),
            F.min(value),
            F.max(value),
            F.sum(value * n),
            F.sum(value * value * n.cast("decimal(19,0)")),
        ).first()

    def boxes(self) -> DataFrame:
        """Return box-plot statistics for each value of the grouping column."""
        return _boxplot_stats(
            self._keyed, rank_durations(self._keyed, [self._key]), self._key
        )

    def histogram(self, bins: int = 50) -> DataFrame:
        """Count trips in equal-width bins from minimum to maximum duration, including empty bins.

        Binning uses integer hundredths, so a duration on an edge always falls in the upper bin.
        """
        if not self._trips:
            ddl = "bin int, bin_start double, bin_end double, trips long"
            return create_small_df(self._spark, [], ddl)
        low, span = self._low, self._high - self._low
        if span == 0:
            low, span = low - 50, 100

        def bin_edge(index: Column) -> Column:
            return (index * span + low * bins) / (100 * bins)

        bin_id = least(
            integer_divide((to_hundredths("value") - low) * bins, span), lit(bins - 1)
        )
        all_bins = self._spark.range(bins, numPartitions=1).withColumn("n", lit(0))
        return (
            self._counts.select(bin_id.alias("id"), "n")
            .unionByName(all_bins)
            .groupBy("id")
            .agg(F.sum("n").alias("trips"))
            .select(
                col("id").cast("int").alias("bin"),
                bin_edge(col("id")).alias("bin_start"),
                bin_edge(col("id") + 1).alias("bin_end"),
                "trips",
            )
        )

    def density(self, points: int = 200) -> DataFrame:
        """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid.

        The result is empty with fewer than two distinct durations, as the bandwidth is undefined.
        """
        if self._low == self._high:
            return create_small_df(
                self._spark, [], f"point int, {DURATION} double, density double"
            )
        count = self._trips
        variance = (count * int(self._squares) - self._sum**2) / (count * (count - 1))
        bandwidth = math.sqrt(variance) / 100 * count**-0.2
        start = self._low / 100
        step = (self._high - self._low) / (100 * (points - 1))
        radius = math.ceil(KERNEL_CUTOFF * bandwidth / step)

        nearest = rint((col("value") - start) / step).cast("long")
        neighbours = sequence(
            greatest(nearest - radius, lit(0)), least(nearest + radius, lit(points - 1))
        )
        grid_value = (
            col("id") * (self._high - self._low) / (points - 1) + self._low
        ) / 100
        kernel = exp(-0.5 * ((grid_value - col("value")) / bandwidth) ** 2)
        all_points = self._spark.range(points, numPartitions=1).withColumn(
            "mass", lit(0.0)
        )
        density = F.sum("mass") / (count * bandwidth * math.sqrt(2 * math.pi))
        return (
            self._counts.withColumn("id", explode(neighbours))
            .select("id", (col("n") * kernel).alias("mass"))
            .unionByName(all_points)
            .groupBy("id")
            .agg(
                when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density")
            )
            .select(
                col("id").cast("int").alias("point"),
                grid_value.alias(DURATION),
                "density",
            )
        )


def is_low_outlier(value: Column, fence: Column | float) -> Column:
    """Check whether a value is below the lower fence by more than the rounding tolerance."""
    return value < fence - FENCE_TOLERANCE


def is_high_outlier(value: Column, fence: Column | float) -> Column:
    """Check whether a value is above the upper fence by more than the rounding tolerance."""
    return value > fence + FENCE_TOLERANCE


def duration_boxplot_stats(trips: DataFrame, key: str | None = None) -> DataFrame:
    """Compute box-plot statistics of clean trip durations, overall or by a calendar column."""
    if key is None:
        return duration_boxplot_stats(trips.withColumn("_all", lit(True)), "_all").drop(
            "_all"
        )
    counts = reliable_checkpoint(count_durations(trips, [key]))
    return _boxplot_stats(counts, rank_durations(counts, [key]), key)


def column_boxplot_stats(ranked: DataFrame) -> DataFrame:
    """Compute box-plot statistics for each column with finite values in ``rank_columns`` output."""
    return _boxplot_stats(
        ranked.select("column_name", "value", "n"), ranked, "column_name"
    )


def _boxplot_stats(counts: DataFrame, ranked: DataFrame, key: str) -> DataFrame:
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    quartiles = (
        ranked.groupBy(key)
        .agg(
            F.sum("n").alias("trips"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
        .filter(col("trips") > 0)
        .withColumns(
            {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}
        )
    )
    value = col("value")
    low = is_low_outlier(value, col("fence_low"))
    high = is_high_outlier(value, col("fence_high"))
    inlier = when(~low & ~high, value)
    # Safe to broadcast: the key is a calendar field or column name, so its cardinality is low.
    return (
        counts.join(broadcast(quartiles), key)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.sum(when(low, col("n")).otherwise(0)).alias("outliers_low"),
            F.sum(when(high, col("n")).otherwise(0)).alias("outliers_high"),
        )
    )


def bin_by_distance_and_duration(trips: DataFrame) -> DataFrame:
    """Count clean trips in one-mile by five-minute bins, as an alternative to a scatter plot."""
    distance = col("trip_distance").cast("double")
    # floor() returns a bigint, which extreme distances would overflow.
    distance_bin = distance - distance % 1
    duration_bin = (floor(col(DURATION) / GRID_MINUTES) * GRID_MINUTES).cast("int")
    return (
        trips.filter(is_finite("trip_distance"))
        .groupBy(
            distance_bin.alias("distance_from"), duration_bin.alias("duration_from")
        )
        .agg(F.count("*").alias("trips"))
    )
