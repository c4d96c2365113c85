"""Drift metrics between expected and observed distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tripclock.operators.ranking import running_totals


def compare_distributions(expected: DataFrame, observed: DataFrame) -> DataFrame:
    """Compare two sets of value counts for each ``column_name`` present in either.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic, and ``outside_range``
    counts observed values outside the expected range. Both are null if either sample is empty.
    """
    samples = {"expected": expected, "observed": observed}
    sample_counts = [
        counts.select("column_name", "value", col("n").alias(sample))
        for sample, counts in samples.items()
    ]
    aligned_counts = (
        sample_counts[0]
        .unionByName(sample_counts[1], allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(*(coalesce(F.sum(sample), lit(0)).alias(sample) for sample in samples))
    )

    def empirical_cdf(sample: str) -> Column:
        return try_divide(f"{sample}_through", f"{sample}_total")

    cdf_diff = F.abs(empirical_cdf("expected") - empirical_cdf("observed"))
    below_min = col("expected_through") == 0
    above_max = col("expected_through") - col("expected") == col("expected_total")
    out_of_range_count = when(below_min | above_max, col("observed")).otherwise(0)
    has_both_samples = (F.sum("expected") > 0) & (F.sum("observed") > 0)
    return (
        running_totals(aligned_counts, ["column_name"], "value", list(samples))
        .groupBy("column_name")
        .agg(
            F.sum("expected").alias("expected_values"),
            F.sum("observed").alias("observed_values"),
            when(has_both_samples, F.max(cdf_diff)).alias("ks_distance"),
            when(has_both_samples, F.sum(out_of_range_count)).alias("outside_range"),
        )
    )
