"""Per-column profiling statistics, with each set of metrics computed in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tripclock.functions.numbers import (
    column,
    finite_or_null,
    is_floating,
    is_missing,
    overflow_safe_agg,
)
from tripclock.operators.quantiles import QUARTILES, reindex_by_column_name

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512
# A KLL sketch of this size has a rank error below 0.02% at 99% confidence, a fifth of the 0.1%
# bound documented by approximate_summary.
QUANTILE_SKETCH_SIZE = 16_384
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

ColumnAggregator = Callable[[StructField], dict[str, Column]]


def aggregate_per_column(df: DataFrame, aggregator: ColumnAggregator) -> DataFrame:
    """Return one row per column with ``column_name`` and the aggregates from ``aggregator``."""
    structs = [
        struct(lit(field.name).alias("column_name"), *_named(aggregator(field)))
        for field in df.schema
    ]
    return df.agg(array(*structs).alias("facts")).select(inline("facts"))


def count_missing(df: DataFrame) -> DataFrame:
    """Return the null count, NaN count and fraction of missing values for each column."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        null_count = count("*") - count(value)
        nan_count = (
            count_if(isnan(value)) if is_floating(field) else lit(0).cast("long")
        )
        return {
            "null_count": null_count,
            "nan_count": nan_count,
            "missing_count": null_count + nan_count,
            "missing_share": try_divide(null_count + nan_count, count("*")),
        }

    return aggregate_per_column(df, build_aggs)


def missing_counts(df: DataFrame) -> Column:
    """Return an aggregate expression for a struct of each column's null-or-NaN count."""
    return struct(
        *(count_if(is_missing(field)).alias(field.name) for field in df.schema)
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and non-null count, treating NaN as null."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        return {
            "position": lit(df.columns.index(field.name) + 1),
            "data_type": lit(field.dataType.simpleString()),
            "row_count": count("*"),
            "non_null_count": count_if(~is_missing(field)),
        }

    return aggregate_per_column(df, build_aggs)


def preview(df: DataFrame, num_rows: int = 5) -> list[str]:
    """Return up to ``num_rows`` arbitrary rows as JSON strings."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return [row[0] for row in df.select(row_json).take(num_rows)]


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count for each column."""

    def hash_column(field: StructField) -> Column:
        # Adding zero normalises -0.0 to 0.0.
        value = column(field.name) + 0.0 if is_floating(field) else column(field.name)
        return when(~is_missing(field), xxhash64(value)).alias(field.name)

    def build_partial_aggs(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        return {"n": count(value), "sketch": hll_sketch_agg(value, DISTINCT_PRECISION)}

    def build_final_aggs(field: StructField) -> dict[str, Column]:
        partial = column(field.name)
        return {
            "value_count": coalesce(F.sum(partial["n"]), lit(0)),
            "distinct_estimate": hll_sketch_estimate(hll_union_agg(partial["sketch"])),
        }

    return aggregate_per_column(
        _partial_aggregate(df.select(*map(hash_column, df.schema)), build_partial_aggs),
        build_final_aggs,
    )


def approximate_summary(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return summary statistics of finite values, with quartiles within 0.1% rank error."""

    def build_partial_aggs(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        return {
            "n": count(value),
            "mean": overflow_safe_agg(value, lambda scale: avg(value / scale)),
            "deviation": overflow_safe_agg(
                value, lambda scale: stddev_pop(value / scale)
            ),
            "low": F.min(value),
            "high": F.max(value),
            "sketch": kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE),
        }

    finite_values = df.select(*(finite_or_null(name).alias(name) for name in col_names))
    partials = _partial_aggregate(finite_values, build_partial_aggs).unpivot(
        [], col_names, "column_name", "part"
    )
    n = col("n")
    column_window = Window.partitionBy("column_name")
    grand_mean = F.sum(col("share") * col("mean")).over(column_window)

    def compute_stddev(scale: float) -> Column:
        within = col("deviation") / scale
        between = (col("mean") - col("grand_mean")) / scale
        sum_of_squares = when(
            F.min("low") < F.max("high"), F.sum(n * (within**2 + between**2))
        )
        return sqrt(try_divide(sum_of_squares.otherwise(0.0), F.sum(n) - 1))

    merged_sketch = kll_merge_agg_double("sketch")
    summary = (
        partials.select("column_name", "part.*")
        .filter(n > 0)
        .withColumn("share", n / F.sum(n).over(column_window))
        .withColumn("grand_mean", grand_mean)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("value_count"),
            F.max("grand_mean").alias("mean"),
            overflow_safe_agg(greatest(-col("low"), "high"), compute_stddev).alias(
                "stddev"
            ),
            F.min("low").alias("min_value"),
            *(
                kll_sketch_get_quantile_double(merged_sketch, lit(probability)).alias(
                    name
                )
                for name, probability in QUARTILES.items()
            ),
            F.max("high").alias("max_value"),
        )
    )
    return reindex_by_column_name(summary, col_names, zeros=["value_count"])


def _partial_aggregate(df: DataFrame, aggregator: ColumnAggregator) -> DataFrame:
    """Return one row per group of partitions, with a struct of partial aggregates per column."""
    merge_group = (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
    structs = (
        struct(*_named(aggregator(field))).alias(field.name) for field in df.schema
    )
    return df.groupBy(merge_group).agg(*structs).drop("_merge_group")


def _named(columns: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]
