"""Exploratory data analysis: summary statistics and chart data over the full silver table."""

import logging
from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tripclock.functions.numbers import is_finite
from tripclock.operators.cleaning import (
    clean_trips,
    has_plausible_distance,
    imputed_trips,
    is_clean,
)
from tripclock.operators.distributions import (
    DurationDistribution,
    is_high_outlier,
    is_low_outlier,
    column_boxplot_stats,
    bin_by_distance_and_duration,
    duration_boxplot_stats,
)
from tripclock.operators.moments import pairwise_correlations
from tripclock.operators.profiling import approximate_summary
from tripclock.operators.quantiles import exact_summary, rank_columns, summarise_ranked
from tripclock.operators.reports import count_anomalies
from tripclock.operators.sampling import sample_trips
from tripclock.plans.shared_sql import (
    CLEAN_TRIPS_SQL,
    IMPUTED_TRIPS_SQL,
    IS_CLEAN_SQL,
    unpivot_sql,
    column_names_sql,
)
from tripclock.plans.silver import SUMMARY_COLUMNS
from tripclock.schemas import DURATION, require_columns
from tripclock.session import new_workspace_path, run_concurrently
from tripclock.sources.inputs import read_raw_trips
from tripclock.sources.tables import Table, read_table, replace_tables

log = logging.getLogger(__name__)

EXPLORED = ("trip_distance", DURATION, "passenger_count", "fare_amount", "pickuphour")
RULED = (DURATION, "fare_amount", "trip_distance")
_FENCES = ("fence_low", "fence_high")


def explore_silver(spark: SparkSession, silver_path: str, report_path: str) -> dict:
    """Write summary statistics and one table per chart for the valid silver rows.

    Valid rows pass the cleaning rules and have a finite, positive passenger count. Returns the
    number of rows filtered out, with a breakdown by production rule.
    """
    silver_df = read_table(spark, silver_path)
    require_columns(silver_df, silver_path, numbers=EXPLORED)
    is_valid = is_clean() & is_finite("passenger_count") & (col("passenger_count") > 0)
    valid_df = silver_df.filter(is_valid)

    def build_summary_tables() -> dict[str, DataFrame]:
        ranked_df = rank_columns(valid_df, RULED)
        boxplot_df = ranked_df.filter(
            col("column_name").isin(DURATION, "trip_distance")
        )
        return {
            "summary": summarise_ranked(ranked_df, RULED),
            "boxes": column_boxplot_stats(boxplot_df),
        }

    def build_duration_tables() -> dict[str, DataFrame]:
        distribution = DurationDistribution(valid_df, by="pickuphour")
        return {
            "duration_histogram": distribution.histogram(),
            "duration_density": distribution.density(),
            "duration_box_by_hour": distribution.boxes(),
        }

    builders = (
        build_summary_tables,
        build_duration_tables,
        lambda: {"distance_duration_grid": bin_by_distance_and_duration(valid_df)},
        lambda: {"correlations": pairwise_correlations(valid_df, EXPLORED)},
        lambda: {"anomalies": count_anomalies(silver_df, is_valid)},
    )

    def write_tables(builder: Callable[[], dict[str, DataFrame]]) -> None:
        replace_tables(
            spark, {f"{report_path}/{name}": df for name, df in builder().items()}
        )

    run_concurrently(spark, write_tables, builders)
    anomaly_counts = read_table(spark, f"{report_path}/anomalies").first().asDict()
    log.info("Anomalies in silver: %s", anomaly_counts)
    return anomaly_counts


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the imputed silver table and return duration, fare and distance statistics."""
    workspace = new_workspace_path(spark)
    silver_path = f"{workspace}/silver"
    report_path = f"{workspace}/report"
    Table(spark, silver_path).replace(
        imputed_trips(read_raw_trips(spark, data_dir)).select(*EXPLORED)
    )
    explore_silver(spark, silver_path, report_path)
    return read_table(spark, f"{report_path}/summary").drop("left_out")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the model's features and label over the clean trips."""
    return exact_summary(clean_trips(read_raw_trips(spark, data_dir)), SUMMARY_COLUMNS)


def summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the clean trips in one scan, with approximate quartiles."""
    clean_df = clean_trips(read_raw_trips(spark, data_dir))
    return approximate_summary(clean_df, (*SUMMARY_COLUMNS, "fare_amount"))


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 50% random sample of the clean trips for ad hoc analysis."""
    return sample_trips(clean_trips(read_raw_trips(spark, data_dir))).select(
        "trip_id",
        "trip_distance",
        "passenger_count",
        "fare_amount",
        DURATION,
        "pickuphour",
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips in 50 equal-width duration bins."""
    return DurationDistribution(
        clean_trips(read_raw_trips(spark, data_dir))
    ).histogram()


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of clean trip durations at 200 points."""
    return DurationDistribution(clean_trips(read_raw_trips(spark, data_dir))).density()


def distance_duration_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips in 2D bins of one mile by five minutes."""
    return bin_by_distance_and_duration(clean_trips(read_raw_trips(spark, data_dir)))


def duration_box_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration quartiles, whiskers and outlier counts per pickup hour."""
    return duration_boxplot_stats(
        clean_trips(read_raw_trips(spark, data_dir)), "pickuphour"
    ).drop(*_FENCES)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration quartiles, whiskers and outlier counts over all clean trips."""
    return duration_boxplot_stats(clean_trips(read_raw_trips(spark, data_dir))).drop(
        *_FENCES
    )


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with a distance outside the IQR fences and log the box plot statistics."""
    clean_df = clean_trips(read_raw_trips(spark, data_dir))
    stats = column_boxplot_stats(rank_columns(clean_df, ["trip_distance"])).first()
    log.info("Distances: %s", stats)
    # Use literals for the fences to enable predicate pushdown to the Parquet scan.
    low, high = (
        lit(stats[fence] if stats else None).cast("double") for fence in _FENCES
    )
    distance = col("trip_distance")
    is_outlier = is_low_outlier(distance, low) | is_high_outlier(distance, high)
    return clean_df.filter(is_finite("trip_distance") & is_outlier).select(
        "trip_id",
        distance,
        DURATION,
        when(distance < low, "low").otherwise("high").alias("side"),
        low.alias("fence_low"),
        high.alias("fence_high"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations of distance, duration, passenger count, fare and pickup hour.

    Trips with implausible distances are excluded.
    """
    trips_df = clean_trips(read_raw_trips(spark, data_dir)).filter(
        has_plausible_distance()
    )
    return pairwise_correlations(trips_df, EXPLORED)


def _summary_sql(source: str, names: tuple[str, ...]) -> str:
    return f"""
    SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS stddev,
        min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, max(v) AS max_value,
        count(cells.column_name) - count(v) AS left_out
    FROM {column_names_sql(names)}
    LEFT JOIN {unpivot_sql(source, names)} AS cells USING (column_name)
    GROUP BY column_name"""


def _outlier_fences_sql(column: str, group_by: str) -> str:
    return f"""(
    WITH trips AS (SELECT *, {group_by} AS box FROM {CLEAN_TRIPS_SQL} WHERE isfinite({column})),
    boxes AS (
        SELECT box, quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.5) AS median,
            quantile_cont({column}, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
        FROM trips GROUP BY box)
    SELECT *, CASE WHEN {column} < fence_low - 1e-9 THEN 'low'
                   WHEN {column} > fence_high + 1e-9 THEN 'high' END AS side
    FROM trips JOIN boxes USING (box))"""


_BOX_COLUMNS = """count(*) AS trips, q1, median, q3,
    min(duration_minutes) FILTER (side IS NULL) AS whisker_low,
    max(duration_minutes) FILTER (side IS NULL) AS whisker_high,
    count(*) FILTER (side = 'low') AS outliers_low,
    count(*) FILTER (side = 'high') AS outliers_high"""

SUMMARY_STATS_SQL = _summary_sql(CLEAN_TRIPS_SQL, SUMMARY_COLUMNS)

_EXPLORED_TRIPS = (
    f"{IMPUTED_TRIPS_SQL} WHERE {IS_CLEAN_SQL} AND isfinite(passenger_count)"
)
EDA_REPORT_SQL = (
    f"SELECT * EXCLUDE (left_out) FROM ({_summary_sql(_EXPLORED_TRIPS, RULED)})"
)

DURATION_HISTOGRAM_SQL = f"""
WITH durations AS (SELECT round(duration_minutes * 100)::BIGINT AS d FROM {CLEAN_TRIPS_SQL}),
span AS (
    SELECT min(d) - 50 * (min(d) = max(d))::INTEGER AS low,
        max(d) + 50 * (min(d) = max(d))::INTEGER AS high
    FROM durations HAVING count(*) > 0),
bins AS (
    SELECT bin, low * 50 + bin * (high - low) AS starts, starts + high - low AS ends
    FROM (SELECT *, unnest(range(50)) AS bin FROM span))
SELECT bin::INTEGER AS bin, starts / 5000 AS bin_start, ends / 5000 AS bin_end, count(d) AS trips
FROM bins LEFT JOIN durations ON d * 50 >= starts AND d * 50 < ends + (bin = 49)::INTEGER
GROUP BY bin, starts, ends
"""

DURATION_DENSITY_SQL = f"""
WITH durations AS (SELECT duration_minutes AS d FROM {CLEAN_TRIPS_SQL}),
shape AS (
    SELECT min(d) AS low, max(d) AS high, stddev_samp(d) * pow(count(*), -0.2) AS h
    FROM durations HAVING min(d) < max(d)),
points AS (
    SELECT point, h, low + point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM shape)),
curve AS (
    SELECT *, (SELECT avg(exp(-0.5 * pow((x - d) / h, 2))) FROM durations)
        / (h * sqrt(2 * pi())) AS y
    FROM points)
SELECT point::INTEGER AS point, x AS duration_minutes,
    CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density
FROM curve
"""

DISTANCE_DURATION_GRID_SQL = f"""
SELECT floor(trip_distance) AS distance_from,
    (floor(duration_minutes / 5) * 5)::INTEGER AS duration_from, count(*) AS trips
FROM {CLEAN_TRIPS_SQL} WHERE isfinite(trip_distance) GROUP BY 1, 2
"""

DURATION_BOX_BY_HOUR_SQL = f"""
SELECT pickuphour, {_BOX_COLUMNS} FROM {_outlier_fences_sql(DURATION, "pickuphour")} GROUP BY ALL
"""

DURATION_OUTLIERS_SQL = (
    f"SELECT {_BOX_COLUMNS} FROM {_outlier_fences_sql(DURATION, '0')} GROUP BY ALL"
)

DISTANCE_OUTLIERS_SQL = f"""
SELECT trip_id, trip_distance, duration_minutes, side, fence_low, fence_high
FROM {_outlier_fences_sql("trip_distance", "0")} WHERE side IS NOT NULL
"""

CORRELATION_MATRIX_SQL = (
    f"WITH trips AS (SELECT * FROM {CLEAN_TRIPS_SQL} WHERE coalesce(trip_distance <= 200, false))"
) + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM trips WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a, b in product(EXPLORED, repeat=2)
)
