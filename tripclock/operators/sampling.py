"""Earliest-N selection, deterministic sampling, stratified sampling and time-based splits."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    rand,
    row_number,
    sqrt,
    struct,
)

from tripclock.functions.hashing import uniform_hash
from tripclock.functions.numbers import column, integer_divide
from tripclock.functions.times import epoch_seconds, timestamp_literal
from tripclock.operators.ranking import running_totals
from tripclock.schemas import DURATION, PICKUP
from tripclock.session import reliable_checkpoint

SEED = 42
# Maximum number of candidate rows for a single-task top-k.
MAX_TOP_CANDIDATES = 1_000_000
# A stratum gets too few candidates with probability below e ** -SHORTFALL_EXPONENT.
SHORTFALL_EXPONENT = 30.0

# Maps a cumulative row count to a cumulative sample quota, with the strata in ascending order.
SampleAllocator = Callable[[Column], Column]

_SECONDS_PER_HOUR = 3600


def sample_trips(
    trips: DataFrame, fraction: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Sample each ``trip_id`` with probability ``fraction``, keeping all rows of sampled trips."""
    return trips.filter(uniform_hash("trip_id", seed) < fraction)


def earliest_trips(silver: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` trips ordered by pickup time, id, duration and payment type.

    A standard top-k sends ``limit`` rows from every task to a single task. Counting trips per hour
    first gives a cutoff time, so later trips are never sorted or shuffled. If too many candidates
    remain, trips are grouped by sort key and each group is allocated a quota in sort order.
    """
    hour = floor(epoch_seconds(PICKUP) / _SECONDS_PER_HOUR).alias("hour")
    candidate_count = cutoff = 0
    # Every returned hour has at least one trip, so the first `limit` hours always suffice.
    for epoch_hour, trip_count in (
        silver.groupBy(hour).count().orderBy("hour").take(limit)
    ):
        candidate_count = candidate_count + trip_count
        cutoff = (epoch_hour + 1) * _SECONDS_PER_HOUR
        if candidate_count >= limit:
            break
    candidates = silver.filter(
        col(PICKUP) < timestamp_literal(cutoff, silver.schema[PICKUP].dataType)
    )
    if candidate_count <= limit:
        return candidates
    payment_type = col("payment_type")
    order_cols = [PICKUP, "trip_id", DURATION, payment_type.isNull(), payment_type]
    if candidate_count <= MAX_TOP_CANDIDATES:
        return candidates.orderBy(*order_cols).limit(limit)
    return _sample_strata(
        candidates,
        struct(*order_cols),
        lambda cumulative_count: least(cumulative_count, lit(limit)),
        SEED,
    )


def sample_by_strata(
    df: DataFrame, strata_cols: Sequence[str], sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return a stratified sample of exactly ``sample_size`` rows, or all rows if there are fewer.

    Allocation is proportional to within one row per stratum. Rounding the cumulative quota rather
    than each stratum's quota makes the quotas sum exactly to the sample size.
    """

    def allocate_proportionally(cumulative_count: Column) -> Column:
        scaled = cumulative_count.cast("decimal(19,0)") * least(
            lit(sample_size), "n_total"
        )
        return integer_divide(scaled, col("n_total"))

    return _sample_strata(df, struct(*strata_cols), allocate_proportionally, seed)


def _sample_strata(
    df: DataFrame, stratum: Column, allocator: SampleAllocator, seed: int
) -> DataFrame:
    """Randomly sample each stratum's quota of rows.

    To avoid sorting entire strata, the scan keeps only rows whose random key is below an acceptance
    threshold (Meng, 2013), so little more than the result is shuffled. If a stratum falls short of
    its quota, sampling is retried with a wider margin.
    """
    stratified = df.withColumn("_stratum", stratum)
    quotas = reliable_checkpoint(_compute_quotas(stratified, allocator))
    total_quota = quotas.agg(F.sum("_places")).first()[0] or 0
    stratum_window = Window.partitionBy("_stratum").orderBy("_draw")
    margin = SHORTFALL_EXPONENT
    while True:
        oversample_size = (
            col("_places") + margin + sqrt(col("_places") * 2 * margin + margin**2)
        )
        sample = reliable_checkpoint(
            stratified.withColumn("_draw", rand(seed))
            .join(broadcast(quotas), "_stratum")
            .filter(col("_draw") < oversample_size / col("_size"))
            .withColumn("_place", row_number().over(stratum_window))
            .filter(col("_place") <= col("_places"))
            .select(*map(column, df.columns))
        )
        if sample.count() == total_quota:
            return sample
        margin *= 10


def _compute_quotas(stratified: DataFrame, allocator: SampleAllocator) -> DataFrame:
    """Return the size and quota of each stratum with a positive quota.

    The number of result rows is therefore bounded by the total sample size.
    """
    stratum_sizes = stratified.groupBy("_stratum").agg(count("*").alias("n"))
    quota = allocator(col("n_through")) - allocator(col("n_through") - col("n"))
    return (
        running_totals(stratum_sizes, [], "_stratum", ["n"])
        .select("_stratum", col("n").alias("_size"), quota.alias("_places"))
        .filter(col("_places") > 0)
    )


def split_at_time_midpoint(df: DataFrame, time_col: str) -> list[DataFrame]:
    """Split into rows at or before the midpoint of ``time_col``'s range and rows after it.

    ``time_col`` must not contain nulls.
    """
    min_time = F.min(time_col)
    max_time = F.max(time_col)
    midpoint_str = df.agg(
        (min_time + (max_time - min_time) / 2).cast("string")
    ).first()[0]
    midpoint = lit(midpoint_str).cast(df.schema[time_col].dataType)
    return [df.filter(col(time_col) <= midpoint), df.filter(col(time_col) > midpoint)]
