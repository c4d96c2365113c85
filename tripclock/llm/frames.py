"""DataFrame utilities shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, shiftrightunsigned, xxhash64

from tripclock.functions.numbers import column
from tripclock.session import new_workspace_path

BROADCAST_ROWS = 100_000
SALTS = 4096


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def skew_safe_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup`` table with one row per key, handling key skew.

    A small lookup table is broadcast. Otherwise ``df`` is salted, and each lookup row is replicated
    only to the salts where its key occurs, which spreads hot keys at no extra cost for rare ones.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, "left")
    salt_col = unique_column_name(df, "salt")
    hashable_cols = [column(name) for name, dtype in df.dtypes if "map<" not in dtype]
    salted = df.withColumn(salt_col, pmod(xxhash64(*hashable_cols), lit(SALTS)))
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def bounded_sample(df: DataFrame, identity: Column, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ``identity`` hashes, regardless of partitioning.

    The table is first filtered to about twice ``size`` rows to keep the final sort small.
    """
    row_hash = shiftrightunsigned(xxhash64(identity), 1)
    fraction = min(1.0, (2 * size + 64) / max(df.count(), 1))
    return df.filter(row_hash <= fraction * 2.0**63).orderBy(row_hash).limit(size)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage. Unlike a checkpoint, allows column pruning."""
    path = new_workspace_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
