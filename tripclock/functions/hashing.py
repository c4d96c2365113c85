"""Repeatable draws from a key: the same on every run, partitioning and cluster."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_DOUBLE_PRECISION_BITS = 53


def percent_bucket(key: str) -> Column:
    """0 to 99, from the first 8 hex digits of the MD5 of the key's text.

    MD5 is there in every SQL engine, so others can tell which side of a split a trip is on.
    """
    digits = substring(md5(col(key).cast("string")), 1, 8)
    return (conv(digits, 16, 10).cast("long") % 100).cast("int")


def uniform_hash(key: str, seed: int) -> Column:
    """A number in [0, 1) that is evenly spread over keys and unrelated to their bucket."""
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _DOUBLE_PRECISION_BITS)
    return bits / float(2**_DOUBLE_PRECISION_BITS)
