"""Column expressions for missing values, finiteness checks and exact means.

These are applied to every column of wide tables, so each is built from a single SQL expression
rather than from many calls into the JVM.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, expr, lit, try_divide, when
from pyspark.sql.types import DoubleType, FloatType, StructField

# Squaring overflows above about 1e154. Values beyond OVERFLOW_THRESHOLD are first divided by
# OVERFLOW_SCALE, a power of two, so no precision is lost.
OVERFLOW_THRESHOLD = 1e140
OVERFLOW_SCALE = 2.0**560


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name. Unlike in ``col``, dots do not select nested fields."""
    return expr(quoted(name))


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point, and so can hold NaN and infinities."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_finite(name: str) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null."""
    return expr(_is_finite_sql(name))


def finite_or_null(name: str) -> Column:
    """Return the value as a double if it is finite, else null."""
    return expr(f"IF({_is_finite_sql(name)}, double({quoted(name)}), NULL)")


def is_positive_or_nan(name: str) -> Column:
    """Return whether the value is positive or NaN, which SQL orders above zero; false for null.

    NaN is checked explicitly because Parquet statistics omit it: a pushed-down ``> 0`` would skip a
    row group containing only NaN, zeros and negative values such as refunds.
    """
    identifier = quoted(name)
    return expr(
        f"{identifier} IS NOT NULL AND ({identifier} > 0 OR isnan({identifier}))"
    )


def is_missing(field: StructField) -> Column:
    """Return whether the value is null or NaN."""
    return expr(_is_missing_sql(field))


def any_missing(df: DataFrame, names: Iterable[str]) -> Column:
    """Return whether any of the named columns of ``df`` is null or NaN."""
    return expr(" OR ".join(_is_missing_sql(df.schema[name]) for name in names))


def to_hundredths(name: str) -> Column:
    """Convert a two-decimal value to integer hundredths, so sums are exact in any order."""
    return expr(f"bigint(rint({quoted(name)} * 100))")


def exact_mean(total_hundredths: Column, count: Column) -> Column:
    """Compute the mean from a sum in hundredths; null if ``count`` is zero."""
    return try_divide(total_hundredths, count * 100)


def rounded_mean(total_hundredths: Column, count: Column) -> Column:
    """Compute the mean, rounded half-even to one decimal. Decimal division keeps ties exact."""
    return bround(exact_mean(total_hundredths.cast("decimal(19,0)"), count), 1).cast(
        "double"
    )


def overflow_safe_agg(value: Column, agg_fn: Callable[[float], Column]) -> Column:
    """Evaluate ``agg_fn(scale)``, a mean or deviation of ``value``, scaling to avoid overflow."""
    may_overflow = F.max(F.abs(value)) > OVERFLOW_THRESHOLD
    return when(may_overflow, agg_fn(OVERFLOW_SCALE) * OVERFLOW_SCALE).otherwise(
        agg_fn(1.0)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def _is_finite_sql(name: str) -> str:
    return f"abs(double({quoted(name)})) < double('inf')"


def _is_missing_sql(field: StructField) -> str:
    ident = quoted(field.name)
    return (
        f"{ident} IS NULL OR isnan({ident})"
        if is_floating(field)
        else f"{ident} IS NULL"
    )
