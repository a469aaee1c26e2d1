"""Validation and cleaning expressions for prices, which may be null, NaN, infinite, zero or negative."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnan, log2, when


def is_finite(price_col: str) -> Column:
    """Check whether the price is finite, propagating null. Spark sorts NaN above infinity, so the range excludes it."""
    return (col(price_col) > -math.inf) & (col(price_col) < math.inf)


def is_usable(price_col: str) -> Column:
    """Check whether the price is finite and positive. Written as a range to allow Parquet predicate pushdown."""
    return (col(price_col) > 0) & (col(price_col) < math.inf)


def finite_or_null(price_col: str) -> Column:
    """Return the price if it is finite, otherwise null so that aggregates skip it."""
    return when(is_finite(price_col), col(price_col))


def usable_or_null(price_col: str) -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return when(is_usable(price_col), col(price_col))


def nan_to_null(price_col: str) -> Column:
    """Replace NaN with null, preserving the data type."""
    return when(~isnan(price_col), col(price_col))


def spread(high_col: str = "maximum", low_col: str = "minimum") -> Column:
    """Return the high price minus the low price, or null if either is null."""
    return col(high_col) - col(low_col)


def round_for_ranking(value_col: str) -> Column:
    """Round to six decimals so that floating-point summation order does not affect ranking."""
    return F.round(value_col, 6)


def magnitude_bucket(price_col: str) -> Column:
    """Return the logarithmic bucket of a positive price. Each bucket spans a factor of 256.

    Up to two million 32-bit prices in one bucket sum exactly in a double, so any one of them can be subtracted from
    the total without rounding error. Summing across buckets would lose small prices to rounding next to a huge one.
    """
    return floor(log2(price_col) / 8).alias("band")
