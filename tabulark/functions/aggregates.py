"""Aggregate functions that are well defined on constant and empty columns.

Merging partial moments introduces floating-point error where the variance should be zero, so these functions detect
constant columns by comparing the minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    skewness,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)


def varies(value: Column, tolerance: float = 0.0) -> Column:
    """Check whether the values differ by more than a relative tolerance. Returns null if there are no values."""
    return F.max(value) - F.min(value) > tolerance * F.abs(F.max(value))


def bounded_mean(value: Column | str) -> Column:
    """Compute the mean, clamped to [min, max] to guard against rounding error."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def sample_stddev(value: Column) -> Column:
    return when(varies(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def population_stddev(value: Column) -> Column:
    return when(varies(value), stddev_pop(value)).when(count(value) > 0, 0.0)


def sample_skewness(value: Column) -> Column:
    """Compute bias-adjusted skewness. Returns null for fewer than three values, otherwise 0 for a constant column."""
    n = count(value).cast("double")
    adjusted = skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2)
    return when(n > 2, when(varies(value), adjusted).otherwise(0.0))


def pearson_correlation(x: Column, y: Column, tolerance: float = 0.0) -> Column:
    """Compute the correlation over rows where both values are non-null, or null if either is constant on those rows."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        varies(x, tolerance) & varies(y, tolerance),
        greatest(lit(-1.0), least(lit(1.0), corr)),
    )
