"""Row-wise arithmetic and label encoding expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    greatest,
    lit,
    log,
    try_divide,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, lit(True))


def row_mean(values: Sequence[Column]) -> Column:
    """Compute the mean across columns, ignoring nulls."""
    total = sum(coalesce(value, lit(0.0)) for value in values)
    return try_divide(total, sum(value.isNotNull().cast("int") for value in values))


def log_or_zero(value: Column) -> Column:
    """Compute the natural logarithm, returning 0 for zero and null for negative values."""
    return when(value == 0, 0.0).otherwise(log(value))


def log_with_floor(value: Column, floor: float) -> Column:
    """Compute the natural logarithm after replacing non-positive values with ``floor``."""
    return log(when(value <= 0, floor).otherwise(value))


def cube(value: Column) -> Column:
    return F.pow(value, 3)


def is_close(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two numbers are equal within a relative tolerance. A null matches only another null."""
    within_tolerance = F.abs(left - right) <= tolerance * greatest(
        F.abs(left), F.abs(right)
    )
    return coalesce(within_tolerance, left.eqNullSafe(right))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def encode_label(value: Column, labels: Sequence, other: int | None = None) -> Column:
    """Return the zero-based index of the value in ``labels``, or ``other`` for unknown and null values."""
    if not labels:
        return lit(other).cast("int")
    position = array_position(lit(list(labels)), value)
    return when(position > 0, position - 1).otherwise(other).cast("int")
