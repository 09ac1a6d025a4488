"""Helpers for treating a set of numeric columns as a feature vector."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def point(columns: Sequence[str]) -> Column:
    """Assemble the columns into an array of doubles."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def dot(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return expr(
        _balanced_sum_sql(
            [
                f"`{name}` * {weight}D"
                for name, weight in zip(columns, weights, strict=True)
            ]
        )
    )


def squared_distance(columns: Sequence[str], center: Sequence[float]) -> Column:
    return expr(
        _balanced_sum_sql(
            [
                f"pow(`{name}` - {value}D, 2)"
                for name, value in zip(columns, center, strict=True)
            ]
        )
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a batch of vectors to a NumPy matrix with one row per vector. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree, keeping the expression shallow even with many columns."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
