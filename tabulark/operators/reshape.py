"""Pivot, unpivot and union helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when
from pyspark.sql.types import NumericType


def pivot_means(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per pivot value, holding the mean or ``fill`` if there are no values.

    Uses conditional aggregation, which needs one shuffle where ``pivot`` needs two.
    """
    means = {
        name: avg(when(col(pivot_col) == name, col(value_col))) for name in pivot_values
    }
    return df.groupBy(*keys).agg(
        *[coalesce(mean, lit(fill)).alias(name) for name, mean in means.items()]
    )


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    variable_col: str = "column_name",
) -> DataFrame:
    """Unpivot numeric columns to long format, with the column name in ``variable_col`` and a double ``value``."""
    doubles_df = df.select(*keys, *[col(column).cast("double") for column in columns])
    return doubles_df.unpivot(list(keys), list(columns), variable_col, "value")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_numeric_columns(
    df: DataFrame, without: Sequence[str] = (), containing: str = ""
) -> list[str]:
    """Return numeric column names in schema order, filtered by the substring ``containing``, excluding ``without``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if containing in name and name not in without]
