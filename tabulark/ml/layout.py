"""Partitioning for iterative training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

_MIN_TASK_ROWS = 4_000
_MAX_TASK_ROWS = 500_000


def repartition_deterministically(
    df: DataFrame, key: Column | str, rows: int, row_cost: float = 1.0, cores: int = 1
) -> DataFrame:
    """Repartition and sort by ``key`` alone, so that a seed gives the same model regardless of input order.

    Every task adds a few milliseconds of overhead to each of many passes, so the partition count grows with the square
    root of the row count ``rows`` until partitions reach their maximum size. ``row_cost`` is the per-row cost relative
    to that overhead (1 for MLlib).

    Tasks in excess of ``cores`` run in waves, which add overhead but no parallelism. With multiple cores, use only as
    many waves as the row count requires, and occupy every core in each wave.
    """
    min_partitions = math.ceil(rows / _MAX_TASK_ROWS)
    num_partitions = max(
        2, math.ceil(2 * math.sqrt(rows * row_cost / _MIN_TASK_ROWS)), min_partitions
    )
    if num_partitions > cores > 1:
        num_partitions = cores * math.ceil(min_partitions / cores)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
