"""Per-group ranking and quantiles that scale to groups of any size.

A plain window function sorts each group in a single task. These operators either range-partition groups across
tasks or reduce them before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tabulark.operators.joins import broadcast_if_small, join_null_safe
from tabulark.workspace import checkpoint

_MIN_RANGE_ROWS, _MAX_RANGE_ROWS = 50_000, 400_000


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` so that each partition fits in task memory. Scans ``df`` three times.

    Grouping by these keys or a superset then needs no further shuffle. Use this for groups of only a few rows,
    where map-side aggregation would just spill to disk.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, row_count // _MIN_RANGE_ROWS),
        math.ceil(row_count / _MAX_RANGE_ROWS),
    )
    return df.repartitionByRange(num_partitions, *keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, with their rank in ``place``. Spark applies the limit before the shuffle."""
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_gap_to_best(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the difference between the group maximum and ``value_col``. Scans ``df`` twice."""
    max_df = df.groupBy(*keys).agg(F.max(value_col).alias("_best"))
    return (
        join_null_safe(df, max_df, keys)
        .withColumn(output_col, col("_best") - col(value_col))
        .drop("_best")
    )


def mode_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value in each group, breaking ties by smallest value."""
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg((-count("*")).alias("_rarity"))
    )
    return counts_df.groupBy(*keys).agg(
        F.min(struct("_rarity", value_col))[value_col].alias(value_col)
    )


def with_ordinal(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``ordinal``, the zero-based row number within the group, and ``group_size``. ``order_by`` must not tie."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    ranges_df = indexed_df.groupBy(*keys, "_range").agg(
        count("*").alias("_span"), F.min("_row").alias("_first")
    )
    joined_df = join_null_safe(
        indexed_df,
        broadcast_if_small(_with_range_offsets(ranges_df, keys)),
        [*keys, "_range"],
    )
    ordinal = col("_offset") + col("_row") - col("_first")
    return joined_df.select(*df.columns, ordinal.alias("ordinal"), "group_size")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, with one column per entry in ``probabilities``.

    Quantiles are interpolated at index ``p * (n - 1)``. Distinct values are counted and range-partitioned, and the
    partition totals identify which partitions contain a target rank. Only those are sorted. Groups with no non-null
    values are omitted.
    """
    indexes = {name: (col("group_size") - 1) * p for name, p in probabilities.items()}
    target_ranks = array(
        *[round_fn(index) for index in indexes.values() for round_fn in (floor, ceil)]
    )
    contains_target_rank = exists(
        target_ranks, lambda rank: (rank - col("_offset")).between(0, col("_span") - 1)
    )
    ranked_df = _ranked_values(df, keys, value_col, contains_target_rank)

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            when((col("_end") - rank).between(1, col("_count")), col("_value"))
        )

    def interpolate(index: Column) -> Column:
        lower = get_value_at_rank(floor(index))
        upper = get_value_at_rank(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return ranked_df.groupBy(*keys).agg(
        *[interpolate(index).alias(name) for name, index in indexes.items()]
    )


def equal_frequency_edges(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_bins: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Return one ``edge`` row per ``step`` from 1 to ``num_bins - 1``: the exact quantile at ``step / num_bins``.

    Each distinct value is assigned to the steps whose quantile index is less than one rank from its own ranks.
    Each row counts once unless ``weight_col`` provides a frequency weight.
    """
    max_rank_sql = "greatest(group_size - 1, 1)"
    first_step = expr(
        f"greatest(_end - _count - 1, 0) * {num_bins} div {max_rank_sql} + 1"
    )
    last_step = expr(
        f"least((_end * {num_bins} - 1) div {max_rank_sql}, {num_bins - 1})"
    )
    boundary_df = _ranked_values(df, keys, value_col, lit(True), weight_col).filter(
        first_step <= last_step
    )
    boundary_df = boundary_df.withColumn(
        "step", explode(sequence(first_step, last_step))
    )
    lower, upper = F.min("_value"), F.max("_value")
    fraction = F.max(col("step") * (col("group_size") - 1) % num_bins) / num_bins
    return boundary_df.groupBy(*keys, "step").agg(
        (lower + (upper - lower) * fraction).alias("edge")
    )


def _ranked_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    range_filter: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Return the distinct values in ranges matching ``range_filter``, with ``_count`` and cumulative count ``_end``."""
    values_df = df.withColumn("_value", col(value_col).cast("double")).filter(
        col("_value").isNotNull()
    )
    counts_df = values_df.groupBy(*keys, "_value").agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("_count")
    )
    counts_df = checkpoint(
        counts_df.repartitionByRange(*keys, "_value").withColumn(
            "_range", spark_partition_id()
        )
    )
    ranges_df = _with_range_offsets(
        counts_df.groupBy(*keys, "_range").agg(F.sum("_count").alias("_span")), keys
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filtered_df = join_null_safe(
        counts_df, broadcast_if_small(ranges_df.filter(range_filter)), [*keys, "_range"]
    )
    return filtered_df.withColumn(
        "_end", col("_offset") + F.sum("_count").over(cumulative_window)
    )


def _with_range_offsets(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and ``_offset``, the size of earlier ranges. Each group has at most one row per partition."""
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_span").over(group_window.orderBy("_range")) - col("_span")
    return ranges_df.withColumns(
        {"_offset": offset, "group_size": F.sum("_span").over(group_window)}
    )
