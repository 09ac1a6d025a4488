"""DataFrame utilities shared by the LLM operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)

from tabulark.operators.joins import estimate_size_bytes, join_null_safe
from tabulark.sources.tables import create_literal_table
from tabulark.workspace import checkpoint

_MIN_SPLIT_BYTES = 4 << 20


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_column`` value for each id.

    Only the id column is shuffled unless there are duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(id_column)
        .agg(max_by(struct("*"), struct(order_column)).alias("row"))
        .select("row.*")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for Spark to split. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def choose_partition_count(
    df: DataFrame, num_groups: int, groups_per_task: int = 8
) -> int:
    """Choose a partition count for expensive per-group work: enough to use all cores, growing with ``num_groups``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(2 * num_groups, 2 * cores), num_groups // groups_per_task)


def content_hash(value: Column | str) -> Column:
    """Return the first 16 bytes of the SHA-256 digest, for use in place of the text in equality comparisons."""
    return unhex(substring(sha2(value, 256), 1, 32))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside higher-order array functions, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to an aggregate grouped by that key.

    AQE only splits a skewed join when both sides come directly from a shuffle, so the aggregate is checkpointed first.
    """
    return df.join(checkpoint(agg_df), key, how)


def with_cumulative_offset(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of the non-negative ``weight_column`` within each group.

    To scale to groups of any size, rows are range-partitioned and each partition is summed independently. Only a
    partition's last group can continue into the next, so one row per partition is enough to compute the carry-over.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum_df = checkpoint(
        partitioned_df.withColumn("_end", F.sum(weight_column).over(window))
    )

    sort_key = struct(*keys, "_end")
    boundaries = (
        cumsum_df.groupBy("_range").agg(F.min(sort_key), F.max(sort_key)).collect()
    )
    totals, carry_rows = Counter(), []
    for partition_id, first, last in sorted(
        boundaries, key=lambda boundary: boundary[0]
    ):
        carry_rows.append((*first[:-1], partition_id, totals[first[:-1]]))
        totals[last[:-1]] += last[-1]
    schema = cumsum_df.select(
        *keys, "_range", col("_end").alias("_carried")
    ).schema.toDDL()
    carry_df = broadcast(create_literal_table(df.sparkSession, carry_rows, schema))
    offset = coalesce("_carried", lit(0)) + col("_end") - col(weight_column)
    return join_null_safe(cumsum_df, carry_df, [*keys, "_range"], "left").select(
        *df.columns, offset.alias("offset")
    )
