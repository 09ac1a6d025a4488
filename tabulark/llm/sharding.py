"""Bin-pack indivisible groups of rows into shards using best-fit decreasing.

Groups of equal size are interchangeable, so packing only needs a histogram of group sizes. Spark computes the
histogram, the driver builds a plan from it, and each group is matched to its shard by size and ordinal. Sizes are
rounded up to 12 significant bits, which caps the histogram at 110,000 rows and wastes less than 0.05% of a shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, struct

from tabulark.llm.balanced_tree import insert, pop_ceiling
from tabulark.operators.joins import broadcast_if_small, join_null_safe
from tabulark.operators.ranking import with_ordinal
from tabulark.sources.tables import create_literal_table
from tabulark.workspace import checkpoint

SIZE_BITS = 12

Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """Assignment to ``shard`` of the groups of a given ``size`` whose ordinals are in ``[first, end)``."""

    size: int
    first: int
    end: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Assign groups, given as (size, count) pairs, largest first to the fullest shard with enough free capacity.

    That shard remains the best fit until it runs out of space, so a run of equal-sized groups is assigned in one step.
    A group larger than ``capacity`` gets its own shard.
    """
    placements, open_shards, num_shards = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit, open_shards = pop_ceiling(open_shards, (size,))
            free_capacity, shard = best_fit or (capacity, num_shards)
            num_shards = max(num_shards, shard + 1)
            num_to_place = min(count - num_placed, max(1, free_capacity // size))
            placements.append(
                Placement(size, num_placed, num_placed + num_to_place, shard)
            )
            num_placed += num_to_place
            if free_capacity > num_to_place * size:
                open_shards = insert(
                    open_shards, (free_capacity - num_to_place * size, shard)
                )
    return placements


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Search for the approximate minimum capacity that needs at most ``shards`` shards, which keeps them balanced.

    The search starts at the average shard size, after excluding oversized groups that get their own shards.
    """
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count

    def fits(capacity: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = max(1, -(-remaining_size // remaining_shards)) - 1
    step = precision = max(1, lower_bound >> 14)
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + step


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    order_by: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard) columns, replacing any with those names.

    Rows with the same ``group_key`` share a shard and get consecutive slots, sorted by ``order_by``. Specify either the
    shard ``capacity``, in the same unit as ``size``, or the number of ``shards`` to fill evenly. A group that exceeds
    the capacity gets its own shard, and some shards stay empty if there are very few groups.

    All rows are preserved, including duplicates. Null keys form a single group, a null size counts as 0, and the
    minimum group size is 1. Groups of equal size are placed in ``group_key`` order.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    sharding_cols = [
        group_key.alias("group"),
        size.alias("size"),
        order_by.alias("order"),
    ]
    rows_df = checkpoint(df.select(*sharding_cols, struct("*").alias("row")))
    groups_df = rows_df.groupBy("group").agg(
        _round_up_size(greatest(F.sum("size"), lit(1))).alias("size")
    )
    groups_df = with_ordinal(groups_df, ["size"], ["group"])

    histogram = [
        tuple(row)
        for row in groups_df.filter("ordinal = 0")
        .select("size", "group_size")
        .collect()
    ]
    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    plan_df = create_literal_table(
        df.sparkSession, placements, "size long, first long, end long, shard int"
    )
    assignments_df = groups_df.join(broadcast_if_small(plan_df), "size").filter(
        "ordinal >= first AND ordinal < end"
    )

    rows_df = join_null_safe(
        rows_df, assignments_df.select("group", "shard"), ["group"]
    )
    numbered_df = with_ordinal(rows_df, ["shard"], ["group", "order"])
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("ordinal"))
    )
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as one Parquet file per shard, sorted by slot."""
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    granularity = F.pow(2, greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast(
        "long"
    )
    return size + pmod(-size, granularity)
