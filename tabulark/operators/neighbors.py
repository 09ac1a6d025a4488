"""Exact k-nearest-neighbour join that avoids a cross join.

1. Partition the donors into cells using k-d trees built on bounded samples, and aggregate each cell's bounds.
2. Search the home cells of each distinct query. The k-th distance there is an upper bound on the true k-th distance.
3. Search only the other cells within that distance, and keep the top k across both passes.

Queries are deduplicated and oversized cells are split into tiles, so skew from duplicates or dense regions cannot
overload a task. Sampling affects only performance, not the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tabulark.functions.randomness import DEFAULT_SEED, hash_bucket
from tabulark.functions.vectors import point
from tabulark.operators.cell_index import CellIndex, CellLimits
from tabulark.operators.cells import NO_REQUIRED_COLUMN
from tabulark.operators.joins import broadcast_if_small
from tabulark.operators.ranking import top_n_per_group
from tabulark.session import run_concurrently, ship_package
from tabulark.workspace import checkpoint

QUERY_KEYS = ["query_id", "need"]
# Sentinel value for slack: probe only a fixed number of cells beyond the home cells.
APPROXIMATE_SLACK = math.inf
APPROXIMATE_PROBE_CELLS = 3
_COPIES_PER_SALT = 500


class NeighborSearchResult(NamedTuple):
    """Search results for the deduplicated queries, with the mapping to join them back to the input rows.

    ``members`` maps each input row's ``id`` and ``need`` to its ``query_id`` in ``nearest``. ``repeated`` holds
    the queries shared by multiple rows, with the row count in ``copies``.
    """

    nearest: DataFrame
    members: DataFrame
    repeated: DataFrame

    def for_each_row(self, results_df: DataFrame) -> DataFrame:
        """Left join the input rows to the per-query ``results_df``, salting heavily duplicated queries."""
        salt = explode(sequence(lit(0), _salt_count() - 1)).alias("salt")
        salted_df = results_df.join(self.repeated, QUERY_KEYS, "left").select(
            *results_df.columns, salt
        )
        return self.members.join(salted_df, [*QUERY_KEYS, "salt"], "left")


def find_nearest_donors(
    query_rows_df: DataFrame,
    donors_df: DataFrame,
    width: int,
    k: int,
    slack: float = 0.0,
    seed: int = DEFAULT_SEED,
    limits: CellLimits = CellLimits(),
) -> NeighborSearchResult:
    """Find the ``k`` nearest donors for each query row, breaking ties by lowest id.

    Both DataFrames have a long ``id`` and a ``point`` of ``width`` nullable coordinates. ``query_rows_df`` also has
    ``need``, the index of a coordinate that must be non-null in its donors, or ``NO_REQUIRED_COLUMN``. Each result
    has ``donor_id``, its rank in ``place``, the ``value`` of the required coordinate and the ``distance``: the mean
    squared difference over coordinates present in both points.

    A positive ``slack`` prunes cells that offer little improvement: the Euclidean distance to the n-th donor found
    is then at most ``1 + slack`` times that of the true n-th nearest. ``APPROXIMATE_SLACK`` trades this guarantee
    for a cost linear in the row count: cells stay at their minimum size regardless of the number of donors, and
    each query probes only its home cells and the ``APPROXIMATE_PROBE_CELLS`` closest others.
    """
    spark = query_rows_df.sparkSession
    ship_package(spark)
    # Among duplicate donors, only the k lowest ids can be selected. The hash avoids array comparisons in the sort.
    eligible_df = top_n_per_group(
        donors_df.withColumn("hash", xxhash64("point")), ["hash", "point"], ["id"], k
    )
    eligible_df = eligible_df.select("id", "point")
    deduped_df = query_rows_df.groupBy("need", "point").agg(
        F.min("id").alias("query_id"), count("*").alias("copies")
    )
    queries_df, donors_df = run_concurrently(
        spark, [partial(checkpoint, deduped_df), partial(checkpoint, eligible_df)]
    )
    radius_scale, max_cells = (1 + slack) ** -2, None
    if slack == APPROXIMATE_SLACK:
        radius_scale = 1.0
        max_cells = APPROXIMATE_PROBE_CELLS
        limits = replace(limits, max_rows=limits.min_rows)
    cell_index = CellIndex(
        queries_df, donors_df, width, seed, limits, is_exact=not slack
    )

    def select_top_k(candidates_df: DataFrame) -> DataFrame:
        return top_n_per_group(candidates_df, QUERY_KEYS, ["distance", "donor_id"], k)

    first_pass_df = checkpoint(
        select_top_k(
            cell_index.search(
                queries_df.withColumn("radius", lit(math.inf)), k, reach=None
            )
        )
    )
    radius_df = first_pass_df.filter(col("place") == k).select(
        *QUERY_KEYS, col("distance").alias("radius")
    )
    bounded_queries_df = queries_df.join(radius_df, QUERY_KEYS, "left").na.fill(
        math.inf, ["radius"]
    )
    second_pass_df = cell_index.search(bounded_queries_df, k, radius_scale, max_cells)

    duplicates_df = broadcast_if_small(queries_df.filter(col("copies") > 1))
    members_df = query_rows_df.join(duplicates_df, ["need", "point"], "left").select(
        "id",
        "need",
        coalesce("query_id", "id").alias("query_id"),
        hash_bucket(_salt_count(), "id").alias("salt"),
    )
    return NeighborSearchResult(
        select_top_k(first_pass_df.drop("place").unionByName(second_pass_df)),
        members_df,
        duplicates_df,
    )


def find_nearest_points(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    k: int,
    slack: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> NeighborSearchResult:
    """Find the ``k`` nearest rows to each distinct point by Euclidean distance, including rows at that point."""
    points_df = checkpoint(
        df.select(col(id_col).cast("long").alias("id"), point(columns).alias("point"))
    )
    result = find_nearest_donors(
        points_df.withColumn("need", lit(NO_REQUIRED_COLUMN)),
        points_df,
        len(columns),
        k,
        slack,
        seed,
    )
    distance = sqrt(col("distance") * len(columns)).alias("distance")
    return result._replace(
        nearest=result.nearest.select(*QUERY_KEYS, "donor_id", distance)
    )


def find_nearest_neighbors(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    k: int,
    slack: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``place`` (rank), ``neighbor_id`` and Euclidean ``distance``."""
    result = find_nearest_points(df, id_col, columns, k + 1, slack, seed)
    candidate = struct("distance", col("donor_id").alias("neighbor_id"))
    candidates_df = result.nearest.groupBy(*QUERY_KEYS).agg(
        sort_array(collect_list(candidate)).alias("candidates")
    )
    neighbors = F.slice(
        F.filter("candidates", lambda x: x.neighbor_id != col("id")), 1, k
    )
    pairs_df = result.for_each_row(candidates_df).select("id", posexplode(neighbors))
    return pairs_df.select(
        col("id").alias(id_col),
        (col("pos") + 1).alias("place"),
        "col.neighbor_id",
        "col.distance",
    )


def _salt_count() -> Column:
    return coalesce(ceil(col("copies") / _COPIES_PER_SALT), lit(1)).cast("int")
