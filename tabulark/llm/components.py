"""Compute each row's degree and connected component from edges found by many independent tasks.

Matched pairs are never shuffled. Each task emits one row per linked node, with its degree and a single peer that
preserves the task's local components, so output grows linearly rather than quadratically with cluster size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from tabulark.llm.frames import join_aggregate
from tabulark.workspace import materialize_parquet

EDGE_SUMMARY_SCHEMA = "node long, peer long, links long"


def summarize_edges(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce an edge list to one row per linked node, with its local component root and weighted degree.

    ``left`` and ``right`` hold the endpoints' row indices and list each edge once. ``copies`` is the number of exact
    duplicates that each row represents, including itself.
    """
    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    has_edges = degrees > 0
    return pa.table(
        {
            "node": ids[has_edges],
            "peer": ids[roots[has_edges]],
            "links": degrees[has_edges].astype(np.int64),
        }
    )


def group_exact_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Replace ``content`` with ``node`` (the smallest id with the same content) and ``copies`` (the group size).

    Rows with null content are never treated as duplicates.
    """
    groups = df.filter(col("content").isNotNull()).groupBy("content")
    groups = groups.agg(
        F.min(id_column).alias("node"), count("*").alias("copies")
    ).filter("copies > 1")
    filled_columns = {
        "node": coalesce("node", id_column),
        "copies": coalesce("copies", lit(1)),
    }
    return (
        join_aggregate(df, groups, "content", "left")
        .withColumns(filled_columns)
        .drop("content")
    )


def assign_components(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of ``group_exact_duplicates``, using the edge summaries."""
    summaries = materialize_parquet(summaries, "links")
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    df = join_aggregate(
        df,
        degrees.join(connected_components(summaries), "node", "left"),
        "node",
        "left",
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    new_columns = {"n_links": n_links, "component_id": coalesce("root", "node")}
    return df.withColumns(new_columns).drop("node", "copies", "links", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given (``node``, ``peer``) edges.

    Roots themselves are omitted from the result. Each iteration hooks every node to its smallest neighbor and contracts
    the resulting trees. Two iterations at least halve a component's node count, and high-degree nodes are only ever
    used as aggregation or join keys.
    """
    labels = edges.select("node", col("peer").alias("root")).limit(0)
    while not (
        edges := materialize_parquet(_canonicalize_edges(edges), "edges")
    ).isEmpty():
        roots = _find_roots(
            materialize_parquet(
                edges.groupBy("node").agg(F.min("peer").alias("root")), "parents"
            )
        )
        labels = _replace(labels, "root", roots).unionByName(roots)
        edges = _replace(_replace(edges, "node", roots), "peer", roots)
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        greatest("node", "peer").alias("node"),
        least("node", "peer").alias("peer"),
    ]
    return edges.filter("node <> peer").select(*endpoints).distinct()


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve every node in a forest to its root by pointer jumping, which halves path lengths in each iteration."""
    while True:
        parent_lookup = parents.select(
            col("node").alias("root"), col("root").alias("above")
        )
        with_grandparents = materialize_parquet(
            parents.join(parent_lookup, "root", "left"), "roots"
        )
        parents = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        if with_grandparents.filter(col("above").isNotNull()).isEmpty():
            return parents


def _replace(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(column), col("root").alias("new"))
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("new", column))
        .drop("new")
    )
