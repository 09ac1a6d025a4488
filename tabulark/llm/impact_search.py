"""Exact top-k inner-product search over integer vectors, using score-at-a-time query processing.

The inverted index stores each dimension's non-zero components in segments of equal quantised impact, highest first. A
search adds whole segments to its score accumulators in that order. By the Cauchy-Schwarz inequality, a vector's
unprocessed residual can change its score by at most the product of the query norm and the residual norm. The search
terminates early once that bound prunes all but a few candidates, and rescores those exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    transform,
)

from tabulark.functions.randomness import hash_bucket
from tabulark.llm.arrays import run_start_mask, to_padded_matrix, concat_ranges
from tabulark.llm.frames import deduplicate_by_id, choose_partition_count
from tabulark.operators.ranking import top_n_per_group
from tabulark.session import ship_package
from tabulark.workspace import checkpoint

IMPACT_BITS = 4
QUERIES_PER_PASS = 256

_INDEX_SCHEMA = (
    "block int, ids array<long>, components array<long>, "
    "impacts array<long>, dimensions array<long>, ends array<long>, postings array<long>"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long"
# Approximate cost of exact rescoring per vector dimension, relative to reading one posting.
_RESCORING_COST = 4
_SAMPLE_QUERIES = 8
_PAIRS_PER_BATCH = 1 << 14
_ROUNDING_MARGIN = 1 + 1e-9


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are non-null and finite."""
    return coalesce(forall(vector, lambda x: F.abs(x) < math.inf), lit(False))


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise embeddings as ``floor(scale * x)``, returning ``vec_id`` and the integer ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids are resolved by
    keeping the greatest vector.
    """
    valid_df = embeddings.select("vec_id", "embedding").filter(
        is_finite(col("embedding"))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return deduplicate_by_id(valid_df, "vec_id", "embedding").select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


@dataclass(frozen=True)
class IndexBlock:
    """A block of vectors and their postings. Segment ``s`` lists the rows with ``impacts[s]`` in ``dimensions[s]``."""

    ids: np.ndarray
    components: np.ndarray
    impacts: np.ndarray
    dimensions: np.ndarray
    ends: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> IndexBlock:
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        dropped_bits = np.maximum(_bit_lengths(values) - IMPACT_BITS, 0)
        impacts = np.sign(values) * (np.abs(values) >> dropped_bits << dropped_bits)
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        impacts = impacts[order]
        dimensions = dimensions[order]
        starts = np.flatnonzero(run_start_mask(impacts, dimensions))
        ends = np.append(starts, len(order))[1:]
        return cls(
            ids, vectors.ravel(), impacts[starts], dimensions[starts], ends, rows[order]
        )

    @property
    def vectors(self) -> np.ndarray:
        return self.components.reshape(len(self.ids), -1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[pa.Table, int]:
        """Return each query's top ``k`` hits in this block, excluding self-matches, and the number of postings read."""
        (query_indices, rows), postings_read = self._possible_members(queries, k + 1)
        not_self = self.ids[rows] != query_ids[query_indices]
        rows = rows[not_self]
        query_indices = query_indices[not_self]
        scores = self._exact_scores(rows, queries, query_indices)
        order = np.lexsort((self.ids[rows], -scores, query_indices))
        top_k = order[concat_ranges(0, np.bincount(query_indices)) < k]
        hits = {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": self.ids[rows[top_k]],
            "score": scores[top_k],
        }
        return pa.table(hits), postings_read

    def _possible_members(
        self, queries: np.ndarray, k: int
    ) -> tuple[tuple[np.ndarray, ...], int]:
        """Return the candidate (query, row) pairs for the top ``k`` and the number of postings read.

        Each time the impacts halve, the pruning bound is evaluated on a sample of queries. Once rescoring the remaining
        candidates is cheaper than reading more postings, the bound is applied to all queries.
        """
        residuals = self.vectors.copy()
        weights = np.ascontiguousarray(
            queries.T, _choose_score_dtype(residuals, queries)
        )
        partial_scores = np.zeros((len(self.ids), len(queries)), weights.dtype)
        postings_read = 0
        tier_boundaries = np.flatnonzero(run_start_mask(_bit_lengths(self.impacts)))[1:]
        for segments in np.split(
            np.column_stack([self.impacts, self.dimensions, self.ends]), tier_boundaries
        ):
            for impact, dimension, end in segments.tolist():
                rows = self.postings[postings_read:end]
                postings_read = end
                partial_scores[rows] += impact * weights[dimension]
                residuals[rows, dimension] -= impact
            candidate_ratio = self._within_reach(
                partial_scores[:, :_SAMPLE_QUERIES],
                residuals,
                queries[:_SAMPLE_QUERIES],
                k,
            ).mean()
            if (
                candidate_ratio * residuals.size * _RESCORING_COST
                <= len(self.postings) - postings_read
            ):
                break
        return (
            np.nonzero(self._within_reach(partial_scores, residuals, queries, k)),
            postings_read,
        )

    def _within_reach(
        self,
        partial_scores: np.ndarray,
        residuals: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a per-query mask of rows whose upper bound reaches the lowest exact score in the current top ``k``."""
        k = min(k, len(partial_scores))
        partial_scores = np.ascontiguousarray(
            partial_scores.T, np.promote_types(partial_scores.dtype, np.int32)
        )
        top_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        exact_scores = self._exact_scores(
            top_rows.ravel(), queries, np.repeat(np.arange(len(queries)), k)
        )
        error_bounds = np.outer(
            np.linalg.norm(queries, axis=1) * _ROUNDING_MARGIN,
            np.linalg.norm(residuals, axis=1),
        )
        return (
            exact_scores.reshape(-1, k).min(axis=1, keepdims=True) - partial_scores
            <= error_bounds
        )

    def _exact_scores(
        self, rows: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            pairs = slice(start, start + _PAIRS_PER_BATCH)
            scores[pairs] = np.einsum(
                "ij,ij->i", self.vectors[rows[pairs]], queries[query_indices[pairs]]
            )
        return scores


def build_index(vectors: DataFrame, block_size: int = 8192) -> DataFrame:
    """Build a persistable index from ``quantize`` output, with one row per block of about ``block_size`` vectors."""
    ship_package(vectors.sparkSession)
    num_vectors, num_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = max(1, math.ceil(num_vectors / block_size))

    def build_block(key, table):
        block = IndexBlock.build(
            table["vec_id"].to_numpy(),
            to_padded_matrix(table["vector"], num_dims, np.int64),
        )
        columns = {
            field.name: pa.array([getattr(block, field.name)], pa.list_(pa.int64()))
            for field in fields(block)
        }
        return pa.table({"block": pa.array(key, pa.int32()), **columns})

    bucketed_df = vectors.select(
        hash_bucket(num_blocks, "vec_id").alias("block"), "vec_id", "vector"
    )
    bucketed_df = bucketed_df.repartition(
        choose_partition_count(vectors, num_blocks), "block"
    )
    return checkpoint(
        bucketed_df.groupBy("block").applyInArrow(build_block, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int = 1024
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller ``vec_id``, and the vector with the query's own id is excluded. If there are fewer
    than ``k`` candidates, all are returned. The shorter of two vectors is zero-padded. Each batch of about
    ``batch_size`` queries is searched against every block. Both are hash-partitioned by id, so duplicate vectors do
    not cause skew.
    """
    ship_package(index.sparkSession)
    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    num_batches = max(1, math.ceil(queries.count() / batch_size))

    def search_block(index_table, query_table):
        hits = [
            pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
            )
        ]
        if len(index_table) and len(query_table):
            block = IndexBlock(
                *[
                    index_table[field.name][0].values.to_numpy()
                    for field in fields(IndexBlock)
                ]
            )
            num_dims = block.vectors.shape[1]
            for chunk in query_table.to_batches(QUERIES_PER_PASS):
                hits.append(
                    block.search(
                        chunk["vec_id"].to_numpy(),
                        to_padded_matrix(chunk["vector"], num_dims, np.int64),
                        k,
                    )[0]
                )
        return pa.concat_tables(hits)

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return df.repartition(
            choose_partition_count(df, num_blocks * num_batches), "block", "batch"
        ).groupBy("block", "batch")

    queries = queries.select(
        hash_bucket(num_batches, "vec_id").alias("batch"), "vec_id", "vector"
    )
    hits = (
        replicate_and_group(index, "batch", num_batches)
        .cogroup(replicate_and_group(queries, "block", num_blocks))
        .applyInArrow(search_block, _HITS_SCHEMA)
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _choose_score_dtype(vectors: np.ndarray, queries: np.ndarray) -> np.dtype:
    """Return the narrowest integer dtype that fits every partial score and the difference of any two."""
    max_score = (
        math.prod(
            np.linalg.norm(matrix, axis=1).max(initial=1)
            for matrix in (vectors, queries)
        )
        * _ROUNDING_MARGIN
    )
    if max_score >= 2**62:
        raise OverflowError("The components are too large for 64-bit scores")
    return np.min_scalar_type(-2 * math.ceil(max_score))


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]
