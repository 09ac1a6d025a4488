"""Near-duplicate embedding detection using an inverted file index with product-quantized residuals (IVF-PQ).

Each distinct vector is assigned to one inverted list and probes its nearest lists, where lookup tables give its
approximate distance to each member's PQ code. A candidate is pruned only if that distance minus its quantization error
still exceeds the threshold, so quantization causes no false negatives. The rest are verified by exact cosine similarity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    exists,
    explode,
    lit,
    size,
    when,
    xxhash64,
)

from tabulark.functions.randomness import DEFAULT_SEED, seeded_uniform
from tabulark.llm.arrays import to_binary_array, flatten_binary, to_padded_matrix
from tabulark.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    summarize_edges,
    assign_components,
    group_exact_duplicates,
)
from tabulark.llm.frames import deduplicate_by_id, choose_partition_count
from tabulark.llm.impact_search import is_finite
from tabulark.llm.quantizer import ProductQuantizer, normalize_rows
from tabulark.operators.joins import salt_into_tiles
from tabulark.session import ship_package
from tabulark.sources.tables import create_literal_table
from tabulark.workspace import checkpoint, log

_FLOAT32_MARGIN = 1e-4


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    num_subspaces: int = 8,
    max_sample_size: int = 32768,
    tile_rows: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links`` (neighbors found at or above ``min_cosine``) and its ``component_id``.

    A component's id is its smallest ``vec_id``. The quantizer is trained on at most ``max_sample_size`` distinct
    vectors, but all vectors are indexed. The number of probes is chosen to reach the target ``recall`` for pairs at
    exactly ``min_cosine``; closer pairs have higher recall. Lists larger than ``tile_rows`` are split across tasks.

    Identical vectors always match. Null vectors, zero vectors and vectors with a null or non-finite element never
    match, and shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep the greatest
    vector in sort order.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vector = col("embedding")
    df = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), vector), "vec_id", "embedding"
    )
    df = df.withColumn(
        "embedding", when(is_finite(vector) & exists(vector, lambda x: x != 0), vector)
    )
    vector_hash = when(
        vector.isNotNull(), array(xxhash64(vector), xxhash64(lit(1), vector))
    )
    df = checkpoint(
        group_exact_duplicates(df.withColumn("content", vector_hash), "vec_id")
    )

    distinct_df = df.filter((df.vec_id == df.node) & vector.isNotNull()).select(
        "node", "copies", vector
    )
    num_vectors, max_dim = distinct_df.agg(F.count("*"), F.max(size(vector))).first()
    summaries = create_literal_table(spark, [], EDGE_SUMMARY_SCHEMA)
    if num_vectors:
        sample_key = seeded_uniform("quantiser", seed, "node")
        sample = (
            distinct_df.filter(sample_key < 1.1 * max_sample_size / num_vectors)
            .orderBy(sample_key, "node")
            .limit(max_sample_size)
            .toArrow()
        )
        sample = normalize_rows(
            to_padded_matrix(
                sample["embedding"],
                num_subspaces * math.ceil(max_dim / num_subspaces),
                np.float64,
            )
        )
        quantizer = ProductQuantizer.fit(
            sample,
            max(1, min(2 * math.isqrt(num_vectors), len(sample) // 8)),
            num_subspaces,
        )
        num_probes = quantizer.sufficient_probes(sample, min_cosine, recall, seed)
        log.info("Probing %d of %d lists", num_probes, len(quantizer.centres))
        summaries = _search_inverted_lists(
            distinct_df, quantizer, num_probes, min_cosine, tile_rows
        )
    return assign_components(df.drop("embedding"), summaries)


def _search_inverted_lists(
    vectors: DataFrame,
    quantizer: ProductQuantizer,
    num_probes: int,
    min_cosine: float,
    tile_rows: int,
) -> DataFrame:
    spark = vectors.sparkSession
    quantizer_bc = spark.sparkContext.broadcast(quantizer)
    dim = quantizer.centres.shape[1]

    def encode(embeddings):
        unit_vectors = normalize_rows(to_padded_matrix(embeddings, dim, np.float64))
        list_ids = quantizer_bc.value.probes(unit_vectors, num_probes)
        codes, errors = quantizer_bc.value.encode(unit_vectors, list_ids[:, 0])
        offsets = np.arange(len(unit_vectors) + 1)
        columns = [
            pa.ListArray.from_arrays(offsets * num_probes, list_ids.ravel()),
            to_binary_array(codes, offsets * codes.shape[1]),
        ]
        return pa.StructArray.from_arrays(
            [*columns, errors], ["lists", "code", "error"]
        )

    entry = arrow_udf(encode, "lists array<long>, code binary, error double")(
        "embedding"
    )
    index = checkpoint(
        vectors.withColumn("entry", entry).select(*vectors.columns, "entry.*")
    )
    members = index.withColumn("list", col("lists")[0])
    queries = index.select(
        *vectors.columns, col("lists")[0].alias("home"), explode("lists").alias("list")
    )

    counts = [count_if(col("home") == col("list")), F.count("*")]
    grids = (
        queries.groupBy("list")
        .agg(*[ceil(count / tile_rows) for count in counts])
        .collect()
    )
    grids = [grid for grid in grids if grid[1]]
    num_partitions = choose_partition_count(
        vectors,
        sum(grid_rows * grid_cols for _, grid_rows, grid_cols in grids),
        groups_per_task=64,
    )

    def group_by_tile(df: DataFrame, salt_column: str, replicate_column: str):
        df = df.join(
            broadcast(
                create_literal_table(spark, grids, "list long, down long, across long")
            ),
            "list",
        )
        # Both sides derive from the index, so re-alias the columns with toDF to avoid ambiguous references.
        return (
            salt_into_tiles(df, "node", salt_column, replicate_column)
            .toDF(*df.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def find_edges(key, tile_members, tile_queries):
        return _find_tile_edges(
            quantizer_bc.value,
            key[0].as_py(),
            tile_members,
            tile_queries,
            num_probes,
            min_cosine,
        )

    tile_keys = ["list", "down", "across"]
    return (
        group_by_tile(members, "down", "across")
        .cogroup(group_by_tile(queries, "across", "down"))
        .applyInArrow(find_edges, EDGE_SUMMARY_SCHEMA)
    )


def _find_tile_edges(
    quantizer: ProductQuantizer,
    list_id: int,
    members: pa.Table,
    queries: pa.Table,
    num_probes: int,
    min_cosine: float,
) -> pa.Table:
    dim = quantizer.centres.shape[1]
    member_vectors, query_vectors = (
        normalize_rows(to_padded_matrix(side["embedding"], dim, np.float64))
        for side in (members, queries)
    )
    codes = flatten_binary(members["code"])[0].reshape(
        len(members), len(quantizer.codebooks)
    )
    max_sq_distance = (
        math.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy()
    ) ** 2 + _FLOAT32_MARGIN
    is_candidate = (
        quantizer.squared_distances(codes, query_vectors, list_id)
        <= max_sq_distance[:, None]
    )

    # Vectors that probe each other's lists are paired twice. Keep only the pair where the query has the smaller id.
    is_mutual = np.zeros_like(is_candidate)
    for probed_lists in to_padded_matrix(members["lists"], num_probes, np.int64).T:
        is_mutual |= probed_lists[:, None] == queries["home"].to_numpy()
    is_candidate &= ~is_mutual | (
        members["node"].to_numpy()[:, None] > queries["node"].to_numpy()
    )

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    left, right = np.nonzero(
        is_candidate[np.ix_(rows, columns)]
        & (member_vectors[rows] @ query_vectors[columns].T >= min_cosine)
    )
    ids, copies = (
        np.append(members[name].to_numpy(), queries[name].to_numpy())
        for name in ("node", "copies")
    )
    return summarize_edges(ids, copies, rows[left], len(members) + columns[right])
