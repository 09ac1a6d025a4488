"""Exact Jaccard self-join, computed as a blocked sparse product of the document-by-n-gram incidence matrix.

Multiplying the matrix by its transpose gives the overlap of every pair of documents. A set of size ``s`` needs an
overlap of at least ``threshold * s``, which allows nearly all of the product to be pruned before it is computed:

1. Exact deduplication: identical rows are collapsed into one.
2. Overlap filtering: a row is dropped if too few of its n-grams occur in other rows to reach the minimum overlap.
3. Prefix filtering: with columns ordered from rare to frequent, two matching rows must share a column in their
   prefixes (all but the last ``minimum overlap - 1`` columns of each). Rows are partitioned into blocks, and a row is
   compared only with blocks that share a prefix column with it.

One task then multiplies each pair of blocks and keeps the row pairs that meet the threshold. When only the connected
components are needed, rows already known to be connected are not compared, so near-duplicates add no extra cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tabulark.functions.randomness import splitmix64_finalize
from tabulark.llm.arrays import (
    run_start_mask,
    iter_chunks,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tabulark.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    connected_components,
    summarize_edges,
    assign_components,
    group_exact_duplicates,
)
from tabulark.llm.frames import (
    join_aggregate,
    deduplicate_by_id,
    repartition_if_small,
    with_cumulative_offset,
)
from tabulark.llm.repeats import find_duplicate_entries
from tabulark.llm.sparse_product import count_intersections
from tabulark.llm.words import WordSpans
from tabulark.operators.joins import broadcast_if_small
from tabulark.session import ship_package
from tabulark.workspace import checkpoint, materialize_parquet

BLOCK_ROWS = 1024
BLOCK_ENTRIES = 1 << 19

_DOC_ID_DTYPE = np.dtype([("doc_id", np.int64)])


def jaccard_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Find near-duplicate documents, returning ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds the 64-bit hashes of its
    distinct word n-grams, or a single shingle of all its words if it has fewer than ``n``. Two documents match if
    their Jaccard similarity is at least ``threshold``, and ``component_id`` is the smallest id in the connected
    component. Each task multiplies two blocks of about ``block_entries`` n-grams. Computing ``n_links`` is quadratic
    in the size of a near-duplicate cluster; ``jaccard_groups`` avoids that cost.

    Texts that are null or have no words match nothing, and long texts are never truncated. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored. Empty input
    produces empty output.
    """
    matrix = IncidenceMatrix.build(docs, n, threshold, block_entries)
    return assign_components(matrix.documents, matrix.multiply(matrix.all_tiles()))


def jaccard_groups(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return the same result as ``jaccard_duplicates``, including edge cases, but without ``n_links``.

    The first pass multiplies only neighbouring blocks, which connects most of each component. The second pass covers
    all pairs that could still merge two components.
    """
    matrix = IncidenceMatrix.build(docs, n, threshold, block_entries)
    roots = materialize_parquet(
        connected_components(matrix.multiply(matrix.neighbouring_tiles())), "groups"
    )
    remaining_tiles = materialize_parquet(matrix.tiles_between(roots), "tiles")
    if not remaining_tiles.isEmpty():
        known_edges = roots.withColumnRenamed("root", "peer")
        roots = materialize_parquet(
            connected_components(
                known_edges.unionByName(matrix.multiply(remaining_tiles).drop("links"))
            ),
            "groups",
        )
    docs_with_roots = matrix.documents.join(roots, "node", "left")
    return docs_with_roots.select(
        "doc_id", "n_shingles", coalesce("root", "node").alias("component_id")
    )


@dataclass(frozen=True)
class IncidenceMatrix:
    """Candidate rows (``sets``) and their prefix entries (``prefixes``), each entry tagged with its row's ``block``.

    ``documents`` maps each document to its representative ``node``, and ``share`` is the Jaccard threshold as a
    fraction. A tile is a pair of blocks to multiply, ``lower`` and ``upper``. A tiles DataFrame lists a ``doc_id`` and
    its ``block`` once for each tile that needs the row.
    """

    documents: DataFrame
    sets: DataFrame
    prefixes: DataFrame
    share: Fraction

    @classmethod
    def build(
        cls, docs: DataFrame, n: int, threshold: float, block_entries: int
    ) -> IncidenceMatrix:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        ship_package(docs.sparkSession)
        min_similarity = Fraction(threshold).limit_denominator(10**6)
        docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
        doc_nodes = materialize_parquet(
            group_exact_duplicates(
                checkpoint(_fingerprint_shingle_sets(repartition_if_small(docs), n)),
                "doc_id",
            ),
            "shingle-counts",
        )
        candidates = broadcast_if_small(
            _filter_by_min_overlap(docs, doc_nodes, n, min_similarity)
        )
        sets = checkpoint(_build_incidence_rows(docs.join(candidates, "doc_id"), n))
        return cls(
            doc_nodes.withColumnRenamed("size", "n_shingles"),
            sets,
            _build_prefix_entries(sets, min_similarity, block_entries),
            min_similarity,
        )

    def all_tiles(self) -> DataFrame:
        """Return tiles that compare every matching pair of rows exactly once."""
        entries = self.prefixes.withColumn("group", col("doc_id"))
        return self._tiles(_replicate_to_candidate_blocks(entries, entries))

    def neighbouring_tiles(self) -> DataFrame:
        """Return tiles pairing each row with its own block and the previous and next block of each prefix column."""
        gram_window = Window.partitionBy("gram").orderBy("other")
        block = struct("other", "smallest", "largest")
        neighbours = array(
            lag(block).over(gram_window), block, lead(block).over(gram_window)
        )
        block_neighbours = _build_gram_block_index(self.prefixes).select(
            "gram", col("other").alias("block"), neighbours.alias("near")
        )
        return self._tiles(
            self.prefixes.join(block_neighbours, ["gram", "block"]).select(
                "*", inline("near")
            )
        )

    def tiles_between(self, roots: DataFrame) -> DataFrame:
        """Return tiles covering the edges that ``neighbouring_tiles`` misses between rows with different ``roots``.

        At least one row of any such pair is outside the most frequent group of their shared column, so rows in that
        group only need to be compared with rows outside it.
        """
        entries = self.prefixes.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        entries = entries.withColumn("group", coalesce("root", "doc_id"))
        group_stats = entries.groupBy("gram", "group").agg(
            count("*").alias("count"),
            F.min("block").alias("first"),
            F.max("block").alias("last"),
        )
        is_unresolved = (count("*") > 1) & (F.max("last") - F.min("first") > 1)
        gram_stats = group_stats.groupBy("gram").agg(
            F.max(struct("count", "group")).group.alias("commonest"),
            is_unresolved.alias("is_open"),
        )
        entries = materialize_parquet(
            join_aggregate(entries, gram_stats.filter("is_open"), "gram"),
            "open-columns",
        )
        top_group_entries = entries.filter("group = commonest")
        other_entries = entries.filter("group <> commonest")
        return self._tiles(
            _replicate_to_candidate_blocks(other_entries, entries).unionByName(
                _replicate_to_candidate_blocks(top_group_entries, other_entries)
            )
        )

    def multiply(self, tiles: DataFrame) -> DataFrame:
        """Compute the edges in each tile, summarised by ``summarize_edges``."""
        min_similarity = self.share
        rows_by_tile = self.sets.join(broadcast_if_small(tiles), "doc_id").groupBy(
            "lower", "upper"
        )
        return rows_by_tile.applyInArrow(
            lambda key, tile: _find_block_edges(key, tile, min_similarity),
            EDGE_SUMMARY_SCHEMA,
        )

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        size_filter = _meets_threshold(
            "size", "smallest", self.share
        ) & _meets_threshold("largest", "size", self.share)
        block_pair = [
            least("block", "other").alias("lower"),
            greatest("block", "other").alias("upper"),
        ]
        return (
            candidates.filter(size_filter)
            .select("doc_id", "block", *block_pair)
            .distinct()
        )


def build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes concatenated into one array, and the count per text."""
    words = WordSpans.split(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    starts = lengths_to_offsets(word_counts + n - 1)
    padded_hashes = np.zeros(starts[-1] + n, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = words.fingerprints()
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )

    sizes = np.maximum(word_counts - n + 1, word_counts > 0)
    grams = splitmix64_finalize(rolling_hashes[concat_ranges(starts[:-1], sizes)])
    for text_grams in np.split(grams, np.cumsum(sizes)):
        text_grams.sort()
    text_indices = lengths_to_parent_indices(sizes)
    distinct_mask = run_start_mask(grams, text_indices)
    return grams[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def _fingerprint_shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    def fingerprint_batches(batches):
        for chunk in iter_chunks(batches, "text"):
            grams, sizes = build_shingle_sets(chunk["text"], n)
            sets = np.split(grams, np.cumsum(sizes)[:-1])
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "size": sizes, "content": digests}
            )

    return docs.mapInArrow(
        fingerprint_batches, "doc_id long, size long, content binary"
    )


def _filter_by_min_overlap(
    docs: DataFrame, doc_nodes: DataFrame, n: int, min_similarity: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``copies`` for distinct sets that share enough n-grams with all other sets combined."""

    def extract_entries(chunk):
        grams, sizes = build_shingle_sets(chunk["text"], n)
        return grams, np.repeat(chunk["doc_id"].to_numpy(), sizes).view(_DOC_ID_DTYPE)

    def count_shared_grams(duplicates):
        return pa.table(
            list(np.unique(duplicates["doc_id"], return_counts=True)),
            ["doc_id", "shared"],
        )

    distinct_docs = docs.join(
        broadcast_if_small(doc_nodes.filter("doc_id <> node").select("doc_id")),
        "doc_id",
        "left_anti",
    )
    total_entries = doc_nodes.filter("doc_id = node").agg(F.sum("size")).first()[0] or 0
    shared_counts = find_duplicate_entries(
        distinct_docs,
        extract_entries,
        _DOC_ID_DTYPE,
        total_entries,
        count_shared_grams,
        "doc_id long, shared long",
    )
    return (
        doc_nodes.join(shared_counts, "doc_id")
        .filter(_meets_threshold("shared", "size", min_similarity))
        .select("doc_id", "copies")
    )


def _build_incidence_rows(docs: DataFrame, n: int) -> DataFrame:
    def build_rows(batches):
        for chunk in iter_chunks(batches, "text"):
            grams, sizes = build_shingle_sets(chunk["text"], n)
            gram_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), grams.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "copies": chunk["copies"],
                    "size": sizes,
                    "grams": gram_lists,
                }
            )

    return docs.mapInArrow(
        build_rows, "doc_id long, copies long, size long, grams array<long>"
    )


def _build_prefix_entries(
    sets: DataFrame, min_similarity: Fraction, block_entries: int
) -> DataFrame:
    """Return each prefix ``gram`` that also occurs in other rows, with its row's ``doc_id``, ``size`` and ``block``."""
    entries = sets.select("doc_id", "size", explode("grams").alias("gram"))
    shared_grams = (
        entries.groupBy("gram")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("frequency"), desc("gram"))
    )
    ranked_entries = join_aggregate(entries, shared_grams, "gram").withColumn(
        "place", frequency_rank
    )
    prefixes = materialize_parquet(
        ranked_entries.filter(_meets_threshold("place", "size", min_similarity)).drop(
            "frequency"
        ),
        "prefixes",
    )

    # Cluster rows by their most frequent prefix column so that most comparisons stay within one block.
    rows = prefixes.groupBy("doc_id", "size").agg(min_by("gram", "place").alias("lead"))
    rows = rows.withColumn("weight", greatest("size", lit(block_entries // BLOCK_ROWS)))
    blocks = with_cumulative_offset(rows, [], ["lead", "size", "doc_id"], "weight")
    blocks = blocks.selectExpr("doc_id", f"offset div {block_entries} AS block")
    return materialize_parquet(
        prefixes.drop("place").join(blocks, "doc_id"), "blocked-prefixes"
    )


def _build_gram_block_index(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Map each ``gram`` to every block containing it (``other``), with the min and max size of its rows there."""
    grouped = entries.groupBy("gram", col("block").alias("other"))
    return grouped.agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), *extra_aggs
    )


def _replicate_to_candidate_blocks(
    entries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Replicate each entry to every block that has a candidate with the same ``gram`` and a different ``group``."""
    only_group = when(F.min("group") == F.max("group"), F.min("group")).alias(
        "only_group"
    )
    return join_aggregate(
        entries, _build_gram_block_index(candidates, only_group), "gram"
    ).filter("NOT (group <=> only_group)")


def _find_block_edges(
    key: tuple[pa.Scalar, ...], tile: pa.Table, min_similarity: Fraction
) -> pa.Table:
    lower, upper = (
        np.flatnonzero(tile["block"].to_numpy() == block.as_py()) for block in key
    )
    sizes = tile["size"].to_numpy()
    counts = count_intersections(
        *flatten_lists(tile["grams"].take(lower)),
        *flatten_lists(tile["grams"].take(upper)),
    )
    rows, columns = np.nonzero(counts)
    left = lower[rows]
    right = upper[columns]
    overlap = counts[rows, columns]
    is_match = (
        overlap * min_similarity.denominator
        >= (sizes[left] + sizes[right] - overlap) * min_similarity.numerator
    )
    if key[0] == key[1]:
        is_match &= left < right
    return summarize_edges(
        tile["doc_id"].to_numpy(),
        tile["copies"].to_numpy(),
        left[is_match],
        right[is_match],
    )


def _meets_threshold(
    numerator_col: str, denominator_col: str, threshold: Fraction
) -> Column:
    return (
        col(numerator_col).cast("long") * threshold.denominator
        >= col(denominator_col) * threshold.numerator
    )
