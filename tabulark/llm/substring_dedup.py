"""Exact substring deduplication: remove long repeated byte strings by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle in every merge pass. Instead, texts are split into segments and
bucketed by anchor, so all occurrences of a substring land in the same bucket. Segments with a unique anchor cannot
contain a repeat and are filtered out. Each task builds a BWT per shard of its bucket, merges them, and detects repeats
from the common prefix lengths. At most two copies of a segment are indexed, in different shards, since more copies
would reveal no additional repeats. BWT symbols are up to eight bytes wide and each segment is indexed at every
alignment, which gives the same result in as little as an eighth of the passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tabulark.functions.randomness import hash_bucket
from tabulark.llm.arrays import (
    run_start_mask,
    iter_chunks,
    sliding_uint64,
    flatten_binary,
    lengths_to_parent_indices,
    concat_ranges,
)
from tabulark.llm.bwt import BwtShard, merge
from tabulark.llm.frames import (
    content_hash,
    bind_once,
    deduplicate_by_id,
    choose_partition_count,
)
from tabulark.llm.repeats import find_duplicate_entries
from tabulark.llm.segments import anchor_length, split_into_segments
from tabulark.operators.joins import broadcast_if_small
from tabulark.workspace import materialize_parquet

SHARDS_PER_BUCKET = 4

_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("start", np.int32),
        ("length", np.int32),
        ("anchor", np.int64),
    ]
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, the ``removed`` spans (``start``, ``end``) and the ``kept`` bytes.

    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a substring of ``min_bytes`` that also occurs
    at any other position, in the same document or another, overlapping or not. All occurrences are removed, including
    the first. Spans are maximal, sorted and end-exclusive, and may split a multi-byte character. Each task merges about
    ``bucket_bytes`` at a time.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are dropped. For duplicate
    ids only the lexicographically greatest text is used, so a duplicated row is not matched against itself.
    """
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    segments_df = materialize_parquet(
        _find_candidate_segments(docs, min_bytes).withColumn(
            "content", content_hash("bytes")
        ),
        "segments",
    )
    segments_df = _split_skewed_anchors(segments_df, min_bytes, bucket_bytes)

    total_load = _compute_segment_loads(segments_df).agg(F.sum("load")).first()[0] or 0
    num_buckets = total_load // bucket_bytes + 1
    distinct_df = segments_df.groupBy("anchor", "content", "bytes").agg(
        count("*").alias("copies")
    )
    bucketed_df = distinct_df.withColumn("bucket", hash_bucket(num_buckets, "anchor"))
    bucketed_df = bucketed_df.repartition(
        choose_partition_count(docs, num_buckets), "bucket"
    )
    repeats_df = bucketed_df.groupBy("bucket").applyInArrow(
        lambda bucket: _find_repeated_intervals(bucket, min_bytes),
        "content binary, first long, end long",
    )
    intervals_df = segments_df.join(repeats_df, "content").selectExpr(
        "doc_id", "start + first AS start", "start + end AS end"
    )

    spans_df = broadcast_if_small(_merge_intervals(intervals_df))
    docs_with_spans = docs.join(spans_df, "doc_id", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    kept_bytes = bind_once(text_bytes, lambda data: _remove_spans(data, col("removed")))
    return docs_with_spans.select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )


def _find_candidate_segments(docs: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``anchor`` and ``bytes`` for segments with a duplicate anchor."""

    def extract_segments(chunk):
        text_indices, starts, window_counts, anchors = split_into_segments(
            *flatten_binary(chunk["text"]), window_size
        )
        columns = [
            chunk["doc_id"].to_numpy()[text_indices],
            starts,
            window_counts + window_size - 1,
            anchors.view(np.int64),
        ]
        return anchors, np.rec.fromarrays(columns, dtype=_SEGMENT_DTYPE)

    def group_by_document(segments):
        segments = segments[np.lexsort((segments["start"], segments["doc_id"]))]
        doc_starts = np.flatnonzero(run_start_mask(segments["doc_id"]))
        records = pa.StructArray.from_arrays(
            [segments[name].copy() for name in _SEGMENT_DTYPE.names],
            _SEGMENT_DTYPE.names,
        )
        segment_lists = pa.ListArray.from_arrays(
            np.append(doc_starts, len(segments)), records
        )
        return pa.table(
            {"doc_id": segments["doc_id"][doc_starts], "places": segment_lists}
        )

    def add_segment_bytes(batches):
        for chunk in iter_chunks(batches, "text"):
            data, offsets = flatten_binary(chunk["text"])
            segments = pa.RecordBatch.from_struct_array(chunk["places"].flatten())
            starts = (
                offsets[chunk["places"].value_parent_indices()]
                + segments["start"].to_numpy()
            )
            text_bytes, ranges = data.tobytes(), zip(
                starts.tolist(), segments["length"].to_pylist()
            )
            yield segments.append_column(
                "bytes",
                pa.array(
                    [text_bytes[start : start + length] for start, length in ranges],
                    pa.binary(),
                ),
            )

    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    expected_segments = (
        2 * total_bytes // (window_size - anchor_length(window_size) + 2)
    )
    schema = "doc_id long, start int, length int, anchor long"
    candidates_df = find_duplicate_entries(
        docs,
        extract_segments,
        _SEGMENT_DTYPE,
        expected_segments,
        group_by_document,
        f"doc_id long, places array<struct<{schema}>>",
    )
    return docs.join(candidates_df, "doc_id").mapInArrow(
        add_segment_bytes, f"{schema}, bytes binary"
    )


def _compute_segment_loads(segments_df: DataFrame) -> DataFrame:
    """Compute ``load``, the number of bytes each distinct segment contributes to the merge."""
    indexed_bytes = col("length") * least(count("*"), lit(2))
    return segments_df.groupBy("anchor", "content", "length").agg(
        indexed_bytes.alias("load")
    )


def _split_skewed_anchors(
    segments_df: DataFrame, window_size: int, max_bytes: int
) -> DataFrame:
    """For anchors whose load exceeds ``max_bytes``, explode the segments into single windows keyed by their own hash."""
    loads_df = (
        _compute_segment_loads(segments_df)
        .groupBy("anchor")
        .agg(F.sum("load").alias("load"))
    )
    skewed_anchors_df = broadcast_if_small(
        loads_df.filter(col("load") > max_bytes).select("anchor")
    )
    windows = transform(
        expr(f"sequence(1, length - {window_size - 1})"),
        lambda pos: substring("bytes", pos, window_size),
    )
    exploded_df = segments_df.join(skewed_anchors_df, "anchor", "left_semi").select(
        "doc_id", "start", posexplode(windows)
    )
    exploded_df = exploded_df.select(
        "doc_id",
        (col("start") + col("pos")).alias("start"),
        lit(window_size).alias("length"),
        xxhash64("col").alias("anchor"),
        col("col").alias("bytes"),
        content_hash("col").alias("content"),
    )
    return segments_df.join(skewed_anchors_df, "anchor", "left_anti").unionByName(
        exploded_df
    )


def _find_repeated_intervals(bucket: pa.Table, window_size: int) -> pa.Table:
    """Return the byte intervals ``[first, end)`` of each segment that are covered by repeated windows."""
    data, offsets = flatten_binary(bucket["bytes"])
    lengths = np.diff(offsets)
    symbol_width = max(width for width in range(1, 9) if window_size % width == 0)
    symbols = sliding_uint64(data) << np.uint64(64 - 8 * symbol_width)
    depth = window_size // symbol_width

    first_shard = np.arange(len(lengths)) % SHARDS_PER_BUCKET
    second_shard = (first_shard + (bucket["copies"].to_numpy() > 1)) % SHARDS_PER_BUCKET
    shards, suffix_positions = [], []
    for shard_id in range(SHARDS_PER_BUCKET):
        shard_segments = np.flatnonzero(
            (first_shard == shard_id) | (second_shard == shard_id)
        )
        alignment_counts = np.minimum(
            lengths[shard_segments] - window_size + 1, symbol_width
        )
        aligned_segments = np.repeat(shard_segments, alignment_counts)
        shifts = concat_ranges(0, alignment_counts)
        symbol_counts = (lengths[aligned_segments] - shifts) // symbol_width
        positions = np.repeat(
            offsets[aligned_segments] + shifts, symbol_counts
        ) + symbol_width * concat_ranges(0, symbol_counts)
        shards.append(BwtShard.build(symbols[positions], symbol_counts, depth))
        suffix_positions.append(positions[shards[-1].suffixes])

    is_repeated = np.zeros(len(data), bool)
    for shard, positions, lcp in zip(
        shards, suffix_positions, merge(shards, depth, full_only=True)
    ):
        is_repeated[positions[shard.repeated | (lcp == depth)]] = True

    window_starts = np.flatnonzero(is_repeated)
    segment_indices = lengths_to_parent_indices(
        np.diff(np.searchsorted(window_starts, offsets))
    )
    run_starts = np.flatnonzero(
        run_start_mask(segment_indices, window_starts - np.arange(len(window_starts)))
    )
    interval_starts = window_starts[run_starts] - offsets[segment_indices[run_starts]]
    interval_ends = (
        interval_starts
        + np.diff(run_starts, append=len(window_starts))
        + window_size
        - 1
    )
    return pa.table(
        {
            "content": bucket["content"].take(segment_indices[run_starts]),
            "first": interval_starts,
            "end": interval_ends,
        }
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals and collect them into a sorted ``removed`` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn("gap", col("start") > prev_max_end)
    numbered_df = flagged_df.withColumn("span", count_if("gap").over(doc_window))
    spans_df = numbered_df.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. Casts between binary and string preserve every byte."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text_bytes).cast("long"))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
