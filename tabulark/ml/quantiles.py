"""Summaries of feature values that give exact quantiles without shuffling the whole table.

Sampled cut points split each feature into buckets (the ``slot`` column): bucket ``2i`` holds the values strictly
between cut ``i`` and the previous cut, and bucket ``2i + 1`` holds the values equal to cut ``i``. The first scan counts
values per bucket to find the buckets that contain a quantile. The second scan fetches only those buckets. The sample
affects the cost, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.session import ship_package
from tabulark.sources.tables import create_literal_table

# (held-out fold, feature index)
FoldFeatureKey = tuple[int, int]

_SAMPLE_ROWS = 2_048
_COUNT_SCHEMA = "held_out long, feature long, slot long, copies long"
_VALUE_SCHEMA = "held_out long, feature long, value double, copies long"


def summarize_quantiles(
    df: DataFrame, features: Sequence[str], held_out: Sequence[int], bins: int
) -> DataFrame:
    """Return rows of a ``value`` and its weight (``copies``) for each ``held_out`` fold and ``feature`` index.

    At every multiple of ``1 / bins``, their weighted quantile equals the quantile of the feature's non-null values in
    the other folds.
    """
    ship_package(df.sparkSession)
    features_df = df.selectExpr(
        *[f"double(`{name}`) AS _{index}" for index, name in enumerate(features)],
        "fold",
    )
    sample = (
        features_df.sample(
            _SAMPLE_ROWS / max(features_df.count(), _SAMPLE_ROWS), DEFAULT_SEED
        )
        .drop("fold")
        .toArrow()
    )
    # Both Spark and NumPy sort NaN last, so a final NaN cut point is an upper bound for all values.
    cuts = [
        np.unique(np.append(column.to_numpy(), np.nan)) for column in sample.columns
    ]
    partial_counts_df = features_df.mapInArrow(
        partial(_count_buckets, cuts, held_out), _COUNT_SCHEMA
    )
    counts_pdf = (
        partial_counts_df.groupBy("held_out", "feature", "slot")
        .sum("copies")
        .toArrow()
        .to_pandas()
    )

    fetch_masks, summary_rows = {}, []
    for (fold, feature), group_pdf in counts_pdf.groupby(["held_out", "feature"]):
        counts = np.zeros(2 * len(cuts[feature]), dtype=np.int64)
        counts[group_pdf["slot"]] = group_pdf["sum(copies)"]
        fetch_masks[fold, feature], weighted_cuts = _plan_bucket_fetch(
            cuts[feature], counts, bins
        )
        summary_rows += [
            (fold, feature, value, weight) for value, weight in weighted_cuts if weight
        ]
    values_df = features_df.mapInArrow(
        partial(_fetch_bucket_values, cuts, held_out, fetch_masks), _VALUE_SCHEMA
    )
    return values_df.union(
        create_literal_table(df.sparkSession, summary_rows, _VALUE_SCHEMA)
    )


def _plan_bucket_fetch(
    cuts: np.ndarray, counts: np.ndarray, bins: int
) -> tuple[np.ndarray, Iterator[tuple[float, int]]]:
    """Return a mask of buckets to fetch, and weighted cut points that summarise the rest and preserve the quantiles."""
    scaled_ranks = np.arange(1, bins) * (counts.sum() - 1)
    buckets = np.searchsorted(
        counts.cumsum(),
        np.append(scaled_ranks, scaled_ranks + bins - 1) // bins,
        side="right",
    )
    fetch_mask = np.isin(np.arange(len(counts)), buckets[buckets % 2 == 0])
    cut_indices = np.unique(
        [*np.maximum(buckets - 1, 0) // 2, *buckets // 2, len(cuts) - 1]
    )
    weights = np.diff(
        np.where(fetch_mask, 0, counts).cumsum()[2 * cut_indices + 1], prepend=0
    )
    return fetch_mask, zip(cuts[cut_indices].tolist(), weights.tolist())


def _bucketize_batches(
    cuts: Sequence[np.ndarray],
    held_out: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FoldFeatureKey, np.ndarray, np.ndarray]]:
    """Yield the key, sorted values and bucket counts for each batch, held-out fold and feature."""
    for batch in batches:
        for fold in held_out:
            train_batch = batch.filter(pc.not_equal(batch["fold"], fold))
            for feature, feature_cuts in enumerate(cuts):
                values = np.sort(train_batch[feature].drop_null().to_numpy())
                offsets = np.column_stack(
                    [
                        np.searchsorted(values, feature_cuts, side)
                        for side in ("left", "right")
                    ]
                )
                yield (fold, feature), values, np.diff(offsets.ravel(), prepend=0)


def _count_buckets(
    cuts: Sequence[np.ndarray],
    held_out: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for key, _, counts in _bucketize_batches(cuts, held_out, batches):
        totals[key] = totals.get(key, 0) + counts
    for key, counts in totals.items():
        yield _make_record_batch(
            key, "slot", np.flatnonzero(counts), counts[counts > 0]
        )


def _fetch_bucket_values(
    cuts: Sequence[np.ndarray],
    held_out: Sequence[int],
    fetched: dict,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for key, values, counts in _bucketize_batches(cuts, held_out, batches):
        if len(values) and len(selected := values[fetched[key].repeat(counts)]):
            yield _make_record_batch(
                key, "value", *np.unique(selected, return_counts=True)
            )


def _make_record_batch(
    key: FoldFeatureKey, name: str, values: np.ndarray, copies: np.ndarray
) -> pa.RecordBatch:
    fold, feature = (np.full(len(values), key_part) for key_part in key)
    return pa.record_batch(
        {"held_out": fold, "feature": feature, name: values, "copies": copies}
    )
