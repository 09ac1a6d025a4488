"""Split texts into overlapping segments so that identical byte windows get the same anchor.

A window's anchor is its minimizer: the minimum hash of the k-grams it contains. It depends only on the window's content
and rarely changes between adjacent windows. A segment is a run of consecutive windows with the same anchor, and every
window belongs to exactly one segment.
"""

from __future__ import annotations

import numpy as np

from tabulark.functions.randomness import splitmix64_finalize
from tabulark.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    lengths_to_parent_indices,
    concat_ranges,
)

_WINDOWS_PER_BATCH = 1 << 14


def anchor_length(window_size: int) -> int:
    """Return the k-gram length: the largest power of two that is at most a third of the window size."""
    return 1 << max(1, window_size // 3).bit_length() - 1


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Segment concatenated texts and return each segment's text index, start in that text, window count and anchor.

    A text's segmentation does not depend on the texts before or after it.
    """
    positions, anchors = _find_anchor_boundaries(data, window_size)
    boundaries = np.sort(
        np.append(positions, offsets[offsets <= len(data) - window_size])
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    text_indices = np.searchsorted(offsets, boundaries, "right") - 1
    anchors = anchors[np.searchsorted(positions, boundaries, "right") - 1]
    # Two segments suffice to detect a duplicate anchor. Count per text, as a window spanning two texts yields no segment.
    is_first = run_start_mask(text_indices, anchors)
    in_first_two = is_first | np.roll(is_first, 1)
    starts = boundaries[in_first_two]
    text_indices = text_indices[in_first_two]
    anchors = anchors[in_first_two]
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_indices + 1] - window_size + 1
    )
    # The anchor never changes in periodic text, so also split runs at a maximum length.
    segment_counts = np.maximum(-((starts - ends) // window_size), 0)
    run_indices = lengths_to_parent_indices(segment_counts)
    starts = starts[run_indices] + concat_ranges(0, segment_counts) * window_size
    text_indices = text_indices[run_indices]
    return (
        text_indices,
        starts - offsets[text_indices],
        np.minimum(ends[run_indices] - starts, window_size),
        splitmix64_finalize(anchors[run_indices]),
    )


def _find_anchor_boundaries(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where a new anchor begins, and the corresponding anchors.

    Windows within a run can only be identical if the anchor's k-gram occurs twice. The first window that includes the
    repeated k-gram also counts as a boundary, so such an anchor is never mistaken for a unique one.
    """
    positions = [np.zeros(0, np.int64)]
    boundary_anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[start : start + _WINDOWS_PER_BATCH + window_size],
            anchor_length(window_size),
        )
        anchors = _sliding_minima(hashes, window_size - anchor_length(window_size) + 1)
        boundaries = np.flatnonzero(
            run_start_mask(anchors) | (anchors == hashes[-len(anchors) :])
        )[bool(start) :]
        positions.append(start + boundaries)
        boundary_anchors.append(anchors[boundaries])
    return np.concatenate(positions), np.concatenate(boundary_anchors)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (a power of two) by combining the hashes of its two halves."""
    hashed_length = min(8, length)
    hashes = splitmix64_finalize(
        sliding_uint64(data)[: len(data) - hashed_length + 1]
        << np.uint64(64 - 8 * hashed_length)
    )
    while hashed_length < length:
        hashes = (
            hashes[:-hashed_length] * np.uint64(0x9E3779B97F4A7C15)
            + hashes[hashed_length:]
        )
        hashes ^= hashes >> np.uint64(29)
        hashed_length *= 2
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
