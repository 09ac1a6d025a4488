"""Multiply two blocks of a sparse binary matrix in bounded memory, regardless of column density."""

from __future__ import annotations

import numpy as np

from tabulark.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# A dense multiplication processes about this many cells in the time the sparse path takes to accumulate one pair.
_DENSE_SPEEDUP = 512
_DENSE_COLUMNS = 2048
_PAIRS_PER_BATCH = 1 << 20


class _ColumnMajorBlock:
    """The nonzero entries of a matrix block in compressed sparse column (CSC) layout."""

    def __init__(self, columns: np.ndarray, row_sizes: np.ndarray, width: int) -> None:
        self.height = len(row_sizes)
        self.counts = np.bincount(columns, minlength=width)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = lengths_to_parent_indices(row_sizes)[np.argsort(columns)]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[self.rows(columns), lengths_to_parent_indices(self.counts[columns])] = 1
        return matrix


def count_intersections(
    left_keys: np.ndarray,
    left_sizes: np.ndarray,
    right_keys: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of every left set with every right set.

    Each side is given as the concatenated keys of its sets, plus the set sizes. Each key is a matrix column that adds
    one to every pair of rows containing it: pair by pair for sparse columns, and by matrix multiplication for dense ones.
    """
    keys, columns = np.unique(np.append(left_keys, right_keys), return_inverse=True)
    left = _ColumnMajorBlock(columns[: len(left_keys)], left_sizes, len(keys))
    right = _ColumnMajorBlock(columns[len(left_keys) :], right_sizes, len(keys))
    counts = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.counts * right.counts
    is_dense = pair_counts * _DENSE_SPEEDUP > counts.size

    for batch in np.split(
        np.flatnonzero(is_dense), range(_DENSE_COLUMNS, is_dense.sum(), _DENSE_COLUMNS)
    ):
        counts += (left.dense(batch) @ right.dense(batch).T).astype(np.int64)
    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in np.split(
        sparse_columns,
        np.flatnonzero(
            run_start_mask(np.cumsum(pair_counts[sparse_columns]) // _PAIRS_PER_BATCH)
        )[1:],
    ):
        left_entry_columns = np.repeat(batch, left.counts[batch])
        flat_indices = np.repeat(
            left.rows(batch), right.counts[left_entry_columns]
        ) * right.height + right.rows(left_entry_columns)
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts
