"""Executor-side kernels for boosting: leaf assignment, histogram aggregation, and score and weight updates."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tabulark.functions.randomness import derive_uniform
from tabulark.ml.kernels import RowBlock, MaxMetric, softmax

_VALIDATION_FRACTION = 0.1
_MIN_PROBABILITY = 1e-12
# Up to this many splits, evaluating each split on all rows is faster than level-wise traversal.
_MAX_SEQUENTIAL_SPLITS = 15
# The equivalent limit for binned features, which take one byte per value.
_MAX_SEQUENTIAL_BINNED_SPLITS = 255
# Poisson counts with at least this mean are sampled from the normal approximation.
_NORMAL_APPROX_THRESHOLD = 100
_COMMON_COUNTS = 2
# Features share a joint histogram as long as it has this many rows per cell and is small enough to stay in cache.
_ROWS_PER_CELL, _MAX_JOINT_CELLS = 3, 1 << 14


class Tree(NamedTuple):
    """A decision tree stored as an ordered list of (leaf, feature, threshold) splits.

    All rows start in leaf 0. Split ``i`` moves the rows of its leaf that exceed the threshold to leaf ``i + 1``.
    """

    splits: Sequence[tuple[int, int, float]]
    values: Sequence


def assign_leaves(
    splits: Sequence[tuple[int, int, float]], columns: np.ndarray
) -> np.ndarray:
    """Return the leaf index of each row, given a matrix of shape (features, rows)."""
    if len(splits) > (
        _MAX_SEQUENTIAL_BINNED_SPLITS
        if columns.itemsize == 1
        else _MAX_SEQUENTIAL_SPLITS
    ):
        return _traverse_by_level(splits, columns)
    leaves = np.zeros(columns.shape[1], dtype=np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
        goes_right = (leaves == leaf) & (columns[feature] > threshold)
        leaves += goes_right.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
    return leaves


def _traverse_by_level(
    splits: Sequence[tuple[int, int, float]], columns: np.ndarray
) -> np.ndarray:
    """Assign leaves level by level. Split ``i`` creates nodes ``2i + 1`` and ``2i + 2``; a leaf points to itself."""
    num_nodes = 2 * len(splits) + 1
    features = np.zeros(num_nodes, int)
    thresholds = np.full(num_nodes, np.inf)
    left_child = np.arange(num_nodes)
    leaf_to_node, depths = [0], [0]
    for split_index, (leaf, feature, threshold) in enumerate(splits):
        node = leaf_to_node[leaf]
        features[node], thresholds[node], left_child[node] = (
            feature,
            threshold,
            2 * split_index + 1,
        )
        leaf_to_node[leaf] = 2 * split_index + 1
        leaf_to_node.append(2 * split_index + 2)
        depths += [depths[node] + 1] * 2
    rows = np.arange(columns.shape[1])
    row_nodes = np.zeros_like(rows)
    offsets = features * len(rows)
    for _ in range(max(depths)):
        row_nodes = left_child.take(row_nodes) + (
            columns.take(offsets.take(row_nodes) + rows) > thresholds.take(row_nodes)
        )
    node_to_leaf = np.zeros(num_nodes, int)
    node_to_leaf[leaf_to_node] = np.arange(len(leaf_to_node))
    return node_to_leaf.take(row_nodes)


class BinnedRows(NamedTuple):
    """A partition's training rows, with bin indices of shape (features, rows) and an optional random draw per row."""

    codes: np.ndarray
    label: np.ndarray
    is_validation: np.ndarray
    draws: np.ndarray | None


class Bins:
    """Candidate split thresholds for each feature. Histograms concatenate the bins of all features."""

    def __init__(self, edges: Sequence[Sequence[float]]) -> None:
        self.edges = [np.unique(feature_edges) for feature_edges in edges]
        sizes = [len(feature_edges) + 1 for feature_edges in self.edges]
        self.offsets = np.cumsum([0, *sizes])
        self.feature = np.repeat(np.arange(len(sizes)), sizes)

    def encode(
        self, block: RowBlock, held_out: int, with_draws: bool = True
    ) -> BinnedRows:
        is_train = block.fold != held_out
        codes = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, block.points[is_train].T)
        ]
        is_validation = block.draw[is_train] < _VALIDATION_FRACTION
        draws = block.draw[is_train] if with_draws else None
        return BinnedRows(
            np.array(codes, dtype=np.uint8), block.label[is_train], is_validation, draws
        )

    def decode(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to feature values."""
        splits = [
            (leaf, feature, float(self.edges[feature][code]))
            for leaf, feature, code in tree.splits
        ]
        return Tree(splits, np.asarray(tree.values).tolist())


def histograms(
    statistics: Callable,
    plans: list,
    slots: int,
    offsets: np.ndarray,
    rows: BinnedRows,
    state: np.ndarray,
    classes: int = 1,
) -> np.ndarray:
    """Compute histograms indexed by statistic, slot and bin.

    Each plan holds a tree's splits and the output slot of each leaf, or -1 to skip the leaf.
    With multiple ``classes``, each statistic is summed separately for each class label.
    """
    sums, sizes = None, np.diff(offsets).tolist()
    for (splits, leaf_slots), values in zip(plans, statistics(rows, state)):
        if sums is None:
            sums = np.zeros((len(values) * classes, slots, offsets[-1]))
        active = {leaf: slot for leaf, slot in enumerate(leaf_slots) if slot >= 0}
        if active:
            leaves = assign_leaves(splits, rows.codes)
            sums[:, list(active.values())] = _leaf_histograms(
                leaves, list(active), rows, sizes, values, classes
            )
    return sums


def _leaf_histograms(
    leaves: np.ndarray,
    active_leaves: list[int],
    rows: BinnedRows,
    sizes: list[int],
    values: np.ndarray,
    classes: int,
) -> np.ndarray:
    """Compute histograms indexed by statistic, active leaf and bin, scanning the rows once per feature group."""
    leaf_position = np.zeros(len(leaves), dtype=np.min_scalar_type(len(active_leaves)))
    for position, leaf in enumerate(active_leaves, start=1):
        leaf_position += (leaves == leaf).view(np.uint8) * leaf_position.dtype.type(
            position
        )
    active_rows = None if leaf_position.all() else np.flatnonzero(leaf_position > 0)
    if active_rows is not None:
        values = values.take(active_rows, axis=1)
    row_keys = (leaf_position - 1).astype(
        np.min_scalar_type(classes * len(active_leaves))
    )
    if classes > 1:
        row_keys += rows.label.astype(row_keys.dtype) * len(active_leaves)
    marginals = []
    for group in _group_features(
        sizes,
        min(values.shape[1] // _ROWS_PER_CELL, _MAX_JOINT_CELLS) // len(active_leaves),
    ):
        shape = (classes, len(active_leaves), *sizes[group])
        cells = row_keys.astype(np.min_scalar_type(math.prod(shape)))
        for code, size in zip(rows.codes[group], sizes[group]):
            cells *= size
            cells += code
        cells = (cells if active_rows is None else cells.take(active_rows)).astype(
            np.intp
        )
        joint = np.array(
            [np.bincount(cells, value, math.prod(shape)) for value in values]
        )
        for size in sizes[group]:
            joint = joint.reshape(len(values) * classes, len(active_leaves), size, -1)
            marginals.append(joint.sum(axis=3))
            joint = joint.sum(axis=2)
    return np.concatenate(marginals, axis=2)


def _group_features(sizes: list[int], max_cells: int) -> Iterator[slice]:
    """Yield slices of features with at most ``max_cells`` bin combinations. A single feature may exceed the limit."""
    start = 0
    for end in range(1, len(sizes) + 1):
        if end == len(sizes) or math.prod(sizes[start : end + 1]) > max_cells:
            yield slice(start, end)
            start = end


def split_sizes(rows: BinnedRows, _) -> np.ndarray:
    return np.bincount(rows.is_validation, minlength=2)


def label_totals(classes: int, validate: bool, rows: BinnedRows, _) -> np.ndarray:
    labels = rows.label[~rows.is_validation] if validate else rows.label
    return (
        np.bincount(labels, minlength=classes)
        if classes
        else np.array([labels.sum(), len(labels)])
    )


def start_scores(start: np.ndarray, rows: BinnedRows, _) -> np.ndarray:
    return np.repeat(start[:, None], len(rows.label), axis=1)


def add_steps(
    steps: Sequence[Tree], rows: BinnedRows, scores: np.ndarray
) -> np.ndarray:
    updated_scores = np.empty_like(scores)
    for (splits, values), current, updated in zip(steps, scores, updated_scores):
        np.add(current, values.take(assign_leaves(splits, rows.codes)), out=updated)
    return updated_scores


def gradients(
    validate: bool,
    subsample: float,
    round_number: int,
    rows: BinnedRows,
    scores: np.ndarray,
) -> np.ndarray:
    """Compute the gradient and Hessian per output and row, zeroing validation rows and rows not sampled this round."""
    grad_hess = np.empty((len(scores), 2, len(rows.label)))
    if len(scores) > 1:
        probs = softmax(scores, axis=0)
        np.subtract(probs, _one_hot(rows.label, len(scores)), out=grad_hess[:, 0])
        np.multiply(
            probs, np.subtract(1, probs, out=grad_hess[:, 1]), out=grad_hess[:, 1]
        )
    else:
        grad_hess[:, 0], grad_hess[:, 1] = scores - rows.label, 1
    if validate:
        grad_hess *= (~rows.is_validation).astype(float)
    if subsample < 1:
        grad_hess *= derive_uniform(rows.draws, round_number) < subsample
    return grad_hess


def validation_loss(rows: BinnedRows, scores: np.ndarray) -> float:
    labels = rows.label[rows.is_validation]
    scores = scores[:, rows.is_validation]
    if len(scores) == 1:
        return np.square(scores - labels).sum()
    return -np.log(
        softmax(scores, axis=0)[_one_hot(labels, len(scores))] + _MIN_PROBABILITY
    ).sum()


def _one_hot(labels: np.ndarray, classes: int) -> np.ndarray:
    return labels == np.arange(classes)[:, None]


def unit_weights(rows: BinnedRows, _) -> np.ndarray:
    return np.ones(len(rows.label))


def row_weights(_: BinnedRows, weights: np.ndarray) -> np.ndarray:
    return weights[None, None]


def reweight_mistakes(
    tree: Tree, factors: np.ndarray, rows: BinnedRows, weights: np.ndarray
) -> np.ndarray:
    return weights * factors.take(
        tree.values.take(assign_leaves(tree.splits, rows.codes)) != rows.label
    )


def weighted_rows(rows: BinnedRows, weights: np.ndarray) -> np.ndarray:
    """Return weighted squared-error statistics and a row count."""
    return np.array([[-rows.label * weights, weights, np.ones_like(weights)]])


def weighted_resample(
    round_number: int, rows: BinnedRows, weights: np.ndarray
) -> np.ndarray:
    """Return squared-error statistics for a bootstrap sample in which each row appears Poisson(weight) times."""
    sample_counts = sample_poisson(weights, derive_uniform(rows.draws, round_number))
    return np.array([[-rows.label * sample_counts, sample_counts]])


def sample_poisson(means: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Convert each row's uniform draw to a Poisson count by inverse transform sampling."""
    is_large = means >= _NORMAL_APPROX_THRESHOLD
    pmf = np.exp(-means)
    counts = np.zeros(len(means))
    is_active = ~is_large & (draws >= pmf)
    remainder = draws - pmf
    # Most rows need the first iterations, so running those on whole arrays is faster than indexing the active rows.
    for count in range(1, _COMMON_COUNTS + 1):
        counts += is_active
        pmf = pmf * means / count
        is_active &= (remainder >= pmf) & (pmf > 0)
        remainder -= pmf
    rows = np.flatnonzero(is_active)
    pmf = pmf[rows]
    remainder = remainder[rows]
    count = _COMMON_COUNTS + 1
    while len(rows):
        counts[rows], pmf = count, pmf * means[rows] / count
        is_active = (remainder >= pmf) & (pmf > 0)
        rows, pmf, remainder, count = (
            rows[is_active],
            pmf[is_active],
            (remainder - pmf)[is_active],
            count + 1,
        )
    normal = np.sqrt(-2 * np.log1p(-draws[is_large])) * np.cos(
        2 * np.pi * derive_uniform(draws[is_large], 0)
    )
    counts[is_large] = np.rint(means[is_large] + np.sqrt(means[is_large]) * normal)
    return counts


def _compute_losses(tree: Tree, power: int, rows: BinnedRows) -> np.ndarray:
    return (
        np.abs(tree.values.take(assign_leaves(tree.splits, rows.codes)) - rows.label)
        ** power
    )


def loss_totals(
    tree: Tree, power: int, rows: BinnedRows, weights: np.ndarray
) -> np.ndarray:
    return np.array(
        [len(weights), weights.sum(), weights @ _compute_losses(tree, power, rows)]
    )


def worst_loss(tree: Tree, power: int, rows: BinnedRows, _) -> MaxMetric:
    return MaxMetric(_compute_losses(tree, power, rows).max(initial=0))


def reweight_by_loss(
    tree: Tree,
    power: int,
    rate: float,
    level: float,
    rows: BinnedRows,
    weights: np.ndarray,
) -> np.ndarray:
    return weights * level * np.exp(rate * _compute_losses(tree, power, rows))
