"""Decision tree ensemble models, and tree training from histograms aggregated across Spark partitions."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabulark.ml import tree_kernels
from tabulark.ml.learner import ABSENT_CLASS_SCORE, BatchPredictor, Learner
from tabulark.ml.passes import BlockFunction
from tabulark.ml.quantiles import summarize_quantiles
from tabulark.ml.stage import stage
from tabulark.ml.tree_kernels import BinnedRows, Bins, Tree, assign_leaves
from tabulark.operators.ranking import equal_frequency_edges

BINS = 64
_ROUNDING_TOLERANCE = 1e-9


class TreeNode(NamedTuple):
    tree_no: int
    node_no: int
    parent_no: int | None
    feature: str | None
    threshold: float | None
    row_count: int
    value: float
    vote_weight: float


@stage
class _Ensemble(BatchPredictor):
    trees: Sequence[Tree]

    def tree_count(self) -> int:
        return len(self.trees)


@stage
class TreeSum(_Ensemble):
    """Additive ensemble that scores a row as the base score ``start`` plus its leaf value in each tree."""

    start: Sequence[float]

    def scores(self, points: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(points.T)
        scores = np.tile(np.array(self.start, dtype=float), (len(points), 1))
        for splits, values in self.trees:
            scores += np.take(values, assign_leaves(splits, columns), axis=0)
        return scores


@stage
class TreeMean(_Ensemble):
    """Ensemble that averages leaf values (regression) or class probabilities (classification) across trees."""

    def scores(self, points: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(points.T)
        means = sum(
            np.take(values, assign_leaves(splits, columns), axis=0)
            for splits, values in self.trees
        )
        means /= len(self.trees)
        return (
            np.log(means, out=np.full_like(means, ABSENT_CLASS_SCORE), where=means > 0)
            if self.classes
            else means
        )


@stage
class TreeMedian(_Ensemble):
    """Ensemble that returns the weighted median of the trees' predictions.

    ``leaf_sizes`` holds the training weight and row count of each leaf.
    """

    votes: Sequence[float]
    leaf_sizes: Sequence[Sequence[Sequence[float]]] = ()

    def nodes(self) -> Iterator[TreeNode]:
        """Yield every node, numbering trees from 1. Split ``k`` creates nodes ``2k - 1`` (left) and ``2k`` (right)."""
        for tree, ((splits, values), sizes, vote) in enumerate(
            zip(self.trees, self.leaf_sizes, self.votes), start=1
        ):
            leaf_to_node = [0]
            parents = [None]
            node_splits = {}
            for leaf, feature, threshold in splits:
                node_splits[leaf_to_node[leaf]] = (self.features[feature], threshold)
                parents += [leaf_to_node[leaf]] * 2
                leaf_to_node[leaf] = len(parents) - 2
                leaf_to_node.append(len(parents) - 1)
            sums = np.zeros((len(parents), 3))
            sums[leaf_to_node] = [
                (value * weight, weight, count)
                for value, (weight, count) in zip(values, sizes)
            ]
            for node in range(len(parents) - 1, 0, -1):
                sums[parents[node]] += sums[node]
            for node, (total, weight, count) in enumerate(sums.tolist()):
                feature, threshold = node_splits.get(node, (None, None))
                yield TreeNode(
                    tree,
                    node,
                    parents[node],
                    feature,
                    threshold,
                    round(count),
                    total / weight,
                    vote,
                )

    def scores(self, points: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(points.T)
        preds = np.column_stack(
            [
                np.take(values, assign_leaves(splits, columns))
                for splits, values in self.trees
            ]
        )
        order = preds.argsort(axis=1)
        median_idx = (
            np.take(self.votes, order).cumsum(axis=1) >= sum(self.votes) / 2
        ).argmax(axis=1, keepdims=True)
        return np.take_along_axis(
            preds, np.take_along_axis(order, median_idx, axis=1), axis=1
        )


def quantile_bins(
    df: DataFrame, learner: Learner, held_out: Sequence[int]
) -> dict[int, Bins]:
    """Compute equal-frequency bins for each held-out fold from the exact quantiles of all rows in the other folds."""
    summary_df = summarize_quantiles(df, learner.features, held_out, BINS)
    quantiles_df = equal_frequency_edges(
        summary_df, ["held_out", "feature"], "value", BINS, "copies"
    )
    edges = {fold: [[] for _ in learner.features] for fold in held_out}
    for fold, feature, _, edge in quantiles_df.collect():
        edges[fold][feature].append(edge)
    return {fold: Bins(fold_edges) for fold, fold_edges in edges.items()}


@dataclass(frozen=True)
class NewtonCriterion:
    """Computes split scores and leaf values from gradient and Hessian sums (Chen and Guestrin 2016).

    Minimum weights apply to the last statistic: the Hessian, or the row count if one follows it.
    """

    min_weight: float
    l1: float = 0.0
    l2: float = 0.0
    min_gain: float = 0.0
    min_split_weight: float = 0.0

    def weight(self, sums: np.ndarray) -> np.ndarray:
        return sums[-1]

    def value(self, sums: np.ndarray) -> np.ndarray:
        return (np.clip(sums[0], -self.l1, self.l1) - sums[0]) / np.maximum(
            sums[1] + self.l2, _ROUNDING_TOLERANCE
        )

    def score(self, sums: np.ndarray) -> np.ndarray:
        thresholded_grad = (
            np.maximum(np.abs(sums[0]) - self.l1, 0) if self.l1 else sums[0]
        )
        return np.square(thresholded_grad) / np.maximum(
            sums[1] + self.l2, _ROUNDING_TOLERANCE
        )


@dataclass(frozen=True)
class GiniCriterion:
    """Scores splits by weighted Gini impurity, computed from per-class weight sums."""

    min_weight: float = 0.0
    min_gain: float = 0.0
    min_split_weight: float = 0.0

    def weight(self, sums: np.ndarray) -> np.ndarray:
        return sums.sum(axis=0)

    def score(self, sums: np.ndarray) -> np.ndarray:
        return np.square(sums).sum(axis=0) / np.maximum(
            self.weight(sums), _ROUNDING_TOLERANCE
        )


@dataclass(eq=False)
class _Node:
    sums: np.ndarray
    gain: float = 0.0
    split: tuple[int, int] | None = None
    children: tuple[_Node, ...] = ()


def grow_trees(
    statistics: Callable[[BinnedRows, np.ndarray], np.ndarray],
    num_trees: int,
    bins: Bins,
    criterion: NewtonCriterion | GiniCriterion,
    max_depth: int,
    max_leaves: int | None = None,
    extra_metrics: Sequence[BlockFunction] = (),
    classes: int = 1,
) -> Generator[Sequence[BlockFunction], Sequence, tuple[list[Tree], list]]:
    """Grow ``num_trees`` trees with one data pass per level, as a sub-generator of a trainer.

    ``statistics`` returns the values to aggregate for the criterion, indexed by tree, statistic and row. The returned
    trees hold sums per statistic and leaf in place of leaf values. ``extra_metrics`` are computed in the first pass,
    and their sums are also returned. Only the lower-weight child of each split is aggregated; its sibling is derived
    by histogram subtraction. With multiple ``classes``, each statistic is summed separately for each label.
    """
    histogram_fn = partial(tree_kernels.histograms, statistics, classes=classes)
    plans = [([], [tree_index]) for tree_index in range(num_trees)]
    histograms, *extra_results = yield [
        partial(histogram_fn, plans, num_trees, bins.offsets),
        *extra_metrics,
    ]
    roots = nodes = [
        _Node(sums) for sums in histograms[:, :, : bins.offsets[1]].sum(axis=2).T
    ]
    for depth in range(1, max_depth + 1):
        _choose_splits(nodes, histograms, bins, criterion)
        layouts = [
            _select_splits_best_first(root, max_leaves or 2**max_depth)
            for root in roots
        ]
        active_leaves = {leaf for _, leaves in layouts for leaf in leaves}
        parents = [
            index
            for index, node in enumerate(nodes)
            if active_leaves.intersection(node.children)
        ]
        if depth == max_depth or not parents:
            break
        siblings = [
            sorted(nodes[index].children, key=lambda node: criterion.weight(node.sums))
            for index in parents
        ]
        smaller, larger = zip(*siblings)
        slots = {node: slot for slot, node in enumerate(smaller)}
        plans = [
            (splits, [slots.get(leaf, -1) for leaf in leaves])
            for splits, leaves in layouts
        ]
        (computed,) = yield [partial(histogram_fn, plans, len(slots), bins.offsets)]
        nodes, histograms = [*smaller, *larger], np.concatenate(
            [computed, histograms[:, parents] - computed], axis=1
        )
    return [
        Tree(splits, np.column_stack([leaf.sums for leaf in leaves]))
        for splits, leaves in layouts
    ], extra_results


def _choose_splits(
    nodes: Sequence[_Node],
    histograms: np.ndarray,
    bins: Bins,
    criterion: NewtonCriterion | GiniCriterion,
) -> None:
    """Assign each node its highest-gain valid split, if there is one."""
    cumulative = histograms.cumsum(axis=2)
    left = cumulative - (cumulative - histograms)[:, :, bins.offsets[bins.feature]]
    totals = np.column_stack([node.sums for node in nodes])[:, :, None]
    right = totals - left
    parent_score = criterion.score(totals)
    min_child_weight = np.maximum(
        criterion.min_weight, _ROUNDING_TOLERANCE * criterion.weight(totals)
    )
    is_valid = (
        np.minimum(criterion.weight(left), criterion.weight(right)) >= min_child_weight
    )
    gains = np.where(
        is_valid,
        criterion.score(left)
        + criterion.score(right)
        - parent_score * (1 + _ROUNDING_TOLERANCE),
        0,
    )
    for index, (node, best_bin) in enumerate(zip(nodes, gains.argmax(axis=1))):
        if (
            gains[index, best_bin] > criterion.min_gain
            and criterion.weight(node.sums) >= criterion.min_split_weight
        ):
            feature = int(bins.feature[best_bin])
            node.gain, node.split = gains[index, best_bin], (
                feature,
                int(best_bin - bins.offsets[feature]),
            )
            node.children = (
                _Node(left[:, index, best_bin].copy()),
                _Node(right[:, index, best_bin].copy()),
            )


def _select_splits_best_first(
    root: _Node, max_leaves: int
) -> tuple[list[tuple[int, int, int]], list[_Node]]:
    """Return the splits and leaves produced by repeatedly splitting the leaf with the highest gain."""
    splits, leaves = [], [root]
    heap = [(-root.gain, 0)] if root.children else []
    while heap and len(leaves) < max_leaves:
        _, leaf = heapq.heappop(heap)
        splits.append((leaf, *leaves[leaf].split))
        leaves[leaf], right_child = leaves[leaf].children
        leaves.append(right_child)
        for child in (leaf, len(leaves) - 1):
            if leaves[child].children:
                heapq.heappush(heap, (-leaves[child].gain, child))
    return splits, leaves
