"""Executor-side functions for a training pass.

This module and ``tree_kernels`` depend only on NumPy. A Python worker runs garbage collection after every task, which
takes longer than the pass itself once pandas, Arrow and MLlib are loaded.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np


class RowBlock(NamedTuple):
    """A block of rows from one partition. ``draw`` is a uniform random number per row."""

    points: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    draw: np.ndarray


class MaxMetric(float):
    """A metric that is aggregated across partitions by taking the maximum instead of the sum."""

    def __add__(self, other: float) -> MaxMetric:
        return MaxMetric(max(self, other))


def unpack(
    prepare: Callable[[RowBlock, int], Any], folds: set[int], packed: tuple
) -> tuple[dict, dict]:
    block = pickle.loads(packed[0])
    return {fold: prepare(block, fold) for fold in folds}, {}


def advance(work: dict, partition: tuple[dict, dict]) -> tuple[dict, dict]:
    rows_by_fold, previous_states = partition
    states = {fit_id: previous_states.get(fit_id) for fit_id in work}
    for fit_id, (fold, updates, *_) in work.items():
        for update in updates:
            states[fit_id] = update(rows_by_fold[fold], states[fit_id])
    return rows_by_fold, states


def measure(
    work: dict, partitions: Iterator[tuple[dict, dict]]
) -> Iterator[dict[int, list]]:
    for partition in partitions:
        rows_by_fold, states = advance(work, partition)
        yield {
            fit_id: [
                measure_fn(rows_by_fold[fold], states[fit_id])
                for measure_fn in measures
            ]
            for fit_id, (fold, _, measures) in work.items()
        }


def add(left: dict[int, list], right: dict[int, list]) -> dict[int, list]:
    return {
        fit_id: [a + b for a, b in zip(sums, right[fit_id])]
        for fit_id, sums in left.items()
    }


def softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    exp_scores = np.subtract(scores, scores.max(axis=axis, keepdims=True), dtype=float)
    np.exp(exp_scores, out=exp_scores)
    return np.divide(
        exp_scores, exp_scores.sum(axis=axis, keepdims=True), out=exp_scores
    )


def class_counts(classes: int, rows: tuple[RowBlock, np.ndarray], _) -> np.ndarray:
    block, train_mask = rows
    return np.bincount(block.label[train_mask], minlength=classes)


def log_loss_expansion(
    labels: np.ndarray, weights: np.ndarray, rows: tuple[RowBlock, np.ndarray], _
) -> np.ndarray:
    """Return the summed log loss, its gradient and its Hessian packed into one block matrix."""
    block, train_mask = rows
    design = np.column_stack([block.points[train_mask], np.ones(train_mask.sum())])
    probs = softmax(weights @ design.T, axis=0)
    one_hot = labels[:, None] == block.label[train_mask]
    loss = -np.log(np.maximum(probs[one_hot], np.finfo(float).tiny)).sum()
    gradient = ((probs - one_hot) @ design).reshape(1, -1)
    hessian = np.block(
        [
            [(design.T * (p * ((i == j) - q))) @ design for j, q in enumerate(probs)]
            for i, p in enumerate(probs)
        ]
    )
    return np.block([[loss, gradient], [gradient.T, hessian]])
