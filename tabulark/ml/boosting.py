"""Boosting algorithms missing from MLlib: AdaBoost, and multiclass, regularized gradient boosting with early stopping.

Each ``boost`` method is a trainer as defined in ``passes``: every ``yield`` is one Spark pass, and ``update`` modifies
the per-row scores or weights held on the executors. The executor-side functions are in ``tree_kernels``.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabulark.ml import tree_kernels as kernels
from tabulark.ml.learner import ABSENT_CLASS_SCORE, Learner, Predictor, Trial
from tabulark.ml.passes import BlockFunction, Trainer, train_in_lockstep
from tabulark.ml.stage import stage
from tabulark.ml.tree_kernels import Bins, Tree
from tabulark.ml.trees import (
    GiniCriterion,
    NewtonCriterion,
    TreeMedian,
    TreeSum,
    grow_trees,
    quantile_bins,
)

Update = Callable[[BlockFunction], None]
_LOSS_POWERS = {"linear": 1, "square": 2}
_PERFECT_FIT_TOLERANCE = 1e-12


class _Booster(Learner):
    max_together = 20

    @staticmethod
    def fit_together(df: DataFrame, trials: Sequence[Trial]) -> list[Predictor]:
        bins = quantile_bins(
            df, trials[0].learner, sorted({trial.held_out for trial in trials})
        )
        needs_sampling = any(trial.learner.draws_rows() for trial in trials)
        return train_in_lockstep(
            df,
            trials,
            prepare=lambda block, held_out: bins[held_out].encode(
                block, held_out, needs_sampling
            ),
            start=lambda trial, update: trial.learner.boost(
                bins[trial.held_out], update
            ),
        )

    def draws_rows(self) -> bool:
        """Return whether each round samples rows. If not, passes can omit the per-row random values."""
        return False

    @abstractmethod
    def boost(self, bins: Bins, update: Update) -> Trainer:
        """Return the generator that runs this learner's training loop."""


@stage
class GradientBoosting(_Booster):
    """Second-order gradient boosting with squared error or, if ``classes`` is set, log loss.

    Classification grows one tree per class per round. A leaf's value is its negative gradient sum, soft-thresholded
    by ``alpha``, divided by its Hessian sum plus ``lambda_``. A split requires a gain above ``gamma`` and a Hessian
    sum of at least ``min_leaf_weight`` in each child (a row count for squared error). Setting ``patience`` enables
    early stopping: 10% of the rows are held out for validation, and training stops once their mean loss has not
    improved by ``min_improvement`` for that many rounds.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_leaves: int | None = None
    min_leaf_weight: float = 1.0
    alpha: float = 0.0
    lambda_: float = 0.0
    gamma: float = 0.0
    subsample: float = 1.0
    patience: int | None = None
    min_improvement: float = 1e-4

    def extends(self, other: Learner) -> bool:
        return self._differs_by_more("rounds", other)

    def draws_rows(self) -> bool:
        return self.subsample < 1

    def cut_from(self, model: TreeSum) -> TreeSum:
        return replace(model, trees=model.trees[: self.rounds * len(model.start)])

    def boost(self, bins: Bins, update: Update) -> Trainer:
        (split_sizes,) = yield [kernels.split_sizes]
        early_stopping = bool(self.patience) and split_sizes.all()
        (totals,) = yield [partial(kernels.label_totals, self.classes, early_stopping)]
        base_scores = (
            _log_class_priors(totals) if self.classes else totals[:1] / totals[1]
        )
        update(partial(kernels.start_scores, base_scores))

        criterion = NewtonCriterion(
            self.min_leaf_weight, self.alpha, self.lambda_, self.gamma
        )
        eval_metrics = [kernels.validation_loss] if early_stopping else []
        trees, best_loss, best_round = [], math.inf, 0
        for round_number in range(self.rounds):
            gradients = partial(
                kernels.gradients, early_stopping, self.subsample, round_number
            )
            new_trees, losses = yield from grow_trees(
                gradients,
                len(base_scores),
                bins,
                criterion,
                self.max_depth,
                self.max_leaves,
                eval_metrics,
            )
            if early_stopping:
                if (
                    loss := losses[0] / split_sizes[1]
                ) < best_loss - self.min_improvement:
                    best_loss, best_round = loss, round_number
                elif round_number - best_round >= self.patience:
                    break
            scaled_trees = [
                Tree(splits, self.learning_rate * criterion.value(sums))
                for splits, sums in new_trees
            ]
            update(partial(kernels.add_steps, scaled_trees))
            for (splits, values), one_hot in zip(
                scaled_trees, np.eye(len(base_scores))
            ):
                trees.append(bins.decode(Tree(splits, np.outer(values, one_hot))))
        return TreeSum(self.features, self.classes, trees, base_scores.tolist())


def _log_class_priors(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts > 0, np.log(np.maximum(counts, 1) / counts.sum()), ABSENT_CLASS_SCORE
    )


@stage
class AdaBoostClassifier(_Booster):
    """AdaBoost SAMME (Zhu et al. 2009). Stops early only if a tree fits perfectly or is no better than chance."""

    rounds: int = 50
    learning_rate: float = 1.0
    max_depth: int = 1

    def boost(self, bins: Bins, update: Update) -> Trainer:
        (counts,) = yield [partial(kernels.label_totals, self.classes, False)]
        num_classes = max(np.count_nonzero(counts), 2)
        update(kernels.unit_weights)
        trees, tree_weights = [], []
        for _ in range(self.rounds):
            ((splits, sums),), _ = yield from grow_trees(
                kernels.row_weights,
                1,
                bins,
                GiniCriterion(),
                self.max_depth,
                classes=self.classes,
            )
            tree = Tree(splits, sums.argmax(axis=0))
            error = 1 - sums.max(axis=0).sum() / sums.sum()
            if (
                not _PERFECT_FIT_TOLERANCE
                < error
                < 1 - 1 / num_classes - _PERFECT_FIT_TOLERANCE
            ):
                if error <= _PERFECT_FIT_TOLERANCE or not trees:
                    trees.append(tree)
                    tree_weights.append(1.0)
                break
            trees.append(tree)
            tree_weights.append(
                self.learning_rate
                * (math.log((1 - error) / error) + math.log(num_classes - 1))
            )
            multiplier = math.exp(tree_weights[-1])
            update(
                partial(
                    kernels.reweight_mistakes,
                    tree,
                    np.array([1, multiplier]) / (1 - error + error * multiplier),
                )
            )

        # Probabilities are the softmax of the normalized weighted votes, scaled as in the paper's symmetric coding.
        class_scores = (
            np.eye(self.classes)
            * num_classes
            / (num_classes - 1) ** 2
            / sum(tree_weights)
        )
        weighted_trees = [
            bins.decode(Tree(splits, weight * class_scores[leaf_classes]))
            for (splits, leaf_classes), weight in zip(trees, tree_weights)
        ]
        return TreeSum(
            self.features,
            self.classes,
            weighted_trees,
            np.where(counts > 0, 0.0, ABSENT_CLASS_SCORE).tolist(),
        )


@stage
class AdaBoostRegressor(_Booster):
    """AdaBoost.R2 (Drucker 1997). Each tree is fitted on a resample weighted toward rows with high loss so far.

    If ``resample`` is false, each tree is fitted on all rows using sample weights. Trees grow best-first up to
    ``max_leaves``, and nodes with fewer than ``min_split_rows`` rows are not split. Training stops early only if a
    round's weighted loss is 0 or at least 0.5.
    """

    rounds: int = 50
    learning_rate: float = 1.0
    loss: str = "linear"
    max_depth: int = 3
    min_leaf_rows: int = 1
    max_leaves: int | None = None
    min_split_rows: int = 2
    resample: bool = True

    def extends(self, other: Learner) -> bool:
        return self._differs_by_more("rounds", other)

    def draws_rows(self) -> bool:
        return self.resample

    def cut_from(self, model: TreeMedian) -> TreeMedian:
        prefix = slice(self.rounds)
        return replace(
            model,
            trees=model.trees[prefix],
            votes=model.votes[prefix],
            leaf_sizes=model.leaf_sizes[prefix],
        )

    def boost(self, bins: Bins, update: Update) -> Trainer:
        if self.loss not in _LOSS_POWERS:
            raise ValueError(
                f"loss must be one of {tuple(_LOSS_POWERS)}, not {self.loss!r}"
            )
        power = _LOSS_POWERS[self.loss]
        criterion = NewtonCriterion(
            self.min_leaf_rows, min_split_weight=self.min_split_rows
        )
        update(kernels.unit_weights)
        trees, tree_weights, leaf_sizes = [], [], []
        for round_number in range(self.rounds):
            stats_fn = (
                partial(kernels.weighted_resample, round_number)
                if self.resample
                else kernels.weighted_rows
            )
            ((splits, sums),), _ = yield from grow_trees(
                stats_fn, 1, bins, criterion, self.max_depth, self.max_leaves
            )
            tree = Tree(splits, criterion.value(sums))
            leaf_sizes.append(sums[[1, -1]].T.tolist())
            (num_rows, total_weight, weighted_loss), max_loss = yield [
                partial(kernels.loss_totals, tree, power),
                partial(kernels.worst_loss, tree, power),
            ]
            loss = (
                weighted_loss / total_weight / max_loss
                if max_loss > _PERFECT_FIT_TOLERANCE
                else 0.0
            )
            if not 0 < loss < 0.5:
                if loss == 0 or not trees:
                    trees.append(tree)
                    tree_weights.append(1.0)
                break
            trees.append(tree)
            tree_weights.append(self.learning_rate * math.log((1 - loss) / loss))
            # Normalize the mean sample weight to about 1, so the resample size stays close to the row count.
            scale = num_rows / total_weight * math.exp(-tree_weights[-1] * loss)
            update(
                partial(
                    kernels.reweight_by_loss,
                    tree,
                    power,
                    tree_weights[-1] / max_loss,
                    scale,
                )
            )
        return TreeMedian(
            self.features,
            0,
            [bins.decode(tree) for tree in trees],
            tree_weights,
            leaf_sizes[: len(trees)],
        )
