"""Regularised linear and logistic regression.

Coefficients are in the units of the features. The trials of a hyperparameter search share their passes over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, exp

from tabulark.functions.vectors import dot, point, to_matrix
from tabulark.ml import kernels
from tabulark.ml.learner import (
    ABSENT_CLASS_SCORE,
    LIMIT_FIELD_METADATA,
    BatchPredictor,
    Learner,
    Predictor,
    Trial,
)
from tabulark.ml.passes import Trainer, train_in_lockstep
from tabulark.ml.stage import stage
from tabulark.workspace import log

_NEWTON_TOLERANCE = 1e-9
_NEGLIGIBLE_VARIANCE = 1e-14


@stage
class LinearModel(BatchPredictor):
    """A linear model with a weight vector and intercept per output: one output for regression, else one per class."""

    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def scores(self, points: np.ndarray) -> np.ndarray:
        return points @ np.transpose(self.weights) + self.intercepts

    def outputs(self) -> Column:
        scores = array(
            *[dot(self.features, w) + b for w, b in zip(self.weights, self.intercepts)]
        )
        if not self.classes:
            return scores
        exp_scores = [
            exp(scores[label] - array_max(scores)) for label in range(self.classes)
        ]
        return array(*[exp_score / sum(exp_scores) for exp_score in exp_scores])


@stage
class ElasticNet(Learner):
    """Minimises ``MSE / 2 + alpha * (l1_ratio * sum |w| + (1 - l1_ratio) / 2 * sum w^2)``; ratio 1 is the lasso.

    A single scan computes the Gram matrix of every fold. All hyperparameter settings and folds are solved from these
    matrices, which avoids a scan per fit. Logs a warning if coordinate descent does not converge within ``max_sweeps``.
    """

    alpha: float = 1.0
    l1_ratio: float = 1.0
    max_sweeps: int = field(default=20_000, metadata=LIMIT_FIELD_METADATA)

    @staticmethod
    def fit_together(df: DataFrame, trials: Sequence[Trial]) -> list[Predictor]:
        learner = trials[0].learner
        fold_grams = _compute_gram_matrices(df, [*learner.features, learner.label])
        sums = np.array(
            [
                sum(gram for fold, gram in fold_grams.items() if fold != trial.held_out)
                for trial in trials
            ]
        )
        moments = sums / sums[:, -1:, -1:]
        means = moments[:, -1, :-1]
        covariances = moments[:, :-1, :-1] - means[:, :, None] * means[:, None, :]
        alphas, l1_ratios = np.array(
            [(trial.learner.alpha, trial.learner.l1_ratio) for trial in trials]
        ).T
        max_sweeps = max(trial.learner.max_sweeps for trial in trials)
        weights = _coordinate_descent(
            covariances, alphas * l1_ratios, alphas * (1 - l1_ratios), max_sweeps
        )
        intercepts = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
        return [
            LinearModel(learner.features, 0, [w], [b])
            for w, b in zip(weights.tolist(), intercepts.tolist())
        ]


def _compute_gram_matrices(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, np.ndarray]:
    """Return each fold's Gram matrix of ``columns`` with a constant column of ones appended."""
    num_columns = len(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            values = np.column_stack(
                [to_matrix(batch["point"], num_columns), np.ones(len(batch))]
            )
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                totals[fold] = (
                    totals.get(fold, 0)
                    + values[folds == fold].T @ values[folds == fold]
                )
        for fold, total in totals.items():
            cells = np.arange(total.size)
            yield pa.record_batch(
                {"fold": np.full(len(cells), fold), "cell": cells, "sum": total.ravel()}
            )

    vectors_df = df.select("fold", point(columns).alias("point"))
    cells_df = (
        vectors_df.mapInArrow(aggregate_partition, "fold int, cell long, sum double")
        .groupBy("fold", "cell")
        .sum("sum")
    )
    fold_grams: dict[int, np.ndarray] = {}
    for fold, cell, total in cells_df.collect():
        fold_grams.setdefault(fold, np.zeros((num_columns + 1, num_columns + 1))).flat[
            cell
        ] = total
    return fold_grams


def _coordinate_descent(
    covariances: np.ndarray, l1: np.ndarray, l2: np.ndarray, max_sweeps: int
) -> np.ndarray:
    """Solve a batch of elastic net problems, each given as a covariance matrix with the target after the features."""
    variances = covariances.diagonal(axis1=1, axis2=2)
    weights = np.zeros_like(variances[:, :-1])
    curvature = np.where(
        variances > _NEGLIGIBLE_VARIANCE, variances + l2[:, None], np.inf
    )

    def is_negligible(values: np.ndarray) -> np.ndarray:
        return np.square(values) * variances[:, :-1] <= _NEGLIGIBLE_VARIANCE * np.abs(
            variances[:, -1:]
        )

    for _ in range(max_sweeps):
        previous_weights = weights.copy()
        for column in range(weights.shape[1]):
            weights[:, column] = 0
            residual_cov = covariances[:, column, -1] - np.einsum(
                "pf,pf->p", covariances[:, column, :-1], weights
            )
            weights[:, column] = (
                residual_cov - np.clip(residual_cov, -l1, l1)
            ) / curvature[:, column]
        if is_negligible(weights - previous_weights).all():
            break
    else:
        log.warning("The elastic net has not converged after %d sweeps", max_sweeps)
    # A duplicate column can sit exactly on the L1 threshold, where rounding error alone would leave its weight nonzero.
    return np.where(is_negligible(weights), 0.0, weights)


@stage
class LogisticRegression(Learner):
    """Minimises ``c * summed log loss + sum w^2 / 2`` with a weight vector per class, using damped Newton steps.

    Newton's method needs about ten passes where a first-order solver needs hundreds. Its Hessian grows with the
    square of features times classes, so it suits tens of features, not thousands. Logs a warning if the solver does
    not converge within ``max_passes``.
    """

    c: float = 1.0
    max_passes: int = field(default=200, metadata=LIMIT_FIELD_METADATA)

    @staticmethod
    def fit_together(df: DataFrame, trials: Sequence[Trial]) -> list[Predictor]:
        return train_in_lockstep(
            df,
            trials,
            prepare=lambda block, held_out: (block, block.fold != held_out),
            start=lambda trial, _: trial.learner.descend(),
        )

    def descend(self) -> Trainer:
        (counts,) = yield [partial(kernels.class_counts, self.classes)]
        labels = np.flatnonzero(counts)
        is_weight = np.tile(
            np.arange(len(self.features) + 1) < len(self.features), len(labels)
        )
        # Softmax is invariant to a common shift of the intercepts, so penalise their sum to fix it at zero.
        penalty = (np.diag(is_weight) + np.outer(~is_weight, ~is_weight)).astype(float)
        coefficients = np.zeros(len(is_weight))
        step = 0.0
        best_objective = np.inf
        for _ in range(self.max_passes):
            candidate = coefficients + step
            (sums,) = yield [
                partial(
                    kernels.log_loss_expansion,
                    labels,
                    candidate.reshape(len(labels), -1),
                )
            ]
            objective = self.c * sums[0, 0] + candidate @ penalty @ candidate / 2
            if objective > best_objective:
                step /= 2
                continue
            gradient = self.c * sums[0, 1:] + penalty @ candidate
            coefficients = candidate
            best_objective = objective
            step = -np.linalg.solve(self.c * sums[1:, 1:] + penalty, gradient)
            if -gradient @ step <= _NEWTON_TOLERANCE * objective:
                break
        else:
            log.warning(
                "Logistic regression with c = %g has not converged after %d passes",
                self.c,
                self.max_passes,
            )
        solution = np.zeros((self.classes, len(self.features) + 1))
        solution[:, -1] = ABSENT_CLASS_SCORE
        solution[labels] = coefficients.reshape(len(labels), -1)
        return LinearModel(
            self.features,
            self.classes,
            solution[:, :-1].tolist(),
            solution[:, -1].tolist(),
        )
