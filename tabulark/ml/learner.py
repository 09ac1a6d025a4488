"""Base classes and shared training logic for regressors and classifiers."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, fields
from functools import partial
from itertools import batched, chain, product
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, arrow_udf, lit

from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.functions.vectors import point, to_matrix
from tabulark.ml.kernels import softmax
from tabulark.ml.stage import Fittable, Fitted, stage
from tabulark.session import run_concurrently, ship_package

NO_HOLDOUT = -1
# Score for a class that is absent from the training data; its probability is exactly 0.
ABSENT_CLASS_SCORE = -1e6
# Marks a field as a solver limit rather than a model hyperparameter.
LIMIT_FIELD_METADATA = {"limit": True}


@stage
class Predictor(Fitted):
    """Adds a ``prediction`` column.

    If ``classes`` is set, the prediction is the most probable label and ``probability`` holds the class probabilities.
    """

    features: Sequence[str]
    classes: int

    def _with_prediction(self, df: DataFrame, outputs: Column) -> DataFrame:
        if not self.classes:
            return df.withColumn("prediction", outputs[0])
        predicted_class = array_position("probability", array_max("probability")) - 1
        return df.withColumn("probability", outputs).withColumn(
            "prediction", predicted_class.cast("int")
        )


@stage
class BatchPredictor(Predictor):
    """A model that scores a batch of rows with NumPy, so that many such models can share one scan."""

    @abstractmethod
    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return one row per feature vector: the predicted value, or one logit per class."""

    def outputs(self) -> Column:
        """Return an array column holding the predicted value, or the probability of each class."""

        @arrow_udf("array<double>")
        def predict(points: pa.Array) -> pa.Array:
            scores = self.scores(to_matrix(points, len(self.features)))
            values = softmax(scores, axis=1) if self.classes else scores
            return pa.FixedSizeListArray.from_arrays(
                values.ravel(), values.shape[1]
            ).cast(pa.list_(pa.float64()))

        return predict(point(self.features))

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        return self._with_prediction(df, self.outputs())


@stage
class Learner(Fittable):
    """Base estimator that learns to predict ``label`` from non-null numeric ``features``.

    The label is a number, or a zero-based class index if ``classes`` is set. All randomness is keyed on ``row_id``, so
    the same rows and seed give the same model regardless of row order.
    """

    features: Sequence[str]
    label: str
    row_id: str
    _: KW_ONLY
    classes: int = 0
    seed: int = DEFAULT_SEED

    # Whether additional trials can share the same passes over the data at little extra cost.
    shares_passes: ClassVar[bool] = True
    # Maximum number of trials per batch, which bounds the per-task state and the aggregates returned by each pass.
    max_together: ClassVar[int] = 500

    @staticmethod
    @abstractmethod
    def fit_together(df: DataFrame, trials: Sequence[Trial]) -> list[Predictor]:
        """Fit one model per trial. Trials must share features, label and row id, and each must have training rows."""

    def extends(self, other: Learner) -> bool:
        """Return whether the model of ``other`` is an intermediate result of this fit, recoverable by ``cut_from``."""
        return False

    def cut_from(self, model: Predictor) -> Predictor:
        """Derive this learner's model from the model of a learner that extends it."""
        raise NotImplementedError

    def settings(self) -> dict:
        """Return the hyperparameters, excluding fields that describe the data or limit a solver."""
        excluded = {field.name for field in fields(Learner)} | {
            field.name for field in fields(self) if field.metadata
        }
        return {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name not in excluded
        }

    def _differs_by_more(self, name: str, other: Learner) -> bool:
        """Return whether this learner equals ``other`` except for a greater value of the hyperparameter ``name``."""
        if type(other) is not type(self) or (other.classes, other.seed) != (
            self.classes,
            self.seed,
        ):
            return False
        params = self.settings()
        other_params = other.settings()
        return (
            other_params[name] < params[name]
            and other_params | {name: params[name]} == params
        )

    def _fit(self, df: DataFrame) -> Predictor:
        if df.isEmpty():
            raise ValueError("There are no rows to train on")
        return fit_trials(df.withColumn("fold", lit(0)), [Trial(self)])[0]


class Trial(NamedTuple):
    """A model to be trained on all rows except those whose ``fold`` is ``held_out``."""

    learner: Learner
    held_out: int = NO_HOLDOUT


def fit_trials(df: DataFrame, trials: Sequence[Trial]) -> list[Predictor]:
    """Fit all trials, batching compatible ones to share passes over the data and running the batches concurrently."""
    ship_package(df.sparkSession)
    groups: dict[tuple, list[Trial]] = {}
    for trial in trials:
        learner = trial.learner
        groups.setdefault(
            (learner.fit_together, learner.label, learner.row_id, *learner.features), []
        ).append(trial)
    source_trials = {
        trial: source
        for group in groups.values()
        for trial, source in _find_reusable_trials(group).items()
    }
    batches = [
        batch
        for group in groups.values()
        for batch in batched(
            (trial for trial in group if trial not in source_trials),
            group[0].learner.max_together,
        )
    ]
    fitted = run_concurrently(
        df.sparkSession,
        [partial(batch[0].learner.fit_together, df, batch) for batch in batches],
    )
    models = dict(zip(chain(*batches), chain(*fitted)))
    derive_tasks = [
        partial(trial.learner.cut_from, models[source])
        for trial, source in source_trials.items()
    ]
    models.update(zip(source_trials, run_concurrently(df.sparkSession, derive_tasks)))
    return [models[trial] for trial in trials]


def _find_reusable_trials(trials: Sequence[Trial]) -> dict[Trial, Trial]:
    """Map each trial that needs no separate fit to the longest trial that extends it."""
    source_trials = {}
    for trial, other in product(trials, trials):
        if other.held_out == trial.held_out and other.learner.extends(
            source_trials.get(trial, trial).learner
        ):
            source_trials[trial] = other
    return source_trials
