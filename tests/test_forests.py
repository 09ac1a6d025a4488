import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tabulark.ml import forests
from tabulark.ml.forests import RandomForest
from tabulark.ml.learner import Trial, fit_trials


@pytest.fixture(scope="module")
def df(spark):
    features_df = spark.range(900).selectExpr(
        "id", "sin(id) a", "cos(7 * id) b", "id % 11 c", "int(id % 3) fold"
    )
    return features_df.selectExpr(
        "*", "int(a + b > 0) + int(c + 3 * sin(id * id) > 6) label"
    )


@pytest.mark.parametrize(("classes", "output"), [(3, "probability"), (0, "prediction")])
def test_shallow_forest_is_derived_by_truncating_deeper_forest(
    df, monkeypatch, classes, output
):
    shallow_learner = RandomForest(
        ["a", "b", "c"],
        "label",
        "id",
        classes=classes,
        trees=12,
        max_depth=3,
        min_leaf_rows=5,
    )
    (standalone_model,) = fit_trials(df, [Trial(shallow_learner, 1)])
    fitted_depths = []
    original_estimator = RandomForest.estimator
    monkeypatch.setattr(
        RandomForest,
        "estimator",
        lambda self: fitted_depths.append(self.max_depth) or original_estimator(self),
    )
    truncated_model, _ = fit_trials(
        df, [Trial(shallow_learner, 1), Trial(replace(shallow_learner, max_depth=5), 1)]
    )
    assert fitted_depths == [5]
    actual, expected = (
        model.transform(df).orderBy("id").select(output).collect()
        for model in (truncated_model, standalone_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_forests_train_sequentially_when_memory_budget_is_exceeded(df, monkeypatch):
    thread_ids = set()
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: thread_ids.add(threading.get_ident()) or original_fit(*args),
    )
    monkeypatch.setattr(forests, "_CACHED_BYTES_PER_CORE", 1)
    learner = RandomForest(
        ["a", "b", "c"], "label", "id", classes=3, trees=2, max_depth=1
    )
    assert len(fit_trials(df, [Trial(learner, fold) for fold in range(3)])) == 3
    assert len(thread_ids) == 1
