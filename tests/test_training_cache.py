import numpy as np

from tabulark.ml import passes
from tabulark.ml.boosting import GradientBoosting


def test_large_tasks_do_not_materialize_updates_every_round(spark, monkeypatch):
    df = spark.range(300).selectExpr("id", "sin(id) x", "cos(2 * id) y")
    learner = GradientBoosting(["x"], "y", "id", rounds=8, max_depth=1)
    points = np.linspace(-1, 1, 9)[:, None]
    expected = learner.fit(df).scores(points)
    calls = []
    original_apply_updates = passes._TrainingData._apply_updates
    monkeypatch.setattr(
        passes._TrainingData,
        "_apply_updates",
        lambda *args: calls.append(original_apply_updates(*args)),
    )
    monkeypatch.setattr(passes, "_MAX_PENDING_ROW_UPDATES", 0)
    np.testing.assert_array_equal(learner.fit(df).scores(points), expected)
    assert len(calls) == 2
