import numpy as np

from tabulark.ml import passes
from tabulark.ml.learner import Trial
from tabulark.ml.linear import LogisticRegression


def test_block_size_is_bounded_and_does_not_affect_weights(spark, monkeypatch):
    df = spark.range(1000).selectExpr(
        "id", "sin(id) x", "int(sin(id) + cos(3 * id) > 0) label", "0 fold"
    )
    learner = LogisticRegression(["x"], "label", "id", classes=2)
    expected = learner.fit(df).weights
    monkeypatch.setattr(passes, "_BLOCK_ROWS", 64)

    def collect_block_sizes(*_):
        (sizes,) = yield [lambda size, _: [size]]
        return sizes

    (sizes,) = passes.train_in_lockstep(
        df, [Trial(learner)], lambda block, _: len(block.label), collect_block_sizes
    )
    assert (max(sizes), sum(sizes)) == (64, 1000)
    np.testing.assert_allclose(learner.fit(df).weights, expected)
