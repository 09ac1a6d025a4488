import pickle

import numpy as np
import pytest

from tabulark.ml import boosting
from tabulark.ml.kernels import RowBlock
from tabulark.ml.learner import NO_HOLDOUT, Trial
from tabulark.ml.tree_kernels import Bins


@pytest.mark.parametrize(
    ("resampling", "row_bytes"), [([False], 10), ([False, True], 18)]
)
def test_cached_rows_include_random_draws_only_when_resampling(
    monkeypatch, resampling, row_bytes
):
    block = RowBlock(
        np.zeros((5_000, 1)), np.zeros(5_000), np.zeros(5_000), np.arange(5_000) / 5_000
    )
    monkeypatch.setattr(
        boosting, "quantile_bins", lambda *_: {NO_HOLDOUT: Bins([[0.0]])}
    )
    monkeypatch.setattr(
        boosting,
        "train_in_lockstep",
        lambda *_, prepare, start: prepare(block, NO_HOLDOUT),
    )
    trials = [
        Trial(boosting.AdaBoostRegressor(["x"], "y", "id", resample=resample))
        for resample in resampling
    ]
    rows = boosting.AdaBoostRegressor.fit_together(None, trials)
    assert (len(pickle.dumps(rows)) // 5_000, rows.is_validation.sum()) == (
        row_bytes,
        500,
    )
