import numpy as np
import pytest

from tabulark.ml.tree_kernels import BinnedRows, histograms, assign_leaves


@pytest.mark.parametrize(
    "sizes", [[64] * 6, [64, 1, 64] + [3] * 18], ids=["measures", "flags"]
)
def test_histograms_share_row_scans_across_features_and_match_per_feature_sums(
    monkeypatch, sizes
):
    rng = np.random.default_rng(0)
    num_rows = 40_000
    offsets = np.cumsum([0, *sizes])
    codes = np.array(
        [rng.integers(size, size=num_rows) for size in sizes], dtype=np.uint8
    )
    values = rng.integers(-9, 9, (3, 2, num_rows)).astype(float)
    plans = [([(0, 0, 20), (1, 2, 40)], [2, -1, 0]), ([], [1]), ([], [-1])]
    expected = np.zeros((2, 3, offsets[-1]))
    naive_rows_scanned = 0
    for (splits, leaf_slots), tree_values in zip(plans, values):
        row_slots = np.take(leaf_slots, assign_leaves(splits, codes))
        naive_rows_scanned += (
            np.count_nonzero(row_slots >= 0) * len(tree_values) * len(sizes)
        )
        for histogram, stat_values in zip(expected, tree_values * (row_slots >= 0)):
            for feature_codes, offset in zip(codes, offsets):
                np.add.at(histogram, (row_slots, feature_codes + offset), stat_values)
    rows_scanned, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: rows_scanned.append(len(args[0])) or original_bincount(*args),
    )
    actual = histograms(
        lambda *_: values, plans, 3, offsets, BinnedRows(codes, None, None, None), None
    )
    np.testing.assert_array_equal(actual, expected)
    assert sum(rows_scanned) < 0.75 * naive_rows_scanned


@pytest.mark.parametrize("classes", [3, 200])
def test_histograms_cover_all_classes_in_single_scan(monkeypatch, classes):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 8, 16])
    codes = rng.integers(8, size=(2, 5_000), dtype=np.uint8)
    labels = rng.integers(classes, size=5_000)
    weights = rng.integers(9, size=5_000).astype(float)
    splits = [(0, 0, 3), (1, 1, 5)]
    row_slots = np.take([1, -1, 0], assign_leaves(splits, codes))
    expected = np.zeros((classes, 2, 16))
    for feature_codes, offset in zip(codes, offsets):
        np.add.at(
            expected,
            (labels, row_slots, feature_codes + offset),
            weights * (row_slots >= 0),
        )
    rows_scanned, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: rows_scanned.append(len(args[0])) or original_bincount(*args),
    )
    binned_rows = BinnedRows(codes, labels, None, None)
    plans = [(splits, [1, -1, 0])]
    actual = histograms(
        lambda *_: weights[None, None], plans, 2, offsets, binned_rows, None, classes
    )
    np.testing.assert_array_equal(actual, expected)
    assert rows_scanned == [np.count_nonzero(row_slots >= 0)]
