import numpy as np
import pytest

from tabulark.operators import cells


@pytest.mark.parametrize("scale", [1e-6, 1.0, 1e9])
def test_known_radius_finds_boundary_donors_without_ranking_all_pairs(
    monkeypatch, scale
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_100, 5)) * [scale, 1, 1, 100, 1]
    points[:, 2:][rng.random((3_100, 3)) < 0.2] = np.nan
    queries = points[:200]
    donors = points[100:]
    required_columns = np.full(200, 4)
    squared_diffs = np.square(queries[:, None] - donors).transpose(2, 0, 1)
    distances = np.where(
        np.isnan(donors[:, 4]),
        np.inf,
        sum(np.nan_to_num(squared_diffs)) / (~np.isnan(squared_diffs)).sum(axis=0),
    )
    if scale <= 1:
        monkeypatch.delattr(cells._Leaf, "_closest")
    query_indices, donor_indices, _ = cells.find_nearest_in_tile(
        queries, required_columns, distances.min(axis=1), donors, 3
    )
    assert (query_indices.tolist(), donor_indices.tolist()) == (
        list(range(200)),
        distances.argmin(axis=1).tolist(),
    )


def test_zero_radius_finds_duplicate_donors_in_zero_extent_leaf():
    point = np.array([[2.0, 5.0]])
    _, donor_indices, _ = cells.find_nearest_in_tile(
        point,
        np.array([cells.NO_REQUIRED_COLUMN]),
        np.zeros(1),
        point.repeat(4, axis=0),
        3,
    )
    assert donor_indices.tolist() == [0, 1, 2]
