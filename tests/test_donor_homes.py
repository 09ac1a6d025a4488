import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabulark.functions.vectors import point
from tabulark.operators import cells
from tabulark.operators.cell_index import CellIndex, CellLimits
from tabulark.session import ship_package
from tests.helpers import matrix_to_df


def make_points_with_nans(size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(size, 6)) * [1, 1, 1, 2, 2, 50]
    points[:, 3:][rng.random((size, 3)) < 0.2] = np.nan
    return points


def pairwise_distances(queries: np.ndarray, donors: np.ndarray) -> np.ndarray:
    squared_diffs = np.square(queries[:, None] - donors).transpose(2, 0, 1)
    return sum(np.nan_to_num(squared_diffs)) / (~np.isnan(squared_diffs)).sum(axis=0)


def test_exact_search_derives_radius_from_single_cell(spark):
    ship_package(spark)
    df, feature_cols = matrix_to_df(spark, make_points_with_nans(4_000))
    donors_df = df.select("id", point(feature_cols).alias("point"))
    queries_df = donors_df.withColumns(
        {
            "query_id": col("id"),
            "need": lit(cells.NO_REQUIRED_COLUMN),
            "radius": lit(np.inf),
        }
    )
    assert (
        CellIndex(queries_df, donors_df, 6, 0, CellLimits())
        .search(queries_df, 3, None)
        .count()
        == 3 * 4_000
    )


def test_query_ranks_few_leaves_when_donors_have_missing_values(monkeypatch):
    queries, donors = np.split(make_points_with_nans(20_100), [100])
    original_closest = cells._Leaf._closest
    ranked_query_counts = []

    def spy_closest(leaf, factors, *args):
        ranked_query_counts.append(len(factors))
        return original_closest(leaf, factors, *args)

    monkeypatch.setattr(cells._Leaf, "_closest", spy_closest)
    _, donor_indices, _ = cells.find_nearest_in_tile(
        queries, np.full(100, cells.NO_REQUIRED_COLUMN), np.full(100, np.inf), donors, 7
    )
    assert (
        donor_indices.tolist()
        == pairwise_distances(queries, donors)
        .argsort(axis=1, kind="stable")[:, :7]
        .ravel()
        .tolist()
    )
    assert sum(ranked_query_counts) < 2 * 100


@pytest.mark.parametrize("scale", [1e-30, 1e-12, 1.0, 1e12, 1e30])
def test_prefilter_keeps_donors_on_radius_boundary_at_any_scale(scale):
    queries, donors = np.split(scale * make_points_with_nans(3_200), [200])
    distances = pairwise_distances(queries, donors)
    radius = np.sort(distances, axis=1)[:, 4]
    _, donor_indices, _ = cells.find_nearest_in_tile(
        queries, np.full(200, cells.NO_REQUIRED_COLUMN), radius, donors, 7
    )
    assert (
        donor_indices.tolist()
        == distances.argsort(axis=1, kind="stable")[:, :5].ravel().tolist()
    )


def test_ties_break_by_donor_index_regardless_of_missing_values():
    donors = make_points_with_nans(3_000)
    donors[:, 0] = 5.0
    query = np.array([[5.0, *[np.nan] * 5]])
    _, donor_indices, _ = cells.find_nearest_in_tile(
        query, np.array([1]), np.array([np.inf]), donors, 7
    )
    assert donor_indices.tolist() == list(range(7))
