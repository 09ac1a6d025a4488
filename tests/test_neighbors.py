"""Tests for the nearest-neighbor join and the imputer built on it, checked against brute-force results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tabulark.functions.vectors import point
from tabulark.ml.imputation import NeighborImputer, NeighborImputerModel
from tabulark.operators import cell_index
from tabulark.operators.cell_index import CellLimits
from tabulark.operators.cells import NO_REQUIRED_COLUMN, CellTree, find_nearest_in_tile
from tabulark.operators.neighbors import (
    APPROXIMATE_SLACK,
    find_nearest_donors,
    find_nearest_neighbors,
)
from tests.helpers import (
    brute_force_impute,
    brute_force_neighbors,
    matrix_to_df,
    rows,
    to_pandas,
)


def make_points_with_ties(
    seed: int, size: int, width: int, missing: float = 0.0
) -> np.ndarray:
    """Generate integer-valued points on mixed scales to force distance ties; about a third duplicate the first row."""
    rng = np.random.default_rng(seed)
    points = np.rint(rng.standard_t(3, (size, width)) * rng.choice([1, 4, 300], width))
    points[rng.random(points.shape) < missing] = np.nan
    points[rng.random(size) < 1 / 3] = points[0]
    return points


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000),
    size=st.integers(1, 3000),
    width=st.integers(1, 5),
    missing=st.sampled_from([0, 0.05, 0.6]),
    k=st.integers(1, 25),
)
def test_tile_search_matches_brute_force(seed, size, width, missing, k):
    points = make_points_with_ties(seed, size + 30, width, missing)
    queries, donors = points[:30], points[30:]
    required_columns = np.random.default_rng(seed).integers(
        NO_REQUIRED_COLUMN, width, 30
    )
    query_indices, donor_indices, _ = find_nearest_in_tile(
        queries, required_columns, np.full(30, np.inf), donors, k
    )
    for row, column in enumerate(required_columns):
        squared_diffs = np.square(donors - queries[row])
        eligible = np.flatnonzero(
            ~np.isnan(squared_diffs).all(axis=1)
            & ((column == NO_REQUIRED_COLUMN) | ~np.isnan(donors[:, column]))
        )
        expected = eligible[
            np.argsort(np.nanmean(squared_diffs[eligible], axis=1), kind="stable")[:k]
        ]
        assert donor_indices[query_indices == row].tolist() == expected.tolist()


def test_cell_tree_prunes_most_cells_per_query():
    points = np.random.default_rng(0).random((40_000, 3))
    tree = CellTree(points, np.ones(3, dtype=bool), 100)
    cell_ids = tree.locate(points)
    points_by_cell = [points[cell_ids == cell] for cell in np.unique(cell_ids)]
    low, high = (
        np.array([agg(group, axis=0) for group in points_by_cell])
        for agg in (np.min, np.max)
    )
    tree.set_contents(
        np.unique(cell_ids),
        low,
        high,
        np.array([[len(group)] * 4 for group in points_by_cell]),
    )
    _, _, is_home = tree.visits(
        points[:500],
        np.full(500, NO_REQUIRED_COLUMN),
        10,
        radius=np.full(500, 0.04**2 / 3),
    )
    assert len(points_by_cell) > 400 and (~is_home).sum() / 500 < 4


def test_neighbors_are_exact_across_cells(spark):
    points = make_points_with_ties(1, 5000, 4)
    df, columns = matrix_to_df(spark, points)
    actual = to_pandas(find_nearest_neighbors(df, "id", columns, 6), "id", "place")
    neighbors, distances = brute_force_neighbors(points, 6)
    np.testing.assert_array_equal(actual.neighbor_id, neighbors.ravel())
    np.testing.assert_allclose(actual.distance, distances.ravel())


@pytest.mark.parametrize(
    "limits",
    [
        CellLimits(tile_rows=200),
        CellLimits(max_rows=60, cells_per_tree=6),
        CellLimits(60, 60, 3, tile_rows=300),
    ],
    ids=["tiles", "two levels", "three levels and tiles"],
)
def test_tiled_and_multilevel_indexes_match_default_index(spark, limits):
    df, columns = matrix_to_df(spark, make_points_with_ties(2, 2000, 3, missing=0.1))
    donors = df.select("id", point(columns).alias("point"))
    queries = donors.withColumn("need", lit(1))
    expected_df = find_nearest_donors(queries, donors, 3, 4).nearest
    assert rows(
        find_nearest_donors(queries, donors, 3, 4, limits=limits).nearest
    ) == rows(expected_df)


def test_slack_bounds_approximate_neighbor_error(spark):
    points = np.random.default_rng(0).normal(size=(5000, 6))
    df, columns = matrix_to_df(spark, points)
    approx_distances = to_pandas(
        find_nearest_neighbors(df, "id", columns, 20, slack=0.5), "id", "place"
    ).distance.to_numpy()
    _, exact_distances = brute_force_neighbors(points, 20)
    assert (approx_distances <= 1.5 * exact_distances.ravel()).all()
    assert (
        approx_distances.reshape(-1, 20) <= exact_distances[:, -1:] + 1e-12
    ).mean() > 0.95


def test_imputation_matches_hand_computed_values(table):
    donor_rows = [[1, 1.0, 10.0, None], [2, 2.0, 20.0, None], [3, 9.0, 90.0, None]]
    df = table(
        "id long, a double, b double, empty double",
        *donor_rows,
        [4, 1.5, None, None],
        [5, None, None, None],
    )
    imputed_df = (
        NeighborImputer("id", [["a", "b", "empty"]], k=2)
        .fit(df)
        .imputed_cells(df.where("id > 3"))
    )
    assert rows(imputed_df) == [
        (4, "b", 2, 15.0),
        (4, "empty", 0, None),
        (5, "a", 0, 3.375),
        (5, "b", 0, 40.0),
        (5, "empty", 0, None),
    ]


def test_saved_imputer_fills_unseen_rows_per_column_block(spark, tmp_path):
    points = make_points_with_ties(5, 6000, 6, missing=0.15)
    df, columns = matrix_to_df(spark, points)
    NeighborImputer("id", [columns[:4], columns[4:]]).fit(df.where("id < 5000")).save(
        str(tmp_path / "imputer")
    )
    actual = to_pandas(
        NeighborImputerModel.load(str(tmp_path / "imputer")).transform(df), "id"
    )
    expected = np.hstack(
        [
            brute_force_impute(block, block[:5000])
            for block in (points[:, :4], points[:, 4:])
        ]
    )
    np.testing.assert_allclose(actual[columns], expected)


def test_approximate_search_scales_linearly_with_row_count(spark, monkeypatch):
    original_meet = cell_index._CellCogroup.meet
    pair_counts = []

    def meet_and_count_pairs(cogroup, visits, visit_id, donors, *args):
        cell_sizes = dict(donors.groupBy("cell").count().collect())
        pair_counts.append(
            sum(
                cell_sizes[cell] * count
                for cell, count in visits.groupBy("cell").count().collect()
            )
        )
        return original_meet(cogroup, visits, visit_id, donors, *args)

    monkeypatch.setattr(cell_index._CellCogroup, "meet", meet_and_count_pairs)
    for size in (1_000, 10_000):
        df, columns = matrix_to_df(
            spark, np.random.default_rng(0).normal(size=(size, 12))
        )
        donors = df.select("id", point(columns).alias("point"))
        queries = donors.where("id % 10 = 0").withColumn(
            "need", lit(NO_REQUIRED_COLUMN)
        )
        find_nearest_donors(
            queries, donors, 12, 7, APPROXIMATE_SLACK, limits=CellLimits(min_rows=128)
        )
    # Exact search prunes almost nothing on isotropic 12-dimensional data, so its pair count would grow nearly 100x.
    assert sum(pair_counts[2:]) < 14 * sum(pair_counts[:2])


def test_memory_stays_bounded_with_tied_donors():
    donors = np.column_stack([np.zeros(8000), np.arange(8000.0)])
    queries = np.column_stack([np.arange(400.0), np.append(0.0, np.full(399, np.nan))])
    tracemalloc.start()
    try:
        _, donor_indices, _ = find_nearest_in_tile(
            queries, np.ones(400, dtype=int), np.full(400, np.inf), donors, 3
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert donor_indices.tolist() == [0, 1, 2] * 400
    assert peak_bytes < 32 << 20


def test_unpruned_queries_are_routed_in_bounded_batches():
    donors = np.arange(512.0)[:, None]
    tree = CellTree(donors, np.ones(1, dtype=bool), 1)
    tree.set_contents(tree.locate(donors), donors, donors, np.ones((512, 2), dtype=int))
    query = {
        "point": [0.0],
        "need": NO_REQUIRED_COLUMN,
        "radius": np.inf,
        "is_home": True,
        "cell": 0,
    }
    sizes = [
        len(batch)
        for batch in cell_index._route_queries(
            1, 1.0, None, tree, pa.Table.from_pylist([query] * 1000)
        )
    ]
    assert sum(sizes) == 512_000 and max(sizes) <= 1 << 17


def test_hot_cell_queries_are_split_into_tiles(spark, monkeypatch):
    original_search_tile = cell_index._search_tile

    def search_tile_with_limit(width, k, visits, donors):
        if len(visits) > 150:
            raise MemoryError(len(visits))
        return original_search_tile(width, k, visits, donors)

    monkeypatch.setattr(cell_index, "_search_tile", search_tile_with_limit)
    points = spark.range(600).withColumn("point", point(["id"]))
    queries = points.withColumn("need", lit(NO_REQUIRED_COLUMN))
    donors = points.where("id < 5")
    result = find_nearest_donors(
        queries, donors, 1, 1, limits=CellLimits(tile_queries=100)
    )
    assert rows(result.nearest, "query_id", "donor_id") == [
        (query_id, min(query_id, 4)) for query_id in range(600)
    ]
