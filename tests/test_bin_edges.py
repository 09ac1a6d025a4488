import numpy as np

from tabulark.ml import quantiles, trees
from tabulark.ml.boosting import GradientBoosting
from tabulark.operators.ranking import equal_frequency_edges


def test_exact_bin_edges_sort_only_a_small_subset_of_rows(spark, monkeypatch):
    sorted_row_counts = []

    def spy_edges(values_df, *args):
        sorted_row_counts.append(values_df.count())
        return equal_frequency_edges(values_df, *args)

    monkeypatch.setattr(trees, "equal_frequency_edges", spy_edges)
    df = spark.range(50_000).selectExpr("id", "sqrt(id) x", "0 fold")
    (edges,) = trees.quantile_bins(df, GradientBoosting(["x"], "y", "id"), [-1])[
        -1
    ].edges
    expected = np.quantile(
        np.sqrt(np.arange(50_000)), np.arange(1, trees.BINS) / trees.BINS
    )
    np.testing.assert_allclose(edges, expected, rtol=1e-14)
    assert sorted_row_counts[0] < 5_000


def test_bin_edges_stay_exact_with_small_sample_and_nulls_nans_and_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "_SAMPLE_ROWS", 100)
    edge_case_expr = "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 11 = 0 THEN double('nan') WHEN id % 3 = 0 THEN 0 ELSE sin(id) END"
    df = spark.range(3_000).selectExpr(
        f"{edge_case_expr} odd", "if(id = 1, 4D, NULL) lone", "int(id % 2) fold"
    )
    bins_by_fold = trees.quantile_bins(
        df, GradientBoosting(["odd", "lone"], "y", "id"), [0, 1]
    )
    reference_rows = equal_frequency_edges(df, ["fold"], "odd", trees.BINS).collect()
    for fold, expected_sparse_edges in enumerate([[4.0], []]):
        np.testing.assert_array_equal(
            bins_by_fold[fold].edges[0],
            np.unique([row.edge for row in reference_rows if row.fold != fold]),
        )
        assert bins_by_fold[fold].edges[1].tolist() == expected_sparse_edges
