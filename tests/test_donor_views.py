import numpy as np
from pyspark.sql.functions import lit

from tabulark.functions.vectors import point
from tabulark.operators import cell_index
from tabulark.operators.cell_index import CellLimits
from tabulark.operators.cells import NO_REQUIRED_COLUMN
from tabulark.operators.neighbors import find_nearest_donors
from tests.helpers import matrix_to_df, rows


def test_queries_with_missing_values_probe_few_cells_on_long_tailed_data(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    points = rng.random((4_000, 3)) * [1_000, 1, 0]
    points[-10:, 2] = rng.random(10) * 1e6
    points[:, 2] += points[:, 1]
    points[:800, 0] = np.nan
    df, feature_cols = matrix_to_df(spark, points)
    df = df.select("id", point(feature_cols).alias("point"))
    original_meet = cell_index._CellCogroup.meet
    probe_counts = []

    def spy_meet(cogroup, routed_df, *args):
        probe_counts.append(routed_df.filter("query_id < 800").count())
        return original_meet(cogroup, routed_df, *args)

    monkeypatch.setattr(cell_index._CellCogroup, "meet", spy_meet)
    queries_df = df.filter("id < 2000").withColumn("need", lit(NO_REQUIRED_COLUMN))
    result = find_nearest_donors(
        queries_df, df.filter("id >= 2000"), 3, 1, limits=CellLimits(max_rows=64)
    )
    expected_donor_ids = [
        2_000 + np.nansum(np.square(points[2_000:] - query), axis=1).argmin()
        for query in points[:2_000]
    ]
    assert rows(result.nearest, "query_id", "donor_id") == list(
        enumerate(expected_donor_ids)
    )
    assert sum(probe_counts) < 1.5 * 800
