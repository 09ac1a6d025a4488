import math

import numpy as np
import pytest

from tabulark.operators import inference
from tests.helpers import matrix_to_df, rows, to_pandas


@pytest.fixture(scope="module")
def groups(table):
    values_by_key = {
        "spread": [1.0, 2.0, 3.0, 10.0, None],
        "flat": [4.0, 4.0, 4.0],
        "lone": [5.0],
        "empty": [None],
    }
    return table(
        "key string, value double",
        *[(key, value) for key, values in values_by_key.items() for value in values],
    )


def test_trend_lines_on_constant_and_null_columns(table):
    df = table(
        "x int, y int, flat int, gone int",
        [1, 3, 7, None],
        [2, 5, 7, None],
        [4, 9, 7, None],
        [None, 0, 1, 1],
    )
    actual = rows(
        inference.trend_lines(
            df, [("x", "y"), ("x", "flat"), ("flat", "x"), ("x", "gone")]
        )
    )
    assert actual[:3] == [
        ("flat", "x", 3, None, None, None),
        ("x", "flat", 3, 0.0, 7.0, None),
        ("x", "gone", 0, None, None, None),
    ]
    assert actual[3][2:] == pytest.approx((3, 2.0, 1.0, 1.0))


def test_one_way_anova(table):
    data = [
        ("a", 1, 1, 1),
        ("a", 2, 1, 2),
        ("a", 3, 1, None),
        ("b", 4, 2, None),
        ("b", 5, 2, None),
        ("b", 6, 2, None),
    ]
    df = table(
        "level string, x int, steps int, one_sided int", *data, ("other", 99, 99, 99)
    )
    one_sided, steps, x = rows(
        inference.one_way_anova(df, "level", ["a", "b"], ["x", "steps", "one_sided"])
    )
    assert x[1:] == ([3, 3], pytest.approx(13.5), pytest.approx(0.0213116411))
    assert steps[1:] == ([3, 3], None, None)
    assert one_sided[1:] == ([2, 0], None, None)


def test_bootstrap_interval_matches_normal_approximation_and_is_deterministic(spark):
    values = np.random.default_rng(0).gamma(2.0, size=12_001)
    df, _ = matrix_to_df(
        spark, values[:, None], key=np.array(["lone"] + ["many"] * 12_000)
    )
    singleton_group, large_group = rows(
        inference.bootstrap_mean_interval(df, "key", "x0")
    )
    mean = values[1:].mean()
    std_error = values[1:].std(ddof=1) / math.sqrt(12_000)
    assert large_group[1:3] == (12_000, pytest.approx(mean))
    assert large_group[3:] == pytest.approx(
        [mean - 1.96 * std_error, mean + 1.96 * std_error], abs=0.3 * std_error
    )
    assert singleton_group[2:] == (values[0],) * 3
    assert rows(inference.bootstrap_mean_interval(df.repartition(3), "key", "x0"))[1][
        3:
    ] == pytest.approx(large_group[3:], 1e-12)


def test_least_squares_matches_closed_form_solution(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(1000, 2, 200)
    b = rng.integers(0, 2, 200)
    y = 3 + 0.5 * a - 2 * b + 0.1 * a * b + rng.normal(size=200)
    df, _ = matrix_to_df(
        spark, np.vstack([np.column_stack([a, b, y]), [np.nan, 1, 1], [1, 1, np.nan]])
    )
    fit = inference.fit_least_squares(df, "x2", ["x0", "x1", "x0:x1"])

    design_matrix = np.column_stack([np.ones(200), a, b, a * b])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, y)
    std_errors = np.sqrt(
        rss / 196 * np.square(np.linalg.pinv(design_matrix)).sum(axis=1)
    )
    expected = np.column_stack([coefficients, std_errors, coefficients / std_errors])
    np.testing.assert_allclose(
        [estimate[:3] for estimate in fit.estimates.values()], expected, rtol=1e-5
    )
    assert (fit.row_count, fit.r2) == (200, pytest.approx(1 - rss / 200 / y.var()))


def test_least_squares_returns_none_for_collinear_terms_or_too_few_rows(spark):
    df = spark.range(20).selectExpr(
        "id as a", "0.1 * id + 3 as b", "1 as flat", "sin(id) as y"
    )
    assert inference.fit_least_squares(df, "y", ["a", "b"]) is None
    assert inference.fit_least_squares(df, "y", ["a", "flat"]) is None
    assert inference.fit_least_squares(df.where("a < 2"), "y", ["a"]) is None


def test_correlations_merge_heterogeneous_batches_without_exploding_pairs(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3000, 4))
        + np.outer(np.arange(3000), [0.01, -0.002, 0, 1])
        + [0, 1e7, 0, 0]
    )
    points[rng.random(points.shape) < 0.2] = np.nan
    points[:1500, 2] = np.nan
    df, columns = matrix_to_df(spark, points)
    correlations_df = inference.correlated_pairs(
        df.repartitionByRange(5, "id"), columns, 0.0
    )
    assert (
        "Generate"
        not in correlations_df._jdf.queryExecution().optimizedPlan().toString()
    )
    pdf = to_pandas(df, "id")
    pairs = correlations_df.collect()
    assert len(pairs) == 6
    for x, y, count, correlation in pairs:
        assert count == len(pdf[[x, y]].dropna())
        assert correlation == pytest.approx(pdf[x].corr(pdf[y]), abs=1e-8)
