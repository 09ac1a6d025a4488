"""Correlations, trend lines, analysis of variance, bootstrap intervals and least squares."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    covar_pop,
    explode,
    first,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tabulark.functions.aggregates import population_stddev, varies
from tabulark.functions.distributions import f_test_p_value, t_test_p_value
from tabulark.functions.randomness import DEFAULT_SEED, hash_bucket
from tabulark.operators.joins import broadcast_if_small, join_null_safe
from tabulark.operators.reshape import melt, stack
from tabulark.session import ship_package
from tabulark.sources.tables import create_literal_table
from tabulark.workspace import checkpoint

_BOOTSTRAP_BUCKET_VALUES = 5_000
_DEPENDENCE_TOLERANCE = 1e-11
_MOMENTS = ("x", "y", "x_min", "y_min", "x_max", "y_max", "xx", "yy", "xy")


def correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return the column pairs whose absolute correlation over pairwise-complete rows is at least ``threshold``."""
    pairs = _aggregate_column_pairs(
        df,
        list(combinations(columns, 2)),
        [_pearson_correlation().alias("correlation")],
    )
    return pairs.where(F.abs("correlation") >= threshold)


def trend_lines(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Fit a least-squares line to each (x, y) column pair, using the rows where both are non-null."""
    slope = when(
        col("x_varies"), when(col("y_varies"), try_divide("xy", "xx")).otherwise(0.0)
    )
    intercept = col("y_mean") - slope * col("x_mean")
    r2 = F.pow(_pearson_correlation(), 2)
    return _aggregate_column_pairs(
        df, pairs, [slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")]
    )


def _pearson_correlation() -> Column:
    ratio = try_divide("xy", sqrt("xx") * sqrt("yy"))
    return when(
        col("x_varies") & col("y_varies"), greatest(lit(-1.0), least(lit(1.0), ratio))
    )


def _aggregate_column_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], exprs: Sequence[Column]
) -> DataFrame:
    """Evaluate ``exprs`` for each column pair, in a single scan that reduces every record batch to its moments.

    The expressions can reference ``x_mean``, ``y_mean``, ``x_varies``, ``y_varies`` and the covariances ``xx``,
    ``yy`` and ``xy``.
    """
    ship_package(df.sparkSession)
    names = sorted({name for pair in pairs for name in pair})
    schema = ", ".join(
        [
            "x_column string, y_column string, rows long",
            *[f"{name} double" for name in _MOMENTS],
        ]
    )
    values = df.select(*[col(name).cast("double") for name in names])
    # Add a zero-count batch per pair so that every pair appears in the output, even if the input is empty.
    empty = create_literal_table(
        df.sparkSession, [(x, y, 0, *[None] * len(_MOMENTS)) for x, y in pairs], schema
    )
    batches = (
        values.mapInArrow(partial(_compute_batch_moments, names, pairs), schema).union(
            empty
        )
        if pairs
        else empty
    )

    row_count = col("rows")
    pair_window = Window.partitionBy("x_column", "y_column")
    aggregates = [F.sum(row_count).alias("pair_count")]
    for axis in "xy":
        mean = try_divide(
            F.sum(row_count * col(axis)).over(pair_window),
            F.sum(row_count).over(pair_window),
        )
        batches = batches.withColumns(
            {f"{axis}_mean": mean, f"{axis}_shift": col(axis) - mean}
        )
        low = F.min(f"{axis}_min")
        high = F.max(f"{axis}_max")
        aggregates.append(first(f"{axis}_mean").alias(f"{axis}_mean"))
        aggregates.append(((low < high) & (high < math.inf)).alias(f"{axis}_varies"))
    for a, b in ("xx", "yy", "xy"):
        products = col(a + b) + row_count * col(f"{a}_shift") * col(f"{b}_shift")
        aggregates.append(try_divide(F.sum(products), F.sum(row_count)).alias(a + b))
    moments = batches.groupBy("x_column", "y_column").agg(*aggregates)
    return moments.select("x_column", "y_column", "pair_count", *exprs)


def _compute_batch_moments(
    names: Sequence[str],
    pairs: Sequence[tuple[str, str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the count, means, bounds and centred product sums of the complete rows for each batch and column pair."""
    for batch in batches:
        values = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in zip(names, batch.columns)
        }
        valid = {
            name: column.is_valid().to_numpy(zero_copy_only=False)
            for name, column in zip(names, batch.columns)
        }
        records = []
        for x_col, y_col in pairs:
            both_valid = valid[x_col] & valid[y_col]
            x = values[x_col][both_valid]
            y = values[y_col][both_valid]
            if len(x):
                dx, dy = x - x.mean(), y - y.mean()
                products = (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()
                moments = (
                    x.mean(),
                    y.mean(),
                    x.min(),
                    y.min(),
                    x.max(),
                    y.max(),
                    *products,
                )
                records.append(
                    {
                        "x_column": x_col,
                        "y_column": y_col,
                        "rows": len(x),
                        **dict(zip(_MOMENTS, moments)),
                    }
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def one_way_anova(
    df: DataFrame, factor: str, levels: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Test each column for a difference in means between the listed levels of ``factor``.

    Returns ``column_name``, the ``sizes`` of the levels, ``f_statistic`` and ``p_value``. The last two are null if
    a level has no values or the within-group variance is zero.
    """
    ship_package(df.sparkSession)
    value, level = col("value"), col(factor)
    groups = [when(level == label, value) for label in levels]
    ss_between = sum(
        F.count(group) * F.pow(avg(group) - avg(value), 2) for group in groups
    )
    ss_within = sum(
        F.count(group) * F.pow(population_stddev(group), 2) for group in groups
    )
    dof_between = len(levels) - 1
    dof_within = F.count(value) - len(levels)

    @pandas_udf("double")
    def p_value(f_statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        p_values = [
            None if pd.isna(f) else f_test_p_value(f, dof_between, dof)
            for f, dof in zip(f_statistics, dofs)
        ]
        return pd.Series(p_values, dtype=float)

    values = melt(df, [factor], columns).withColumn(
        "value", when(level.isin(*levels), value)
    )
    tests = values.groupBy("column_name").agg(
        array(*[F.count(group) for group in groups]).alias("sizes"),
        try_divide(ss_between * dof_within, ss_within * dof_between).alias(
            "f_statistic"
        ),
        dof_within.alias("_freedom"),
    )
    return tests.withColumn("p_value", p_value("f_statistic", "_freedom")).drop(
        "_freedom"
    )


def bootstrap_mean_interval(
    df: DataFrame,
    group: str,
    value: str,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each group's ``value_count``, ``mean_value`` and percentile bootstrap interval ``ci_low``, ``ci_high``.

    Uses the Poisson bootstrap: a value that occurs in ``c`` rows is drawn Poisson(``c``) times per resample,
    independently of all others. A group's distinct values can therefore be resampled in separate buckets, and only
    each bucket's per-resample sums are shuffled.
    """
    values = df.select(group, col(value).cast("double").alias("value")).where(
        col("value").isNotNull()
    )
    counts = checkpoint(values.groupBy(group, "value").count())
    summary = counts.groupBy(group).agg(
        F.sum("count").alias("value_count"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean_value"),
        F.min("value").alias("_least"),
        F.max("value").alias("_greatest"),
        ceil(F.count("*") / _BOOTSTRAP_BUCKET_VALUES).alias("_buckets"),
    )
    summary = broadcast_if_small(summary)

    sums = _bootstrap_sums(
        join_null_safe(counts, summary, [group]),
        group,
        ["value"],
        ["value"],
        resamples,
        seed,
    )
    intervals = (
        sums.withColumn("mean", try_divide("value", "drawn"))
        .groupBy(group)
        .agg(percentile("mean", [(1 - level) / 2, (1 + level) / 2]).alias("_bounds"))
    )
    low, high = (
        least(greatest(col("_bounds")[index], "_least"), "_greatest")
        for index in (0, 1)
    )
    return join_null_safe(intervals, summary, [group]).select(
        group, "value_count", "mean_value", low.alias("ci_low"), high.alias("ci_high")
    )


def trend_bands(
    df: DataFrame,
    x_column: str,
    y_columns: Sequence[str],
    grid_points: int = 100,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each ``y_column``'s least-squares ``fitted`` values on an ``x`` grid, with a Poisson bootstrap band.

    Resamples with an undefined slope are skipped. A column with fewer than two distinct ``x`` values produces no rows.
    """
    x = col("x")
    y = col("y")
    count = col("count")
    pairs = melt(
        df.select(col(x_column).cast("double").alias("x"), *y_columns),
        ["x"],
        y_columns,
        "y_column",
    )
    counts = checkpoint(
        pairs.na.drop().groupBy("y_column", "x", col("value").alias("y")).count()
    )
    summary = counts.groupBy("y_column").agg(
        F.sum(count).alias("pair_count"),
        F.min(x).alias("_least"),
        F.max(x).alias("_greatest"),
        (F.sum(x * count) / F.sum(count)).alias("_mean_x"),
        (F.sum(y * count) / F.sum(count)).alias("_mean_y"),
        ceil(F.count("*") / _BOOTSTRAP_BUCKET_VALUES).alias("_buckets"),
    )
    summary = broadcast_if_small(summary.where("_least < _greatest"))

    dx = x - col("_mean_x")
    dy = y - col("_mean_y")
    terms = {"dx": dx, "dy": dy, "dxx": dx * dx, "dxy": dx * dy}
    centred = counts.join(summary, "y_column").withColumns(terms)
    totals = [F.sum(count * col(name)).alias(name) for name in terms]
    sample_sums = centred.groupBy("y_column").agg(F.sum(count).alias("drawn"), *totals)
    sums = stack(
        [
            sample_sums,
            _bootstrap_sums(
                centred, "y_column", ["x", "y"], list(terms), resamples, seed
            ),
        ]
    )
    mean = {name: try_divide(name, "drawn") for name in terms}
    variance = mean["dxx"] - mean["dx"] * mean["dx"]
    slope = when(
        variance > _DEPENDENCE_TOLERANCE * mean["dxx"],
        (mean["dxy"] - mean["dx"] * mean["dy"]) / variance,
    )

    grid = sums.join(summary, "y_column").withColumn(
        "grid_index", explode(lit(list(range(grid_points))))
    )
    fraction = col("grid_index") / (grid_points - 1)
    grid = grid.withColumn(
        "x", col("_least") * (1 - fraction) + col("_greatest") * fraction
    )
    fitted = col("_mean_y") + mean["dy"] + slope * (dx - mean["dx"])
    is_resample = col("resample").isNotNull()
    bounds = percentile(when(is_resample, fitted), [(1 - level) / 2, (1 + level) / 2])
    return grid.groupBy("y_column", "grid_index", "pair_count", "x").agg(
        F.max(when(~is_resample, fitted)).alias("fitted"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )


def _bootstrap_sums(
    counts: DataFrame,
    group: str,
    keys: Sequence[str],
    terms: Sequence[str],
    resamples: int,
    seed: int,
) -> DataFrame:
    """Return the number of rows ``drawn`` and the sum of each term, per group and ``resample``.

    ``counts`` must have the ``count`` of each distinct value of ``keys`` and its group's number of ``_buckets``.
    """

    def resample_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(list(keys))
        rng = np.random.default_rng(int(bucket["_seed"].iloc[0]) % 2**64)
        draws = rng.poisson(
            bucket["count"].to_numpy(), (resamples, len(bucket))
        ).astype(float)
        sums = {
            "drawn": draws.sum(axis=1),
            **{name: draws @ bucket[name].to_numpy() for name in terms},
        }
        return pd.DataFrame(
            {group: bucket[group].iloc[0], "resample": np.arange(resamples), **sums}
        )

    sum_cols = ["drawn", *terms]
    schema = f"{counts.select(group).schema.toDDL()}, resample int, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    bucket_seed = xxhash64(lit(seed), group, hash_bucket(col("_buckets"), *keys))
    buckets = (
        counts.withColumn("_seed", bucket_seed)
        .groupBy(group, "_seed")
        .applyInPandas(resample_bucket, schema)
    )
    return buckets.groupBy(group, "resample").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )


class CoefficientEstimate(NamedTuple):
    coefficient: float
    std_error: float
    t_value: float | None
    p_value: float | None


class LeastSquaresFit(NamedTuple):
    estimates: dict[str, CoefficientEstimate]
    row_count: int
    r2: float | None


def fit_least_squares(
    df: DataFrame, target: str, terms: Sequence[str]
) -> LeastSquaresFit | None:
    """Fit an OLS model with an 'intercept' term and classical standard errors from one aggregation of co-moments.

    A term is a column name or an interaction written ``a:b``. Rows with missing values are dropped. Returns ``None``
    if the terms are linearly dependent or there are no residual degrees of freedom.
    """
    products = [
        math.prod(col(name).cast("double") for name in term.split(":"))
        for term in (*terms, target)
    ]
    complete_df = df.select(
        *[product.alias(f"_{index}") for index, product in enumerate(products)]
    ).na.drop()
    columns = [col(name) for name in complete_df.columns]
    n, has_variance, means, upper_triangle = complete_df.agg(
        F.count("*"),
        array(*map(varies, columns)),
        array(*map(avg, columns)),
        array(*[covar_pop(x, y) for x, y in combinations_with_replacement(columns, 2)]),
    ).first()
    dof = n - len(terms) - 1
    if dof < 1 or not all(has_variance[:-1]):
        return None

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance = (covariance + np.triu(covariance, 1).T) * np.outer(
        has_variance, has_variance
    )
    stddevs = np.sqrt(covariance.diagonal()[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _DEPENDENCE_TOLERANCE:
        return None

    inverse = np.linalg.inv(correlation) / np.outer(stddevs, stddevs)
    x_means = np.array(means[:-1])
    slopes = inverse @ covariance[:-1, -1]
    residual_var = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    coefficients = np.append(means[-1] - x_means @ slopes, slopes)
    std_errors = np.sqrt(
        residual_var
        / dof
        * np.append(1 + x_means @ inverse @ x_means, inverse.diagonal())
    )
    estimates = {}
    for term, coefficient, std_error in zip(
        ("intercept", *terms), coefficients.tolist(), std_errors.tolist()
    ):
        t_test = (
            (coefficient / std_error, t_test_p_value(coefficient / std_error, dof))
            if std_error
            else (None, None)
        )
        estimates[term] = CoefficientEstimate(coefficient, std_error, *t_test)
    return LeastSquaresFit(
        estimates,
        n,
        float(1 - residual_var / covariance[-1, -1]) if has_variance[-1] else None,
    )
