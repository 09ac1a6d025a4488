"""Conversion helpers and brute-force reference implementations shared across test modules."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def to_pandas(df: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return table.to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def matrix_to_df(
    spark: SparkSession, points: np.ndarray, **extra_cols: np.ndarray
) -> tuple[DataFrame, list[str]]:
    """Convert a matrix to a DataFrame and return it with its feature column names.

    The columns are ``id``, the features ``x0``, ``x1``, ... (with NaN converted to null) and any ``extra_cols``.
    """
    features = {
        f"x{index}": pa.array(values, from_pandas=True)
        for index, values in enumerate(points.T.astype(float))
    }
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), **features, **extra_cols})
    ), list(features)


def get_run_dir(output_dir: Path) -> Path:
    (run_dir,) = output_dir.iterdir()
    return run_dir


def report(output_dir: Path, name: str):
    return json.loads((get_run_dir(output_dir) / f"{name}.json").read_text())


def brute_force_neighbors(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each row's ``k`` nearest neighbors, excluding the row itself.

    Ties are broken by the lower index.
    """
    distances = np.sqrt(sum(np.square(column[:, None] - column) for column in points.T))
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def brute_force_impute(
    points: np.ndarray, donors: np.ndarray, k: int = 7
) -> np.ndarray:
    imputed = points.copy()
    for row, column in zip(*np.nonzero(np.isnan(points))):
        sq_diffs = np.square(donors - points[row])
        n_shared = (~np.isnan(sq_diffs)).sum(axis=1)
        has_value = ~np.isnan(donors[:, column])
        candidates = np.flatnonzero(has_value & (n_shared > 0))
        nearest = candidates[
            np.argsort(
                np.nansum(sq_diffs[candidates], axis=1) / n_shared[candidates],
                kind="stable",
            )[:k]
        ]
        values = donors[nearest if len(nearest) else has_value, column]
        imputed[row, column] = values.mean() if len(values) else np.nan
    return imputed


def best_kmeans_inertia(points: np.ndarray, k: int, restarts: int = 25) -> float:
    """Return the lowest inertia (sum of squared distances) over random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(restarts):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(30):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def assert_good_clustering(points: np.ndarray, labels: np.ndarray, k: int = 3) -> None:
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * best_kmeans_inertia(
        points, k
    )


def principal_directions(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` principal components as rows, and their explained variance ratios.

    Signs are normalized so that each component's largest absolute loading is positive.
    """
    _, singular_values, components = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
    )
    return (components * signs)[:k], (
        singular_values**2 / (singular_values**2).sum()
    )[:k]
