"""K-means and PCA with deterministic cluster IDs and component signs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    posexplode,
    rint,
    transform,
    xxhash64,
)

from tabulark.functions.aggregates import varies
from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.functions.vectors import dot, point, squared_distance
from tabulark.ml.layout import repartition_deterministically
from tabulark.ml.stage import Fittable, Fitted, stage
from tabulark.session import run_concurrently
from tabulark.workspace import checkpoint, log

MAX_ITERATIONS = 100
# K-means has converged when no centroid moves by more than this fraction of the points' standard deviation.
_TOLERANCE = 1e-3


class KMeansResult(NamedTuple):
    inertia: float
    centres: list[list[float]]


def fit_k_means(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    restarts: int,
    seed: int,
    weight_col: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, KMeansResult]:
    """Run k-means ``restarts`` times for each k and return the lowest-inertia results, with sorted centroids.

    A result has fewer than k centroids if there are fewer than k distinct points. Duplicate points are first
    aggregated into one weighted point, so they add no cost per iteration. Logs a warning for each run that reaches
    ``max_iterations``.
    """
    total_weight = F.sum(weight_col) if weight_col else count("*")
    points = df.groupBy(point(columns).alias("point")).agg(
        total_weight.cast("double").alias("weight")
    )
    points = checkpoint(points.filter(col("weight") > 0))
    num_distinct = points.count()
    if num_distinct == 0:
        return {k: KMeansResult(0.0, []) for k in k_values}
    single_cluster, stddev = _fit_single_cluster(points)
    results = {k: [single_cluster] if k == 1 else [] for k in k_values}
    if num_distinct <= max(k_values):
        exact_result = KMeansResult(0.0, sorted(row.point for row in points.collect()))
        results |= {k: [exact_result] for k in k_values if k >= num_distinct}

    # Round before hashing so floating-point noise does not change the partitioning or the random initialization.
    keyed_df = points.withColumn(
        "key", xxhash64(transform("point", lambda value: rint(value * 1e6)))
    )
    vectors = repartition_deterministically(keyed_df, "key", num_distinct)
    vectors = vectors.select(
        array_to_vector(col("point")).alias("features"), "weight"
    ).persist()

    def fit_once(k: int, restart: int) -> KMeansResult:
        params = {
            "maxIter": max_iterations,
            "tol": _TOLERANCE * stddev,
            "seed": seed * restarts + restart,
        }
        model = KMeans(k=k, weightCol="weight", **params).fit(vectors)
        if model.summary.numIter >= max_iterations:
            log.warning(
                "K-means with k = %d was stopped after %d iterations", k, max_iterations
            )
        return KMeansResult(
            model.summary.trainingCost,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    runs = [
        (k, restart) for k in k_values if not results[k] for restart in range(restarts)
    ]
    try:
        for (k, _), result in zip(
            runs,
            run_concurrently(
                df.sparkSession, [partial(fit_once, *args) for args in runs]
            ),
        ):
            results[k].append(result)
    finally:
        vectors.unpersist()
    return {k: min(candidates) for k, candidates in results.items()}


def _fit_single_cluster(points: DataFrame) -> tuple[KMeansResult, float]:
    """Return the result for k = 1, which MLlib does not support, and the points' RMS distance to the centroid."""
    value, weight = col("col"), col("weight")
    by_dimension = points.select(posexplode("point"), weight).groupBy("pos")
    moments = by_dimension.agg(
        F.sum(weight), F.sum(weight * value), F.sum(weight * value * value)
    )
    _, total_weight, sums, sums_of_squares = np.array(sorted(moments.collect())).T
    inertia = float(np.maximum(sums_of_squares - sums * sums / total_weight, 0).sum())
    return KMeansResult(inertia, [(sums / total_weight).tolist()]), math.sqrt(
        inertia / total_weight[0]
    )


@stage
class NearestCentre(Fitted):
    """Adds a column with the index of the nearest centroid."""

    columns: Sequence[str]
    centres: Sequence[Sequence[float]]
    output: str = "cluster"

    def _transform(self, df: DataFrame) -> DataFrame:
        distances = array(
            *[squared_distance(self.columns, centroid) for centroid in self.centres]
        ).cast("array<double>")
        return df.withColumn(
            self.output,
            (array_position(distances, array_min(distances)) - 1).cast("int"),
        )


@stage
class Clusters(Fittable):
    """K-means with cluster IDs ordered by centroid or, if ``order_by`` is set, by the cluster mean of that column."""

    columns: Sequence[str]
    k: int = 3
    order_by: str | None = None
    output: str = "cluster"
    restarts: int = 4
    seed: int = DEFAULT_SEED
    max_iterations: int = MAX_ITERATIONS

    def _fit(self, df: DataFrame) -> NearestCentre:
        results = fit_k_means(
            df,
            self.columns,
            [self.k],
            self.restarts,
            self.seed,
            max_iterations=self.max_iterations,
        )
        centroids = results[self.k].centres
        if self.order_by:
            clustered_df = NearestCentre(
                self.columns, centroids, self.output
            ).transform(df)
            means = dict(clustered_df.groupBy(self.output).avg(self.order_by).collect())
            centroids = [
                centroids[cluster]
                for cluster in sorted(
                    means, key=lambda cluster: (means[cluster], cluster)
                )
            ]
        return NearestCentre(self.columns, centroids, self.output)


@stage
class CentreSimilarity(Fitted):
    """Adds the RBF similarity ``exp(-gamma * squared distance)`` to each centroid ``i`` as ``proba_{i}_cluster``."""

    columns: Sequence[str]
    centres: Sequence[Sequence[float]]
    gamma: float

    @property
    def outputs(self) -> list[str]:
        return [f"proba_{cluster}_cluster" for cluster in range(len(self.centres))]

    def _transform(self, df: DataFrame) -> DataFrame:
        distances = [
            coalesce(squared_distance(self.columns, centroid), lit(0.0))
            for centroid in self.centres
        ]
        return df.withColumns(
            {
                name: exp(-self.gamma * distance)
                for name, distance in zip(self.outputs, distances)
            }
        )


@stage
class ClusterSimilarity(Fittable):
    """Encodes multimodal columns as similarities to ``k`` k-means centroids, sorted in ascending order.

    The last centroid is repeated if there are fewer than ``k`` distinct points. Impute nulls first: a row containing
    a null is excluded from fitting and gets the same similarity to every centroid.
    """

    columns: Sequence[str]
    k: int = 3
    gamma: float = 0.1
    weight: str | None = None
    restarts: int = 8
    seed: int = DEFAULT_SEED
    max_iterations: int = MAX_ITERATIONS

    def _fit(self, df: DataFrame) -> CentreSimilarity:
        non_null_df = df.na.drop(subset=list(self.columns))
        results = fit_k_means(
            non_null_df,
            self.columns,
            [self.k],
            self.restarts,
            self.seed,
            self.weight,
            self.max_iterations,
        )
        centroids = results[self.k].centres or [[0.0] * len(self.columns)]
        return CentreSimilarity(
            self.columns,
            centroids + centroids[-1:] * (self.k - len(centroids)),
            self.gamma,
        )


@stage
class Projection(Fitted):
    """Projects mean-centred rows onto each component. ``variance_ratios`` is empty if all columns were constant."""

    columns: Sequence[str]
    outputs: Sequence[str]
    means: Sequence[float]
    directions: Sequence[Sequence[float]]
    variance_ratios: Sequence[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = [
            dot(self.columns, component) - float(np.dot(self.means, component))
            for component in self.directions
        ]
        return df.withColumns(dict(zip(self.outputs, scores)))


@stage
class PrincipalComponents(Fittable):
    """PCA with one leading component per output column, each signed so its largest-magnitude loading is positive."""

    columns: Sequence[str]
    outputs: Sequence[str]

    def _fit(self, df: DataFrame) -> Projection:
        coordinates = df.select(posexplode(point(self.columns)))
        summary = sorted(
            coordinates.groupBy("pos").agg(avg("col"), varies(col("col"))).collect()
        )
        if not any(is_varying for _, _, is_varying in summary):
            zeros = [0.0] * len(self.columns)
            return Projection(
                self.columns, self.outputs, zeros, [zeros] * len(self.outputs), []
            )
        vectors = df.select(array_to_vector(point(self.columns)).alias("features"))
        model = PCA(k=len(self.outputs), inputCol="features").fit(vectors)
        components = [
            (pc * np.sign(pc[np.abs(pc).argmax()])).tolist()
            for pc in model.pc.toArray().T
        ]
        means = [mean for _, mean, _ in summary]
        return Projection(
            self.columns,
            self.outputs,
            means,
            components,
            model.explainedVariance.toArray().tolist(),
        )
