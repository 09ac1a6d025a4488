"""Wrappers around MLlib random forests that take named feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col

from tabulark.functions.vectors import point
from tabulark.ml.layout import repartition_deterministically
from tabulark.ml.learner import Learner, Predictor, Trial
from tabulark.ml.stage import stage
from tabulark.ml.tree_kernels import Tree
from tabulark.ml.trees import TreeMean
from tabulark.session import MAX_CONCURRENT_JOBS, run_concurrently
from tabulark.workspace import new_unique_path

# MLlib caches four bytes per row for each tree and feature. Concurrent fits are limited so their caches fit in memory.
_CACHED_BYTES_PER_CORE = 400 << 20
_ROW_OVERHEAD_BYTES = 100


@stage
class ForestModel(Predictor):
    forest: Model

    def tree_count(self) -> int:
        return self.forest.getNumTrees

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its normalized impurity reduction, averaged over the trees."""
        return dict(
            zip(self.features, self.forest.featureImportances.toArray().tolist())
        )

    def top_levels(self, depth: int) -> TreeMean:
        """Return the forest truncated to ``depth``, equivalent to training with that maximum depth."""
        spark = SparkSession.active()
        path = new_unique_path(spark, "forest")
        self.forest.save(path)
        trees: list[dict[int, Row]] = [{} for _ in range(self.tree_count())]
        for tree_id, node in (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        ):
            trees[tree_id][node.id] = node
        return TreeMean(
            self.features, self.classes, [self._cut(nodes, depth) for nodes in trees]
        )

    def _cut(self, nodes: dict[int, Row], depth: int) -> Tree:
        def get_leaf_predictions(node: Row, remaining_depth: int) -> set[float]:
            if not remaining_depth or node.leftChild < 0:
                return {node.prediction}
            return get_leaf_predictions(
                nodes[node.leftChild], remaining_depth - 1
            ) | get_leaf_predictions(nodes[node.rightChild], remaining_depth - 1)

        splits = []
        leaves = [(nodes[0], depth)]
        leaf_index = 0
        while leaf_index < len(leaves):
            node, remaining_depth = leaves[leaf_index]
            # Like MLlib, prune splits whose leaves all have the same prediction.
            if len(get_leaf_predictions(node, remaining_depth)) == 1:
                leaf_index += 1
                continue
            splits.append(
                (
                    leaf_index,
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold[0],
                )
            )
            leaves[leaf_index] = (nodes[node.leftChild], remaining_depth - 1)
            leaves.append((nodes[node.rightChild], remaining_depth - 1))
        if not self.classes:
            return Tree(splits, [[node.prediction] for node, _ in leaves])
        return Tree(
            splits,
            [
                np.divide(node.impurityStats, sum(node.impurityStats)).tolist()
                for node, _ in leaves
            ],
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.forest.transform(
            df.withColumn("_features", array_to_vector(point(self.features)))
        )
        outputs = vector_to_array(col("_output")) if self.classes else array("_output")
        return self._with_prediction(scored_df, outputs).drop("_features", "_output")


@stage
class RandomForest(Learner):
    """Random forest trained on bootstrap samples.

    Each split considers all ``n`` features for regression, and a random subset of ``sqrt(n)`` for classification.
    """

    trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 1

    shares_passes: ClassVar[bool] = False

    def extends(self, other: Learner) -> bool:
        return self._differs_by_more("max_depth", other)

    def cut_from(self, model: ForestModel) -> TreeMean:
        return model.top_levels(self.max_depth)

    @staticmethod
    def fit_together(df: DataFrame, trials: Sequence[Trial]) -> list[Predictor]:
        learner, num_rows = trials[0].learner, df.count()
        # Declare the class count so that classes missing from the training data still get a probability.
        label_metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": learner.classes}}
            if learner.classes
            else {}
        )
        train_df = repartition_deterministically(df, learner.row_id, num_rows).select(
            array_to_vector(point(learner.features)).alias("_features"),
            col(learner.label).cast("double").alias("label", metadata=label_metadata),
            "fold",
        )

        def fit_trial(trial: Trial) -> ForestModel:
            forest = trial.learner.estimator().fit(
                train_df.filter(col("fold") != trial.held_out)
            )
            if learner.classes:
                # Clear the training summary: it references the SparkSession, which cannot be serialized to executors.
                forest._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
            return ForestModel(learner.features, learner.classes, forest)

        values_per_row = max(trial.learner.trees for trial in trials) + len(
            learner.features
        )
        memory_budget = (
            _CACHED_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        concurrency = min(
            max(
                memory_budget
                // max(num_rows * (4 * values_per_row + _ROW_OVERHEAD_BYTES), 1),
                1,
            ),
            MAX_CONCURRENT_JOBS,
        )
        train_df.persist()
        try:
            return run_concurrently(
                df.sparkSession,
                [partial(fit_trial, trial) for trial in trials],
                concurrency,
            )
        finally:
            train_df.unpersist()

    def estimator(self) -> RandomForestClassifier | RandomForestRegressor:
        if self.classes:
            forest = RandomForestClassifier(
                probabilityCol="_output", rawPredictionCol="", predictionCol=""
            )
        else:
            forest = RandomForestRegressor(
                predictionCol="_output", featureSubsetStrategy="all"
            )
        return forest.setParams(
            featuresCol="_features",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
