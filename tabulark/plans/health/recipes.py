"""Preprocessing pipelines for tree and linear regressors. Neither uses the target column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tabulark.ml.blocks import FeatureBlock
from tabulark.ml.clustering import ClusterSimilarity
from tabulark.ml.imputation import NeighborImputer
from tabulark.ml.preprocess import (
    ColumnBlock,
    Cube,
    Fill,
    Logarithm,
    MeanImputer,
    MedianImputer,
    OneHotEncoder,
    StandardScaler,
)
from tabulark.ml.stage import Features, fit_branches, fit_transform
from tabulark.plans.health.panel import MEASURES, ROW_ID

RIGHT_SKEWED_MEASURES = ("hiv_aids", "gdp", "measles", "under_five_deaths")
LEFT_SKEWED_MEASURES = ("diphtheria", "hepatitis_b", "polio")
UNSKEWED_MEASURES = (
    "adult_mortality",
    "alcohol",
    "total_expenditure",
    "income_composition_of_resources",
    "schooling",
)
THINNESS_MEASURES = ("thinness_1_19_years", "thinness_5_9_years")
CATEGORICAL_COLUMNS = ("year", "status")


def build_tree_features(
    panel_df: DataFrame, seed: int, fit_on: Column | None = None, slack: float = 0.0
) -> Features:
    """Build features from twelve KNN-imputed measures, left unscaled because tree models do not need scaling."""
    return _prepare_features(
        panel_df,
        [
            ColumnBlock(
                "res",
                (*RIGHT_SKEWED_MEASURES, *LEFT_SKEWED_MEASURES, *UNSKEWED_MEASURES),
            )
        ],
        [],
        seed,
        fit_on,
        slack,
    )


def build_linear_features(
    panel_df: DataFrame, seed: int, fit_on: Column | None = None
) -> Features:
    """Build features from twelve measures: impute per block, reduce skew with log or cube transforms, and standardise."""
    log_block = ColumnBlock("log", RIGHT_SKEWED_MEASURES)
    cube_block = ColumnBlock("cub", LEFT_SKEWED_MEASURES)
    blocks = [log_block, cube_block, ColumnBlock("res", UNSKEWED_MEASURES)]
    scaler = StandardScaler([name for block in blocks for name in block.outputs])
    return _prepare_features(
        panel_df,
        blocks,
        [Logarithm(log_block.outputs), Cube(cube_block.outputs), scaler],
        seed,
        fit_on,
    )


def build_tree_inputs(
    panel_df: DataFrame, seed: int, fit_on: Column | None = None, slack: float = 0.0
) -> Features:
    """Build model-ready tree features, filling all-null measures with 0."""
    features = build_tree_features(panel_df, seed, fit_on, slack)
    zero_imputer = Fill(dict.fromkeys(features.numbers, 0.0))
    return features._replace(
        model=features.followed_by(zero_imputer),
        rows=zero_imputer.transform(features.rows),
    )


def build_model_blocks() -> list[FeatureBlock]:
    """Build blocks that median-impute and standardise the thirteen model measures and one-hot encode ``status``."""
    model_measures = {
        *RIGHT_SKEWED_MEASURES,
        *LEFT_SKEWED_MEASURES,
        *UNSKEWED_MEASURES,
        THINNESS_MEASURES[0],
    }
    numeric_columns = [name for name in MEASURES if name in model_measures]
    return [
        FeatureBlock("num", numeric_columns, (MedianImputer, StandardScaler)),
        FeatureBlock("cat", ["status"], (OneHotEncoder,)),
    ]


def compute_thinness_similarities(
    panel_df: DataFrame, weight_column: str | None, seed: int
) -> tuple[PipelineModel, DataFrame]:
    """Cluster the two thinness measures and return the fitted pipeline and the similarities.

    The DataFrame has one row per panel row and cluster, with the centroid and the row's similarity to it.
    """
    stages = [
        MeanImputer(THINNESS_MEASURES),
        ClusterSimilarity(THINNESS_MEASURES, weight=weight_column, seed=seed),
    ]
    model, transformed_df = fit_transform(stages, panel_df)
    cluster_model = model.stages[-1]
    cluster_structs = [
        struct(
            lit(cluster_id).alias("cluster"),
            lit(centroid[1]).alias("centre_5_9"),
            lit(centroid[0]).alias("centre_1_19"),
            col(name).alias("similarity"),
        )
        for cluster_id, (centroid, name) in enumerate(
            zip(cluster_model.centres, cluster_model.outputs)
        )
    ]
    return model, transformed_df.select(ROW_ID, inline(array(*cluster_structs)))


def _prepare_features(
    panel_df: DataFrame,
    blocks: Sequence[ColumnBlock],
    transform_stages: list,
    seed: int,
    fit_on: Column | None,
    slack: float = 0.0,
) -> Features:
    thinness_columns = THINNESS_MEASURES[:1]
    branches = [
        [
            *blocks,
            NeighborImputer(
                ROW_ID, [block.outputs for block in blocks], slack=slack, seed=seed
            ),
            *transform_stages,
        ],
        [MeanImputer(thinness_columns), ClusterSimilarity(thinness_columns, seed=seed)],
        [OneHotEncoder(CATEGORICAL_COLUMNS)],
    ]
    model, features_df = fit_branches(branches, panel_df, fit_on)
    *_, cluster_model, encoder = model.stages
    measure_columns = [name for block in blocks for name in block.outputs]
    return Features(
        model, features_df, [*measure_columns, *cluster_model.outputs], encoder.labels
    )
