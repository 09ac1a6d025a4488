"""Three-component PCA of the standardised features."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabulark.ml.clustering import Clusters, PrincipalComponents, Projection
from tabulark.ml.preprocess import StandardScaler
from tabulark.ml.stage import fit_transform
from tabulark.plans.sky.objects import FEATURES, OBJECT_ID
from tabulark.sources.tables import create_literal_table

COMPONENT_COLUMNS = ("pc1", "pc2", "pc3")


def explained_variance(valid_df: DataFrame) -> DataFrame:
    """Return each component's explained variance ratio and loadings, or no rows if the data has zero variance."""
    pca_model, _ = _fit_pca(valid_df)
    component_stats = zip(
        pca_model.variance_ratios,
        accumulate(pca_model.variance_ratios),
        pca_model.directions,
    )
    rows = [
        (index, ratio, min(cumulative, 1.0), *loadings)
        for index, (ratio, cumulative, loadings) in enumerate(component_stats, 1)
    ]
    loading_fields = ", ".join(f"loading_{name} double" for name in FEATURES)
    schema = f"component int, variance_ratio double, cumulative_ratio double, {loading_fields}"
    return create_literal_table(valid_df.sparkSession, rows, schema)


def clustered_scores(valid_df: DataFrame, seed: int) -> DataFrame:
    """Return each object's PCA scores and k-means cluster, with cluster IDs ordered by the first component."""
    pca_model, scores_df = _fit_pca(valid_df)
    clustered_df = (
        Clusters(COMPONENT_COLUMNS, order_by=COMPONENT_COLUMNS[0], seed=seed)
        .fit(scores_df)
        .transform(scores_df)
    )
    return clustered_df.select(OBJECT_ID, *COMPONENT_COLUMNS, "cluster").filter(
        lit(bool(pca_model.variance_ratios))
    )


def _fit_pca(valid_df: DataFrame) -> tuple[Projection, DataFrame]:
    model, scores_df = fit_transform(
        [StandardScaler(FEATURES), PrincipalComponents(FEATURES, COMPONENT_COLUMNS)],
        valid_df,
    )
    return model.stages[-1], scores_df
