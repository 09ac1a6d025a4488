"""Feature definitions, label encoding and preprocessing for sky-object classification."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tabulark.functions.numeric import all_of, encode_label
from tabulark.ml.clustering import Clusters, PrincipalComponents
from tabulark.ml.outliers import local_outlier_factors
from tabulark.ml.oversampling import smote
from tabulark.ml.preprocess import MinMaxScaler, QuartileFences
from tabulark.operators.profiling import QUARTILES, describe, shares
from tabulark.operators.reshape import melt
from tabulark.operators.splits import random_split
from tabulark.workspace import checkpoint

OBJECT_ID = "spec_obj_id"
FEATURES = ("u", "g", "r", "i", "z", "redshift")
CLASS_NAMES = ("Galaxy", "QSO", "Star")
# Classes encoded as labels 0 and 1; all other values map to 2.
CODED_CLASSES = ("GALAXY", "QSO")
# Value recorded by the instrument when a measurement fails.
FAILED_MEASUREMENT_SENTINEL = -9999
TEST_SHARE = 0.33
NUM_NEIGHBORS = 20
MAX_OUTLIER_FACTOR = 1.75

SCHEMA = "spec_obj_id long, u double, g double, r double, i double, z double, redshift double, class string"


def with_label(objects_df: DataFrame) -> DataFrame:
    """Select the object ID and the six features, and encode the class as a numeric ``label``."""
    return objects_df.select(
        OBJECT_ID,
        *FEATURES,
        encode_label(col("class"), CODED_CLASSES, other=2).alias("label"),
    )


def has_no_failed_measurement() -> Column:
    return all_of(
        ~col(name).eqNullSafe(FAILED_MEASUREMENT_SENTINEL) for name in FEATURES
    )


def has_valid_features() -> Column:
    return has_no_failed_measurement() & all_of(
        col(name).isNotNull() for name in FEATURES
    )


def with_split(objects_df: DataFrame, seed: int) -> DataFrame:
    return random_split(objects_df, OBJECT_ID, TEST_SHARE, seed)


def class_profile(valid_df: DataFrame) -> DataFrame:
    """Return each label's row count and percentage, with summary statistics for every feature."""
    feature_stats_df = describe(
        melt(valid_df, ["label"], FEATURES, "feature"), ["label", "feature"]
    )
    stat_cols = ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"]
    return feature_stats_df.join(shares(valid_df, "label"), "label").select(
        "label", "feature", "row_count", "share_percent", *stat_cols
    )


def compute_outlier_factors(valid_df: DataFrame) -> DataFrame:
    """Compute each object's local outlier factor; ``is_kept`` is true if it is null or below ``MAX_OUTLIER_FACTOR``."""
    lof_df = local_outlier_factors(valid_df, OBJECT_ID, FEATURES, NUM_NEIGHBORS)
    return lof_df.withColumn(
        "is_kept", coalesce(col("lof") < MAX_OUTLIER_FACTOR, lit(True))
    )


def remove_outliers(valid_df: DataFrame) -> DataFrame:
    return checkpoint(
        valid_df.join(
            compute_outlier_factors(valid_df).filter(~col("is_kept")),
            OBJECT_ID,
            "left_anti",
        )
    )


def balance_classes(valid_df: DataFrame, seed: int) -> DataFrame:
    return checkpoint(
        smote(valid_df, OBJECT_ID, "label", FEATURES, NUM_NEIGHBORS, seed=seed)
    )


def build_scaling_stages(multiplier: float = 1.5) -> list[Estimator]:
    """Build stages that min-max scale the features and flag rows within the IQR fences in ``is_kept``."""
    return [MinMaxScaler(FEATURES), QuartileFences(FEATURES, multiplier)]


def build_preprocessing_stages(seed: int, multiplier: float = 1.5) -> list[Estimator]:
    """Build the scaling stages plus a k-means ``cluster`` feature based on the first two principal components."""
    pca_cols = ["plane_1", "plane_2"]
    return [
        *build_scaling_stages(multiplier),
        PrincipalComponents(FEATURES, pca_cols),
        Clusters(pca_cols, seed=seed),
    ]
