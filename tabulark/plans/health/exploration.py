"""Exploratory data analysis of the country panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, lit, struct, when

from tabulark.functions.aggregates import pearson_correlation, sample_skewness
from tabulark.functions.numeric import cube, indicator, log_or_zero
from tabulark.ml.clustering import ClusterSimilarity
from tabulark.ml.imputation import NeighborImputer
from tabulark.operators.inference import fit_least_squares
from tabulark.operators.profiling import describe, shares
from tabulark.operators.ranking import exact_quantiles
from tabulark.operators.reshape import melt
from tabulark.plans.health.panel import (
    MEASURES,
    ROW_ID,
    TARGET,
    BIMODAL_MEASURES,
    MEASURES_WITH_NULLS,
)
from tabulark.plans.health.recipes import THINNESS_MEASURES
from tabulark.sources.tables import create_literal_table

STRONG_SKEW_THRESHOLD = 1
TREND_PAIRS = (
    *[
        (TARGET, name)
        for name in ("measles", "diphtheria", "hepatitis_b", "polio", "hiv_aids")
    ],
    ("alcohol", TARGET),
)
INTERACTION_MODELS = {"alcohol": ("alcohol",), "schooling_bmi": ("schooling", "bmi")}
_INTERACTION_SCHEMA = (
    "model string, term string, coefficient double, std_error double, t_value double, p_value double, "
    "developed_slope double, row_count long, r2 double"
)


def column_profile(panel_df: DataFrame) -> DataFrame:
    skew = col("skew")
    skew_side = (
        when(skew > STRONG_SKEW_THRESHOLD, "right")
        .when(skew < -STRONG_SKEW_THRESHOLD, "left")
        .otherwise("none")
    )
    return describe(melt(panel_df, [], MEASURES), ["column_name"]).withColumn(
        "skew_side", skew_side
    )


def skew_transforms(panel_df: DataFrame) -> DataFrame:
    """Report the effect of a log (right skew) or cube (left skew) transform on each strongly skewed measure.

    Both transforms are evaluated in the same scan that computes the original skewness.
    """
    value = col("value")
    candidate_columns = [
        name for name in MEASURES if name not in (TARGET, *BIMODAL_MEASURES)
    ]

    def build_stats_struct(name: str, values: Column) -> Column:
        stats = [
            sample_skewness(values).alias("skew"),
            pearson_correlation(values, col(TARGET)).alias("corr"),
        ]
        return struct(lit(name).alias("transform"), *stats).alias(name)

    transforms_df = melt(panel_df, [TARGET], candidate_columns).withColumns(
        {"logged": log_or_zero(value), "cubed": cube(value)}
    )
    transforms_df = transforms_df.groupBy("column_name").agg(
        build_stats_struct("raw", value),
        build_stats_struct("log", col("logged")),
        build_stats_struct("cube", col("cubed")),
    )
    selected_stats = when(col("raw.skew") > 0, col("log")).otherwise(col("cube"))
    return transforms_df.filter(F.abs("raw.skew") > STRONG_SKEW_THRESHOLD).select(
        "column_name",
        selected_stats["transform"].alias("transform"),
        col("raw.skew").alias("skew_before"),
        selected_stats["skew"].alias("skew_after"),
        col("raw.corr").alias("corr_before"),
        selected_stats["corr"].alias("corr_after"),
    )


def with_candidate_features(panel_df: DataFrame, seed: int) -> DataFrame:
    """Impute missing values and add candidate log, cube and cluster-similarity features."""
    imputed_df = (
        NeighborImputer(ROW_ID, [MEASURES_WITH_NULLS], seed=seed)
        .fit(panel_df)
        .transform(panel_df)
    )
    transforms = {"log": log_or_zero, "cube": cube}
    selected_transforms = sorted(
        skew_transforms(imputed_df).select("transform", "column_name").collect()
    )
    derived_df = imputed_df.withColumns(
        {
            f"{kind}_{name}": transforms[kind](col(name))
            for kind, name in selected_transforms
        }
    )
    return (
        ClusterSimilarity(THINNESS_MEASURES, seed=seed)
        .fit(imputed_df)
        .transform(derived_df)
    )


def status_summary(panel_df: DataFrame) -> DataFrame:
    correlation = bround(pearson_correlation(col("alcohol"), col(TARGET)), 3)
    alcohol_df = panel_df.groupBy("status").agg(
        avg("alcohol").alias("alcohol_mean"), correlation.alias("alcohol_life_corr")
    )
    medians_df = exact_quantiles(
        panel_df, ["status"], "alcohol", {"alcohol_median": 0.5}
    )
    summary_df = (
        shares(panel_df, "status")
        .join(alcohol_df, "status")
        .join(medians_df, "status", "left")
    )
    return summary_df.select(
        "status",
        "row_count",
        "share_percent",
        "alcohol_mean",
        "alcohol_median",
        "alcohol_life_corr",
    )


def status_year_means(panel_df: DataFrame) -> DataFrame:
    return panel_df.groupBy("status", "year").agg(
        count("*").alias("row_count"),
        count(TARGET).alias("value_count"),
        avg(TARGET).alias(f"mean_{TARGET}"),
    )


def status_interactions(panel_df: DataFrame) -> DataFrame:
    """Fit OLS models with an interaction term between each predictor and the developed-country indicator."""
    panel_df = panel_df.withColumn("developed", indicator(col("status") == "Developed"))
    rows = []
    for model_name, predictors in INTERACTION_MODELS.items():
        fit = fit_least_squares(
            panel_df,
            TARGET,
            ["developed", *predictors, *[f"developed:{name}" for name in predictors]],
        )
        for term, estimate in fit.estimates.items() if fit else ():
            interaction = fit.estimates.get(f"developed:{term}")
            developed_slope = (
                estimate.coefficient + interaction.coefficient if interaction else None
            )
            rows.append(
                (model_name, term, *estimate, developed_slope, fit.row_count, fit.r2)
            )
    return create_literal_table(panel_df.sparkSession, rows, _INTERACTION_SCHEMA)
