"""Evaluation metrics that compare the ``prediction`` column with a label. Rows with a null label are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tabulark.functions.aggregates import varies
from tabulark.operators.ranking import with_ordinal
from tabulark.workspace import checkpoint


def accuracy(label: str) -> Column:
    return avg((col("prediction") == col(label)).cast("double"))


def rmse(label: str) -> Column:
    return sqrt(_mean_squared_error(label))


def r_squared(label: str) -> Column:
    return when(
        varies(col(label)), 1 - try_divide(_mean_squared_error(label), var_pop(label))
    )


def regression_metrics(predictions_df: DataFrame, label: str, *keys: str) -> DataFrame:
    return predictions_df.groupBy(*keys).agg(
        count(label).alias("rows_scored"),
        rmse(label).alias("rmse"),
        r_squared(label).alias("r2"),
    )


def _mean_squared_error(label: str) -> Column:
    return avg(F.pow(col("prediction") - col(label), 2))


def roc_auc(df: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """Compute ROC AUC per group for a 0/1 label from the Mann-Whitney U statistic, using average ranks for ties."""
    scores_df = checkpoint(
        df.select(*keys, score, label, monotonically_increasing_id().alias("_tie"))
    )
    by_score = with_ordinal(scores_df, keys, [score, "_tie"]).groupBy(*keys, score)
    by_score = by_score.agg(
        avg("ordinal").alias("rank"),
        F.sum(label).cast("double").alias("ones"),
        count("*").alias("rows"),
    )
    positives = F.sum("ones")
    negatives = F.sum("rows") - F.sum("ones")
    u_statistic = F.sum(col("rank") * col("ones")) - positives * (positives - 1) / 2
    return by_score.groupBy(*keys).agg(
        try_divide(u_statistic, positives * negatives).alias("roc_auc")
    )
