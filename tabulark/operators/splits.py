"""Train/test splits and cross-validation folds that do not depend on row order or partitioning."""

from __future__ import annotations

from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, when

from tabulark.functions.randomness import DEFAULT_SEED, seeded_uniform
from tabulark.operators.ranking import with_ordinal


def is_train() -> Column:
    return col("split") == "train"


def random_split(
    df: DataFrame, id_col: str, test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_fraction``, otherwise 'train'. Requires no shuffle."""
    return _with_split(df, seeded_uniform("split", seed, id_col) < test_fraction)


def stratified_split(
    df: DataFrame,
    id_col: str,
    stratum_col: str,
    test_fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, holding out a random ``test_fraction`` of every stratum, exact to within one row.

    Fractional test sizes are rounded stochastically, so rows in small strata have the same selection probability
    as all others.
    """
    shuffled_df = with_ordinal(
        df, [stratum_col], [seeded_uniform("split", seed, id_col), id_col]
    )
    test_size = floor(
        col("group_size") * test_fraction + seeded_uniform("quota", seed, stratum_col)
    )
    return _with_split(shuffled_df, col("ordinal") < test_size).drop(
        "ordinal", "group_size"
    )


def temporal_split(df: DataFrame, date_col: str, train_fraction: float) -> DataFrame:
    """Add ``split`` and ``cutoff_date``, the date of row ``floor(train_fraction * n)`` in date order.

    Rows strictly before the cutoff are 'train', so no date appears in both splits. Scans ``df`` twice.
    """
    date_counts = sorted(df.groupBy(date_col).count().collect())
    cumulative_counts = list(accumulate(count for _, count in date_counts))
    cutoff = None
    if date_counts:
        cutoff_index = min(
            int(Fraction(str(train_fraction)) * cumulative_counts[-1]),
            cumulative_counts[-1] - 1,
        )
        cutoff = date_counts[bisect_right(cumulative_counts, cutoff_index)][
            date_col
        ].isoformat()
    return _with_split(
        df.withColumn("cutoff_date", lit(cutoff).cast("date")),
        col(date_col) >= col("cutoff_date"),
    )


def assign_consecutive_folds(
    df: DataFrame, order_by: Column | str, num_folds: int
) -> DataFrame:
    """Add ``fold``, assigning contiguous blocks of rows whose sizes differ by at most one, larger folds first."""
    numbered_df = with_ordinal(df.withColumn("_all", lit(0)), ["_all"], [order_by])
    fold_size = f"(group_size div {num_folds})"
    remainder = f"(group_size % {num_folds})"
    fold = expr(
        f"greatest(ordinal div ({fold_size} + 1), (ordinal - {remainder}) div greatest({fold_size}, 1))"
    )
    return numbered_df.withColumn("fold", fold.cast("int")).drop(
        "_all", "ordinal", "group_size"
    )


def assign_stratified_folds(
    df: DataFrame, label_col: str, order_by: Column | str, num_folds: int
) -> DataFrame:
    """Add ``fold``: within each label, row ``j`` of ``m`` is assigned to fold ``floor(num_folds * j / m)``."""
    fold = expr(f"({num_folds} * ordinal) div group_size").cast("int")
    return (
        with_ordinal(df, [label_col], [order_by])
        .withColumn("fold", fold)
        .drop("ordinal", "group_size")
    )


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, "test").otherwise("train"))
