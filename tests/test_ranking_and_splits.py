from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if, desc, lit, spark_partition_id

from tabulark.operators.joins import broadcast_if_small, join_null_safe, salt_into_tiles
from tabulark.operators.ranking import (
    exact_quantiles,
    mode_per_group,
    top_n_per_group,
    with_gap_to_best,
    with_ordinal,
)
from tabulark.operators.reshape import melt, get_numeric_columns, pivot_means, stack
from tabulark.operators.splits import (
    assign_consecutive_folds,
    random_split,
    assign_stratified_folds,
    stratified_split,
    temporal_split,
)
from tests.helpers import rows, to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(table):
    """Build skewed data with a hot key, a frequent value, a null key, a single-row group and an all-null group."""
    rng = np.random.default_rng(1)
    keys = rng.choice(["hot", "a", "b", None], 900, p=[0.7, 0.1, 0.1, 0.1]).tolist() + [
        "lone",
        "empty",
    ]
    values = np.where(
        rng.random(900) < 0.35, 0.5, rng.normal(size=900).round(2)
    ).tolist() + [7.0, None]
    return table("id long, key string, value double", *zip(range(902), keys, values))


def test_quantiles_match_numpy_for_every_group(skewed):
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "greatest": 1.0,
    }
    actual = {
        key: values
        for key, *values in exact_quantiles(
            skewed, ["key"], "value", probabilities
        ).collect()
    }
    assert set(actual) == {"hot", "a", "b", None, "lone"}
    all_rows = skewed.collect()
    for key, quantiles in actual.items():
        values = [row.value for row in all_rows if row.key == key]
        np.testing.assert_allclose(
            quantiles, np.quantile(values, list(probabilities.values())), atol=1e-12
        )


def test_ordinals_are_consecutive_across_partitions(skewed):
    actual = to_pandas(with_ordinal(skewed.repartition(5), ["key"], [desc("id")]), "id")
    groups = actual.groupby("key", dropna=False)
    assert (actual.ordinal == groups.cumcount(ascending=False)).all()
    assert (actual.group_size == groups.id.transform("size")).all()


def test_hot_key_is_spread_across_tasks(skewed):
    numbered_df = with_ordinal(skewed, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(n for _, n in numbered_df.groupBy("task").count().collect())
        < skewed.count() / 4
    )


def test_top_n_gap_to_best_and_mode_per_group(table):
    scores = table(
        "key string, value int",
        ["a", 4],
        ["a", 4],
        ["a", 2],
        ["a", 2],
        [None, 1],
        ["b", None],
    )
    assert rows(
        top_n_per_group(scores, ["key"], [desc("value")], ties=True), "value"
    ) == [(None,), (1,), (4,), (4,)]
    assert rows(with_gap_to_best(scores, ["key"], "value", "gap"), "gap") == [
        (None,),
        (0,),
        (0,),
        (0,),
        (2,),
        (2,),
    ]
    assert rows(mode_per_group(scores, ["key"], "value")) == [(None, 1), ("a", 2)]


def test_broadcast_hint_is_added_only_below_size_threshold(spark):
    def has_broadcast_hint(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(1000)))
    assert not has_broadcast_hint(broadcast_if_small(spark.range(1000), max_bytes=1000))


def test_salted_join_produces_each_pair_exactly_once(spark):
    grid = spark.range(20).withColumns({"down": lit(3), "across": lit(4)})
    left = salt_into_tiles(grid, "id", split="down", repeat="across")
    right = salt_into_tiles(
        grid, "id", split="across", repeat="down"
    ).withColumnRenamed("id", "other")
    pairs = rows(join_null_safe(left, right, ["down", "across"]), "id", "other")
    assert pairs == [(a, b) for a in range(20) for b in range(20)]


def test_reshape_operators(table):
    long_df = table(
        "key int, name string, value double",
        [1, "a", 1.0],
        [1, "a", 3.0],
        [2, "b", 5.0],
        [2, "c", 9.0],
    )
    wide_df = pivot_means(long_df, ["key"], "name", "value", ["a", "b"], fill=0.0)
    assert rows(wide_df) == [(1, 2.0, 0.0), (2, 0.0, 5.0)]
    assert rows(melt(wide_df, ["key"], ["a", "b"])) == [
        (1, "a", 2.0),
        (1, "b", 0.0),
        (2, "a", 0.0),
        (2, "b", 5.0),
    ]
    assert rows(stack([wide_df.select("a", "key"), wide_df.select("key")])) == [
        (None, 1),
        (None, 2),
        (0.0, 2),
        (2.0, 1),
    ]
    assert (
        get_numeric_columns(long_df, without=["key"])
        == get_numeric_columns(long_df, containing="val")
        == ["value"]
    )


def test_random_split_depends_only_on_seed_and_id(spark):
    assignments = rows(random_split(spark.range(5000), "id", 0.33))
    assert abs(sum(split == "test" for _, split in assignments) - 1650) <= 2 * 5000**0.5
    assert assignments == rows(
        random_split(spark.range(5000).repartition(3), "id", 0.33)
    )
    assert assignments != rows(random_split(spark.range(5000), "id", 0.33, seed=7))


def test_stratified_split_preserves_test_fraction_per_stratum(skewed):
    split_df = stratified_split(skewed, "id", "key", 0.3)
    for _, size, test_count in (
        split_df.groupBy("key")
        .agg(count("*"), count_if(split_df.split == "test"))
        .collect()
    ):
        assert abs(test_count - 0.3 * size) < 1
    assert rows(split_df) == rows(
        stratified_split(skewed.orderBy("value").repartition(3), "id", "key", 0.3)
    )


@pytest.mark.parametrize(
    ("rows_per_day", "cutoff", "train"),
    [([3, 3, 3, 1], 3, 6), ([7, 3], 2, 7), ([5], 1, 0), ([63, 27], 2, 63)],
)
def test_temporal_split_keeps_each_date_in_one_split(
    table, rows_per_day, cutoff, train
):
    days = [
        [date(2024, 1, day)]
        for day, size in enumerate(rows_per_day, 1)
        for _ in range(size)
    ]
    split_df = temporal_split(table("day date", *days), "day", 0.7)
    assert rows(split_df.select("cutoff_date").distinct()) == [(date(2024, 1, cutoff),)]
    assert split_df.where("split = 'train'").count() == train


@pytest.mark.parametrize("size", [3, 5, 13, 104])
def test_consecutive_folds_put_larger_folds_first(spark, size):
    expected = [
        (row_id, fold)
        for fold, row_ids in enumerate(np.array_split(range(size), 5))
        for row_id in row_ids
    ]
    assert rows(assign_consecutive_folds(spark.range(size), "id", 5)) == expected


def test_stratified_folds(skewed):
    actual = to_pandas(assign_stratified_folds(skewed, "key", "id", 3), "id")
    groups = actual.groupby("key", dropna=False)
    assert (actual.fold == 3 * groups.cumcount() // groups.id.transform("size")).all()
