import pytest

from tabulark.ml.layout import repartition_deterministically


@pytest.mark.parametrize(
    ("rows", "tasks"), [(0, 2), (36_000, 6), (3_000_000, 12), (18_000_001, 48)]
)
def test_partition_count_minimizes_task_waves_for_row_count(spark, rows, tasks):
    assert (
        repartition_deterministically(
            spark.range(100), "id", rows, cores=12
        ).rdd.getNumPartitions()
        == tasks
    )
