from pyspark.sql.functions import col, lit

from tabulark.functions.vectors import point
from tabulark.operators.cell_index import CellIndex, CellLimits
from tabulark.operators.cells import NO_REQUIRED_COLUMN
from tabulark.session import ship_package


def test_small_cells_are_packed_into_default_parallelism_partitions(spark):
    ship_package(spark)
    donors_df = spark.range(4_000).withColumn("point", point(["id"]))
    queries_df = donors_df.withColumns(
        {"query_id": col("id"), "need": lit(NO_REQUIRED_COLUMN), "radius": lit(0.0)}
    )
    result_df = CellIndex(queries_df, donors_df, 1, 0, CellLimits(max_rows=16)).search(
        queries_df, 1, None
    )
    assert result_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert result_df.filter("query_id = donor_id").count() == 4_000
