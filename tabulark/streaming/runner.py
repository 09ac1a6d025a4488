"""Helpers for writing a file stream to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

MAX_FILES_PER_BATCH = 10_000


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(input_dir)
    )


def run_available_now(writer: DataStreamWriter, path: str) -> None:
    """Process all available data, then stop. The checkpoint is stored with the table to keep batch IDs in sync."""
    writer.option("checkpointLocation", f"{path}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame, path: str, batch_fn: Callable[[DataFrame, str], None]
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID. It must skip already applied IDs, as ``MergeTable`` does."""
    run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: batch_fn(df, str(batch_id))
        ),
        path,
    )
