"""Streaming classification of sky objects."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tabulark.plans.sky.objects import (
    FEATURES,
    OBJECT_ID,
    has_valid_features,
    with_label,
    with_split,
)
from tabulark.streaming.runner import run_available_now


def score_stream(stream_df: DataFrame, model: Model, path: str, seed: int) -> DataFrame:
    """Score incoming objects and append the results. The prediction is null if any feature is invalid.

    Spark's file sink logs committed batches, so replaying a batch does not create duplicates.
    """
    prepared_df = with_split(with_label(stream_df), seed).withColumn(
        "is_usable", has_valid_features()
    )
    scored_df = model.transform(prepared_df.na.fill(0.0, list(FEATURES)))
    prediction = when(col("is_usable"), col("prediction")).alias("prediction")
    output_df = scored_df.select(OBJECT_ID, "split", "label", "is_usable", prediction)
    run_available_now(
        output_df.writeStream.format("parquet").option("path", f"{path}/predictions"),
        path,
    )
    return stream_df.sparkSession.read.schema(output_df.schema).parquet(
        f"{path}/predictions"
    )
