"""Jobs for files with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulark.operators.profiling import typed_profile
from tabulark.sources.csv_files import read_unknown_csv


def csv_profile(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read CSV files of unknown schema, infer each column's type from all its values, and profile the columns."""
    return typed_profile(read_unknown_csv(spark, csv_path))
