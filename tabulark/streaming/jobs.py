"""Streaming job entry points. Each ingests new Parquet files from ``inbox`` and returns its table at ``path``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.plans.air.enrichment import build_city_region_lookup
from tabulark.plans.air.readings import FETCHED_SCHEMA
from tabulark.plans.racing.tables import SOURCE_SCHEMAS
from tabulark.plans.sky.objects import SCHEMA as OBJECT_SCHEMA
from tabulark.sources.tables import read_table
from tabulark.streaming import air, racing, sky
from tabulark.streaming.runner import read_input_stream


def air_loads(spark: SparkSession, inbox: str, path: str) -> DataFrame:
    """Update the wide table of all loads with new raw readings."""
    return air.maintain_loads(read_input_stream(spark, inbox, FETCHED_SCHEMA), path)


def air_latest_per_sensor(spark: SparkSession, inbox: str, path: str) -> DataFrame:
    """Update the latest reading per sensor, accounting for late-arriving data and corrections."""
    return air.maintain_latest_per_sensor(
        read_input_stream(spark, inbox, FETCHED_SCHEMA), path
    )


def air_daily_region_means(
    spark: SparkSession, inbox: str, path: str, data_dir: str
) -> DataFrame:
    """Update daily regional means per pollutant, mapping cities to regions with the lookup tables in ``data_dir``."""
    region_lookup = build_city_region_lookup(
        read_table(spark, data_dir, "air_cities"),
        read_table(spark, data_dir, "air_regions"),
    )
    return air.maintain_daily_region_means(
        read_input_stream(spark, inbox, FETCHED_SCHEMA), region_lookup, path
    )


def race_season_points(
    spark: SparkSession, inbox: str, path: str, data_dir: str
) -> DataFrame:
    """Update the season standings with new results for the sessions in ``data_dir``."""
    results = read_input_stream(spark, inbox, SOURCE_SCHEMAS["results"])
    return racing.maintain_season_points(
        results, read_table(spark, data_dir, "race_sessions"), path
    )


def sky_scoring(
    spark: SparkSession,
    inbox: str,
    path: str,
    model_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify each incoming sky object exactly once using a saved model."""
    return sky.score_stream(
        read_input_stream(spark, inbox, OBJECT_SCHEMA),
        PipelineModel.load(model_path),
        path,
        seed,
    )
