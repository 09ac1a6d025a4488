"""Football jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulark.plans.football import standings
from tabulark.plans.football.seasons import (
    SEASONS,
    extract_season_files,
    parse_matches,
    read_season_files,
)
from tabulark.sources.tables import read_table


def season_matches(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Parse every league's matches for the given seasons from the CSV responses stored in ``data_dir``."""
    return parse_matches(
        extract_season_files(read_table(spark, data_dir, "web_payloads"), seasons)
    )


def manifest_matches(spark: SparkSession, manifest: Mapping[str, str]) -> DataFrame:
    """Parse matches from the CSV files in a manifest that maps each season to a path or glob pattern."""
    return parse_matches(read_season_files(spark, manifest))


def league_tables(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Compute league tables for the given seasons from the CSV responses stored in ``data_dir``."""
    return standings.compute_league_tables(season_matches(spark, data_dir, seasons))


def manifest_tables(spark: SparkSession, manifest: Mapping[str, str]) -> DataFrame:
    """Compute league tables from the CSV files listed in a manifest."""
    return standings.compute_league_tables(manifest_matches(spark, manifest))
