"""Read and parse season CSV files, whose schemas vary from year to year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, length, lit, substr, substring_index, when

from tabulark.operators.ranking import top_n_per_group
from tabulark.operators.reshape import stack
from tabulark.sources.csv_files import explode_csv

# Season codes combine the last two digits of the start and end years.
SEASONS = ("2223", "2324", "2425", "2526")
_TEAM_COLUMNS = ("home_team", "away_team")
_COUNT_COLUMNS = ("home_goals", "away_goals", "attendance")


def extract_season_files(payloads_df: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Return ``season``, ``league`` and ``body`` from the latest valid response to each ``season/league`` request."""
    season = substring_index("request_key", "/", 1)
    valid_df = payloads_df.filter(
        (col("endpoint") == "season_csv")
        & (col("http_status") == 200)
        & (col("body") != "")
        & col("request_key").contains("/")
        & season.isin([str(season_code) for season_code in seasons])
    )
    latest_df = top_n_per_group(
        valid_df, ["request_key"], [desc("fetched_at"), desc("payload_id")]
    )
    league = substr("request_key", length(season) + 2)
    return latest_df.select(season.alias("season"), league.alias("league"), "body")


def read_season_files(spark: SparkSession, manifest: Mapping[str, str]) -> DataFrame:
    """Read ``season``, ``league`` and ``body`` from the files in a season-to-path manifest.

    The league is the file name without its extension.
    """
    league = substring_index("_metadata.file_name", ".", 1).alias("league")
    body = col("value").alias("body")
    return stack(
        spark.read.text(path, wholetext=True).select(
            lit(season).alias("season"), league, body
        )
        for season, path in manifest.items()
    )


def parse_matches(season_files_df: DataFrame) -> DataFrame:
    """Parse each match line into a typed row. Missing or unparseable values become null."""
    raw_df = explode_csv(
        season_files_df, "body", ["match_date", *_TEAM_COLUMNS, *_COUNT_COLUMNS]
    )
    match_date = when(
        col("match_date").rlike(r"^\s*\d{4}-\d\d-\d\d\s*$"),
        col("match_date").try_cast("date"),
    )
    return raw_df.withColumns(
        {
            "match_date": match_date,
            **{name: col(name).try_cast("int") for name in _COUNT_COLUMNS},
        }
    )
