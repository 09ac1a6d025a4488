"""Racing source tables and the dimension and fact tables derived from them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when, year

from tabulark.functions.dates import to_utc_date
from tabulark.functions.numeric import indicator
from tabulark.operators.history import Timeline
from tabulark.operators.ranking import with_ordinal
from tabulark.operators.reshape import stack
from tabulark.session import run_concurrently
from tabulark.sources.json_documents import read_record_files
from tabulark.sources.merge_table import publish
from tabulark.sources.tables import read_table
from tabulark.workspace import checkpoint

RACE, QUALIFYING = "Race", "Qualifying"
SESSION_MODES = ("All", RACE, QUALIFYING)
ENTRY_KEYS = ["session_key", "driver_number"]
CURRENT_SEASON_START = "2025-03-14"
# Position assigned to unclassified drivers: the full grid size plus one.
UNCLASSIFIED_POSITION = 21

SOURCE_SCHEMAS = {
    "sessions": (
        "session_key long, series_id long, location string, date_start timestamp, date_end timestamp, "
        "session_name string, country_code string, country_name string, year int"
    ),
    "drivers": (
        "session_key long, driver_number long, first_name string, last_name string, full_name string, "
        "name_acronym string, team_name string"
    ),
    "results": "session_key long, driver_number long, position int, points double",
    "pit_stops": "session_key long, pit_duration double, driver_number long",
    "weather": (
        "session_key long, sampled_at timestamp, rainfall int, wind_direction double, wind_speed double, "
        "track_temperature double, air_temperature double, humidity double, pressure double"
    ),
}


def is_session_type(*session_names: str) -> Column:
    return col("session_name").isin(*session_names)


class RacingTables:
    """Lazily loaded source tables (see ``SOURCE_SCHEMAS``) and the derived views shared across jobs."""

    def __init__(
        self,
        source: Callable[[str], DataFrame],
        season_start: date | str = CURRENT_SEASON_START,
    ) -> None:
        self.source = cache(source)
        self.season_start = season_start

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        season_start: date | str = CURRENT_SEASON_START,
    ):
        return cls(
            lambda name: read_table(spark, data_dir, f"race_{name}"), season_start
        )

    @classmethod
    def from_json(
        cls,
        spark: SparkSession,
        json_dir: str,
        season_start: date | str = CURRENT_SEASON_START,
    ):
        """Load raw API responses: one directory per source, with a JSON array of records in each file."""
        return cls(
            lambda name: read_record_files(
                spark, f"{json_dir}/{name}", SOURCE_SCHEMAS[name]
            ),
            season_start,
        )

    def until(self, as_of_date: date | str) -> RacingTables:
        """Return the tables filtered to sessions that ended on or before ``as_of_date`` (UTC)."""
        sessions_df = self.source("sessions").filter(
            to_utc_date("date_end") <= lit(str(as_of_date)).cast("date")
        )

        def read_filtered(name: str) -> DataFrame:
            return (
                sessions_df
                if name == "sessions"
                else self.source(name).join(sessions_df, "session_key", "left_semi")
            )

        return RacingTables(read_filtered, self.season_start)

    @cached_property
    def calendar(self) -> DataFrame:
        """Sessions with UTC dates, an ``is_current_season`` flag and an ``event_key`` identifying the race weekend."""
        sessions_df = self.source("sessions").withColumns(
            {name: to_utc_date(name) for name in ("date_start", "date_end")}
        )
        return sessions_df.withColumns(
            {
                "is_current_season": indicator(
                    col("date_start") >= lit(str(self.season_start)).cast("date")
                ),
                "event_key": concat("location", year("date_start").cast("string")),
            }
        )

    @cached_property
    def results(self) -> DataFrame:
        """Results deduplicated to one row per session and driver."""
        return (
            self.source("results")
            .groupBy(*ENTRY_KEYS)
            .agg(*[F.max(name).alias(name) for name in ("position", "points")])
        )

    @cached_property
    def teams(self) -> DataFrame:
        """Distinct driver-to-team assignments for each session."""
        return self.source("drivers").select(*ENTRY_KEYS, "team_name").distinct()

    @cached_property
    def timed_stops(self) -> DataFrame:
        return self.source("pit_stops").filter(col("pit_duration").isNotNull())

    @cached_property
    def series_timeline(self) -> Timeline:
        """Session timeline partitioned by series, spanning all years."""
        return self._timeline(["series_id"])

    @cached_property
    def season_timeline(self) -> Timeline:
        """Session timeline partitioned by series and year."""
        return self._timeline(["series_id", "year"])

    def compute_shared(self) -> None:
        """Materialize the results, teams and timelines up front, for jobs that read them multiple times."""
        tasks = [partial(checkpoint, self.results), partial(checkpoint, self.teams)]
        tasks += [lambda: self.series_timeline, lambda: self.season_timeline]
        self.results, self.teams, *_ = run_concurrently(
            self.calendar.sparkSession, tasks
        )

    def sessions(self, *session_names: str) -> DataFrame:
        return self.calendar.filter(is_session_type(*session_names))

    def session_dimension(self, mode: str = "All") -> DataFrame:
        """Build the session dimension for ``mode``, adding a per-season ``race_number`` to qualifying sessions."""
        if mode not in SESSION_MODES:
            raise ValueError(f"mode must be one of {SESSION_MODES}, not {mode!r}")
        qualifying_df = with_ordinal(
            self.sessions(QUALIFYING),
            ["series_id", "year"],
            ["date_start", "session_key"],
        )
        qualifying_df = qualifying_df.select(
            *self.calendar.columns,
            (col("ordinal") + 1).cast("int").alias("race_number"),
        )
        dimension_df = stack(
            [qualifying_df, self.calendar.filter(~is_session_type(QUALIFYING))]
        )
        return (
            dimension_df
            if mode == "All"
            else dimension_df.filter(is_session_type(mode))
        )

    def _timeline(self, partition_cols: list[str]) -> Timeline:
        calendar_df = self.sessions(RACE, QUALIFYING).select(
            "session_key", *partition_cols, "date_end", "session_name"
        )
        return Timeline(
            calendar_df,
            "session_key",
            "date_end",
            partition_cols,
            is_session_type(QUALIFYING),
        )


def publish_star_schema(tables: RacingTables, path: str) -> dict[str, DataFrame]:
    """Overwrite the dimension and fact tables under ``path`` and return the published tables by name."""
    drivers_df = tables.source("drivers")
    star_tables = {
        "dim_sessions": tables.session_dimension(),
        "dim_driver_number": drivers_df.select(*ENTRY_KEYS, "full_name"),
        "dim_driver_team": drivers_df.select(*ENTRY_KEYS, "team_name"),
        "fact_session_results": tables.source("results"),
        "fact_pit_stops": tables.timed_stops,
    }
    write_tasks = [
        partial(publish, df, f"{path}/{name}") for name, df in star_tables.items()
    ]
    return dict(
        zip(star_tables, run_concurrently(drivers_df.sparkSession, write_tasks))
    )


def summarize_star_schema(star_tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table's rows, sessions and orphan rows (those with no match in ``dim_sessions``)."""
    known_sessions_df = star_tables["dim_sessions"].select(
        "session_key", lit(True).alias("is_known")
    )

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        session_counts_df = (
            df.groupBy("session_key")
            .count()
            .join(known_sessions_df, "session_key", "left")
        )
        orphan_count = F.sum(when(col("is_known").isNull(), col("count")))
        return session_counts_df.agg(
            lit(name).alias("table_name"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("*").alias("session_count"),
            coalesce(orphan_count, lit(0)).alias("unknown_session_rows"),
        )

    return stack(summarize_table(name, df) for name, df in star_tables.items())
