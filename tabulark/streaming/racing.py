"""Live season standings from a stream of race results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, trunc

from tabulark.functions.dates import to_utc_date
from tabulark.functions.numeric import indicator
from tabulark.functions.randomness import hash_bucket
from tabulark.operators.ranking import with_gap_to_best
from tabulark.operators.reshape import stack
from tabulark.plans.racing.tables import ENTRY_KEYS, RACE, is_session_type
from tabulark.sources.merge_table import MergeTable
from tabulark.streaming.runner import run_foreach_batch
from tabulark.workspace import checkpoint

SEASON_KEYS = ["series_id", "year"]
STANDINGS_SCHEMA = "series_id long, year int, driver_number long, race_count long, wins long, points double, gap_to_leader double"


def maintain_season_points(
    stream_df: DataFrame, sessions: DataFrame, path: str, num_buckets: int = 8
) -> DataFrame:
    """Maintain each driver's race count, wins, points and gap to the leader per season.

    The keys of processed results are stored, so redelivered results are deduplicated however late they arrive.
    These keys are partitioned by month, and the standings by year and ``num_buckets`` hash buckets of the series ID,
    so a batch reads only the affected partitions.
    """
    spark = sessions.sparkSession
    month = trunc(to_utc_date("date_end"), "month").alias("month")
    races = sessions.filter(is_session_type(RACE)).select(
        "session_key", *SEASON_KEYS, month
    )
    processed_keys = MergeTable(
        spark,
        f"{path}/counted",
        "session_key long, driver_number long, month date",
        col("month"),
    )
    standings = MergeTable(
        spark,
        path,
        STANDINGS_SCHEMA,
        concat_ws("-", "year", hash_bucket(num_buckets, "series_id")),
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        results = checkpoint(
            batch_df.dropDuplicates(ENTRY_KEYS).join(races, "session_key")
        )
        new_results = results.join(
            processed_keys.read_partitions_of(results), ENTRY_KEYS, "left_anti"
        )
        # Commit the standings first: if the job fails between the merges, the replay still finds the same new results.
        standings.merge(new_results, _update_standings, batch_id)
        processed_keys.merge(
            new_results,
            lambda existing_df, new_df: stack([existing_df, new_df]),
            batch_id,
        )

    run_foreach_batch(stream_df, path, merge_batch)
    return standings.read()


def _update_standings(standings: DataFrame, results: DataFrame) -> DataFrame:
    increments = {
        "race_count": lit(1),
        "wins": indicator(col("position") == 1),
        "points": coalesce("points", lit(0.0)),
    }
    by_driver = stack([standings, results.withColumns(increments)]).groupBy(
        *SEASON_KEYS, "driver_number"
    )
    totals = by_driver.agg(*[F.sum(name).alias(name) for name in increments])
    return with_gap_to_best(totals, SEASON_KEYS, "points", "gap_to_leader")
