"""Job entry points for the racing tables in ``data_dir``.

Jobs that accept ``path`` persist a table there across runs; if it is omitted, they create a new table in the shared
directory. Jobs that accept ``output`` write their models, tables and reports to a new subdirectory of it. Jobs that
accept ``features_path`` can read the table that ``feature_table`` wrote there instead of recomputing it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.operators.splits import is_train
from tabulark.plans.racing import fetch, form, modelling, payloads, standings, summaries
from tabulark.plans.racing.backtest import backtest
from tabulark.plans.racing.features import (
    CATEGORIES,
    TITLES,
    build_features,
    refresh_features,
    titles_lookup,
)
from tabulark.plans.racing.refresh import refresh_sources
from tabulark.plans.racing.tables import (
    CURRENT_SEASON_START,
    ENTRY_KEYS,
    QUALIFYING,
    RacingTables,
    publish_star_schema,
    summarize_star_schema,
)
from tabulark.sources.http import Fetcher, recorded_get, with_recorded_responses
from tabulark.sources.merge_table import MergeTable, publish
from tabulark.sources.tables import create_literal_table, read_table
from tabulark.workspace import JobRun, checkpoint, new_unique_path, materialize_parquet

_RANKING_SCHEMA = (
    "session_key long, driver_number long, series_id long, event_key string, race_date date, "
    "proba double, place int, is_winner int"
)


def live_fetch(
    spark: SparkSession,
    data_dir: str,
    base_url: str | None = None,
    requests_per_second: float = Fetcher.requests_per_second,
    refresh: bool = False,
    path: str | None = None,
) -> DataFrame:
    """Fetch all endpoints for the known sessions and drivers, persist the responses and return the fetch log.

    If ``base_url`` is omitted, responses are replayed from the ``race_responses`` table without rate limiting.
    """
    return fetch.build_fetch_log(
        _fetch_payloads(spark, data_dir, base_url, requests_per_second, refresh, path)
    )


def source_refresh(
    spark: SparkSession,
    data_dir: str,
    payloads_path: str | None = None,
    path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert new and corrected sessions from the ``live_fetch`` payloads into stored copies of the source tables."""
    payloads_df = (
        spark.read.parquet(payloads_path)
        if payloads_path
        else _fetch_payloads(spark, data_dir)
    )
    tables = RacingTables.from_parquet(spark, data_dir)
    run = JobRun(spark, "source_refresh", output)
    return refresh_sources(
        tables, payloads_df, path or new_unique_path(spark, "race_sources"), run
    )


def payload_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Identify the current response for each request, and quarantine failed and malformed responses."""
    endpoints = [fact.endpoint for fact in payloads.FACTS]
    responses_df = read_table(spark, data_dir, "web_payloads").filter(
        col("endpoint").isin(endpoints)
    )
    classified_df = payloads.classify_payloads(responses_df, strict)
    rejected_df = classified_df.filter(col("record_count").isNull()).select(
        "payload_id", "outcome"
    )
    JobRun(spark, "payload_ingest", output).write(
        "quarantine", responses_df.join(rejected_df, "payload_id")
    )
    return classified_df


def starting_grid_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the starting grids from the current JSON responses."""
    responses_df = read_table(spark, data_dir, "web_payloads")
    return payloads.upsert_fact(
        responses_df,
        payloads.STARTING_GRID,
        path or new_unique_path(spark, "starting_grid"),
    )


def overtakes_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the overtakes from the current JSON responses, truncating mixed-format timestamps to UTC dates."""
    responses_df = read_table(spark, data_dir, "web_payloads")
    return payloads.upsert_fact(
        responses_df, payloads.OVERTAKES, path or new_unique_path(spark, "overtakes")
    )


def laps_load(
    spark: SparkSession,
    data_dir: str,
    request_keys: Sequence[str] | None = None,
    commits: int = 2,
    path: str | None = None,
) -> DataFrame:
    """Load the per-driver lap responses into one table in ``commits`` batches. Reruns skip committed batches."""
    responses_df = read_table(spark, data_dir, "web_payloads")
    path = path or new_unique_path(spark, "laps")
    return payloads.upsert_fact(
        responses_df, payloads.LAPS, path, request_keys, commits=commits
    )


def star_tables(
    spark: SparkSession, json_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the dimension and fact tables from directories of JSON files, and return a summary of each table."""
    return summarize_star_schema(
        publish_star_schema(
            RacingTables.from_json(spark, json_dir),
            path or new_unique_path(spark, "star"),
        )
    )


def session_dimension(
    spark: SparkSession,
    data_dir: str,
    mode: str = "All",
    season_start: date | str = CURRENT_SEASON_START,
) -> DataFrame:
    """Return the session calendar with event key, current-season flag and race number."""
    return RacingTables.from_parquet(spark, data_dir, season_start).session_dimension(
        mode
    )


def session_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather samples for each race and qualifying session."""
    return summaries.session_weather(RacingTables.from_parquet(spark, data_dir))


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pit-stop time and number of stops per race event and driver."""
    return summaries.pit_stop_summary(RacingTables.from_parquet(spark, data_dir))


def total_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's race wins and qualifying wins across all seasons."""
    return summaries.total_wins(RacingTables.from_parquet(spark, data_dir))


def weighted_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's weighted race wins, giving more weight to wins later in the season."""
    return summaries.weighted_race_wins(RacingTables.from_parquet(spark, data_dir))


def qualifying_to_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each qualifying session to the race results of the same event."""
    return summaries.qualifying_to_race(RacingTables.from_parquet(spark, data_dir))


def running_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race results with cumulative driver and team points for the season."""
    return summaries.running_points(RacingTables.from_parquet(spark, data_dir))


def race_form(
    spark: SparkSession, data_dir: str, n: int = form.FORM_SESSIONS
) -> DataFrame:
    """Return each driver's positions in the ``n`` races before each qualifying session."""
    return form.race_form(RacingTables.from_parquet(spark, data_dir), n)


def qualifying_form(
    spark: SparkSession, data_dir: str, n: int = form.FORM_SESSIONS
) -> DataFrame:
    """Return each driver's positions in each qualifying session and the ``n`` preceding ones."""
    return form.qualifying_form(RacingTables.from_parquet(spark, data_dir), n)


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's season points and gap to the leader as of each qualifying session."""
    return standings.driver_standings(RacingTables.from_parquet(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season points and gap to the leading team as of each qualifying session."""
    return standings.team_standings(RacingTables.from_parquet(spark, data_dir))


def teammate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's season points minus each teammate's as of each qualifying session."""
    tables = RacingTables.from_parquet(spark, data_dir)
    return standings.teammate_gaps(
        standings.team_members(tables, standings.driver_standings(tables))
    )


def pit_median_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's exact running median pit-stop time as of each qualifying session."""
    return form.pit_median_to_date(RacingTables.from_parquet(spark, data_dir))


def pit_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the running median pit-stop time with fixed-size sketches, for very long histories."""
    medians_df = form.pit_median_to_date(
        RacingTables.from_parquet(spark, data_dir), approximate=True
    )
    return medians_df.withColumnRenamed("median_pit_stop_time", "median_approx")


def feature_table(
    spark: SparkSession,
    data_dir: str,
    titles: Mapping[int, int] = TITLES,
    path: str | None = None,
) -> DataFrame:
    """Build and persist the point-in-time features and winner label for each qualifying session and driver."""
    features_df = build_features(
        RacingTables.from_parquet(spark, data_dir), titles_lookup(spark, titles)
    )
    return publish(
        features_df,
        path or new_unique_path(spark, "race_features"),
        partition=col("year"),
    )


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    cut: date | str = "2025-06-28",
    path: str | None = None,
) -> DataFrame:
    """Refresh a stored feature table and return the changes.

    If the table does not exist, it is first initialized from the sessions up to ``cut``.
    """
    tables = RacingTables.from_parquet(spark, data_dir)
    titles = titles_lookup(spark)
    return refresh_features(
        build_features(tables, titles),
        path or new_unique_path(spark, "race_features"),
        initial=lambda: build_features(tables.until(cut), titles),
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature rows chronologically into train and test sets, keeping each date within one set."""
    tables = RacingTables.from_parquet(spark, data_dir)
    entries_df = (
        form.race_form(tables)
        .join(tables.sessions(QUALIFYING), "session_key")
        .select(*ENTRY_KEYS, "date_start")
    )
    return modelling.split_by_date(checkpoint(entries_df))


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the training rows into one profile per driver."""
    tables = RacingTables.from_parquet(spark, data_dir)
    features_df = checkpoint(
        build_features(tables, titles_lookup(spark), with_weekend=False)
    )
    return modelling.driver_profiles(
        tables, modelling.split_by_date(features_df).filter(is_train())
    )


def driver_segments(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Cluster the driver profiles into three segments and project them onto two dimensions."""
    segments_df, explained_variance = modelling.driver_segments(
        driver_profiles(spark, data_dir), seed
    )
    JobRun(spark, "driver_segments", output).report(
        "explained_variance", dict(zip(modelling.MAP_AXES, explained_variance))
    )
    return segments_df


def segment_elbow(
    spark: SparkSession, data_dir: str, max_segments: int = 12, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the elbow curve: the clustering cost for each number of driver segments."""
    return modelling.segment_elbow(driver_profiles(spark, data_dir), max_segments, seed)


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    features_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Persist the feature matrix and its fitted encoding, and return the matrix with index-encoded categories."""
    run = JobRun(spark, "feature_matrix", output)
    matrix = modelling.feature_matrix(_split_features(spark, data_dir, features_path))
    matrix.model.save(run.path("encoding"))
    index_columns = [f"{name}_slot" for name in CATEGORIES]
    matrix_df = run.write(
        "matrix",
        matrix.rows.select(*ENTRY_KEYS, "split", *matrix.names, *index_columns),
    )
    return matrix_df.drop(*matrix.indicators)


def winner_forecast(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    features_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest on earlier events, save it, and predict each race's winner as of its qualifying session."""
    run = JobRun(spark, "winner_forecast", output)
    features_df = _split_features(spark, data_dir, features_path)
    model = modelling.train_forecaster(features_df, seed)
    model.save(run.path("model"))
    return run.write(
        "predictions", modelling.forecast(model, features_df, keep=["split", "target"])
    )


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = "2025-11-30",
    model_path: str | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Use a saved model to rank the drivers in the races on ``as_of``, taken to be the day after qualifying.

    If ``model_path`` is omitted, a model is first trained and saved as in ``winner_forecast``.
    """
    features_df = _split_features(spark, data_dir, features_path)
    with_race_date_df = features_df.withColumn("race_date", date_add("date_start", 1))
    race_day_df = with_race_date_df.filter(
        col("race_date") == lit(str(as_of)).cast("date")
    )
    if race_day_df.isEmpty():
        return create_literal_table(spark, [], _RANKING_SCHEMA)
    if model_path is None:
        model_path = JobRun(spark, "next_day_forecast").path("model")
        modelling.train_forecaster(features_df, DEFAULT_SEED).save(model_path)
    race_columns = ["series_id", "event_key", "race_date"]
    ranked_df = modelling.with_place(
        modelling.forecast(
            PipelineModel.load(model_path), race_day_df, keep=race_columns
        )
    )
    return ranked_df.select(*ENTRY_KEYS, *race_columns, "proba", "place", "is_winner")


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    features_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backtest the forecast per season against a fastest-qualifier baseline, training only on earlier seasons."""
    return backtest(
        _features(spark, data_dir, features_path),
        seed,
        JobRun(spark, "forecast_backtest", output),
    )


def _fetch_payloads(
    spark: SparkSession,
    data_dir: str,
    base_url: str | None = None,
    requests_per_second: float = Fetcher.requests_per_second,
    refresh: bool = False,
    path: str | None = None,
) -> DataFrame:
    requests_df = fetch.plan_requests(RacingTables.from_parquet(spark, data_dir))
    fetcher = Fetcher(requests_per_second)
    if base_url is None:
        fetcher = Fetcher(
            math.inf,
            spark.sparkContext.defaultParallelism,
            backoff_seconds=0,
            get=recorded_get,
        )
        recorded_df = read_table(spark, data_dir, "race_responses")
        requests_df = with_recorded_responses(
            requests_df, recorded_df, fetch.REQUEST_KEYS, fetcher.attempts
        )
    return fetch.fetch_payloads(
        requests_df,
        base_url or "",
        path or new_unique_path(spark, "payloads"),
        fetcher,
        refresh,
    )


def _features(
    spark: SparkSession, data_dir: str, features_path: str | None
) -> DataFrame:
    if features_path:
        return MergeTable(spark, features_path).read()
    return materialize_parquet(
        build_features(
            RacingTables.from_parquet(spark, data_dir), titles_lookup(spark)
        ),
        "race-features",
    )


def _split_features(
    spark: SparkSession, data_dir: str, features_path: str | None
) -> DataFrame:
    return modelling.split_by_date(_features(spark, data_dir, features_path))
