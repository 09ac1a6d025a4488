import json
import math
from datetime import date, datetime, timezone

import numpy as np
import pandas as pd
import pytest

from tabulark.plans.racing import jobs, payloads, sql
from tabulark.plans.racing.payloads import PAYLOAD_SCHEMA
from tabulark.plans.racing.tables import (
    ENTRY_KEYS,
    SOURCE_SCHEMAS,
    RacingTables,
    publish_star_schema,
    summarize_star_schema,
)
from tabulark.sources import files
from tests.compare import assert_matches_sql, run_sql
from tests.helpers import (
    report,
    rows,
    get_run_dir,
    to_pandas,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.payload_ingest, sql.PAYLOAD_OUTCOMES),
        (jobs.starting_grid_load, sql.STARTING_GRID),
        (jobs.overtakes_load, sql.OVERTAKES),
        (jobs.laps_load, sql.LAPS),
        (jobs.session_dimension, sql.SESSION_DIMENSION),
        (jobs.session_weather, sql.SESSION_WEATHER),
        (jobs.pit_stop_summary, sql.PIT_STOP_SUMMARY),
        (jobs.total_wins, sql.TOTAL_WINS),
        (jobs.weighted_wins, sql.WEIGHTED_WINS),
        (jobs.qualifying_to_race, sql.QUALIFYING_TO_RACE),
        (jobs.running_points, sql.RUNNING_POINTS),
        (jobs.race_form, sql.RACE_FORM),
        (jobs.qualifying_form, sql.QUALIFYING_FORM),
        (jobs.driver_standings, sql.DRIVER_STANDINGS),
        (jobs.team_standings, sql.TEAM_STANDINGS),
        (jobs.teammate_gap, sql.TEAMMATE_GAPS),
        (jobs.pit_median_to_date, sql.PIT_MEDIAN_TO_DATE),
        (jobs.feature_table, sql.FEATURE_TABLE),
        (jobs.feature_refresh, sql.FEATURE_CHANGES),
        (jobs.temporal_split, sql.TEMPORAL_SPLIT),
        (jobs.driver_profiles, sql.DRIVER_PROFILES),
        (jobs.feature_matrix, sql.FEATURE_MATRIX),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(outcome, statement, small_data):
    assert_matches_sql(outcome.rows, statement, small_data)


@pytest.fixture(scope="module")
def season(table):
    """Build four race weekends, keyed 10n (qualifying) and 10n + 1 (race). The last race has no results yet."""
    sessions = [
        (
            10 * month + day,
            1,
            f"Track {month}",
            session_time,
            session_time,
            name,
            None,
            None,
            2024,
        )
        for month in range(1, 5)
        for day, name in enumerate(["Qualifying", "Race"])
        for session_time in [datetime(2024, month, 1 + day, 23, tzinfo=timezone.utc)]
    ]
    results = [
        (11, 1, 3, 15),
        (11, 2, 1, 25),
        (11, 3, 2, 18),
        (21, 1, 1, 25),
        (21, 1, 1, 25),
        (21, 3, 2, 18),
    ]
    results += [
        (21, 4, None, None),
        (31, 1, 2, 18),
        (31, 2, 4, 12),
        (31, 3, 1, 25),
        (31, 4, 9, None),
        (99, 1, 1, 25),
    ]
    teams = {1: "X", 2: "X", 3: "Y", 4: None}
    sources = {
        "sessions": sessions,
        "results": results,
        "drivers": [
            (key, driver_number, None, None, None, None, team)
            for key, *_ in sessions
            for driver_number, team in teams.items()
        ],
        "pit_stops": [
            (11, 20.0, 1),
            (11, 20.0, 1),
            (21, 30.0, 1),
            (21, 900.0, 1),
            (21, None, 1),
        ],
        "weather": [],
    }
    return RacingTables(lambda name: table(SOURCE_SCHEMAS[name], *sources[name]))


def collect_last_qualifying_rows(df, *columns):
    return rows(df.where("session_key = 40").drop("session_key"), *columns)


def test_session_dimension_modes(season):
    assert rows(season.session_dimension("Qualifying"), "race_number") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert rows(season.session_dimension("Race"), "race_number") == [(None,)] * 4
    with pytest.raises(ValueError):
        season.session_dimension("Sprint")


def test_star_schema_keeps_duplicates_and_orphans_and_is_overwritten_on_rerun(
    season, tmp_path
):
    publish_star_schema(season, str(tmp_path))
    summary = rows(summarize_star_schema(publish_star_schema(season, str(tmp_path))))
    assert summary[2:] == [
        ("dim_sessions", 8, 8, 0),
        ("fact_pit_stops", 4, 2, 0),
        ("fact_session_results", 12, 4, 1),
    ]


def test_approximate_pit_medians_are_within_quantile_bounds(spark, tiny_data):
    bounds_sql = (
        "quantile_disc(pit_duration, 0.49) AS low, quantile_disc(pit_duration, 0.51)"
    )
    exact = run_sql(
        sql.PIT_MEDIAN_TO_DATE.replace("quantile_cont(pit_duration, 0.5)", bounds_sql),
        tiny_data,
    ).to_pandas()
    joined = to_pandas(jobs.pit_median_approx(spark, tiny_data), *ENTRY_KEYS).merge(
        exact, "outer", [*ENTRY_KEYS, "stop_count"]
    )
    assert joined.median_approx.between(joined.low, joined.median_pit_stop_time).all()


@pytest.fixture(scope="module")
def lap_responses(table):
    """Build synthetic lap responses whose IDs are not in chronological order."""
    responses = [
        (5, "a", 1, 200, '[{"lap_number": 1}]'),
        (
            4,
            "a",
            2,
            200,
            '[{"lap_number": 2, "lap_duration": 90, "extra": {}}, {"lap_number": "x"}]',
        ),
        (3, "a", 3, 200, '[{"lap_number": 3}, {"lap_n'),
        (2, "a", 4, 503, "[]"),
        (6, "b", 1, 200, '[{"lap_number": 4}]'),
        (7, "b", 1, 200, "[]"),
        *[(10 + i, f"c{i}", 1, 200, '[{"lap_number": 5}]') for i in range(8)],
    ]
    payload_rows = [
        (payload_id, "laps", key, datetime(2025, month, 9), *rest)
        for payload_id, key, month, *rest in responses
    ]
    return table(PAYLOAD_SCHEMA, *payload_rows)


def test_failed_retry_does_not_supersede_valid_response(lap_responses):
    assert rows(
        payloads.classify_payloads(lap_responses).where("payload_id < 10"),
        "payload_id",
        "outcome",
        "record_count",
    ) == [
        (2, "http_error", None),
        (3, "malformed", None),
        (4, "current", 2),
        (5, "superseded", 1),
        (6, "superseded", 1),
        (7, "current", 0),
    ]
    with pytest.raises(payloads.FailedRequestError, match="503"):
        payloads.classify_payloads(lap_responses, strict=True)


@pytest.mark.parametrize("deliveries", [["5, 6", "4, 7", "2, 3, 4"], ["4, 7", "5, 6"]])
def test_fact_upsert_is_independent_of_arrival_order(
    lap_responses, tmp_path, deliveries
):
    for ids in deliveries:
        laps_df = payloads.upsert_fact(
            lap_responses.where(f"payload_id in ({ids})"), payloads.LAPS, str(tmp_path)
        )
    assert rows(laps_df, "request_key", "lap_number", "lap_duration") == [
        ("a", None, None),
        ("a", 2, 90.0),
    ]


def test_interrupted_load_resumes(lap_responses, tmp_path, monkeypatch):
    original_write_bytes = files.write_bytes

    def fail_on_second_commit(spark, path, content):
        if path.endswith("2.json"):
            raise InterruptedError
        return original_write_bytes(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", fail_on_second_commit)
        payloads.upsert_fact(lap_responses, payloads.LAPS, str(tmp_path), commits=2)
    partial_df = payloads.upsert_fact(
        lap_responses, payloads.LAPS, str(tmp_path), request_keys=[]
    )
    resumed_df = payloads.upsert_fact(
        lap_responses, payloads.LAPS, str(tmp_path), commits=2
    )
    assert 0 < partial_df.count() < resumed_df.count() == 10
    assert len(list(tmp_path.glob("commits/*.json"))) == 2


def test_invalid_responses_are_quarantined_with_bodies(spark, small_data, tmp_path):
    classified_df = jobs.payload_ingest(spark, small_data, output=str(tmp_path))
    quarantine_df = spark.read.parquet(str(get_run_dir(tmp_path) / "quarantine"))
    invalid_df = classified_df.where("outcome in ('http_error', 'malformed')")
    assert "body" in quarantine_df.columns and rows(
        quarantine_df, "payload_id", "outcome"
    ) == rows(invalid_df, "payload_id", "outcome")


def test_star_tables_job_reads_json_files(spark, season, tmp_path):
    for name in SOURCE_SCHEMAS:
        (tmp_path / name).mkdir()
        records = season.source(name).toArrow().to_pylist()
        (tmp_path / name / "records.json").write_text(
            json.dumps(records, default=datetime.isoformat)
        )
    actual = {
        name: counts
        for name, *counts in jobs.star_tables(spark, str(tmp_path)).collect()
    }
    assert (
        actual["dim_sessions"],
        actual["fact_session_results"],
        actual["fact_pit_stops"],
    ) == ([8, 8, 0], [12, 4, 1], [4, 2, 0])


@pytest.mark.parametrize("job", [jobs.forecast_backtest])
def test_backtest_metrics_match_saved_predictions(outcome, small_data):
    features = run_sql(sql.FEATURE_TABLE, small_data).to_pandas()
    predictions = pd.read_parquet(get_run_dir(outcome.output) / "picks")
    labeled = features[features.groupby("session_key").target.transform("max") == 1]
    metrics = to_pandas(outcome.rows, "year")
    assert metrics.year.tolist() == sorted(set(features.year))[1:]
    for season in metrics.itertuples():
        entries = labeled[labeled.year == season.year].merge(
            predictions[[*ENTRY_KEYS, "proba"]], on=ENTRY_KEYS
        )
        won = entries.target == 1
        on_pole = entries.current_quali_position == 1
        predicted = entries.proba == entries.groupby("session_key").proba.transform(
            "max"
        )
        concordance = np.sign(
            entries.proba[won].to_numpy()[:, None] - entries.proba[~won].to_numpy()
        )
        counts = [
            (features.year < season.year).sum(),
            len(entries),
            entries.session_key.nunique(),
            won.sum(),
        ]
        counts += [
            (predicted & won).sum(),
            (predicted & ~won).sum(),
            (~predicted & won).sum(),
            (~predicted & ~won).sum(),
        ]
        ratios = [
            won[predicted].mean(),
            predicted[won].mean(),
            (concordance.mean() + 1) / 2,
            won[on_pole].mean(),
            on_pole[won].mean(),
        ]
        assert (
            list(season[2:]) == pytest.approx(counts + ratios)
            and len(entries) == (labeled.year == season.year).sum()
        )
        assert season.roc_auc >= 0.8 and season.model_precision >= 0.2


def test_forecast_ranks_holdout_winners_and_saved_model_reproduces_predictions(
    spark, small_data, tmp_path
):
    forecast = to_pandas(
        jobs.winner_forecast(spark, small_data, output=str(tmp_path)), *ENTRY_KEYS
    )
    assert (
        forecast.is_winner
        == (forecast.proba == forecast.groupby("session_key").proba.transform("max"))
    ).all()
    holdout = forecast[forecast.split == "test"]
    winner_probas, other_probas = (
        holdout.proba[holdout.target == label].to_numpy() for label in (1, 0)
    )
    assert (winner_probas[:, None] > other_probas).mean() >= 0.8

    model_path = str(get_run_dir(tmp_path) / "model")
    upcoming = to_pandas(
        jobs.next_day_forecast(spark, small_data, date(2025, 11, 30), model_path),
        "session_key",
        "place",
    )
    assert (
        len(upcoming)
        == len(upcoming.merge(forecast, on=[*ENTRY_KEYS, "proba", "is_winner"]))
        > 0
    )
    assert set(upcoming.race_date) == {date(2025, 11, 30)}
    assert upcoming.equals(
        upcoming.sort_values(
            ["session_key", "proba", "driver_number"], ascending=[True, False, True]
        )
    )
    assert (upcoming.place == upcoming.groupby("session_key").cumcount() + 1).all()
