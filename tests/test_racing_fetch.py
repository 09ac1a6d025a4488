"""Tests for fetching and refreshing the racing sources. The API responses used here are synthetic."""

import json
import math
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import concat, lit

from tabulark.functions.randomness import hash_bucket
from tabulark.plans.racing import jobs
from tabulark.plans.racing.fetch import (
    ATTEMPT_SCHEMA,
    REQUEST_KEYS,
    build_fetch_log,
    fetch_payloads,
)
from tabulark.plans.racing.refresh import refresh_sources
from tabulark.plans.racing.tables import SOURCE_SCHEMAS, RacingTables
from tabulark.sources.http import Fetcher
from tabulark.sources.merge_table import MergeTable
from tabulark.workspace import JobRun
from tests.compare import run_sql
from tests.helpers import rows

BASE_URL = "https://racing.invalid"
UNTHROTTLED_FETCHER = Fetcher(math.inf, backoff_seconds=0)
NOON = datetime(2025, 5, 4, 12, tzinfo=timezone.utc)


@pytest.fixture
def lap_requests(table):
    return table(
        "series_id long, endpoint string, request_key string",
        *[(1, "laps", f"driver_number={n}") for n in range(12)],
    )


def count_records(body):
    try:
        records = json.loads(body or "")
    except ValueError:
        return None
    return (
        len(records)
        if isinstance(records, list)
        and all(isinstance(record, dict) for record in records)
        else None
    )


def test_replayed_api_returns_records_for_all_eight_endpoints(spark, tiny_data):
    responses = {}
    for row in run_sql(
        "FROM race_responses ORDER BY response_id", tiny_data
    ).to_pylist():
        responses.setdefault(tuple(row[name] for name in REQUEST_KEYS), []).append(
            (row["http_status"], count_records(row["body"]))
        )
    log = jobs.live_fetch(spark, tiny_data).collect()
    assert len({row.endpoint for row in log if row.record_count}) == 8
    assert {(row.attempts, row.outcome) for row in log} >= {
        (1, "ok"),
        (2, "ok"),
        (1, "http_error"),
    }
    for row in log:
        *retried, (status, count) = (responses.get(row[:3], []) + [(0, None)] * 3)[
            : row.attempts
        ]
        assert (row.http_status, row.record_count) == (
            status,
            count if status == 200 else None,
        )
        assert all(
            status in (0, 429) or status >= 500 or (status, count) == (200, None)
            for status, count in retried
        )


def test_truncated_body_is_retried_within_rate_limit(lap_requests, tmp_path):
    fetcher = Fetcher(
        20,
        1,
        backoff_seconds=0,
        get=lambda request, _: (200, "[{}]"[: 2 * request["attempt"]]),
    )
    fetched_df = fetch_payloads(
        lap_requests, BASE_URL, str(tmp_path / "payloads"), fetcher
    )
    assert (
        rows(build_fetch_log(fetched_df), "attempts", "outcome", "record_count")
        == [(2, "ok", 1)] * 12
    )
    timestamps = [fetched_at for (fetched_at,) in rows(fetched_df, "fetched_at")]
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= 22 / 20


def test_interrupted_fetch_keeps_committed_batches_and_rerun_fetches_only_remainder(
    lap_requests, tmp_path
):
    url = concat(lit(f"{BASE_URL}/laps?series_id=1&"), "request_key")
    last_batch_keys = {
        key
        for (key,) in rows(lap_requests.filter(hash_bucket(2, url) == 1), "request_key")
    }

    def fetch(get):
        fetcher = replace(UNTHROTTLED_FETCHER, requests_per_second=600, get=get)
        return fetch_payloads(
            lap_requests,
            BASE_URL,
            str(tmp_path / "payloads"),
            fetcher,
            commit_seconds=0.01,
        )

    def fail_on_last_batch(request, _):
        if request["request_key"] in last_batch_keys:
            raise KeyError("stopped")
        return 200, "[]"

    with pytest.raises(Exception, match="stopped"):
        fetch(fail_on_last_batch)
    assert fetch(lambda *_: (404, None)).count() == 12
    log = build_fetch_log(fetch(lambda *_: (200, "[{}]"))).collect()
    assert {
        (row.request_key in last_batch_keys, row.attempts, row.record_count)
        for row in log
    } == {(False, 1, 0), (True, 2, 1)}


def test_refresh_upserts_fetched_sessions_and_is_idempotent(spark, table, tmp_path):
    results = [
        (1, 7, 1, 25.0),
        (2, 7, None, 0.0),
        (2, 7, None, 0.0),
        (3, 7, 2, 18.0),
        (3, 8, 1, 25.0),
        (5, 7, 3, 15.0),
    ]
    existing = {
        "results": results,
        "pit_stops": [(1, 20.0, 7)],
        "weather": [(1, NOON, 0, *[None] * 6)],
    }
    tables = RacingTables(
        lambda name: table(SOURCE_SCHEMAS[name], *existing.get(name, []))
    )
    incoming = [
        *results[1:4],
        (4, 9, 1, 25.0),
        results[5],
        results[5],
        (1, None, 2, 18.0),
    ]
    session_fields = {
        "location": "A",
        "date_start": NOON.isoformat(),
        "date_end": NOON.isoformat(),
        "session_name": "Race",
    }
    bodies = {
        "session_result": [
            dict(
                zip(["session_key", "driver_number", "position", "points"], row), gap={}
            )
            for row in incoming
        ],
        "weather": [
            {"session_key": 1, "date": "2025-05-04T14:00:00.000+02:00", "rainfall": 0}
        ],
        "sessions": [
            {"session_key": 4, "year": 2025, "series_id": 99, **session_fields}
        ],
        "pit": [],
    }
    responses = [
        (6, name, "all", 1, NOON, 200, json.dumps(body), len(body))
        for name, body in bodies.items()
    ]
    payloads_df = table(ATTEMPT_SCHEMA, *responses)
    run = JobRun(spark, "refresh")

    assert rows(refresh_sources(tables, payloads_df, str(tmp_path), run)) == [
        ("race_pit_stops", 1, 1, "kept"),
        ("race_results", 1, 1, "kept"),
        ("race_results", 2, 2, "unchanged"),
        ("race_results", 3, 1, "replaced"),
        ("race_results", 4, 1, "added"),
        ("race_results", 5, 2, "replaced"),
        ("race_sessions", 4, 1, "added"),
        ("race_weather", 1, 1, "unchanged"),
    ]
    assert rows(MergeTable(spark, f"{tmp_path}/race_results").read()) == [
        results[0],
        *incoming[:-1],
    ]
    assert MergeTable(spark, f"{tmp_path}/race_sessions").read().first().series_id == 6
    assert (
        rows(spark.read.parquet(run.path("quarantine/race_results"))) == incoming[-1:]
    )
    commits = sorted(tmp_path.glob("*/commits/*.json"))
    rerun_df = refresh_sources(
        tables, payloads_df, str(tmp_path), JobRun(spark, "refresh")
    )
    assert set(rows(rerun_df, "change")) == {("kept",), ("unchanged",)}
    assert sorted(tmp_path.glob("*/commits/*.json")) == commits


def test_refresh_job_row_counts_match_stored_tables(spark, tiny_data, tmp_path):
    changes_df = jobs.source_refresh(spark, tiny_data, path=str(tmp_path))
    assert set(rows(changes_df, "change")) == {
        ("kept",),
        ("added",),
        ("unchanged",),
        ("replaced",),
    }
    for name in SOURCE_SCHEMAS:
        counts_df = (
            MergeTable(spark, f"{tmp_path}/race_{name}")
            .read()
            .groupBy("session_key")
            .count()
        )
        assert rows(
            changes_df.filter(changes_df.table_name == f"race_{name}"),
            "session_key",
            "row_count",
        ) == rows(counts_df)
