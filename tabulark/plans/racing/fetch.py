"""Fetch the eight racing API endpoints and persist the raw responses."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    lit,
    nullif,
    struct,
    when,
)

from tabulark.functions.randomness import hash_bucket
from tabulark.operators.ranking import top_n_per_group
from tabulark.operators.reshape import stack
from tabulark.plans.racing.tables import QUALIFYING, RACE, RacingTables
from tabulark.sources import files
from tabulark.sources.http import Fetcher
from tabulark.sources.json_documents import record_count
from tabulark.workspace import checkpoint

SERIES_ENDPOINTS = (
    "sessions",
    "drivers",
    "session_result",
    "starting_grid",
    "pit",
    "overtakes",
)
REQUEST_KEYS = ["series_id", "endpoint", "request_key"]
FETCH_ALL_KEY = "all"
ATTEMPT_SCHEMA = (
    "series_id long, endpoint string, request_key string, attempt int, fetched_at timestamp, "
    "http_status int, body string, record_count long"
)


def plan_requests(tables: RacingTables) -> DataFrame:
    """Build the API requests for every series.

    Laps are requested per driver, weather per race or qualifying session, and all other endpoints once per series.
    """

    def build_requests(
        endpoints: Sequence[str], df: DataFrame, request_key: Column
    ) -> DataFrame:
        keys_df = df.select("series_id", request_key.alias("request_key")).distinct()
        return keys_df.withColumn("endpoint", explode(lit(list(endpoints)))).select(
            *REQUEST_KEYS
        )

    entries_df = tables.source("drivers").join(tables.calendar, "session_key")
    return stack(
        [
            build_requests(SERIES_ENDPOINTS, tables.calendar, lit(FETCH_ALL_KEY)),
            build_requests(
                ["laps"], entries_df, format_string("driver_number=%d", "driver_number")
            ),
            build_requests(
                ["weather"],
                tables.sessions(RACE, QUALIFYING),
                format_string("session_key=%d", "session_key"),
            ),
        ]
    )


def fetch_payloads(
    requests_df: DataFrame,
    base_url: str,
    path: str,
    fetcher: Fetcher = Fetcher(),
    refresh: bool = False,
    commit_seconds: float = 300,
) -> DataFrame:
    """Run the requests, append each attempt's response to the payload table at ``path``, and return that table.

    Only valid responses have a non-null ``record_count``. Requests are committed in batches that take about
    ``commit_seconds`` each, and those that already have a valid response are skipped unless ``refresh`` is set. An
    interrupted run therefore loses at most one batch, and a rerun also retries previously failed requests.
    """
    spark = requests_df.sparkSession
    fetcher = replace(fetcher, is_complete=_is_record_array)
    reader = spark.read.schema(ATTEMPT_SCHEMA)
    if not refresh and files.exists(spark, path):
        requests_df = requests_df.join(
            reader.parquet(path).filter("record_count IS NOT NULL"),
            REQUEST_KEYS,
            "left_anti",
        )
    endpoint_url = format_string(
        "%s/%s?series_id=%d", lit(base_url.rstrip("/")), "endpoint", "series_id"
    )
    url = concat_ws("&", endpoint_url, nullif("request_key", lit(FETCH_ALL_KEY)))
    requests_df = checkpoint(requests_df.withColumn("url", url))

    num_batches = max(
        1,
        math.ceil(requests_df.count() / (fetcher.requests_per_second * commit_seconds)),
    )
    for batch_index in range(num_batches):
        responses_df = fetcher.fetch(
            requests_df.filter(hash_bucket(num_batches, "url") == batch_index)
        ).drop("url")
        valid_record_count = when(col("http_status") == 200, record_count(col("body")))
        responses_df.withColumn("record_count", valid_record_count).write.parquet(
            path, mode="append"
        )
    return reader.parquet(path)


def build_fetch_log(payloads_df: DataFrame) -> DataFrame:
    """Return each request's number of ``attempts`` and its latest HTTP status, ``outcome`` and ``record_count``."""
    latest = F.max(struct("fetched_at", "attempt", "http_status", "record_count"))
    failure_reason = when(latest.http_status != 200, "http_error").when(
        latest.record_count.isNull(), "malformed"
    )
    return payloads_df.groupBy(*REQUEST_KEYS).agg(
        count("*").cast("int").alias("attempts"),
        latest.http_status.alias("http_status"),
        failure_reason.otherwise("ok").alias("outcome"),
        latest.record_count.alias("record_count"),
    )


def get_latest_valid_responses(payloads_df: DataFrame) -> DataFrame:
    """Return the latest valid response for each request."""
    return top_n_per_group(
        payloads_df.filter("record_count IS NOT NULL"),
        REQUEST_KEYS,
        [desc("fetched_at")],
    ).drop("place")


def _is_record_array(body: str | None) -> bool:
    try:
        records = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
