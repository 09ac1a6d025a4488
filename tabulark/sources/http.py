"""Rate-limited fetching of a DataFrame of URLs on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulark.operators.ranking import top_n_per_group
from tabulark.session import ship_package

NO_RESPONSE = 0
_RETRYABLE_STATUSES = {NO_RESPONSE, 408, 429, *range(500, 600)}
_RESPONSE_SCHEMA = "attempt int, fetched_at timestamp, http_status int, body string"
_REQUESTS_PER_BATCH = 100

HttpResponse = tuple[int, str | None]


def http_get(request: Mapping, timeout: float) -> HttpResponse:
    """Return the status and body for an ``http``, ``https`` or ``file`` URL, or ``NO_RESPONSE`` on a transport error."""
    try:
        with urlopen(request["url"], timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return NO_RESPONSE, None


def recorded_get(request: Mapping, timeout: float) -> HttpResponse:
    """Replay the response that ``with_recorded_responses`` attached for this attempt, without using the network."""
    remaining = (request["answers"] or [])[request["attempt"] - 1 :]
    return (
        (remaining[0]["http_status"], remaining[0]["body"])
        if remaining
        else (NO_RESPONSE, None)
    )


def with_recorded_responses(
    requests_df: DataFrame,
    responses_df: DataFrame,
    join_keys: Sequence[str],
    max_attempts: int,
) -> DataFrame:
    """Add an ``answers`` column holding each request's first ``max_attempts`` recorded responses.

    ``responses_df`` must contain the join keys, ``response_id``, ``http_status`` and ``body``.
    """
    responses_col = sort_array(
        collect_list(struct("response_id", "http_status", "body"))
    ).alias("answers")
    return requests_df.join(
        top_n_per_group(responses_df, join_keys, ["response_id"], max_attempts)
        .groupBy(*join_keys)
        .agg(responses_col),
        join_keys,
        "left",
    )


@dataclass(frozen=True)
class Fetcher:
    """Fetch URLs with at most ``connections`` concurrent tasks and a combined rate limit of ``requests_per_second``.

    Requests are retried with exponential backoff on transient failures or when ``is_complete`` rejects the response
    body. ``get`` performs a single attempt, given the request's columns and the ``attempt`` number.
    """

    requests_per_second: float = 3.0
    connections: int = 4
    attempts: int = 3
    backoff_seconds: float = 2.0
    timeout_seconds: float = 30.0
    get: Callable[[Mapping, float], HttpResponse] = http_get
    is_complete: Callable[[str | None], bool] = lambda body: True

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each request's ``url`` and return one row per attempt, including failures, with the request's columns.

        Every action on the result resends the requests, so materialize it before reusing it.
        """
        ship_package(requests_df.sparkSession)
        schema = StructType(
            requests_df.drop("answers").schema.fields
            + StructType.fromDDL(_RESPONSE_SCHEMA).fields
        )
        fetch_batches = partial(self._fetch_batches, to_arrow_schema(schema))
        return requests_df.repartition(self.connections, "url").mapInArrow(
            fetch_batches, schema
        )

    def _fetch_batches(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _REQUESTS_PER_BATCH):
                requests = batch.slice(offset, _REQUESTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row for request in requests for row in self._try(request)], schema
                )

    def _try(self, request: dict) -> Iterator[dict]:
        for attempt in range(1, self.attempts + 1):
            next_request_time = (
                time.monotonic() + self.connections / self.requests_per_second
            )
            request = request | {"attempt": attempt}
            status, body = self.get(request, self.timeout_seconds)
            yield request | {
                "fetched_at": datetime.now(timezone.utc),
                "http_status": status,
                "body": body,
            }
            time.sleep(max(0.0, next_request_time - time.monotonic()))
            is_final = (
                self.is_complete(body)
                if status == 200
                else status not in _RETRYABLE_STATUSES
            )
            if is_final or attempt == self.attempts:
                return
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
