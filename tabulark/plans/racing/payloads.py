"""Select the latest valid stored response for each request and upsert its records into a fact table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode_outer, struct, trunc, when

from tabulark.functions.dates import parse_iso_timestamp, to_utc_date
from tabulark.functions.randomness import hash_bucket
from tabulark.operators.ranking import top_n_per_group
from tabulark.operators.reshape import stack
from tabulark.sources.json_documents import parse_records, record_count
from tabulark.sources.merge_table import MergeTable
from tabulark.workspace import checkpoint

PAYLOAD_SCHEMA = "payload_id long, endpoint string, request_key string, fetched_at timestamp, http_status int, body string"
_VERSION_COLUMNS = ("fetched_at", "payload_id")


class FailedRequestError(RuntimeError):
    """Raised when a stored response has an HTTP status other than 200."""


@dataclass(frozen=True)
class FactSpec:
    """A fact table's source endpoint, record schema, and final transform from parsed records to table columns."""

    endpoint: str
    fields: str
    finish: Callable[[DataFrame], DataFrame] = lambda records: records


def _with_overtake_date(records: DataFrame) -> DataFrame:
    parsed_df = records.withColumn(
        "date", to_utc_date(parse_iso_timestamp(col("date")))
    )
    return parsed_df.withColumnRenamed("date", "overtake_date")


STARTING_GRID = FactSpec(
    "starting_grid",
    "session_key long, driver_number long, position int, lap_duration double",
)
OVERTAKES = FactSpec(
    "overtakes",
    "session_key long, overtaking_driver_number long, overtaken_driver_number long, date string, position int",
    _with_overtake_date,
)
LAPS = FactSpec(
    "laps", "session_key long, driver_number long, lap_number int, lap_duration double"
)
FACTS = (STARTING_GRID, OVERTAKES, LAPS)


def classify_payloads(payloads_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each response's ``record_count`` and ``outcome``: http_error, malformed, superseded or current.

    Response bodies are parsed once and never shuffled. With ``strict``, any HTTP error raises ``FailedRequestError``.
    """
    is_http_error = col("http_status") != 200
    if strict and (
        failure := payloads_df.filter(is_http_error)
        .select("endpoint", "request_key", "http_status")
        .first()
    ):
        raise FailedRequestError(
            f"{failure.endpoint} answered {failure.request_key} with status {failure.http_status}"
        )
    request_columns = ["endpoint", "request_key"]
    parsed_df = checkpoint(
        payloads_df.withColumn("record_count", _valid_record_count()).drop("body")
    )
    valid_df = parsed_df.filter(col("record_count").isNotNull())
    latest_df = valid_df.groupBy(*request_columns).agg(
        F.max(struct(*_VERSION_COLUMNS)).payload_id.alias("payload_id")
    )
    outcome = (
        when(is_http_error, "http_error")
        .when(col("record_count").isNull(), "malformed")
        .when(col("is_newest"), "current")
        .otherwise("superseded")
    )
    return parsed_df.join(
        latest_df.select("payload_id", lit(True).alias("is_newest")),
        "payload_id",
        "left",
    ).select("payload_id", *request_columns, outcome.alias("outcome"), "record_count")


def upsert_fact(
    payloads_df: DataFrame,
    fact: FactSpec,
    path: str,
    request_keys: Sequence[str] | None = None,
    commits: int = 1,
) -> DataFrame:
    """Upsert the responses' records into the fact table at ``path`` and return the table's rows.

    Each stored row tracks its source response. A request's rows are replaced only by a newer valid response, so loads
    are idempotent and order-independent. The table is partitioned by fetch month, and an old partition is rewritten
    only if one of its responses is superseded. Requests are committed in ``commits`` batches, so a rerun after an
    interruption loads only what is still missing.
    """
    payloads_df = payloads_df.filter(col("endpoint") == fact.endpoint)
    if request_keys is not None:
        payloads_df = payloads_df.filter(col("request_key").isin(list(request_keys)))
    valid_df = payloads_df.filter(_valid_record_count().isNotNull()).select(
        "request_key", *_VERSION_COLUMNS, "body"
    )
    latest_df = top_n_per_group(
        valid_df, ["request_key"], [desc(name) for name in _VERSION_COLUMNS]
    )

    fetch_month = trunc(to_utc_date("fetched_at"), "month")
    table = MergeTable(
        payloads_df.sparkSession,
        path,
        _explode_fact_rows(latest_df, fact).schema,
        fetch_month,
    )
    stored_versions_df = (
        table.read()
        .groupBy("request_key")
        .agg(F.max(struct(*_VERSION_COLUMNS)).alias("held"))
    )
    is_newer = col("held").isNull() | (struct(*_VERSION_COLUMNS) > col("held"))
    incoming_df = checkpoint(
        latest_df.join(stored_versions_df, "request_key", "left").filter(is_newer)
    )
    superseded_df = incoming_df.filter(col("held").isNotNull()).select(
        "request_key", "held.*"
    )

    def replace_request_rows(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        new_rows_df = _explode_fact_rows(batch_df.filter(col("body").isNotNull()), fact)
        return existing_df.join(batch_df, "request_key", "left_anti").unionByName(
            new_rows_df
        )

    for batch_index in range(commits):
        table.merge(
            stack([incoming_df, superseded_df]).filter(
                hash_bucket(commits, "request_key") == batch_index
            ),
            replace_request_rows,
        )
    return (
        table.read()
        .filter(col("record_number").isNotNull())
        .drop(*_VERSION_COLUMNS, "record_number")
    )


def _valid_record_count() -> Column:
    return when(col("http_status") == 200, record_count(col("body")))


def _explode_fact_rows(responses_df: DataFrame, fact: FactSpec) -> DataFrame:
    """Explode the responses into one row per record.

    An empty response yields a tombstone row with a null ``record_number``, so that older responses are not reloaded.
    """
    records = posexplode_outer(parse_records(col("body"), fact.fields)).alias(
        "record_number", "record"
    )
    exploded_df = responses_df.select("request_key", *_VERSION_COLUMNS, records)
    return fact.finish(
        exploded_df.select(
            "request_key", "record.*", *_VERSION_COLUMNS, "record_number"
        )
    )
