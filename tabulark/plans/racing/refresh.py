"""Incrementally refresh stored copies of the racing source tables from fetched responses, upserting by session."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, explode, expr, lit, when
from pyspark.sql.types import StructType, TimestampType

from tabulark.functions.dates import parse_iso_timestamp
from tabulark.functions.numeric import all_of
from tabulark.operators.reshape import stack
from tabulark.plans.racing.fetch import get_latest_valid_responses
from tabulark.plans.racing.tables import ENTRY_KEYS, SOURCE_SCHEMAS, RacingTables
from tabulark.session import run_concurrently
from tabulark.sources.json_documents import parse_records
from tabulark.sources.merge_table import MergeTable
from tabulark.workspace import JobRun, checkpoint

ENDPOINTS = {
    "sessions": "sessions",
    "drivers": "drivers",
    "results": "session_result",
    "pit_stops": "pit",
    "weather": "weather",
}
REQUIRED_COLUMNS = {
    "sessions": [
        "session_key",
        "series_id",
        "location",
        "date_start",
        "date_end",
        "session_name",
        "year",
    ],
    "drivers": ENTRY_KEYS,
    "results": ENTRY_KEYS,
    "pit_stops": ENTRY_KEYS,
    "weather": ["session_key", "sampled_at"],
}
SESSIONS_PER_PARTITION = 100_000

# Maps column names to API field names where the two differ.
_SOURCE_FIELD_NAMES = {"sampled_at": "date"}


def refresh_sources(
    tables: RacingTables, payloads: DataFrame, path: str, run: JobRun
) -> DataFrame:
    """Refresh each source's ``MergeTable`` under ``path``, initializing it from ``tables`` if it does not exist.

    A session's fetched rows replace all of its existing rows; nothing else is ever deleted. Records with a null in a
    required column are written to the run's quarantine. Returns each stored session's ``row_count`` and ``change``:
    kept, added, unchanged or replaced.
    """
    tasks = [
        partial(_refresh_source, tables, name, payloads, path, run)
        for name in SOURCE_SCHEMAS
    ]
    return stack(run_concurrently(payloads.sparkSession, tasks))


def _refresh_source(
    tables: RacingTables, name: str, payloads: DataFrame, path: str, run: JobRun
) -> DataFrame:
    schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
    table_name = f"race_{name}"
    records_df = checkpoint(
        _explode_records(
            get_latest_valid_responses(
                payloads.filter(col("endpoint") == ENDPOINTS[name])
            ),
            schema,
        )
    )
    has_required_values = all_of(
        col(column).isNotNull() for column in REQUIRED_COLUMNS[name]
    )
    run.write(f"quarantine/{table_name}", records_df.filter(~has_required_values))

    partition = expr(f"session_key div {SESSIONS_PER_PARTITION}")
    table = MergeTable(run.spark, f"{path}/{table_name}", schema, partition)
    valid_df = records_df.filter(has_required_values)
    if not table.exists():
        table.replace(tables.source(name))
    changes_df = checkpoint(_diff_sessions(table.read(), valid_df))
    incoming_df = valid_df.join(
        changes_df.filter("change IN ('added', 'replaced')"), "session_key", "left_semi"
    )
    table.merge(
        incoming_df,
        lambda existing_df, batch_df: existing_df.join(
            batch_df, "session_key", "left_anti"
        ).unionByName(batch_df),
    )
    return changes_df.select(lit(table_name).alias("table_name"), "*")


def _explode_records(responses_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode the responses into one row per record, matching ``schema``. ``series_id`` comes from the request."""
    ddl_fields, columns = [], []
    for field in schema:
        source_name = _SOURCE_FIELD_NAMES.get(field.name, field.name)
        is_timestamp = field.dataType == TimestampType()
        ddl_fields.append(
            f"`{source_name}` {'string' if is_timestamp else field.dataType.simpleString()}"
        )
        value = (
            col("series_id")
            if source_name == "series_id"
            else col("record")[source_name]
        )
        columns.append(
            (parse_iso_timestamp(value) if is_timestamp else value).alias(field.name)
        )
    record = explode(parse_records(col("body"), ", ".join(ddl_fields))).alias("record")
    return responses_df.select("series_id", record).select(*columns)


def _diff_sessions(existing_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Compare each session's existing and fetched rows as multisets, by counting each distinct row on both sides."""
    union_df = stack(
        [
            existing_df.withColumn("is_new", lit(False)),
            fetched_df.withColumn("is_new", lit(True)),
        ]
    )
    counts_df = union_df.groupBy(*existing_df.columns).agg(
        count_if(~union_df.is_new).alias("old"), count_if("is_new").alias("new")
    )
    old_count = F.sum("old")
    new_count = F.sum("new")
    is_unchanged = bool_and(col("old") == col("new"))
    change_type = (
        when(new_count == 0, "kept")
        .when(old_count == 0, "added")
        .when(is_unchanged, "unchanged")
        .otherwise("replaced")
    )
    return counts_df.groupBy("session_key").agg(
        when(new_count > 0, new_count).otherwise(old_count).alias("row_count"),
        change_type.alias("change"),
    )
