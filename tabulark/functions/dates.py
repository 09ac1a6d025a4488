"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    regexp_replace,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400
_ISO_LOCAL_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_period_index(timestamp, days=1).cast("int"))


def epoch_period_index(timestamp: Column | str, days: int) -> Column:
    """Return the number of complete ``days``-day periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / (days * _SECONDS_PER_DAY))


def to_date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp of any precision, assuming UTC if it has no offset. Returns null if invalid."""
    text = regexp_replace(text, r"^(.{10})$", "$1T00:00")
    text = regexp_replace(text, r"^(.{10}[T ]\d\d:\d\d)(?!:)", "$1:00")
    with_offset = when(text.rlike(f"{_ISO_LOCAL_TIME}{_ISO_ZONE}$"), text)
    return with_offset.when(
        text.rlike(f"{_ISO_LOCAL_TIME}$"), concat(text, lit("Z"))
    ).try_cast("timestamp")
