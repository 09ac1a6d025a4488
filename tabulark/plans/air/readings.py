"""Validate raw sensor readings and pivot each fetch into a wide-format load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, when

from tabulark.functions.addresses import is_street_address
from tabulark.functions.dates import to_date_key
from tabulark.functions.numeric import all_of
from tabulark.operators.reshape import pivot_means

POLLUTANTS = ("o3", "pm10", "pm25", "so2")
SENSOR_KEYS = ("location_id", "sensors_id")
MEASUREMENT_KEYS = (*SENSOR_KEYS, "location", "datetime", "lat", "lon")
WIDE_COLUMNS = (*MEASUREMENT_KEYS, *POLLUTANTS, "load_date")

ARCHIVE_SCHEMA = (
    "location_id long, sensors_id long, location string, datetime timestamp, lat double, lon double, "
    "parameter string, value double"
)
FETCHED_SCHEMA = f"{ARCHIVE_SCHEMA}, fetched_on date"
WIDE_SCHEMA = (
    "location_id long, sensors_id long, location string, datetime timestamp, lat decimal(9,6), lon decimal(9,6), "
    "o3 double, pm10 double, pm25 double, so2 double, load_date int"
)


def is_pollutant() -> Column:
    return col("parameter").isin(*POLLUTANTS)


def is_number(column: str) -> Column:
    return col(column).isNotNull() & ~isnan(column)


def is_complete() -> Column:
    return col("location").isNotNull() & all_of(map(is_number, ("lat", "lon", "value")))


def with_load_date(raw_df: DataFrame) -> DataFrame:
    """Add the ``load_date`` key, derived from ``fetched_on``. Each fetch date is one load."""
    return raw_df.withColumn("load_date", to_date_key("fetched_on"))


def clean_readings(raw_df: DataFrame) -> DataFrame:
    """Filter to complete readings of the four pollutants and round coordinates to six decimal places."""
    rounded_coords = {name: col(name).cast("decimal(9,6)") for name in ("lat", "lon")}
    return raw_df.filter(is_pollutant() & is_complete()).withColumns(rounded_coords)


def pivot_pollutants(readings_df: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Pivot to one row per load, sensor and timestamp, with the mean of each pollutant.

    A sensor rarely measures more than one pollutant, so zero-filling the others biases downstream means towards
    zero. Pass ``fill=None`` to leave them null.
    """
    wide_df = pivot_means(
        clean_readings(readings_df),
        [*MEASUREMENT_KEYS, "load_date"],
        "parameter",
        "value",
        POLLUTANTS,
        fill,
    )
    return wide_df.select(*WIDE_COLUMNS)


def get_fetch_dates(raw_df: DataFrame) -> dict[int, str]:
    """Return a mapping from ``load_date`` to fetch date, oldest first."""
    dates_df = raw_df.select("fetched_on").distinct()
    return dict(
        sorted(
            dates_df.select(
                to_date_key("fetched_on"), col("fetched_on").cast("string")
            ).collect()
        )
    )


def fetched_on(raw_df: DataFrame, *fetch_dates: str | None) -> DataFrame:
    """Filter to readings fetched on the given dates. Uses literals so that predicate pushdown can skip other files."""
    return raw_df.filter(
        col("fetched_on").isin(
            [lit(fetch_date).cast("date") for fetch_date in fetch_dates]
        )
    )


def get_latest_fetch(raw_df: DataFrame) -> DataFrame:
    """Return all rows of the latest fetch that has at least one complete pollutant reading."""
    latest_fetch_date = (
        raw_df.filter(is_pollutant() & is_complete())
        .agg(F.max("fetched_on").cast("string"))
        .first()[0]
    )
    return fetched_on(raw_df, latest_fetch_date)


def with_validation_outcome(raw_df: DataFrame) -> DataFrame:
    """Add ``outcome``: the first validation rule the reading fails, or 'accepted'."""
    outcome = (
        when(~is_pollutant(), "other_parameter")
        .when(~is_complete(), "missing_field")
        .when(~is_street_address("location"), "address_rejected")
        .when(col("value") < 0, "negative_value")
        .otherwise("accepted")
    )
    return raw_df.withColumn("outcome", outcome)


def count_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count readings and distinct sensors per load and validation outcome."""
    sensor_counts_df = validated_df.groupBy(
        "load_date", "outcome", *SENSOR_KEYS
    ).count()
    return sensor_counts_df.groupBy("load_date", "outcome").agg(
        F.sum("count").alias("row_count"), count("*").alias("sensor_count")
    )
