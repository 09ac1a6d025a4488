"""Enrich stored readings with city, street and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, lower

from tabulark.functions.addresses import (
    extract_city,
    is_street_address,
    normalize_place_name,
    extract_street,
)
from tabulark.functions.dates import to_utc_date
from tabulark.functions.numeric import all_of
from tabulark.operators.joins import broadcast_if_small
from tabulark.operators.ranking import top_n_per_group
from tabulark.plans.air.readings import POLLUTANTS, SENSOR_KEYS

MODES = ("all", "view", "all_latest_datetime", "view_latest_datetime")


def build_city_region_lookup(cities_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return every city with its region name, or null if no region matches."""
    return cities_df.join(regions_df, "region_id", "left").select(
        "city_id", col("city_name").alias("city"), col("region_name").alias("region")
    )


def with_region(readings_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``city`` and the lowercase ``region``. A name shared by multiple cities yields one row per match."""
    normalized_lookup_df = lookup_df.select(
        normalize_place_name("city").alias("_place"), lower("region").alias("region")
    )
    with_city_df = readings_df.withColumn("city", extract_city("location"))
    return with_city_df.join(
        broadcast_if_small(normalized_lookup_df),
        normalize_place_name("city") == col("_place"),
        "left",
    ).drop("_place")


def enrich_readings(
    readings_df: DataFrame,
    lookup_df: DataFrame,
    mode: str = "all",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter to readings with a street address and no negative values, and add city, street and region.

    The 'view' modes read only the latest load. The 'latest_datetime' modes select each sensor's latest rows before
    negative values are dropped, so a currently failing sensor is omitted rather than reported with a stale value.
    ``keep`` lists additional input columns to pass through.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode.startswith("view"):
        readings_df = readings_df.filter(
            col("load_date") == readings_df.agg(F.max("load_date")).scalar()
        )
    filtered_df = readings_df.filter(is_street_address("location"))
    if mode.endswith("latest_datetime"):
        filtered_df = top_n_per_group(
            filtered_df, SENSOR_KEYS, [desc("datetime")], ties=True
        )
    valid_df = filtered_df.filter(
        all_of(coalesce(pollutant, lit(0.0)) >= 0 for pollutant in POLLUTANTS)
    )
    return with_region(valid_df, lookup_df).select(
        *SENSOR_KEYS,
        "city",
        extract_street("location").alias("street"),
        to_utc_date("datetime").alias("reading_date"),
        "lat",
        "lon",
        *POLLUTANTS,
        "region",
        *keep,
    )
