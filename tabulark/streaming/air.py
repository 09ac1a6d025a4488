"""Air-quality tables updated incrementally from a stream of raw readings.

The tables store sums and counts alongside their means, so each batch can be aggregated and merged into only the
affected partitions. All state lives in these tables: the streaming query holds no state that grows with history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    trunc,
    try_divide,
    when,
)

from tabulark.functions.addresses import is_street_address
from tabulark.functions.dates import epoch_period_index, to_utc_date
from tabulark.functions.numeric import indicator
from tabulark.functions.randomness import hash_bucket
from tabulark.operators.ranking import range_partition, top_n_per_group
from tabulark.plans.air.enrichment import with_region
from tabulark.plans.air.readings import (
    MEASUREMENT_KEYS,
    POLLUTANTS,
    SENSOR_KEYS,
    WIDE_COLUMNS,
    is_number,
    is_pollutant,
    clean_readings,
    with_load_date,
)
from tabulark.sources.merge_table import MergeTable
from tabulark.streaming.runner import run_foreach_batch


def maintain_loads(
    raw_df: DataFrame, path: str, days_per_partition: int = 28
) -> DataFrame:
    """Maintain the wide table of all loads. Readings with the same key are averaged, even across batches."""
    partial_aggs = {}
    for name in POLLUTANTS:
        partial_aggs[f"{name}_sum"] = when(col("parameter") == name, col("value"))
        partial_aggs[f"{name}_count"] = indicator(col("parameter") == name)
    readings = clean_readings(with_load_date(raw_df)).select(
        *MEASUREMENT_KEYS, "load_date", "parameter", "value"
    )

    def aggregate(df: DataFrame) -> DataFrame:
        means = {
            name: coalesce(try_divide(f"{name}_sum", f"{name}_count"), lit(0.0))
            for name in POLLUTANTS
        }
        return (
            df.groupBy(*MEASUREMENT_KEYS, "load_date")
            .agg(*_sum_columns(*partial_aggs))
            .withColumns(means)
        )

    partition = concat_ws(
        "-", "load_date", epoch_period_index("datetime", days_per_partition)
    )
    table = MergeTable(
        raw_df.sparkSession,
        path,
        aggregate(readings.withColumns(partial_aggs)).schema,
        partition,
    )

    def merge_readings(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        # Nearly every reading has a unique key, so skip pre-aggregating the batch and aggregate once after the union.
        columns = [*MEASUREMENT_KEYS, "load_date", *partial_aggs]
        combined_df = existing_df.select(columns).union(
            new_df.withColumns(partial_aggs).select(columns)
        )
        return aggregate(
            range_partition(combined_df, ["load_date", *SENSOR_KEYS, "datetime"])
        )

    run_foreach_batch(
        readings,
        path,
        lambda df, batch_id: table.merge(df, merge_readings, batch_id, bulk=True),
    )
    return table.read().select(*WIDE_COLUMNS)


def maintain_latest_per_sensor(
    raw_df: DataFrame, path: str, num_buckets: int = 16
) -> DataFrame:
    """Maintain the latest reading per sensor and pollutant, breaking timestamp ties by the most recent fetch.

    Sensors are hashed into ``num_buckets`` partitions, and a batch rewrites only those containing its sensors.
    """
    series_keys = [*SENSOR_KEYS, "parameter"]
    readings = raw_df.filter(is_pollutant() & is_number("value"))

    def aggregate(df: DataFrame) -> DataFrame:
        versions_df = df.groupBy(*series_keys, "datetime", "fetched_on").agg(
            *_sum_columns("total", "row_count")
        )
        latest_df = top_n_per_group(
            versions_df, series_keys, [desc("datetime"), desc("fetched_on")]
        ).drop("place")
        mean_value = col("total") / col("row_count")
        return latest_df.withColumns({"value": mean_value, "is_valid": mean_value >= 0})

    return _maintain_aggregate(
        _with_partial_aggregates(readings),
        aggregate,
        path,
        hash_bucket(num_buckets, *SENSOR_KEYS),
    ).drop("total", "row_count")


def maintain_daily_region_means(
    raw_df: DataFrame, region_lookup: DataFrame, path: str
) -> DataFrame:
    """Maintain the count, mean and maximum of valid readings per region, day and pollutant."""
    group_keys = ["region", "reading_date", "parameter"]
    is_valid = (
        is_pollutant()
        & is_number("value")
        & (col("value") >= 0)
        & is_street_address("location")
    )
    readings = with_region(raw_df.filter(is_valid), region_lookup).na.drop(
        subset=["region"]
    )
    readings = _with_partial_aggregates(readings).withColumns(
        {"reading_date": to_utc_date("datetime"), "max_value": col("value")}
    )

    def aggregate(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy(*group_keys).agg(
            *_sum_columns("total", "row_count"), F.max("max_value").alias("max_value")
        )
        return daily_df.withColumn("mean_value", col("total") / col("row_count"))

    result_df = _maintain_aggregate(
        readings, aggregate, path, trunc("reading_date", "month")
    )
    return result_df.select(*group_keys, "row_count", "mean_value", "max_value")


def _maintain_aggregate(
    stream_df: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    path: str,
    partition: Column | None = None,
) -> DataFrame:
    """Maintain a running aggregate of ``stream_df`` at ``path``. ``agg_fn`` must accept its own output as input."""
    table = MergeTable(
        stream_df.sparkSession, path, agg_fn(stream_df).schema, partition
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.merge(
            agg_fn(batch_df),
            lambda existing_df, new_df: agg_fn(existing_df.unionByName(new_df)),
            batch_id,
        )

    run_foreach_batch(stream_df, path, merge_batch)
    return table.read()


def _with_partial_aggregates(readings: DataFrame) -> DataFrame:
    return readings.withColumns({"total": col("value"), "row_count": lit(1)})


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
