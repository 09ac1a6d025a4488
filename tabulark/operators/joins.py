"""Join helpers for inputs of unknown size, null join keys and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tabulark.functions.numeric import all_of
from tabulark.functions.randomness import hash_bucket
from tabulark.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
_TILES_PER_TASK = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is at most ``max_bytes``.

    Spark cannot tell at planning time that an aggregate will be small, and would shuffle the other side first.
    Larger inputs fall back to a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    df, is_small = checkpoint_and_check_size(df, max_bytes)
    return broadcast(df) if is_small else df


def checkpoint_and_check_size(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Return a checkpoint of ``df`` and whether it is small enough to broadcast, measured during the same write."""
    observation = Observation()
    df = checkpoint(
        df.observe(
            observation, F.sum(_bytes_in_memory(struct("*"), df.schema)).alias("bytes")
        )
    )
    return df, (observation.get["bytes"] or 0) <= max_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    The estimate is accurate for literal tables; file sources report their size on disk.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _bytes_in_memory(value: Column, dtype: DataType) -> Column:
    """Estimate in-memory size as eight bytes per value, plus the payload of variable-length types."""
    if isinstance(dtype, StructType):
        payload = sum(
            (_bytes_in_memory(value[field.name], field.dataType) for field in dtype),
            lit(0),
        )
    elif isinstance(dtype, ArrayType):
        payload = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _bytes_in_memory(x, dtype.elementType),
        )
    elif isinstance(dtype, MapType):
        payload = octet_length(to_json(value))
    elif isinstance(dtype, StringType | BinaryType):
        payload = octet_length(value)
    else:
        return lit(8)
    return coalesce(payload.cast("long"), lit(0)) + 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salt_into_tiles(df: DataFrame, row_id: str, split: str, repeat: str) -> DataFrame:
    """Salt one side of a many-to-many join so that a large group is split into a grid of small tiles.

    The ``split`` and ``repeat`` columns hold the grid dimensions on input and tile coordinates on output: each row is
    hashed to one bucket along ``split`` and replicated to every bucket along ``repeat``. With the two swapped on the
    other side, each left-right pair of rows in a group shares exactly one tile.
    """
    all_salts = explode(sequence(lit(0), col(repeat).cast("int") - 1))
    return df.withColumn(split, hash_bucket(col(split), row_id)).withColumn(
        repeat, all_salts
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1_000
) -> DataFrame:
    """Run a many-to-many inner join, salting large groups into tiles of roughly ``tile_rows`` rows per side.

    AQE detects skew from the bytes a task reads, so it would not split a small group that produces a huge output.
    """
    tiles = ceil(count("*") / tile_rows)
    grids = (
        left.groupBy(*keys)
        .agg(tiles.alias("_down"))
        .join(right.groupBy(*keys).agg(tiles.alias("_across")), keys)
    )
    grids = broadcast_if_small(grids.filter("_down * _across > 1"))
    num_tiles = grids.agg(F.sum(expr("_down * _across"))).first()[0]
    if not num_tiles:
        return left.join(right, keys)
    num_partitions = max(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_tiles // _TILES_PER_TASK,
    )
    salted_keys = [*keys, "_down", "_across"]

    def add_salt(df: DataFrame, split: str, repeat: str) -> DataFrame:
        df = (
            df.withColumn("_row", xxhash64(*df.columns))
            .join(grids, keys, "left")
            .na.fill(1, [split, repeat])
        )
        return (
            salt_into_tiles(df, "_row", split, repeat)
            .drop("_row")
            .repartition(num_partitions, *salted_keys)
        )

    return (
        add_salt(left, "_down", "_across")
        .join(add_salt(right, "_across", "_down"), salted_keys)
        .drop("_down", "_across")
    )
