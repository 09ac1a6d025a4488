"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 8
_listing_lock = threading.RLock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism so that each task lists multiple directories.

    By default Spark launches one task per directory, and the task overhead outweighs the cost of listing its files.
    """
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(int(original_parallelism), max_tasks)
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Atomically create a file and return its fully qualified URI. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent()}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
    return fs.makeQualified(hadoop_path).toString()


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint that this run wrote for ``rdd``. The library deletes no other files."""
    if rdd.isCheckpointed():
        fs, hadoop_path = _resolve_hadoop_path(spark, rdd.getCheckpointFile())
        fs.delete(hadoop_path, True)
