"""Shared storage for checkpoints and job run outputs."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tabulark.sources.files import write_bytes

log = logging.getLogger("tabulark")

_MAX_LOGGED_ROWS = 50


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabulark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_unique_path(
    spark: SparkSession, name: str, parent_dir: str | None = None
) -> str:
    """Return a unique path under ``parent_dir``, which defaults to the shared directory."""
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{parent_dir or get_shared_dir(spark)}/{name}-{timestamp}-{uuid.uuid4().hex[:8]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike ``checkpoint``, this provides compression, column pruning and accurate size statistics. Iterative
    algorithms need it because a checkpoint retains its plan's size estimate, which each subsequent join multiplies.
    """
    path = new_unique_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class JobRun:
    """A unique output directory for the artifacts of one job run: tables, models and reports."""

    def __init__(
        self, spark: SparkSession, job: str, output: str | None = None
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = new_unique_path(spark, job, output)
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, metrics: object) -> None:
        """Log ``metrics`` and save them as ``name.json``."""
        payload = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s %s: %s", self.job, name, payload)
        write_bytes(self.spark, self.path(f"{name}.json"), payload.encode())

    def report_table(self, name: str, df: DataFrame) -> None:
        """Write the full summary table and log its first rows."""
        for row in self.write(name, df).head(_MAX_LOGGED_ROWS):
            log.info("%s %s: %s", self.job, name, row.asDict())
