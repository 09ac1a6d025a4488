"""A Parquet table that supports atomic, idempotent batch merges."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tabulark.sources import files
from tabulark.workspace import checkpoint, materialize_parquet


class MergeTable:
    """A partitioned Parquet table with atomic writes.

    Each write stores the changed partitions in a new directory, then adds a small commit file that records the
    current directory of every partition and the batch IDs applied so far. A job that fails before committing leaves
    the table unchanged, and readers never see a partial batch. Concurrent writers are not supported. Files are
    never deleted.

    ``partition`` is a low-cardinality expression, such as a week or a hash bucket, whose values contain only
    letters, digits and hyphens. Rows that must be merged together must have the same partition value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition: Column | None = None,
    ) -> None:
        """Open the table at ``path``. Reading an existing table requires neither ``schema`` nor ``partition``."""
        self.spark = spark
        self.path = path
        self._version = 0
        self._partition = (
            (lit("all") if partition is None else partition)
            .cast("string")
            .alias("part")
        )
        if schema is None and not self.exists():
            raise FileNotFoundError(f"There is no table at {path}")
        schema = schema or self._last_commit()["schema"]
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        return self._scan(self._last_commit()["folders"].values())

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Return a snapshot of only the partitions that ``rows`` belong to."""
        commit = self._last_commit()
        return self._scan(
            map(
                commit["folders"].get,
                self._partitions_of(rows, commit) & commit["folders"].keys(),
            )
        )

    def exists(self) -> bool:
        return self._last_commit()["version"] > 0

    def applied_batches(self) -> list[str]:
        return [
            batch_id
            for entry in self._last_commit()["batches"]
            for batch_id in _expand_batch_ids(entry)
        ]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        commit = self._last_commit()
        self._write(rows, commit, replaced=set(commit["folders"]))

    def add_partition(self, rows: DataFrame, batch_id: str) -> None:
        """Write ``rows``, overwriting their partition, unless ``batch_id`` has already been applied."""
        commit = self._last_commit()
        if not _is_applied(batch_id, commit["batches"]):
            self._write(rows, commit, set(), batch_id)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | None = None,
        bulk: bool = False,
    ) -> None:
        """Overwrite the partitions affected by ``batch_df`` with ``merge_fn(existing_df, batch_df)``.

        Other partitions are neither read nor written. ``merge_fn`` must preserve existing rows that the batch does
        not update. The merge is skipped if ``batch_id`` has already been applied.

        Use ``bulk`` for large batches where ``merge_fn`` leaves each task with a bounded number of rows from only a
        few partitions. The batch is then staged as Parquet, and the result is written without another shuffle.
        """
        commit = self._last_commit()
        if _is_applied(batch_id, commit["batches"]):
            return
        batch_df = (
            materialize_parquet(batch_df, "batch") if bulk else checkpoint(batch_df)
        )
        affected_parts = self._partitions_of(batch_df, commit)
        if affected_parts or batch_id is not None:
            existing_df = self._scan(
                folder
                for part, folder in commit["folders"].items()
                if part in affected_parts
            )
            self._write(
                merge_fn(existing_df, batch_df),
                commit,
                affected_parts,
                batch_id,
                rebalance=not bulk,
            )

    def unused_folders(self) -> list[str]:
        """List directories from overwritten partitions and uncommitted writes. Delete only while no job is running."""
        active_dirs = tuple(self._last_commit()["folders"].values())
        return [
            path
            for path in files.glob(self.spark, f"{self.path}/data/*/part=*")
            if not path.endswith(active_dirs)
        ]

    def _partitions_of(self, rows: DataFrame, commit: dict) -> set[str]:
        """Return the partition values affected by ``rows``.

        If the partition expression has changed (e.g. a different bucket count), all existing partitions are
        included, since any of them may contain related rows.
        """
        parts = {row.part for row in rows.select(self._partition).distinct().collect()}
        return (
            parts
            if commit.get("partition") == str(self._partition)
            else parts | commit["folders"].keys()
        )

    def _last_commit(self) -> dict:
        """Load the latest commit. Versions are contiguous, so an exponential search avoids listing the directory."""
        step = 1
        while files.exists(self.spark, self._commit_path(self._version + step)):
            self._version, step = self._version + step, 2 * step
        while step := step // 2:
            if files.exists(self.spark, self._commit_path(self._version + step)):
                self._version += step
        if not self._version:
            return {"version": 0, "folders": {}, "batches": []}
        return json.loads(
            files.read_bytes(self.spark, self._commit_path(self._version))
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self,
        rows: DataFrame,
        prev_commit: dict,
        replaced: set[str],
        batch_id: str | None = None,
        rebalance: bool = True,
    ) -> None:
        version = prev_commit["version"] + 1
        folder = f"data/{version:08d}-{uuid.uuid4().hex[:8]}"
        rows = rows.select(*self.schema.names, self._partition)
        if rebalance:
            rows = rows.hint("rebalance", "part")
        rows.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        written_parts = [
            path.rpartition("=")[2]
            for path in files.glob(self.spark, f"{self.path}/{folder}/part=*")
        ]
        retained_folders = {
            part: path
            for part, path in prev_commit["folders"].items()
            if part not in replaced
        }
        commit = {
            "version": version,
            "schema": self.schema.toDDL(),
            "partition": str(self._partition),
            "folders": retained_folders
            | {part: f"{folder}/part={part}" for part in written_parts},
            "batches": _add_batch_id(prev_commit["batches"], batch_id),
        }
        files.write_bytes(
            self.spark, self._commit_path(version), json.dumps(commit).encode()
        )


def publish(rows: DataFrame, path: str, partition: Column | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = MergeTable(rows.sparkSession, path, rows.schema, partition)
    table.replace(rows)
    return table.read()


def _add_batch_id(applied_batches: list, batch_id: str | None) -> list:
    """Return ``applied_batches`` with ``batch_id`` added.

    Consecutive numeric IDs, such as a stream's, are stored as one [first, last] range so commit files do not grow.
    """
    if not _is_numeric_id(batch_id):
        return applied_batches if batch_id is None else [*applied_batches, batch_id]
    numeric_id = int(batch_id)
    if (
        applied_batches
        and isinstance(applied_batches[-1], list)
        and applied_batches[-1][1] + 1 == numeric_id
    ):
        return [*applied_batches[:-1], [applied_batches[-1][0], numeric_id]]
    return [*applied_batches, [numeric_id, numeric_id]]


def _is_applied(batch_id: str | None, applied_batches: list) -> bool:
    id_ranges = (
        [entry for entry in applied_batches if isinstance(entry, list)]
        if _is_numeric_id(batch_id)
        else []
    )
    return batch_id in applied_batches or any(
        first <= int(batch_id) <= last for first, last in id_ranges
    )


def _expand_batch_ids(entry: str | list[int]) -> Iterable[str]:
    return (
        [entry] if isinstance(entry, str) else map(str, range(entry[0], entry[1] + 1))
    )


def _is_numeric_id(batch_id: str | None) -> bool:
    return bool(re.fullmatch("0|[1-9][0-9]*", batch_id or ""))
