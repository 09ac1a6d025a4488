"""Storage for air-quality loads: a Spark catalog table, an external SQL database and a current-readings table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc

from tabulark.functions.dates import epoch_period_index
from tabulark.operators.ranking import range_partition, top_n_per_group
from tabulark.plans.air.readings import (
    POLLUTANTS,
    SENSOR_KEYS,
    WIDE_COLUMNS,
    WIDE_SCHEMA,
)
from tabulark.sources import files
from tabulark.sources.jdbc import Database
from tabulark.sources.merge_table import MergeTable
from tabulark.workspace import new_unique_path

_MAX_APPEND_ATTEMPTS = 3


class Warehouse:
    """Load history stored as a Parquet table partitioned by ``load_date``, with a view of the latest load.

    The constructor creates the database, table and view if they do not exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: str | None = None
    ) -> None:
        self.spark = spark
        database = database or f"air_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
        self.table = f"{database}.readings"
        self.view = f"{database}.newest_load"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        if not spark.catalog.tableExists(self.table):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table} ({WIDE_SCHEMA}) USING parquet "
                f"PARTITIONED BY (load_date) LOCATION '{location}/readings'"
            )
            if files.exists(spark, f"{path}/readings"):
                spark.catalog.recoverPartitions(self.table)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.view} AS {_latest_load_query(self.table)}"
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Warehouse:
        if not files.exists(spark, f"{path}/readings"):
            raise FileNotFoundError(f"No loads are stored at {path}")
        return cls(spark, path)

    def append(self, loads_df: DataFrame) -> int:
        """Append wide-format rows by ``load_date`` and return the row count. Existing loads are not modified."""
        observation = Observation()
        loads_df = loads_df.select(*WIDE_COLUMNS).hint("rebalance", "load_date")
        loads_df.observe(observation, count("*").alias("rows")).write.insertInto(
            self.table
        )
        return observation.get["rows"]

    def history(self) -> DataFrame:
        return self.spark.table(self.table)

    def newest_load(self) -> DataFrame:
        return self.spark.table(self.view)


class SqlWarehouse:
    """Load history table and latest-load view in an external database. The constructor creates any missing objects."""

    def __init__(
        self, spark: SparkSession, database: Database, schema: str = "air_quality"
    ) -> None:
        self.spark, self.database = spark, database
        self.table = f"{schema}.readings"
        self.view = f"{schema}.newest_load"
        if not database.has_schema(spark, schema):
            database.execute(spark, f"CREATE SCHEMA {schema}")
        if not database.has_table(spark, self.table):
            self._create_table(self.table)
            database.execute(
                spark, f"CREATE INDEX readings_by_load ON {self.table} (load_date)"
            )
        if not database.has_table(spark, self.view):
            database.execute(
                spark, f"CREATE VIEW {self.view} AS {_latest_load_query(self.table)}"
            )

    def append(self, loads_df: DataFrame) -> None:
        """Append wide-format rows one load at a time, oldest first. Each load is committed atomically."""
        staging_path = new_unique_path(self.spark, "outgoing_loads")
        loads_df.write.partitionBy("load_date").parquet(staging_path)
        loads_df = self.spark.read.schema(WIDE_SCHEMA).parquet(staging_path)
        for load_date, row_count in sorted(
            loads_df.groupBy("load_date").count().collect()
        ):
            load_df = loads_df.filter(col("load_date") == load_date)
            if not any(
                self._try_append(load_df, row_count)
                for _ in range(_MAX_APPEND_ATTEMPTS)
            ):
                raise RuntimeError(
                    f"The database kept receiving other than the {row_count} rows of load {load_date}"
                )

    def newest_load(self) -> DataFrame:
        return self.database.read(self.spark, self.view, split_by="datetime").toDF(
            *WIDE_COLUMNS
        )

    def _try_append(self, load_df: DataFrame, expected_count: int) -> bool:
        """Append via a new staging table if its row count matches, and return whether it did.

        Staging is needed because a task that is lost after committing is retried and inserts duplicate rows.
        """
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        self._create_table(staging_table)
        try:
            self.database.append(load_df, staging_table)
            count_matches = self.database.first_row(
                self.spark, f"SELECT COUNT(*) FROM {staging_table}"
            ) == [str(expected_count)]
            if count_matches:
                self.database.execute(
                    self.spark,
                    f"INSERT INTO {self.table} SELECT * FROM {staging_table}",
                )
            return count_matches
        finally:
            self.database.execute(self.spark, f"DROP TABLE {staging_table}")

    def _create_table(self, table_name: str) -> None:
        pollutant_ddl = ", ".join(
            f"{pollutant} DOUBLE PRECISION" for pollutant in POLLUTANTS
        )
        self.database.execute(
            self.spark,
            f"CREATE TABLE {table_name} (location_id BIGINT, sensors_id BIGINT, location {self.database.text_type}, "
            f"datetime {self.database.timestamp_type}, lat DECIMAL(9,6), lon DECIMAL(9,6), {pollutant_ddl}, load_date INT)",
        )


class CurrentReadings:
    """The latest version of each reading by ``load_date``, regardless of the order in which loads are applied.

    The table is partitioned by measurement time, so a load rewrites only the partitions it covers.
    """

    def __init__(
        self, spark: SparkSession, path: str, days_per_partition: int = 7
    ) -> None:
        self._period = epoch_period_index("datetime", days_per_partition)
        self._table = MergeTable(spark, path, WIDE_SCHEMA, self._period)

    def apply(self, load_df: DataFrame, load_date: int) -> None:
        """Upsert the wide-format rows of one load, skipping it if it has already been fully applied."""
        self._table.merge(
            load_df, self._latest_versions, batch_id=str(load_date), bulk=True
        )

    def completed_loads(self) -> list[int]:
        return sorted(map(int, self._table.applied_batches()))

    def read(self) -> DataFrame:
        return self._table.read()

    def _latest_versions(self, existing_df: DataFrame, load_df: DataFrame) -> DataFrame:
        keys = ["period", *SENSOR_KEYS, "datetime"]
        combined_df = range_partition(
            existing_df.unionByName(load_df).withColumn("period", self._period), keys
        )
        return top_n_per_group(combined_df, keys, [desc("load_date")], ties=True)


def _latest_load_query(table: str) -> str:
    return f"SELECT {', '.join(WIDE_COLUMNS)} FROM {table} WHERE load_date = (SELECT MAX(load_date) FROM {table})"
