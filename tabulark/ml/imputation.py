"""K-nearest-neighbor (KNN) imputation of missing values (Troyanskaya et al. 2001)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from tabulark.functions.aggregates import bounded_mean
from tabulark.functions.randomness import DEFAULT_SEED
from tabulark.functions.vectors import point
from tabulark.ml.stage import Fittable, Fitted, stage
from tabulark.operators.neighbors import QUERY_KEYS, find_nearest_donors
from tabulark.workspace import checkpoint


@stage
class NeighborImputerModel(Fitted):
    row_id: str
    blocks: Sequence[Sequence[str]]
    k: int
    slack: float
    seed: int
    donors: DataFrame
    means: Sequence[float | None]

    @property
    def columns(self) -> list[str]:
        return [name for block in self.blocks for name in block]

    def imputed_cells(self, df: DataFrame) -> DataFrame:
        """Return one row per null cell, with the row ID, ``column_name``, ``donor_count`` and ``imputed_value``."""
        block_queries = inline(array(*map(self._question, self.blocks)))
        queries_df = df.select(col(self.row_id).cast("long").alias("id"), block_queries)
        queries_df = queries_df.select("id", "point", explode("needs").alias("need"))
        neighbors = find_nearest_donors(
            queries_df, self.donors, len(self.columns), self.k, self.slack, self.seed
        )
        mean = bounded_mean("value")
        donor_stats = neighbors.nearest.groupBy(*QUERY_KEYS).agg(
            count("*").cast("int").alias("donors"), mean.alias("mean")
        )
        column_means = array(*[lit(value).cast("double") for value in self.means])
        return neighbors.for_each_row(donor_stats).select(
            col("id").alias(self.row_id),
            get(lit(self.columns), "need").alias("column_name"),
            coalesce("donors", lit(0)).alias("donor_count"),
            coalesce("mean", get(column_means, "need")).alias("imputed_value"),
        )

    def fill(self, df: DataFrame, imputed_df: DataFrame) -> DataFrame:
        """Fill the nulls in ``df`` with the per-cell values in ``imputed_df``."""
        value_map = map_from_entries(
            collect_list(struct("column_name", "imputed_value"))
        )
        joined_df = df.join(
            imputed_df.groupBy(self.row_id).agg(value_map.alias("_imputed")),
            self.row_id,
            "left",
        )
        filled_df = joined_df.withColumns(
            {name: coalesce(name, col("_imputed")[name]) for name in self.columns}
        )
        return filled_df.select(*df.columns)

    def _transform(self, df: DataFrame) -> DataFrame:
        return checkpoint(self.fill(df, self.imputed_cells(df)))

    def _question(self, block: Sequence[str]) -> Column:
        """Build a neighbor query: the row's vector masked to ``block``, and the indices of the block's null columns."""
        coordinates = [
            (col(name) if name in block else lit(None)).cast("double")
            for name in self.columns
        ]
        missing_indices = [
            when(col(name).isNull(), self.columns.index(name)) for name in block
        ]
        return struct(
            array(*coordinates).alias("point"),
            array_compact(array(*missing_indices)).alias("needs"),
        )


@stage
class NeighborImputer(Fittable):
    """Imputes each null with the mean of the ``k`` nearest training rows (donors) that have a value in that column.

    Each block of columns is imputed independently: distance is the mean squared difference over the block's columns
    that are non-null in both rows. A row with no such column in common with any donor falls back to the column mean.
    A positive ``slack`` allows donors up to ``1 + slack`` times as far as the nearest, and ``APPROXIMATE_SLACK``
    restricts the search to the closest index cells.
    """

    row_id: str
    blocks: Sequence[Sequence[str]]
    k: int = 7
    slack: float = 0.0
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> NeighborImputerModel:
        columns = [name for block in self.blocks for name in block]
        donors = df.select(
            col(self.row_id).cast("long").alias("id"), point(columns).alias("point")
        )
        means = list(df.agg(*map(bounded_mean, columns)).first())
        return NeighborImputerModel(
            self.row_id, self.blocks, self.k, self.slack, self.seed, donors, means
        )
