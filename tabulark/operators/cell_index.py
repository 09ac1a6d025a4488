"""Spatial index that partitions donors into bounded-size cells and shuffles queries to the cells they must search.

The index is hierarchical: each level partitions every cell of the level above with a k-d tree built on a sample of
that cell. A tree produces at most a few thousand cells, so the top level, which is enough for hundreds of millions of
rows, can be broadcast. The trees of deeper levels are stored in a DataFrame and joined to the rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    transform,
)
from pyspark.sql.types import StructType

from tabulark.functions.randomness import seeded_uniform
from tabulark.functions.vectors import to_matrix
from tabulark.operators.cells import EMPTY_MATCHES, CellTree, find_nearest_in_tile
from tabulark.operators.joins import broadcast_if_small, salt_into_tiles
from tabulark.session import run_concurrently
from tabulark.workspace import checkpoint

# Routes the rows of one cell to its child cells, possibly replicating them, and yields one or more chunks.
RoutingFunction = Callable[[CellTree, pa.Table], Iterator[pa.Table]]

_SAMPLE_ROWS_PER_CELL = 32
# Cost model: searching one cell for one query costs as much as storing this many donors in an additional view.
_DONORS_PER_VISIT = 4
# A shuffle creates one block per pair of map and reduce tasks, so keep tasks large even when cells are small.
_MIN_TASK_ROWS = 50_000
# The view index and one node index per level must fit in a 64-bit cell id.
_MAX_VIEWS, _MAX_LEVELS, _NODE_BITS = 16, 3, 20
_TREE_SCHEMA = "cell long, tree binary"
_CANDIDATE_SCHEMA = (
    "query_id long, need int, donor_id long, distance double, value double"
)


@dataclass(frozen=True)
class CellLimits:
    """Size limits for cells and tiles. These affect performance only, not results.

    Larger cells reduce query replication; smaller cells increase parallelism.
    """

    min_rows: int = 1_024
    max_rows: int = 200_000
    cells_per_tree: int = 4_096
    # Donors with identical coordinates in a view always share a cell, however large it gets.
    # A task uses many times the size of a tile in memory.
    tile_rows: int = 64_000
    # A task holds k results per query in a tile, and nearly all queries visit the cells of donors with missing values.
    tile_queries: int = 50_000


class CellIndex:
    """Indexes the donors once per *view*, a set of coordinates that the view's trees may split on.

    A tree cannot prune cells for a query that is missing its split coordinates, so each common missingness pattern
    not covered by an earlier view gets its own. Complete points need only one view. An exact search (``is_exact``)
    must visit every cell that cannot be pruned, so it benefits from more views. It uses the home cells only to obtain
    a search radius, for which one home cell is enough.
    """

    def __init__(
        self,
        queries: DataFrame,
        donors: DataFrame,
        width: int,
        seed: int,
        limits: CellLimits,
        is_exact: bool = True,
    ) -> None:
        spark = queries.sparkSession
        patterns_df = queries.groupBy(
            transform("point", lambda value: value.isNotNull()).alias("has")
        ).count()
        top_patterns, query_count, donor_count = run_concurrently(
            spark,
            [
                patterns_df.orderBy(desc("count"), "has").limit(_MAX_VIEWS).collect,
                queries.count,
                donors.count,
            ],
        )
        cell_rows = min(
            max(limits.min_rows, 8 * math.isqrt(donor_count)), limits.max_rows
        )
        tile_rows = min(32 * cell_rows, limits.tile_rows)
        task_rows = max(4 * cell_rows, _MIN_TASK_ROWS)
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            (query_count + donor_count) // task_rows,
        )
        self._width, self._is_exact = width, is_exact
        tile_queries = min(tile_rows, limits.tile_queries)
        is_tiled = query_count > tile_queries or donor_count > tile_rows
        self._shuffle = _CellCogroup(
            num_tasks, (tile_queries, tile_rows) if is_tiled else None
        )

        top_rows, *deeper_rows = _rows_per_level(
            donor_count, cell_rows, limits.cells_per_tree
        )
        sample = (
            donors.filter(
                seeded_uniform("cells", seed, "id") < _SAMPLE_ROWS_PER_CELL / top_rows
            )
            .toArrow()
            .sort_by("id")
        )
        patterns = [
            (np.array(mask), count)
            for rank, (mask, count) in enumerate(top_patterns)
            if not rank or count > cell_rows
        ]
        patterns = patterns or [(np.ones(width, dtype=bool), 0)]
        max_visits = donor_count / _DONORS_PER_VISIT if is_exact else math.inf
        self._views = _choose_views(
            to_matrix(sample["point"], width), patterns, max_visits
        )
        self._donors = _assign_root_cell(
            donors.withColumn("view", explode(lit(list(range(len(self._views))))))
        )
        self._levels: list[_BroadcastLevel | _JoinedLevel] = []
        self._add_level(_BroadcastLevel(self._views))
        for rows in deeper_rows:
            self._add_level(
                _JoinedLevel(
                    self._grow_in_cells(rows, seed, limits), self._shuffle, width
                )
            )

    def search(
        self,
        queries: DataFrame,
        k: int,
        reach: float | None,
        max_cells: int | None = None,
    ) -> DataFrame:
        """Return candidates from the home cells or, if ``reach`` is set, from other cells within ``reach * radius``.

        If ``max_cells`` is set, each tree routes a query to at most that many of the nearest non-home cells.
        """
        visits = queries.select(
            "query_id",
            "need",
            "point",
            "radius",
            self._best_view(),
            lit(True).alias("is_home"),
        )
        visits = _assign_root_cell(visits).repartition(
            self._shuffle.tasks, "query_id", "need"
        )
        for level in self._levels:
            visits = level.descend(
                visits,
                "query_id",
                partial(_route_queries, k, reach, max_cells, one_home=self._is_exact),
            )
        visits = visits.filter(col("is_home") == (reach is None))
        search_tile = partial(_search_tile, self._width, k)
        return self._shuffle.meet(
            visits, "query_id", self._donors, "id", search_tile, _CANDIDATE_SCHEMA
        )

    def _add_level(self, level: _BroadcastLevel | _JoinedLevel) -> None:
        def build_agg_sql(aggregate: str) -> str:
            return ", ".join(
                f"{aggregate}(point[{index}])" for index in range(self._width)
            )

        self._donors = checkpoint(level.descend(self._donors, "id", _place))
        cell_stats = self._donors.groupBy(col("cell").alias("child")).agg(
            expr(f"array({build_agg_sql('min')})").alias("low"),
            expr(f"array({build_agg_sql('max')})").alias("high"),
            expr(f"array({build_agg_sql('count')}, count(*))").alias("counts"),
        )
        level.record(
            cell_stats.withColumn("cell", shiftrightunsigned("child", _NODE_BITS))
        )
        self._levels.append(level)

    def _grow_in_cells(
        self, child_rows: int, seed: int, limits: CellLimits
    ) -> DataFrame:
        """Build a tree for each current cell, from a sample whose size stays bounded even for oversized cells."""
        width = self._width
        view_masks = [tree.usable for tree in self._views]

        def build_tree(sample: pa.Table) -> pa.Table:
            points = to_matrix(sample.sort_by("id")["point"], width)
            return _serialize_tree(
                sample,
                CellTree(
                    points, view_masks[sample["view"][0].as_py()], _SAMPLE_ROWS_PER_CELL
                ),
            )

        fraction = _SAMPLE_ROWS_PER_CELL / greatest(
            lit(child_rows), col("count") / limits.cells_per_tree
        )
        with_counts = self._donors.join(
            broadcast_if_small(self._donors.groupBy("cell").count()), "cell"
        )
        samples = with_counts.filter(
            seeded_uniform(f"cells of {child_rows}", seed, "id") < fraction
        )
        return checkpoint(
            samples.groupBy("cell").applyInArrow(build_tree, _TREE_SCHEMA)
        )

    def _best_view(self) -> Column:
        """Select the view whose typical cell has the smallest extent along the query's non-null coordinates."""
        extents = [
            " + ".join(
                f"nvl2(point[{index}], {spread**2}D, 0)"
                for index, spread in enumerate(tree.cell_spread)
            )
            for tree in self._views
        ]
        extents = array(*map(expr, extents))
        return (array_position(extents, array_min(extents)) - 1).alias("view")


@dataclass(frozen=True)
class _CellCogroup:
    """Cogroups two DataFrames by ``cell``, salting oversized cells into tiles.

    ``tile_rows`` limits the rows per tile on each side, or is None if no cell is too large.
    """

    tasks: int
    tile_rows: tuple[int, int] | None

    def meet(
        self,
        left: DataFrame,
        left_id: str,
        right: DataFrame,
        right_id: str,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        keys = ["cell"]
        if self.tile_rows:
            left, keys = checkpoint(left), ["cell", "tile_row", "tile_column"]
            left_tiles, right_tiles = (
                ceil(F.count("*") / limit) for limit in self.tile_rows
            )
            grid_rows = left.groupBy("cell").agg(left_tiles.alias("tile_row"))
            grid_columns = right.groupBy("cell").agg(right_tiles.alias("tile_column"))
            grids = broadcast_if_small(
                grid_rows.join(grid_columns, "cell", "left").na.fill(1)
            )
            left = salt_into_tiles(
                left.join(grids, "cell"),
                left_id,
                split="tile_row",
                repeat="tile_column",
            )
            right = salt_into_tiles(
                right.join(grids, "cell"),
                right_id,
                split="tile_column",
                repeat="tile_row",
            )
        left_groups, right_groups = (
            side.repartition(self.tasks, *keys).groupBy(*keys) for side in (left, right)
        )
        return left_groups.cogroup(right_groups).applyInArrow(func, schema)


class _BroadcastLevel:
    """The top index level, with one tree per view. Tree count and size are bounded, so it is safe to broadcast."""

    def __init__(self, trees: Sequence[CellTree]) -> None:
        self._trees = trees

    def descend(self, rows: DataFrame, row_id: str, step: RoutingFunction) -> DataFrame:
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(self._trees)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cell, tree in enumerate(broadcast_trees.value):
                    for chunk in step(
                        tree, pa.table(batch).filter(pc.equal(batch["cell"], cell))
                    ):
                        yield from chunk.to_batches()

        return rows.mapInArrow(route_batches, rows.schema.toNullable())

    def record(self, cell_stats: DataFrame) -> None:
        cells = cell_stats.toArrow()
        for cell, tree in enumerate(self._trees):
            _record_children(tree, cells.filter(pc.equal(cells["cell"], cell)))


class _JoinedLevel:
    """A deeper index level, stored as a DataFrame with one tree per parent cell."""

    def __init__(self, trees: DataFrame, shuffle: _CellCogroup, width: int) -> None:
        self._trees = trees
        self._shuffle = shuffle
        self._load = partial(_load_tree, width)

    def descend(self, rows: DataFrame, row_id: str, step: RoutingFunction) -> DataFrame:
        load_tree, columns = self._load, rows.columns

        def route_group(group: pa.Table, tree: pa.Table) -> pa.Table:
            return pa.concat_tables(step(load_tree(tree), group.select(columns)))

        return self._shuffle.meet(
            rows, row_id, self._trees, "cell", route_group, rows.schema.toNullable()
        )

    def record(self, cell_stats: DataFrame) -> None:
        load_tree = self._load

        def update_tree(children: pa.Table, tree: pa.Table) -> pa.Table:
            return _serialize_tree(
                children, _record_children(load_tree(tree), children)
            )

        cogrouped = cell_stats.groupBy("cell").cogroup(self._trees.groupBy("cell"))
        self._trees = checkpoint(cogrouped.applyInArrow(update_tree, _TREE_SCHEMA))


def _rows_per_level(rows: int, cell_rows: int, cells_per_tree: int) -> list[int]:
    """Return the target cell size for each level, from the top down, using the same fan-out at every level."""
    num_cells = max(rows / cell_rows, 2)
    num_levels = min(math.ceil(math.log(num_cells, cells_per_tree)), _MAX_LEVELS)
    return [
        round(cell_rows * num_cells ** (height / num_levels))
        for height in reversed(range(num_levels))
    ]


def _choose_views(
    sample: np.ndarray, patterns: Sequence[tuple[np.ndarray, int]], max_visits: float
) -> list[CellTree]:
    """Build a top-level tree for each (mask, query count) pattern that no earlier tree covers.

    A tree is kept if it halves the cell extent along the pattern's non-null coordinates. The few wide cells of a
    long-tailed coordinate can hide that gain, so it is also kept if it reduces the extent at all and saves more than
    ``max_visits`` cell visits.
    """
    trees: list[CellTree] = []
    for mask, query_count in patterns:
        candidate = CellTree(sample, mask, _SAMPLE_ROWS_PER_CELL)
        extent, *other_extents = (
            np.linalg.norm(tree.cell_spread[mask]) for tree in (candidate, *trees)
        )
        if all(2 * extent < other for other in other_extents) or (
            extent < min(other_extents)
            and query_count * (trees[np.argmin(other_extents)].fan_out(mask) - 1)
            > max_visits
        ):
            trees.append(candidate)
    return trees


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", col("view").cast("long"))


def _assign_child_cells(rows: pa.Table, nodes: np.ndarray) -> pa.Table:
    """Replace ``cell`` with the child cell id, which bit-packs the parent id and the node index in its tree."""
    return rows.drop_columns("cell").append_column(
        "cell", pa.array(rows["cell"].to_numpy() << _NODE_BITS | nodes)
    )


def _place(tree: CellTree, donors: pa.Table) -> Iterator[pa.Table]:
    yield _assign_child_cells(
        donors, tree.locate(to_matrix(donors["point"], tree.width))
    )


def _route_queries(
    k: int,
    reach: float | None,
    max_cells: int | None,
    tree: CellTree,
    visits: pa.Table,
    one_home: bool = False,
) -> Iterator[pa.Table]:
    points = to_matrix(visits["point"], tree.width)
    target_dims = visits["need"].to_numpy()
    radius = None if reach is None else reach * visits["radius"].to_numpy()
    parent_is_home = visits["is_home"].to_numpy()
    queries = visits.drop_columns("is_home").combine_chunks()
    for rows, nodes, is_home in tree.visits_in_pieces(
        points, target_dims, k, radius, one_home
    ):
        is_home &= parent_is_home[rows]
        if max_cells is not None:
            non_home = np.flatnonzero(~is_home)
            closest = non_home[
                tree.closest_visits(points, rows[non_home], nodes[non_home], max_cells)
            ]
            selected = np.append(np.flatnonzero(is_home), closest)
            rows = rows[selected]
            nodes = nodes[selected]
            is_home = is_home[selected]
        yield _assign_child_cells(
            queries.take(rows).append_column("is_home", pa.array(is_home)), nodes
        )


def _record_children(tree: CellTree, children: pa.Table) -> CellTree:
    low, high = (to_matrix(children[name], tree.width) for name in ("low", "high"))
    nodes = children["child"].to_numpy() % (1 << _NODE_BITS)
    tree.set_contents(nodes, low, high, to_matrix(children["counts"], tree.width + 1))
    return tree


def _serialize_tree(rows: pa.Table, tree: CellTree) -> pa.Table:
    return pa.table({"cell": rows["cell"][:1], "tree": [pickle.dumps(tree)]})


def _load_tree(width: int, stored: pa.Table) -> CellTree:
    """Deserialize a cell's tree, or return a single-leaf tree if the cell was too small to be sampled."""
    if len(stored):
        return pickle.loads(stored["tree"][0].as_py())
    return CellTree(
        np.empty((0, width)), np.ones(width, dtype=bool), _SAMPLE_ROWS_PER_CELL
    )


def _search_tile(width: int, k: int, visits: pa.Table, donors: pa.Table) -> pa.Table:
    donors = donors.sort_by("id")
    points = to_matrix(donors["point"], width)
    target_dims = visits["need"].to_numpy()
    query_idx, donor_idx, distance = EMPTY_MATCHES
    if len(visits) and len(donors):
        queries = to_matrix(visits["point"], width)
        query_idx, donor_idx, distance = find_nearest_in_tile(
            queries, target_dims, visits["radius"].to_numpy(), points, k
        )
    matches = {
        "donor_id": donors["id"].take(donor_idx),
        "distance": distance,
        "value": points[donor_idx, target_dims[query_idx]],
    }
    return pa.table(
        {"query_id": visits["query_id"].take(query_idx), "need": target_dims[query_idx]}
        | matches
    )
