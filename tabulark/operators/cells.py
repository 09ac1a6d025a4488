"""The k-d tree that partitions rows for the nearest-neighbour join, and the local search run within each task.

Points are matrix rows with NaN for a missing coordinate. The distance between two points is their mean squared
difference over the coordinates present in both. Each query's entry in ``required_cols`` is the index of a coordinate
that its donors must have, or ``NO_REQUIRED_COLUMN``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np

# Query row indices, donor row indices and the distance for each pair.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
# Query row indices, the nodes they visit, and whether each node is on the path to a home cell.
Visits = tuple[np.ndarray, np.ndarray, np.ndarray]

EMPTY_MATCHES: Matches = (np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))
NO_REQUIRED_COLUMN = -1
_LOW, _HIGH, _MISSING = range(3)
_LEAF_ROWS = 1024
_SPREAD_SAMPLE_ROWS = 128
_QUERY_BATCH_SIZE = 20_000
_VISITS_PER_BATCH = 1 << 17
_VISITS_PER_STEP = 1 << 12
_SCAN_PAIRS = 1 << 17
_CANDIDATES_PER_NEIGHBOR = 3
_GROUPS_PER_NEIGHBOR = 8
_ROUNDING_TOLERANCE = 1e-13
# Use float32 only if rounding widens the radius by less than this fraction and squared values stay in this range.
_SINGLE_SLACK = 1 / 8
_SINGLE_MIN = 1e-20
_SINGLE_MAX = 1e30


class CellTree:
    """A k-d tree that partitions space into cells, with a low, a high and a missing-value branch at each split."""

    def __init__(
        self,
        sample: np.ndarray,
        usable: np.ndarray,
        leaf_rows: int,
        is_rough: bool = False,
    ) -> None:
        """Split on the ``usable`` coordinates until no cell has more than ``leaf_rows`` distinct sample points.

        With ``is_rough``, each split coordinate is chosen from a subsample of the node's points, falling back to all
        of them if the subsample has no variance.
        """
        self.usable, self.width = usable, len(usable)
        nodes = []
        sizes = []
        leaf_stats = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            sizes.append(len(points))
            stddevs = _coordinate_stddevs(
                points[:: 1 + len(points) // _SPREAD_SAMPLE_ROWS]
                if is_rough
                else points
            )
            if is_rough and not stddevs[usable].any():
                stddevs = _coordinate_stddevs(points)
            column = int(np.argmax(stddevs * usable))
            if len(points) <= leaf_rows or not stddevs[column] * usable[column]:
                nodes.append((-1, 0.0, -1))
                leaf_stats.append((len(points), stddevs))
                continue
            values = points[~np.isnan(points[:, column]), column]
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((column, threshold, len(nodes) + len(queue) + 1))
            sides = _split_sides(points[:, column], threshold)
            queue.extend(points[sides == side] for side in (_LOW, _HIGH, _MISSING))
        self.column, self.threshold, self.first_child = map(np.array, zip(*nodes))
        self._sample_sizes = np.array(sizes)
        # Within-cell standard deviation of each coordinate, averaged over the cells and weighted by cell size.
        self.cell_spread = sum(size * stddevs for size, stddevs in leaf_stats) / max(
            len(sample), 1
        )
        self._prefers_missing = self._is_tighter_without(
            [stddevs for _, stddevs in leaf_stats], leaf_rows
        )

    def _is_tighter_without(
        self, cell_stddevs: list[np.ndarray], leaf_rows: int
    ) -> np.ndarray:
        """Flag the nodes whose missing-value branch has more compact cells than their low and high branches."""
        sizes = self._sample_sizes
        extents = np.zeros(len(self.column))
        is_tighter = np.zeros(len(self.column), bool)
        # Use a log scale so that a few wide cells in a long tail do not dominate the average.
        extents[self.column < 0] = np.log(
            np.linalg.norm(cell_stddevs * self.usable, axis=1) + np.finfo(float).tiny
        )
        for node in np.flatnonzero(self.column >= 0)[::-1]:
            children = self.first_child[node] + np.arange(3)
            extents[node], missing = (
                extents[children] @ sizes[children] / sizes[node],
                children[_MISSING],
            )
            is_tighter[node] = (
                2 * sizes[missing] > leaf_rows and extents[missing] < extents[node]
            )
        return is_tighter

    def fan_out(self, is_present: np.ndarray) -> float:
        """Estimate the number of candidate cells for a query that has only the coordinates in ``is_present``."""
        cells = np.minimum(self._sample_sizes, 1.0)
        for node in np.flatnonzero(self.column >= 0)[::-1]:
            sides = slice(self.first_child[node], self.first_child[node] + _MISSING)
            is_known = is_present[self.column[node]]
            cells[node] = (
                np.average(cells[sides], 0, self._sample_sizes[sides])
                if is_known
                else cells[sides].sum()
            )
        return cells[0]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self.column[nodes] >= 0)):
            cur = nodes[rows]
            nodes[rows] = self.first_child[cur] + _split_sides(
                points[rows, self.column[cur]], self.threshold[cur]
            )
        return nodes

    def set_contents(
        self, cells: np.ndarray, low: np.ndarray, high: np.ndarray, counts: np.ndarray
    ) -> None:
        """Store each cell's donor bounding box and counts, and propagate them up the tree.

        ``counts`` has the non-missing count of each coordinate, followed by the total number of donors.
        """
        self.low, self.high = np.full((2, len(self.column), low.shape[1]), np.nan)
        self.counts = np.zeros((len(self.column), counts.shape[1]), dtype=np.int64)
        self.low[cells], self.high[cells], self.counts[cells] = low, high, counts
        for node in np.flatnonzero(self.column >= 0)[::-1]:
            children = slice(self.first_child[node], self.first_child[node] + 3)
            self.low[node], self.high[node] = np.fmin.reduce(
                self.low[children]
            ), np.fmax.reduce(self.high[children])
            self.counts[node] = self.counts[children].sum(axis=0)
        # Treat a coordinate as unbounded if any donor is missing it.
        is_partial = self.counts[:, :-1] < np.maximum(self.counts[:, -1:], 1)
        self.low[is_partial], self.high[is_partial] = -np.inf, np.inf
        self.is_held = self.counts[:, :-1] > 0

    def batches(self, num_queries: int) -> list[slice]:
        """Split the queries into one or more batches, sized to bound the work even if each query visits every cell."""
        size = min(
            max(_VISITS_PER_BATCH // np.count_nonzero(self.column < 0), 1),
            _QUERY_BATCH_SIZE,
        )
        return [
            slice(start, start + size) for start in range(0, max(num_queries, 1), size)
        ]

    def visits(
        self,
        queries: np.ndarray,
        required_cols: np.ndarray,
        k: int,
        radius: np.ndarray | None = None,
        one_home: bool = False,
    ) -> Visits:
        """Return query row indices, the cells to search for them, and whether each is a *home* cell of the query.

        Home cells are the nearest cells that together contain at least ``k`` donors. Without ``radius``, only home
        cells are returned; with it, every cell that may contain a donor within the radius is returned. By default, home
        cells come from both the missing and the non-missing branches of a split. With ``one_home``, only the more
        compact branch is used, provided it has at least ``k`` donors.
        """
        return tuple(
            map(
                np.concatenate,
                zip(
                    *self.visits_in_pieces(queries, required_cols, k, radius, one_home)
                ),
            )
        )

    def visits_in_pieces(
        self,
        queries: np.ndarray,
        required_cols: np.ndarray,
        k: int,
        radius: np.ndarray | None,
        one_home: bool = False,
    ) -> Iterator[Visits]:
        """Yield the result of ``visits`` in one or more bounded chunks, never splitting a query across chunks."""
        rows = np.arange(len(queries))
        stack = [(rows, np.zeros_like(rows), np.ones(len(rows), dtype=bool))]
        while stack:
            rows, nodes, _ = chunk = stack.pop()
            is_internal = self.column[nodes] >= 0
            if not is_internal.any():
                yield chunk
            elif len(rows) > _VISITS_PER_STEP and rows.min() < rows.max():
                in_first_half = rows <= (rows.min() + rows.max()) // 2
                stack += [
                    tuple(arr[mask] for arr in chunk)
                    for mask in (~in_first_half, in_first_half)
                ]
            else:
                expanded = self._step_down(
                    queries,
                    required_cols,
                    k,
                    radius,
                    one_home,
                    tuple(arr[is_internal] for arr in chunk),
                )
                stack.append(
                    tuple(
                        np.append(arr[~is_internal], new)
                        for arr, new in zip(chunk, expanded)
                    )
                )

    def _step_down(
        self,
        queries: np.ndarray,
        required_cols: np.ndarray,
        k: int,
        radius: np.ndarray | None,
        one_home: bool,
        visits: Visits,
    ) -> Visits:
        """Expand visits to internal nodes into visits to the children that need to be searched."""
        rows, nodes, is_home = visits
        children = self.first_child[nodes, None] + np.arange(3)
        counts = self.counts[children, required_cols[rows, None]]
        bounds = np.full(children.shape, np.inf)
        bounds[counts > 0] = self._least_distance(
            queries.take(rows[counts.nonzero()[0]], axis=0), children[counts > 0]
        )
        near_side = bounds[:, :_MISSING].argmin(axis=1)[:, None]
        has_too_few = np.take_along_axis(counts, near_side, axis=1) < k
        is_home_branch = np.arange(3) != 1 - near_side
        if one_home:
            use_missing = (
                self._prefers_missing[nodes]
                & (counts[:, _MISSING] >= k)
                & (bounds[:, _MISSING] < np.inf)
            )
            is_home_branch = np.arange(3) == np.where(
                use_missing[:, None], _MISSING, near_side
            )
        is_home = is_home[:, None] & (is_home_branch | has_too_few)
        should_visit = np.isfinite(bounds) & (
            is_home if radius is None else bounds <= radius[rows, None]
        )
        return (
            rows[np.nonzero(should_visit)[0]],
            children[should_visit],
            is_home[should_visit],
        )

    def closest_visits(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return indices into ``rows`` and ``nodes`` for each query's ``limit`` lowest-bound visits."""
        order = np.lexsort((nodes, self._least_distance(queries[rows], nodes), rows))
        return order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < limit
        ]

    def _least_distance(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to the donors in its node.

        The numerator sums only the coordinates present in all donors; the denominator counts those present in any.
        """
        gaps = self.low.take(nodes, axis=0)
        upper = self.high.take(nodes, axis=0)
        np.maximum(
            np.subtract(gaps, queries, out=gaps),
            np.subtract(queries, upper, out=upper),
            out=gaps,
        )
        total = np.square(np.fmax(gaps, 0, out=gaps), out=gaps).sum(axis=-1)
        num_shared = np.einsum(
            "...c,...c",
            self.is_held.take(nodes, axis=0),
            ~np.isnan(queries),
            dtype=np.int32,
        )
        return np.where(
            num_shared > 0,
            (1 - _ROUNDING_TOLERANCE) * total / np.maximum(num_shared, 1),
            np.inf,
        )


class _Leaf:
    """A block of donors, stored so that one matrix product gives their sums of squared differences to many queries."""

    def __init__(
        self, rows: np.ndarray, points: np.ndarray, usable: np.ndarray
    ) -> None:
        self.rows = rows
        self._held = _presence_mask(points).T.copy()
        self._columns = np.flatnonzero(usable & self._held[:-1].any(axis=1))
        self._points = points.take(self._columns, axis=1)
        low, high = (
            np.nan_to_num(ufunc.reduce(self._points), posinf=0, neginf=0)
            for ufunc in (np.fmin, np.fmax)
        )
        self._centre = low / 2 + high / 2
        offsets = np.nan_to_num(self._points - self._centre).T
        self._factors = np.vstack(
            [self._held[self._columns], -2 * offsets, offsets * offsets]
        )
        self._single_factors = self._factors.clip(-_SINGLE_MAX, _SINGLE_MAX).astype(
            np.float32
        )
        self._largest = np.square(offsets).max(axis=1)

    def scan(
        self, queries: np.ndarray, required_cols: np.ndarray, radius: np.ndarray, k: int
    ) -> Matches:
        """Prefilter pairs with a matrix product, allowing for rounding error, then compute exact candidate distances.

        A ``radius`` that admits too many candidates is tightened in place, to one that still covers ``k`` leaf donors.
        """
        queries = queries.take(self._columns, axis=1)
        offsets = queries - self._centre
        is_present = ~np.isnan(offsets)
        offsets[~is_present] = 0
        factors = np.concatenate([offsets * offsets, offsets, is_present], axis=1)
        scale = np.einsum("qc,qc->q", offsets, offsets) + is_present @ self._largest
        error = _ROUNDING_TOLERANCE * scale
        # No distance exceeds twice the scale, so a larger radius filters nothing out.
        is_loose = radius >= 2 * scale
        tight = np.flatnonzero(~is_loose)
        query, donor = self._within(
            factors[tight], radius[tight] + 3 * error[tight], scale[tight]
        )
        query = tight[query]
        is_candidate = self._held[required_cols[query], donor]
        is_loose |= (
            np.bincount(query[is_candidate], minlength=len(queries))
            > _CANDIDATES_PER_NEIGHBOR * k
        )
        is_candidate &= ~is_loose[query]
        query = query[is_candidate]
        donor = donor[is_candidate]
        if len(loose := np.flatnonzero(is_loose)):
            loose_query, loose_donor, radius[loose] = self._closest(
                factors[loose], required_cols[loose], radius[loose], error[loose], k
            )
            query = np.append(query, loose[loose_query])
            donor = np.append(donor, loose_donor)
        squared_diffs = np.square(
            queries.take(query, axis=0) - self._points.take(donor, axis=0)
        ).T.copy()
        # Sum one coordinate at a time so that near-ties round the same way as in the explicit distance formula.
        distance = sum(np.fmax(squared_diffs, 0)) / (~np.isnan(squared_diffs)).sum(
            axis=0
        )
        in_radius = distance <= radius[query]
        matches = query[in_radius], donor[in_radius], distance[in_radius]
        # Any number of donors can tie, so truncate to the top k to keep matches from accumulating across leaves.
        return (
            _top_k_matches(matches, k)
            if np.count_nonzero(in_radius) > 2 * k * len(queries)
            else matches
        )

    def _within(
        self, factors: np.ndarray, limit: np.ndarray, scale: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs closer than ``limit``, whose sum is negative after subtracting it per shared coordinate."""
        width = len(self._centre)
        slack = (3 * width + 2) * np.finfo(np.float32).eps * (2 * scale + width * limit)
        use_float32 = (
            (slack < _SINGLE_SLACK * limit)
            & (scale > _SINGLE_MIN)
            & (scale < _SINGLE_MAX)
        )
        factors[:, :width] -= (
            np.where(use_float32, limit + slack, limit)[:, None] * factors[:, -width:]
        )
        is_within = np.empty((len(factors), len(self.rows)), dtype=bool)
        is_within[use_float32] = (
            factors[use_float32].astype(np.float32) @ self._single_factors < 0
        )
        is_within[~use_float32] = factors[~use_float32] @ self._factors < 0
        return np.divmod(np.flatnonzero(is_within), len(self.rows))

    def _closest(
        self,
        factors: np.ndarray,
        required_cols: np.ndarray,
        radius: np.ndarray,
        error: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Use approximate distances to find each query's ``k``-nearest candidate pairs and a tightened radius."""
        estimate = np.abs(factors @ self._factors)
        with np.errstate(divide="ignore", invalid="ignore"):
            estimate /= (
                factors[:, -len(self._centre) :]
                @ self._factors[: len(self._centre)]
                * self._held[required_cols]
            )
        limit = np.minimum(radius, np.finfo(float).max)
        if len(self.rows) > k:
            limit = np.fmin(limit, _kth_smallest_upper_bound(estimate, k) + error)
        return (
            *np.divmod(
                np.flatnonzero(estimate <= (limit + error)[:, None]), len(self.rows)
            ),
            limit,
        )


def find_nearest_in_tile(
    queries: np.ndarray,
    required_cols: np.ndarray,
    radius: np.ndarray,
    donors: np.ndarray,
    k: int,
) -> Matches:
    """Return each query's ``k`` nearest donors within its radius, breaking ties by the lowest row index."""
    tree, leaves = _build_index(donors, ~np.isnan(queries).all(axis=0), k)
    results = []
    for batch in tree.batches(len(queries)):
        query, donor, distance = _search_tree(
            tree, leaves, queries[batch], required_cols[batch], radius[batch].copy(), k
        )
        results.append((batch.start + query, donor, distance))
    return tuple(map(np.concatenate, zip(*results)))


def _build_index(
    donors: np.ndarray, usable: np.ndarray, k: int
) -> tuple[CellTree, dict[int, _Leaf]]:
    """Build a tree over the donors and return it with its leaves, keyed by node index."""
    tree = CellTree(donors, usable, _LEAF_ROWS, is_rough=True)
    leaves = dict(_group_indices(tree.locate(donors)))
    for leaf, rows in leaves.items():
        if len(rows) > _LEAF_ROWS:
            # Unsplittable donors differ to the queries only by missing-value pattern, so keep the first k of each.
            _, patterns = np.unique(np.isnan(donors[rows]), axis=0, return_inverse=True)
            leaves[leaf] = np.sort(
                np.concatenate(
                    [rows[indices[:k]] for _, indices in _group_indices(patterns)]
                )
            )
    leaf_points = [donors[rows] for rows in leaves.values()]
    leaf_stats = [
        (np.fmin.reduce(pts), np.fmax.reduce(pts), _presence_mask(pts).sum(axis=0))
        for pts in leaf_points
    ]
    tree.set_contents(np.array(list(leaves)), *map(np.array, zip(*leaf_stats)))
    return tree, {
        leaf: _Leaf(rows, points, usable)
        for (leaf, rows), points in zip(leaves.items(), leaf_points)
    }


def _search_tree(
    tree: CellTree,
    leaves: dict[int, _Leaf],
    queries: np.ndarray,
    required_cols: np.ndarray,
    radius: np.ndarray,
    k: int,
) -> Matches:
    """Search the home leaves first to tighten ``radius`` in place, then the remaining leaves within it."""
    results = [EMPTY_MATCHES]

    def scan_leaves(query_ids: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf, visits in _group_indices(leaf_ids):
            donor_ids = leaves[leaf].rows
            for rows in np.array_split(
                query_ids[visits],
                min(len(visits), 1 + len(visits) * len(donor_ids) // _SCAN_PAIRS),
            ):
                batch_radius = radius[rows]
                query, donor, distance = leaves[leaf].scan(
                    queries.take(rows, axis=0), required_cols[rows], batch_radius, k
                )
                radius[rows] = batch_radius
                results.append((rows[query], donor_ids[donor], distance))

    is_bounded = radius < np.inf
    unbounded = np.flatnonzero(~is_bounded)
    query_ids, leaf_ids, _ = tree.visits(
        queries[unbounded], required_cols[unbounded], k, one_home=True
    )
    scan_leaves(unbounded[query_ids], leaf_ids)
    query_ids, leaf_ids, is_home = tree.visits(
        queries, required_cols, k, radius, one_home=True
    )
    for mask in (is_home & is_bounded[query_ids], ~is_home):
        scan_leaves(query_ids[mask], leaf_ids[mask])
    query, _, distance = matches = tuple(map(np.concatenate, zip(*results)))
    in_radius = distance <= radius[query]
    return _top_k_matches(tuple(values[in_radius] for values in matches), k)


def _top_k_matches(matches: Matches, k: int) -> Matches:
    """Return the ``k`` nearest matches for each query."""
    query, donor, distance = matches
    # Downcast the indices because NumPy sorts small integer types in linear time.
    query, donor = (
        rows.astype(np.min_scalar_type(rows.max(initial=0))) for rows in (query, donor)
    )
    order = np.lexsort((donor, distance, query))
    in_top_k = np.ones(len(order), dtype=bool)
    in_top_k[k:] = query[order[k:]] != query[order[:-k]]
    return tuple(values[order[in_top_k]] for values in matches)


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a usually tight upper bound on each row's ``k``-th smallest value: its ``k``-th smallest group minimum."""
    num_groups = min(_GROUPS_PER_NEIGHBOR * k, values.shape[1])
    group_size, remainder = divmod(values.shape[1], num_groups)
    minima = np.fmin.reduce(
        values[:, remainder:].reshape(len(values), group_size, num_groups), axis=1
    )
    np.fmin(minima[:, :remainder], values[:, :remainder], out=minima[:, :remainder])
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def _presence_mask(points: np.ndarray) -> np.ndarray:
    """Return a mask of non-missing coordinates, with a trailing all-True column that ``NO_REQUIRED_COLUMN`` selects."""
    return np.column_stack([~np.isnan(points), np.ones(len(points), dtype=bool)])


def _coordinate_stddevs(points: np.ndarray) -> np.ndarray:
    """Return the standard deviation of each coordinate, which is exactly 0 if its values are all equal or missing."""
    offsets = points - np.fmin.reduce(points, initial=np.inf)
    counts = np.maximum((~np.isnan(points)).sum(axis=0), 1)
    return np.sqrt(
        np.nansum(np.square(offsets - np.nansum(offsets, axis=0) / counts), axis=0)
        / counts
    )


def _split_sides(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    return np.where(
        np.isnan(values), _MISSING, np.where(values > threshold, _HIGH, _LOW)
    )


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
