import tracemalloc

import numpy as np
import pyarrow as pa

from tabulark.operators import cell_index
from tabulark.operators.cells import NO_REQUIRED_COLUMN, CellTree


def make_single_donor_cell_tree(num_cells: int, num_dims: int) -> CellTree:
    donors = np.random.default_rng(0).random((num_cells, num_dims))
    tree = CellTree(donors, np.ones(num_dims, dtype=bool), 1)
    tree.set_contents(
        tree.locate(donors),
        donors,
        donors,
        np.ones((num_cells, num_dims + 1), dtype=int),
    )
    return tree


def make_unbounded_queries(num_queries: int, num_dims: int) -> pa.Table:
    query = {
        "point": [0.5] * num_dims,
        "need": NO_REQUIRED_COLUMN,
        "radius": np.inf,
        "is_home": True,
        "cell": 0,
    }
    return pa.Table.from_pylist([query] * num_queries)


def test_routing_wide_queries_to_all_cells_has_bounded_peak_memory():
    tree = make_single_donor_cell_tree(64, 13)
    queries = make_unbounded_queries(2_000, 13)
    next(cell_index._route_queries(1, 1.0, None, tree, queries[:1]))
    tracemalloc.start()
    try:
        routed_row_count = sum(
            map(len, cell_index._route_queries(1, 1.0, None, tree, queries))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert routed_row_count == 128_000 and peak_bytes < 8 << 20


def test_single_cell_queries_are_routed_in_one_batch_regardless_of_cell_count():
    batches = cell_index._route_queries(
        1,
        None,
        None,
        make_single_donor_cell_tree(1_024, 1),
        make_unbounded_queries(2_000, 1),
    )
    assert list(map(len, batches)) == [2_000]
