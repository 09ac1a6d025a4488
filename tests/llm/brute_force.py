"""Pure-Python reference implementations shared across tests."""

import re

import pyarrow.parquet as pq


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_by_id(rows):
    """Map each non-null ID to its maximum value, treating null as the smallest."""
    rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[1] is not None, row[1]),
    )
    return {row[0]: row[1] for row in rows}


def degrees_and_components(ids, edges):
    """Map each node ID to its degree and the smallest ID in its connected component."""
    degrees = dict.fromkeys(ids, 0)
    labels = {node: node for node in ids}
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: (degrees[node], labels[node]) for node in ids}


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
