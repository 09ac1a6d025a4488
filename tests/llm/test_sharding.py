import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from tabulark.llm import jobs
from tabulark.llm.balanced_tree import height, insert, pop_ceiling
from tabulark.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)
from tests.llm.brute_force import read_rows

histograms = st.dictionaries(st.integers(1, 60), st.integers(1, 9)).map(
    lambda counts: list(counts.items())
)


def shard_by_text(docs, **kwargs):
    return assign_shards(docs, col("text"), length("text"), col("doc_id"), **kwargs)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_tree_stays_balanced_and_pops_ceiling_keys():
    tree = None
    for key in range(0, 2000, 2):
        tree = insert(tree, (key,))
    for expected in range(502, 1900, 2):
        key, tree = pop_ceiling(tree, (501,))
        assert key == (expected,)
    assert height(tree) <= 1.45 * math.log2(303)
    assert pop_ceiling(tree, (1999,))[0] is None


@settings(deadline=None)
@given(histograms, st.integers(1, 150))
def test_batched_best_fit_matches_sequential_reference(histogram, capacity):
    free_space, expected = [], []
    for size in sorted(Counter(dict(histogram)).elements(), reverse=True):
        _, shard = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        expected.append((size, shard))
    placements = best_fit_decreasing(histogram, capacity)
    assert [
        (p.size, p.shard) for p in placements for _ in range(p.first, p.end)
    ] == expected


@settings(deadline=None)
@given(histograms, st.integers(1, 20))
def test_min_capacity_fits_within_shard_count(histogram, n_shards):
    assert all(
        p.shard < n_shards
        for p in best_fit_decreasing(histogram, find_min_capacity(histogram, n_shards))
    )


def test_preserves_edge_case_rows_and_isolates_oversized_groups(
    documents, many_partitions
):
    rows = [(i, "copy " * 20) for i in range(300)] + [
        (i, f"{i} " * (i % 13)) for i in range(300, 900)
    ]
    rows += [
        (None, "no id"),
        (900, None),
        (901, None),
        (902, "twice"),
        (902, "twice"),
        (903, "x" * 1_000_000),
    ]
    docs = documents(rows).withColumn("shard", lit("old"))
    actual = shard_by_text(docs, shards=6).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {row["group"] for row in actual} == {"group"}
    assert len({(row.text, row.shard) for row in actual}) == len(
        {text for _, text in rows}
    )
    assert_contiguous_slots(actual)
    shard_sizes = [
        sum(len(row.text or "") for row in actual if row.shard == shard)
        for shard in range(6)
    ]
    assert (
        shard_sizes[:2] == [1_000_000, 30_000]
        and max(shard_sizes[2:]) - min(shard_sizes[2:]) <= 16
    )


def test_fixed_capacity_shards_are_written_in_slot_order(documents, tmp_path):
    write_shards(
        shard_by_text(documents((i, "x" * (1 + i)) for i in range(19)), capacity=20),
        str(tmp_path / "shards"),
    )
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(files) == 10
    assert all(
        sum(map(len, file["text"])) <= 20 and file["slot"] == sorted(file["slot"])
        for file in files
    )


def test_handles_empty_input_and_rejects_conflicting_limits(documents):
    assert shard_by_text(documents([]), shards=4).collect() == []
    with pytest.raises(ValueError):
        shard_by_text(documents([]), shards=4, capacity=10)


def test_balanced_shards_job_produces_sixteen_nearly_equal_shards(spark, small_data):
    rows = jobs.balanced_shards(spark, small_data).collect()
    texts = {
        i: (text or "").encode()
        for i, text in read_rows(small_data, "documents", "doc_id", "text")
    }
    expected = {
        i: (len(text) + 1, zlib.crc32(text), "bytes", None) for i, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
