from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabulark.llm import jobs
from tabulark.llm.mixing import (
    SlotPlan,
    compute_capped_targets,
    mix,
    build_mixed_documents,
    permute,
    compute_source_sizes,
    count_words,
)
from tests.llm.brute_force import read_rows, tokenize

ROWS = [
    (
        i,
        " \n".join(f"w{i}.{n}" for n in range(i % 23)),
        ["hot", "hot", None, "é", "Z"][i % 5],
    )
    for i in range(200)
]
ROWS += [
    (200, None, "Z"),
    (201, "", "empty"),
    (None, "no id", "Z"),
    ROWS[7],
    (202, " ".join(map(str, range(30_000))), "hot"),
]
TARGETS = {"hot": 5000.4, None: 700, "é": 0, "Z": 300, "empty": 0}


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_permute_is_bijective_and_depends_on_key(count):
    permutations = [
        permute(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(count))
    assert count < 16 or list(range(count)) != permutations[0] != permutations[1]


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 35, "c": 500, None: 0}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 70,
        "c": 210,
        None: 0,
    }


def test_shards_have_multinomial_variance_and_meet_quotas_across_tasks():
    plan = SlotPlan(
        np.array([90_005, 20_000]), np.array([150_000, 30_001]), 10, 100, seed=1
    )
    slots = pa.Table.from_batches(
        plan.slot_batches([pa.record_batch({"id": [128, 0, 64]})])
    ).to_pandas()
    assert slots.groupby("number").filled.sum().tolist() == [150_000, 30_001]
    assert (
        not slots.duplicated(["number", "epoch", "block"]).any()
        and not slots.duplicated(["shard", "slot"]).any()
    )
    assert set(slots.groupby("shard").size()) <= {98, 99, 100}
    assert slots.groupby("shard").number.sum().var() == pytest.approx(
        100 * 5 / 36, rel=0.35
    )


def test_pieces_fill_slots_contiguously_and_meet_targets(documents, many_partitions):
    doc_sizes = count_words(documents(ROWS))
    assert list(compute_source_sizes(doc_sizes)) == ["Z", "empty", "hot", "é", None]
    pieces = mix(doc_sizes, TARGETS, block_size=16, shard_slots=10).collect()
    assert sorted(
        mix(doc_sizes.repartition(3), TARGETS, block_size=16, shard_slots=10).collect()
    ) == sorted(pieces)

    sample_counts = Counter(
        (row.source, row.doc_id, row.start + n)
        for row in pieces
        for n in range(row.length)
    )
    assert Counter(source for source, _, _ in sample_counts.elements()) == {
        "hot": 5000,
        None: 700,
        "Z": 300,
    }
    assert (
        sum(source is None for source, _, _ in sample_counts)
        == compute_source_sizes(doc_sizes)[None]
    )
    assert {(key[0], count) for key, count in sample_counts.items()} == {
        ("hot", 1),
        ("Z", 1),
        (None, 1),
        (None, 2),
    }
    slot_lengths = defaultdict(int)
    for row in sorted(pieces):
        assert row.offset == slot_lengths[row.shard, row.slot] <= 16 - row.length
        slot_lengths[row.shard, row.slot] += row.length


def test_mixed_documents_contain_exactly_the_sampled_words(documents):
    docs = documents(ROWS)
    doc_sizes = count_words(docs)
    pieces = mix(doc_sizes, TARGETS, block_size=16)
    words_by_id = {row[0]: tokenize(row[1]) for row in ROWS}
    mixed_df = build_mixed_documents(docs, doc_sizes, pieces)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        word
        for row in pieces.collect()
        for word in words_by_id[row.doc_id][row.start :][: row.length]
    )
    assert (
        Counter(word for row in mixed_df.collect() for word in tokenize(row.text))
        == expected
    )


def test_empty_input_returns_no_pieces(documents):
    assert mix(count_words(documents([])), {}).collect() == []


def test_source_mix_job_meets_all_targets(spark, small_data):
    rows = jobs.source_mix(spark, small_data).collect()
    input_rows = read_rows(small_data, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(tokenize(text)) for doc_id, text in input_rows
    }
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(target for _, _, target in sources) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    target_per_weight = max(
        target / (3, 1, 2)[n % 3] for n, (_, _, target) in enumerate(sources)
    )
    for n, (source, size, target) in enumerate(sources):
        assert size == sum(row.size for row in rows if row.source == source)
        assert target == pytest.approx(
            min(2 * size, target_per_weight * (3, 1, 2)[n % 3])
        )
        assert sum(row.taken for row in rows if row.source == source) == round(target)
