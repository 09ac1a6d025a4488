import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm.arrays import iter_chunks
from tabulark.llm.components import connected_components, summarize_edges
from tabulark.llm.frames import deduplicate_by_id, with_cumulative_offset
from tabulark.llm.words import WordSpans
from tests.llm.brute_force import degrees_and_components, tokenize


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("ab\0é \n\x0b\xa0", max_size=120)
        | st.text("ab", min_size=45),
        min_size=1,
    )
)
def test_word_spans_match_regex_and_fingerprints_map_one_to_one(texts):
    spans = WordSpans.split(pa.array(["cut off", *texts], pa.string())[1:])
    words = spans.strings(np.arange(len(spans.starts)))
    assert [
        words[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])
    ] == [tokenize(text) for text in texts]
    fingerprints = spans.fingerprints().tolist()
    assert (
        len(set(fingerprints)) == len(set(words)) == len(set(zip(fingerprints, words)))
    )


def test_iter_chunks_preserves_rows_and_bounds_byte_size():
    texts = ["x" * size for size in (3, 40, 0, 5, 5, 5, 5, 1)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", 10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 10 for chunk in chunks)


def test_deduplicate_by_id_keeps_one_row_per_id(documents):
    docs = documents([(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")])
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_cumulative_offsets_span_range_partitions_for_skewed_key(
    table, many_partitions
):
    rows = [("hot" if i % 4 else [None, "a", "z"][i % 3], i, i % 5) for i in range(400)]
    totals, expected = {}, {}
    for key, number, weight in rows:
        expected[number], totals[key] = totals.get(key, 0), totals.get(key, 0) + weight
    actual = with_cumulative_offset(
        table("key string, number long, weight long", *rows),
        ["key"],
        ["number"],
        "weight",
    )
    assert {row.number: row.offset for row in actual.collect()} == expected


def test_connected_components_on_path_and_star_graphs(table):
    shuffled = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *[(i, i + 1) for i in range(100, 120)],
        *[(999, i) for i in range(200, 500)],
    ]
    expected = degrees_and_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table("node long, peer long", *edges, *edges[:5], (700, 700))
    ).collect()
    assert sorted((row.node, row.root) for row in actual) == sorted(
        (n, r) for n, (_, r) in expected.items() if n != r
    )


@settings(deadline=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 14), st.integers(0, 14)).filter(
            lambda pair: pair[0] < pair[1]
        )
    )
)
def test_summarize_edges_preserves_degrees_and_connectivity(edges):
    left, right = np.array(sorted(edges), np.int64).reshape(-1, 2).T
    summary = summarize_edges(np.arange(15), np.full(15, 2), left, right).to_pylist()
    expected = degrees_and_components(range(15), edges)
    assert {row["node"]: (row["links"] / 2, row["peer"]) for row in summary} == {
        n: v for n, v in expected.items() if v[0]
    }
