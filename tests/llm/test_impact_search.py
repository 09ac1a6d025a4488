import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm import jobs, sql
from tabulark.llm.impact_search import IndexBlock, build_index, quantize, search
from tests.compare import assert_matches_sql
from tests.llm.brute_force import deduplicate_by_id


def best(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], vector))
            for i, vector in vectors.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        hits += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return sorted(hits)


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 80),
    st.integers(0, 9),
    st.sampled_from([1, 3, 100, 10**8]),
    st.integers(1, 6),
)
def test_block_search_matches_brute_force(seed, num_vectors, dim, scale, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-scale, scale + 1, (num_vectors, dim)) >> rng.integers(
        0, 4, (num_vectors, 1)
    )
    ids = rng.permutation(num_vectors)
    hits, _ = IndexBlock.build(ids, vectors).search(ids[:5], vectors[:5], k)
    expected = best(dict(zip(ids.tolist(), vectors.tolist())), ids[:5].tolist(), k)
    assert sorted(zip(*hits.to_pydict().values())) == sorted(
        (q, i, score) for q, _, i, score in expected
    )


def test_early_termination_skips_low_impact_postings():
    vectors = (np.random.default_rng(0).standard_normal((3000, 32)) ** 3 * 20).astype(
        np.int64
    )
    ids = np.arange(3000)
    block = IndexBlock.build(ids, vectors)
    assert (np.diff(np.abs(block.impacts)) <= 0).all()
    hits, postings_read = block.search(ids[:8], vectors[:8], 5)
    assert postings_read < len(block.postings) / 2
    assert hits["vec_id"].to_pylist() == [
        hit[2] for hit in best(dict(enumerate(vectors.tolist())), range(8), 5)
    ]


def test_search_across_blocks_and_batches_matches_brute_force_on_edge_cases(embeddings):
    rng = np.random.default_rng(1)
    rows = [
        (i, [0.5, -0.25, 1.0] if i % 3 == 0 else rng.standard_normal(3).tolist())
        for i in range(-20, 280)
    ]
    rows += [
        (300, [0.0, 0.0, 0.0]),
        (310, [2.0]),
        (311, []),
        (320, [1.0] * 9),
        (5, [9.0, 9.0, 9.0]),
        rows[0],
        (None, [1.0]),
    ]
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (421, [-math.inf, 1.0]),
    ]
    vectors = quantize(embeddings(rows + invalid_rows), 64)
    actual = search(
        build_index(vectors, block_size=70),
        vectors.filter("vec_id % 10 = 0"),
        7,
        batch_size=12,
    )
    quantized = {
        i: [math.floor(64 * x) for x in vector]
        for i, vector in deduplicate_by_id(rows).items()
    }
    assert sorted(map(tuple, actual.collect())) == best(
        quantized, [i for i in quantized if i % 10 == 0], 7
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(embeddings, rows):
    vectors = quantize(embeddings(rows), 64)
    assert search(build_index(vectors), vectors, 3).collect() == []


def test_job_matches_sql(spark, small_data):
    assert_matches_sql(
        jobs.top_inner_products(spark, small_data), sql.TOP_INNER_PRODUCTS, small_data
    )
