import math

import numpy as np
import pytest

from tabulark.llm import jobs
from tabulark.llm.embedding_dedup import find_embedding_duplicates
from tabulark.llm.quantizer import ProductQuantizer, normalize_rows
from tests.llm.brute_force import degrees_and_components, read_rows


def brute_force_components(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (ids[a], ids[b])
        for a, b in zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)))
    ]
    return degrees_and_components(ids, edges)


def collect_components(df):
    return {row.vec_id: (row.n_links, row.component_id) for row in df.collect()}


def test_approximate_distances_are_within_quantization_error():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((2000, 16)))
    quantizer = ProductQuantizer.fit(vectors, lists=5, subspaces=4)
    members = vectors[quantizer.probes(vectors, 1)[:, 0] == 3]
    codes, errors = quantizer.encode(members, np.full(len(members), 3))
    approx_distances = np.sqrt(
        quantizer.squared_distances(codes, vectors[:50], 3).clip(0)
    )
    assert (
        np.abs(
            approx_distances - np.linalg.norm(members[:, None] - vectors[:50], axis=2)
        )
        <= errors[:, None] + 1e-3
    ).all()
    assert errors.mean() < 0.35


def test_high_recall_and_no_false_positives_near_threshold(embeddings):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((1500, 64))
    vectors = np.vstack(
        [originals, 3 * (originals + 0.33 * rng.standard_normal(originals.shape))]
    )
    expected = brute_force_components(range(3000), vectors)
    actual = collect_components(
        find_embedding_duplicates(embeddings(enumerate(vectors.tolist())))
    )
    assert 1000 < sum(degree for degree, _ in expected.values()) < 2500
    assert all(actual[i] in (expected[i], (0, i)) for i in expected)
    assert sum(degree for degree, _ in actual.values()) >= 0.98 * sum(
        degree for degree, _ in expected.values()
    )


def test_large_groups_are_tiled_and_invalid_vectors_are_unmatched(embeddings):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 13))
    vectors[:200] = vectors[0] + 0.2 * vectors[200:400]
    vectors[200:350], vectors[350], vectors[351, 5:] = (
        vectors[7],
        1e-3 * vectors[599],
        0,
    )
    vectors[352] = vectors[351]
    rows = [*enumerate(vectors.tolist())]
    rows[352] = (352, (1e200 * vectors[351, :5]).tolist())
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 13,
        [0.0] * 13,
        [1.0, None],
        [math.nan] * 13,
        [math.nan] * 13,
        [math.inf, 1.0],
    ]
    rows += [
        *enumerate(invalid_vectors, 600),
        (None, rows[0][1]),
        rows[500],
        (501, None),
    ]
    actual = collect_components(
        find_embedding_duplicates(embeddings(rows), recall=1, tile_rows=60)
    )
    assert actual == brute_force_components(range(600), vectors) | {
        i: (0, i) for i in range(600, 609)
    }


@pytest.mark.parametrize(
    ("rows", "expected"), [([], {}), ([(4, [1.0]), (2, [1.0])], {2: (1, 2), 4: (1, 2)})]
)
def test_handles_inputs_too_small_to_quantize(embeddings, rows, expected):
    assert collect_components(find_embedding_duplicates(embeddings(rows))) == expected


def test_job_matches_brute_force(spark, small_data):
    ids, vectors = zip(*read_rows(small_data, "embeddings", "vec_id", "embedding"))
    actual = {
        row[0]: row[1:] for row in jobs.embedding_groups(spark, small_data).collect()
    }
    assert actual == {
        i: (degree, root, i == root)
        for i, (degree, root) in brute_force_components(ids, np.array(vectors)).items()
    }
