import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tabulark.llm import jobs, sql
from tabulark.llm.components import connected_components
from tabulark.llm.jaccard_join import (
    IncidenceMatrix,
    jaccard_duplicates,
    jaccard_groups,
)
from tabulark.llm.sparse_product import count_intersections
from tabulark.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm.brute_force import deduplicate_by_id, degrees_and_components, tokenize


def brute_force_components(texts, n, threshold):
    words = {
        doc_id: tokenize((text or "").encode().lower().decode())
        for doc_id, text in texts.items()
    }
    shingles = {
        i: {tuple(w[pos : pos + n]) for pos in range(max(len(w) - n + 1, bool(w)))}
        for i, w in words.items()
    }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        i: (len(shingles[i]), *stats)
        for i, stats in degrees_and_components(shingles, edges).items()
    }


def collect_components(df):
    return {
        row.doc_id: (row.n_shingles, row.n_links, row.component_id)
        for row in df.collect()
    }


def drop_link_counts(expected):
    return sorted(
        (doc_id, n_shingles, component_id)
        for doc_id, (n_shingles, _, component_id) in expected.items()
    )


def test_count_intersections_handles_dense_and_sparse_columns():
    rng = random.Random(0)
    sides = [
        [
            {*rng.sample(range(5), 3), *rng.sample(range(900), i % 9)}
            for i in range(count)
        ]
        for count in (150, 90)
    ]
    arrays = [
        np.array(values)
        for sets in sides
        for values in ([key for keys in sets for key in keys], [*map(len, sets)])
    ]
    assert count_intersections(*arrays).tolist() == [
        [len(left & right) for right in sides[1]] for left in sides[0]
    ]


@pytest.mark.parametrize(
    ("n", "threshold", "block_entries"), [(5, "0.8", 1 << 19), (2, "0.6", 700)]
)
def test_links_and_groups_match_brute_force(documents, n, threshold, block_entries):
    rng = random.Random(n)

    def make_near_duplicate(words, n_edits):
        words = list(words[rng.randint(0, 3) :])
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"e{rng.randrange(4)}"
        return " ".join(words)

    base_docs = [
        [f"w{rng.randrange(300)}" for _ in range(rng.randint(30, 90))]
        for _ in range(12)
    ]
    rows = [
        (
            i,
            make_near_duplicate(
                base_docs[0] if i % 3 == 0 else rng.choice(base_docs),
                rng.randint(0, 12 // n),
            ),
        )
        for i in range(-9, 240)
    ]
    rows += [
        (300 + i, " ".join(f"chain{j}" for j in range(3 * i, 3 * i + 40)))
        for i in range(12)
    ]
    rows += [(i, "Exact\tCOPY \n of a text") for i in range(400, 440)] + [
        (440, "exact copy of a text")
    ]
    rows += enumerate(
        [
            None,
            None,
            "",
            " \n",
            "one",
            "ONE",
            "É",
            "é",
            "a a a a a a a",
            "a a a a a a a a a",
        ],
        500,
    )
    rows += [
        (None, "one"),
        rows[0],
        (600, "a b c d e f g h"),
        (601, "a b c d e f g h i"),
    ]
    rows += [(700 + i, " ".join(map(str, range(i * 500, 40_000)))) for i in range(2)]
    args = (documents(rows), n, float(threshold), block_entries)
    expected = brute_force_components(deduplicate_by_id(rows), n, Fraction(threshold))
    assert collect_components(jaccard_duplicates(*args)) == expected
    assert sorted(jaccard_groups(*args).collect()) == drop_link_counts(expected)


def test_groups_include_links_between_distant_blocks(documents):
    # Each row is its own block, and the small vocabulary puts many dissimilar rows between linked pairs.
    rng = random.Random(1)
    rows = [
        (i, " ".join(f"w{j}" for j in rng.sample(range(18), 10))) for i in range(120)
    ]
    docs = documents(rows)
    expected = drop_link_counts(
        brute_force_components(deduplicate_by_id(rows), 1, Fraction("0.8"))
    )
    matrix = IncidenceMatrix.build(docs, 1, 0.8, 10)
    first_pass_count = connected_components(
        matrix.multiply(matrix.neighbouring_tiles())
    ).count()
    assert first_pass_count < sum(
        doc_id != component_id for doc_id, _, component_id in expected
    )
    assert sorted(jaccard_groups(docs, 1, 0.8, 10).collect()) == expected


def test_large_near_duplicate_group_needs_few_tiles_per_row(documents):
    words = [f"w{j}" for j in range(200)]
    rows = [
        (i, " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]]))
        for i in range(1000)
    ]
    matrix = IncidenceMatrix.build(documents(rows), 5, 0.8, 2000)
    tiles = matrix.neighbouring_tiles()
    roots = connected_components(matrix.multiply(tiles))
    assert sorted(roots.select("node", "root").collect()) == [
        (i, 0) for i in range(1, 1000)
    ]
    assert tiles.count() <= 4 * len(rows) and matrix.tiles_between(roots).isEmpty()
    assert matrix.all_tiles().count() > 90 * len(rows)


@pytest.mark.parametrize("operator", [jaccard_duplicates, jaccard_groups])
def test_empty_input_returns_no_rows(documents, operator):
    assert operator(documents([])).collect() == []


def test_link_counts_match_sql(spark, small_data):
    result_df = jaccard_duplicates(
        read_table(spark, small_data, "documents"), n=4, threshold=0.85
    )
    assert_matches_sql(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links"),
        sql.SHINGLE_LINKS,
        small_data,
    )


def test_shingle_groups_job_matches_sql(spark, small_data):
    assert_matches_sql(
        jobs.shingle_groups(spark, small_data), sql.SHINGLE_GROUPS, small_data
    )
