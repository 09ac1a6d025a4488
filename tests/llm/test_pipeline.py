"""Tests for the corpus pipeline. Texts built here are synthetic, with a nonsense word in place of a toxic term."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.brute_force import read_rows, tokenize


def random_text(seed, n_words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiklmnost", k=3)) for _ in range(n_words))


CLEAN_DOCS = [(i, random_text(i), [None, "a", "b"][i % 3]) for i in range(90)] + [
    (90, random_text(90, 30_000), "a")
]
BLANK_DOCS = [(91, None, "a"), (92, "", None), (93, "", None)]
TOXIC_DOCS = [
    (i, f"{random_text(i, 30)} zug {random_text(-i, 30)}", "a") for i in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, random_text(1), "b"),
    (201, random_text(2) + " more", "b"),
    (202, f"{random_text(3)}\n{random_text(202)}", "b"),
]
INVALID_ID_DOCS = [(None, random_text(300), "a"), CLEAN_DOCS[5]]


@pytest.fixture(scope="module")
def labelled(table, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[:80] + TOXIC_DOCS[:27]
    ]
    table("doc_id long, toxic int", *labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def apply(spark, documents, labelled):
    """Return a function that runs a stage on all test documents, including edge cases, and collects the output."""
    docs = documents(
        CLEAN_DOCS + BLANK_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + INVALID_ID_DOCS
    )
    docs = docs.withColumns(
        {"n_chars": length("text"), "repeats": lit(1), "others": lit(2), "a.b": lit(3)}
    )

    def run_stage(stage):
        result_df = stage(spark, docs, labelled)
        assert (
            stage is corpus_pipeline.pack_sequences or result_df.dtypes == docs.dtypes
        )
        return result_df.collect()

    return run_stage


def test_drop_toxic_removes_only_toxic_rows(apply):
    assert Counter(row[:3] for row in apply(corpus_pipeline.drop_toxic)) == Counter(
        CLEAN_DOCS + BLANK_DOCS + DUPLICATE_DOCS + INVALID_ID_DOCS
    )


def test_drop_repeated_lines_removes_duplicates_and_emptied_documents(apply):
    rows = apply(corpus_pipeline.drop_repeated_lines)
    assert Counter(row[:3] for row in rows) == Counter(
        [
            *CLEAN_DOCS,
            *BLANK_DOCS,
            *TOXIC_DOCS,
            DUPLICATE_DOCS[1],
            (202, random_text(202), "b"),
        ]
    )
    assert all(
        row.n_chars == len(row.text) and row.repeats == 1
        for row in rows
        if row.text is not None
    )


def test_drop_repeated_lines_keeps_only_first_occurrence_of_short_boilerplate(
    spark, documents, labelled
):
    rows = [(i, f"{random_text(i)}\nAll rights reserved.") for i in range(30)] + [
        (30, "All rights reserved.")
    ]
    actual = corpus_pipeline.drop_repeated_lines(
        spark, documents(rows), labelled
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        rows[0],
        *[(i, random_text(i)) for i in range(1, 30)],
    ]


def test_drop_near_duplicates_keeps_one_document_per_group(apply):
    rows = apply(corpus_pipeline.drop_near_duplicates)
    assert Counter(row[:3] for row in rows) == Counter(
        [*CLEAN_DOCS, *BLANK_DOCS, *TOXIC_DOCS, DUPLICATE_DOCS[2]]
    )


def test_mix_sources_upsamples_word_count_by_fifty_percent(apply):
    rows = apply(corpus_pipeline.mix_sources)
    total_words = sum(
        len(tokenize(row[1])) for row in CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS
    )
    assert sum(len(tokenize(row.text)) for row in rows) == pytest.approx(
        1.5 * total_words, abs=2
    )
    assert max(Counter(row.doc_id for row in rows).values()) == 2
    assert all(row.n_chars == len(row.text) > 0 for row in rows)


def test_pack_sequences_includes_every_row(apply):
    doc_counts = Counter(
        piece.doc_id
        for piece in apply(corpus_pipeline.pack_sequences)
        if piece.start == 0
    )
    assert doc_counts == Counter(
        row[0]
        for row in CLEAN_DOCS
        + BLANK_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + INVALID_ID_DOCS
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, documents, labelled, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](spark, documents([]), labelled).collect()
        == []
    )


def test_each_stage_consumes_previous_stage_output(spark, tiny_data, tmp_path):
    pieces = corpus_pipeline.run_pipeline(spark, tiny_data, str(tmp_path)).collect()
    (run_dir,) = tmp_path.iterdir()
    stage_ids = [
        pq.read_table(run_dir / name)["doc_id"].to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_ids = {doc_id for (doc_id,) in read_rows(tiny_data, "documents", "doc_id")}
    assert (
        input_ids
        >= set(stage_ids[0])
        > set(stage_ids[1])
        >= set(stage_ids[2])
        >= set(stage_ids[3])
    )
    assert len(stage_ids[2]) > 0.7 * len(input_ids)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        stage_ids[3]
    )
