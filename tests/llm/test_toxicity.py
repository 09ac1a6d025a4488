"""Tests for the toxicity classifier. Texts built here are synthetic, with nonsense words in place of toxic terms."""

import random
import zlib
from pathlib import Path

import pytest

from tabulark.llm import jobs
from tabulark.llm.toxicity import TOXICITY_THRESHOLD, calibrate, fit_toxicity
from tests.llm.brute_force import read_rows

TOXIC_WORDS = ["zug", "Blörg", "snarfwit"]


def random_text(rng, n_words, *extra_words):
    words = [
        *extra_words,
        *(
            "".join(rng.choices("aeiklmnost", k=rng.randint(2, 4)))
            for _ in range(n_words)
        ),
    ]
    return " ".join(rng.sample(words, len(words)))


def scores(model, docs):
    return [row[0] for row in docs.select(model.score("text")).collect()]


@pytest.fixture(scope="module")
def model(documents, table):
    rng = random.Random(0)
    rows = [
        (i, random_text(rng, 60, *[rng.choice(TOXIC_WORDS)] * (i % 5 == 0)))
        for i in range(600)
    ]
    rows += [(600, None), (601, ""), (None, "zug"), rows[0], rows[1]]
    labels = [(i, int(i % 5 == 0)) for i in range(599)] + [
        (599, None),
        (600, 0),
        (601, 0),
        (None, 1),
        (0, 0),
    ]
    return fit_toxicity(
        documents(rows), table("doc_id long, toxic int", *labels), max_examples=300
    )


def test_detects_single_toxic_word_anywhere_in_long_text(model, documents):
    clean_text = random_text(random.Random(1), 100_000)
    toxic_texts = [
        f"ZUG! {clean_text}",
        f"{clean_text} “blörg”",
        f"{clean_text[:9999]} snarfwit {clean_text}",
        "zug",
    ]
    assert all(
        score > 0.9 for score in scores(model, documents(enumerate(toxic_texts)))
    )
    assert scores(model, documents([(1, "those snarfwits")]))[0] >= TOXICITY_THRESHOLD
    non_toxic_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, "zugabe azug"),
        (2, ""),
        (3, None),
        (4, " \n"),
    ]
    assert all(0 <= score < 0.05 for score in scores(model, documents(non_toxic_rows)))


def test_scores_are_constant_when_training_data_lacks_a_class(documents, table):
    docs = documents([(1, "zug"), (2, "kind words")])
    label_schema = "doc_id long, toxic int"
    assert scores(fit_toxicity(documents([]), table(label_schema)), docs) == [0, 0]
    assert scores(fit_toxicity(docs, table(label_schema, (1, 1))), docs) == [1, 1]


def test_empty_input_returns_no_scores(model, documents):
    assert scores(model, documents([])) == []


def test_calibration_pools_adjacent_violators_and_interpolates_gaps():
    bins = [(0, 59, 0), (2, 9, 7), (3, 9, 3), (5, 23, 20)]
    assert calibrate(bins) == pytest.approx(
        [0.005, 0.2675, 0.53, 0.53, (0.53 + 20.3 / 24) / 2, 20.3 / 24]
    )


def test_held_out_precision_and_recall_are_high(spark, small_data):
    data_dir = str(Path(small_data).with_name("sf0.1"))
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= TOXICITY_THRESHOLD) for row in rows)
    labels_and_preds = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = labels_and_preds.count((1, 1))
    assert true_positives / (true_positives + labels_and_preds.count((1, 0))) > 0.9
    assert true_positives / (true_positives + labels_and_preds.count((0, 1))) > 0.9
