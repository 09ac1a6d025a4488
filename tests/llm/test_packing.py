import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabulark.llm import jobs
from tabulark.llm.packing import DeficitRoundRobin, pack_documents, assemble_sequences
from tabulark.llm.tokens import Encoder
from tests.llm.brute_force import read_rows


def deficit_round_robin_reference(totals, quanta, packet_size):
    """Run deficit round-robin sequentially and return the (queue, token) pairs in send order."""
    stream = []
    sent = [0] * len(totals)
    deficits = [Fraction(0)] * len(totals)
    while sent != totals:
        for queue, total in enumerate(totals):
            deficits[queue] += quanta[queue]
            while deficits[queue] >= 1 and sent[queue] < total:
                stream += [
                    (queue, token)
                    for token in range(
                        sent[queue], min(sent[queue] + packet_size, total)
                    )
                ]
                sent[queue], deficits[queue] = (
                    min(sent[queue] + packet_size, total),
                    deficits[queue] - 1,
                )
    return stream


def assert_full_and_contiguous(pieces, length):
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == seq_lengths[piece.sequence_id] and piece.length > 0
        seq_lengths[piece.sequence_id] += piece.length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    assert (
        set(list(seq_lengths.values())[:-1]) == {length}
        and seq_lengths[len(seq_lengths) - 1] <= length
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 90), st.integers(1, 200)), min_size=1, max_size=4
    ),
    st.integers(1, 5),
)
def test_schedule_slices_match_sequential_reference(queues, packet_size):
    totals = [total for total, _ in queues]
    quanta = [Fraction(weight, 64) for _, weight in queues]
    schedule = DeficitRoundRobin(np.array(totals), np.array(quanta, float), packet_size)
    stream = deficit_round_robin_reference(totals, quanta, packet_size)
    for queue, total in enumerate(totals):
        _, positions, lengths = schedule.pieces(
            *np.array([[queue], [total // 3], [total - total // 3]]), window=16
        )
        assert (positions % 16 + lengths <= 16).all()
        actual = [
            pair
            for pos, length in zip(positions, lengths)
            for pair in stream[pos : pos + length]
        ]
        assert actual == [(queue, token) for token in range(total // 3, total)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(word_vocabulary, name):
    tokenizer_json = Path(word_vocabulary).with_name(name).read_text()
    encoder = Encoder(tokenizer_json, slots=16, pool=32)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        "the",
        "It's",
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "é",
        "́",
        "ΟΔΟΣ",
        "İ",
        "12",
        "…!",
        "😀",
        "<|endoftext|>",
    ]

    @settings(deadline=None)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(fragments)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_edge_case_rows_round_trip_through_packing(
    documents, word_vocabulary, many_partitions
):
    rows = [
        (i, "some words, " * (i % 40), ["hot", "hot", None, "rare"][i % 4])
        for i in range(200)
    ]
    rows += [
        (200, None, "hot"),
        (201, "", "tiny"),
        (None, "no id", "hot"),
        rows[7],
        (7, "other", "rare"),
    ]
    rows.append((202, "a very long text " * 20_000, "hot"))
    pieces = pack_documents(
        documents(rows), word_vocabulary, end_id=2, length=128, packet=4
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces, 0, length=128).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {128}

    pieces, reconstructed = sorted(
        pieces.collect(), key=lambda piece: piece.start
    ), defaultdict(tuple)
    assert_full_and_contiguous(pieces, 128)
    for piece in pieces:
        doc_key = (piece.doc_id, piece.source, piece.queued_at)
        assert piece.start == len(reconstructed[doc_key])
        reconstructed[doc_key] += tuple(
            sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        )
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = Counter(
        (i, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for i, text, _ in rows
    )
    assert (
        Counter((doc_key[0], ids) for doc_key, ids in reconstructed.items()) == expected
    )


def test_sequences_match_source_weights_until_a_source_is_exhausted(
    documents, word_vocabulary, many_partitions
):
    docs = documents([(i, "word " * 99, "abc"[i % 3]) for i in range(120)])
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    token_counts = Counter()
    for piece in pack_documents(
        docs, word_vocabulary, 2, weights, length=256, packet=1
    ).collect():
        token_counts[piece.sequence_id, piece.source] += piece.length
    for source, weight in weights.items():
        counts = [token_counts[sequence_id, source] for sequence_id in range(26)]
        assert counts == pytest.approx([256 * weight] * 26, abs=3)
        assert sum(counts) == pytest.approx(26 * 256 * weight, abs=3)
    with pytest.raises(ValueError):
        pack_documents(docs, word_vocabulary, 2, {"a": 1})


def test_empty_input_returns_no_pieces(documents, word_vocabulary):
    assert pack_documents(documents([]), word_vocabulary, 2).collect() == []


def test_packed_sequences_job_checksums_each_token_once(
    spark, tiny_data, word_vocabulary
):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    input_rows = read_rows(tiny_data, "documents", "doc_id", "text")
    ids = {
        i: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for i, text in input_rows
    }
    pieces = jobs.packed_sequences(spark, tiny_data).collect()
    token_counts = Counter()
    assert_full_and_contiguous(pieces, 4096)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
