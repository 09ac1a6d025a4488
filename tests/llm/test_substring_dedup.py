import hashlib
import random
import re
import string
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm import jobs
from tabulark.llm.arrays import flatten_binary
from tabulark.llm.bwt import BwtShard, merge
from tabulark.llm.segments import split_into_segments
from tabulark.llm.substring_dedup import remove_repeated_substrings
from tests.llm.brute_force import deduplicate_by_id, read_rows

string_sets = st.lists(st.text("ab", min_size=1, max_size=14), max_size=5)


def transform(strings, depth):
    symbols = np.frombuffer("".join(strings).encode(), np.uint8).astype(np.uint64)
    shard = BwtShard.build(
        symbols, np.array([len(text) for text in strings], np.int64), depth
    )
    suffixes = [text[start:] for text in strings for start in range(len(text))]
    return shard, [suffixes[start] for start in shard.suffixes]


def dedup_substrings_reference(texts, window):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        raw[pos : pos + window]
        for raw in encoded.values()
        for pos in range(len(raw) - window + 1)
    )
    results = {}
    for doc_id, raw in encoded.items():
        duplicate_mask = bytearray(len(raw))
        for pos in range(len(raw) - window + 1):
            if counts[raw[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"x" * window
        deduped = bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(raw),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            deduped,
        )
    return results


def make_periodic_prefix_texts():
    """Generate texts with their own periodic prefix of 201 to 399 bytes, each preceded by a filler text."""
    rng, texts = random.Random(0), []

    def random_string(length):
        return "".join(rng.choices(string.ascii_letters, k=length))

    for length in range(201, 400):
        pattern = (
            random_string(rng.randint(min(3, length - 200), min(60, length - 200)))
            * 400
        )
        texts += [
            random_string(250) + rng.choice(["", "", pattern[-150:]]),
            pattern[:length] + random_string(length % 90),
        ]
    return texts


@settings(deadline=None)
@given(string_sets, st.integers(1, 7))
def test_shard_sorts_suffixes_and_supports_lf_mapping(strings, depth):
    shard, suffixes = transform(strings, depth)
    assert suffixes == sorted(suffixes)
    assert all(
        suffixes[lf_index][1:] == suffix
        for suffix, lf_index in zip(suffixes, shard.longer)
        if lf_index >= 0
    )
    assert [
        suffix for suffix, lf_index in zip(suffixes, shard.longer) if lf_index < 0
    ] == sorted(strings)
    prefix_counts = Counter(
        suffix[:depth] for suffix in suffixes if len(suffix) >= depth
    )
    assert shard.repeated.tolist() == [
        prefix_counts[suffix[:depth]] > 1 for suffix in suffixes
    ]


@settings(deadline=None)
@given(st.lists(string_sets, min_size=1, max_size=4), st.integers(1, 7))
def test_merge_returns_cross_shard_lcp_lengths(shard_strings, depth):
    shards, shard_suffixes = zip(
        *[transform(strings, depth) for strings in shard_strings]
    )
    for i, lcp in enumerate(merge(shards, depth)):
        other_prefixes = [
            suffix[:depth]
            for j, suffixes in enumerate(shard_suffixes)
            if j != i
            for suffix in suffixes
        ]
        assert lcp.tolist() == [
            max((len(commonprefix([suffix, x])) for x in other_prefixes), default=0)
            for suffix in shard_suffixes[i]
        ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab", max_size=150), min_size=1),
    st.sampled_from([1, 4, 7, 30, 50]),
)
def test_each_window_maps_to_one_segment_with_content_defined_anchor(texts, window):
    texts = [*texts, *texts[:1], "cde" * (window // 3 + 2)]
    segments = list(
        zip(*split_into_segments(*flatten_binary(pa.array(texts, pa.string())), window))
    )
    actual = [
        (i, start + offset, anchor)
        for i, start, n_windows, anchor in segments
        for offset in range(n_windows)
    ]
    expected = [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text or "") - window + 1)
    ]
    assert [entry[:2] for entry in actual] == expected
    window_anchors = {
        (texts[i][pos : pos + window], anchor) for i, pos, anchor in actual
    }
    assert len(window_anchors) == len(dict(window_anchors))
    window_counts = Counter(texts[i][pos : pos + window] for i, pos, _ in actual)
    anchor_counts = Counter(s[3] for s in segments)
    assert all(
        anchor_counts[anchor] > 1
        for content, anchor in window_anchors
        if window_counts[content] > 1
    )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(200, 1 << 20), (200, 4000), (13, 2000)]
)
def test_remove_repeated_substrings_matches_reference(documents, window, bucket_bytes):
    rng = random.Random(window)

    def random_string(length):
        return "".join(rng.choices("abcdefgé😀 ", k=length))

    passage = random_string(300)
    full_window = "".join(rng.choices("xyzw", k=window))
    partial_window = "".join(rng.choices("XYZ", k=window - 1))
    rows = [
        (
            i,
            random_string(rng.randint(0, 200))
            + passage[rng.randint(0, 9) :]
            + random_string(150),
        )
        for i in range(60)
    ]
    rows += [(i, "a popular copy " * 30) for i in range(60, 120)]
    rows += [
        (120, f"1{full_window}2{partial_window}3"),
        (121, f"4{partial_window}5{full_window}"),
        (122, "q" * (window + 1)),
        (123, "r" * window),
    ]
    rows += [
        (124, None),
        (125, ""),
        (None, "r" * window),
        *[(126, random_string(400))] * 2,
        (127, random_string(150_000) + passage),
    ]
    rows += [(128, "s" * (window - 1)), (129, "s" * (window - 1)), (130, "ab" * 50_000)]
    actual = remove_repeated_substrings(documents(rows), window, bucket_bytes).collect()
    assert {row[0]: row[1:] for row in actual} == dedup_substrings_reference(
        deduplicate_by_id(rows), window
    )


def test_segmentation_is_independent_of_batching():
    def get_segments(texts):
        return list(
            zip(*split_into_segments(*flatten_binary(pa.array(texts)), 200)[1:])
        )

    texts = make_periodic_prefix_texts()
    assert get_segments(texts) == [
        segment for text in texts for segment in get_segments([text])
    ]


def test_removes_periodic_prefixes_regardless_of_preceding_text(documents):
    rows = list(enumerate(make_periodic_prefix_texts()))
    actual = remove_repeated_substrings(documents(rows)).collect()
    assert {row[0]: row[1:] for row in actual} == dedup_substrings_reference(
        dict(rows), 200
    )
    assert all(row.removed[0].start == 0 for row in actual if row.doc_id % 2)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_substrings(documents([])).collect() == []


def test_repeated_substrings_job_matches_reference(spark, tiny_data):
    expected = dedup_substrings_reference(
        dict(read_rows(tiny_data, "documents", "doc_id", "text")), 200
    )
    assert {
        row[0]: row[1:] for row in jobs.repeated_substrings(spark, tiny_data).collect()
    } == {
        doc_id: (
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (size, spans, deduped) in expected.items()
    }


@settings(deadline=None)
@given(st.lists(string_sets, min_size=1, max_size=4), st.integers(1, 7))
def test_full_only_merge_finds_all_full_matches(shard_strings, depth):
    shards = [transform(strings, depth)[0] for strings in shard_strings]
    for lcp, full_only_lcp in zip(
        merge(shards, depth), merge(shards, depth, full_only=True)
    ):
        assert (full_only_lcp == depth).tolist() == (lcp == depth).tolist()


def test_full_only_merge_skips_strings_shorter_than_depth():
    shards = [transform(["abab"], 5)[0]] * 2
    assert np.concatenate(merge(shards, 5)).all()
    assert not np.concatenate(merge(shards, 5, full_only=True)).any()
