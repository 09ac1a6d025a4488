import random
import string
import unicodedata
from collections import defaultdict
from os.path import commonprefix

from tabulark.llm import jobs
from tabulark.llm.line_dedup import remove_repeated_lines
from tabulark.llm.suffix_array import find_longest_previous_factors, rank_prefixes
from tests.llm.brute_force import deduplicate_by_id, read_rows


def count_earlier_duplicates(strings):
    seen, match_lengths = defaultdict(list), {}
    for doc_id, symbols in sorted(strings.items()):
        for line in range(len(symbols)):
            suffix = symbols[line:]
            match_lengths[doc_id, line] = max(
                (len(commonprefix([suffix, other])) for other in seen[suffix[0]]),
                default=0,
            )
            seen[suffix[0]].append(suffix)
    return {position: length for position, length in match_lengths.items() if length}


def has_word(text):
    non_word_chars = string.whitespace + string.punctuation
    return any(
        char not in non_word_chars and unicodedata.category(char)[0] not in "PZ"
        for char in text
    )


def dedup_lines_reference(texts, min_lines, min_chars):
    lines = {
        doc_id: text.split("\n") for doc_id, text in texts.items() if text is not None
    }
    removed = {
        (doc_id, start + offset)
        for (doc_id, start), count in count_earlier_duplicates(lines).items()
        if count >= min_lines
        and len(run := "".join(lines[doc_id][start : start + count])) >= min_chars
        if has_word(run) or len(run) >= 50
        for offset in range(count)
    }
    deduped = {
        i: "\n".join(
            line for pos, line in enumerate(doc_lines) if (i, pos) not in removed
        )
        for i, doc_lines in lines.items()
    }
    return {doc_id: deduped.get(doc_id) for doc_id in texts}


def make_suffix_df(table, strings):
    rows = [
        (i, line, symbol, len(symbols) - line)
        for i, symbols in strings.items()
        for line, symbol in enumerate(symbols)
    ]
    return table("doc_id long, line long, symbol string, length long", *rows)


def test_ranks_sort_suffixes_and_tie_only_for_equal_suffixes(table):
    strings = {0: "banana", 1: "ana", 2: "aaaaaaa", 3: "banana", 4: "n"}
    ranked = sorted(
        (tuple(row.ranks), strings[row.doc_id][row.line :])
        for row in rank_prefixes(make_suffix_df(table, strings)).collect()
    )
    assert [suffix for _, suffix in ranked] == sorted(
        text[pos:] for text in strings.values() for pos in range(len(text))
    )
    assert (
        len(set(ranked)) == len(dict(ranked)) == len({suffix for _, suffix in ranked})
    )


def test_finds_longest_previous_factors_when_intervals_span_many_blocks(table):
    rng = random.Random(0)
    strings = {
        i: "".join(rng.choices("aaab", k=rng.randint(1, 16))) for i in range(-5, 70)
    }
    long_text = "".join(rng.choices("ab", k=110))
    strings |= {
        70: long_text + "a",
        71: long_text[3:101] + "c" + long_text[:70],
        72: "a" * 90,
    }
    actual = find_longest_previous_factors(
        make_suffix_df(table, strings), block_suffixes=8
    ).collect()
    assert sorted(((row.doc_id, row.line), row.copied) for row in actual) == sorted(
        count_earlier_duplicates(strings).items()
    )


def test_removes_repeated_runs_and_handles_edge_case_rows(documents):
    rng = random.Random(1)
    shared_lines = ["", "}", "a longer line é😀", "another long line", "header\r"]
    rows = [
        (i, "\n".join(rng.choices([*shared_lines, f"own {i}"], k=rng.randint(1, 8))))
        for i in range(60)
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, ""),
        (None, "another long line"),
        *[(63, "only\nhere, in two rows")] * 2,
    ]
    rows += [
        (64, "x" * 500_000 + "\nend"),
        (65, "\n".join(map(str, range(20_000))) + "\n" + "x" * 500_000 + "\nend"),
    ]
    docs = documents(rows)
    result_df = remove_repeated_lines(docs, min_lines=2, min_chars=10)
    assert result_df.columns == [*docs.columns, "n_lines", "repeats"]
    actual = {row.doc_id: row for row in result_df.collect()}
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == dedup_lines_reference(deduplicate_by_id(rows), 2, 10)
    assert (actual[65].n_lines, actual[65].repeats, actual[65].line) == (
        20_002,
        [(20_000, 2)],
        "line",
    )
    assert (actual[60].n_lines, actual[60].repeats) == (0, [])


def test_deduplicates_short_lines_with_words_but_keeps_short_punctuation_lines(
    documents,
):
    # The boilerplate lines are synthetic test data.
    removable_lines = [
        "All rights reserved.",
        "Sign up for our weekly letter to hear of offers.",
        "a",
        "7",
        "目次",
        "😀",
        "=" * 50,
    ]
    preserved_lines = ["", " \t\r", "\u00a0", "}", "});", "« — »", "=" * 49]
    lines = list(enumerate((removable_lines + preserved_lines) * 5))
    rows = [(i, f"above {i}\n{line}\nbelow {i}") for i, line in lines] + [
        (100, "a\nbetween\n}")
    ]
    deduped = {
        i: f"above {i}\nbelow {i}"
        for i, line in lines[len(removable_lines) :]
        if line in removable_lines
    }
    actual = {
        row.doc_id: row.text for row in remove_repeated_lines(documents(rows)).collect()
    }
    assert actual == dict(rows) | deduped | {100: "between\n}"}


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_lines(documents([])).collect() == []


def test_deduplicated_lines_job_matches_reference(spark, tiny_data):
    texts = dict(read_rows(tiny_data, "documents", "doc_id", "text"))
    actual = {
        row.doc_id: row.text
        for row in jobs.deduplicated_lines(spark, tiny_data).collect()
    }
    assert actual == dedup_lines_reference(texts, 1, 0) != texts
    lines_with_words = [
        line
        for text in actual.values()
        for line in (text or "").split("\n")
        if has_word(line)
    ]
    assert len(lines_with_words) == len(set(lines_with_words))
