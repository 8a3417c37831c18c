import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm.queries import repetition_report
from spinney.llm.repetition import (
    drop_repetitive,
    find_maximal_repeats,
    compute_repetition_metrics,
    build_suffix_array,
)
from tests.helpers import assert_same_rows, collect_records, get_executed_plan, records
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    text,
    split_words,
)


def repeated_ngram_positions(words, width):
    ngrams = list(zip(*(words[offset:] for offset in range(width))))
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def longest_repeat(words):
    suffixes = sorted(words[start:] for start in range(len(words)))
    lcp_lengths = (
        [*(x == y for x, y in zip(a, b)), False].index(False)
        for a, b in zip(suffixes, suffixes[1:])
    )
    return max(lcp_lengths, default=0)


def brute_force_repetition_stats(doc_id, content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    n_repeat_words = len(repeated_ngram_positions(words, 3))
    n_passage_words = len(repeated_ngram_positions(words, 20))
    longest = longest_repeat(words)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", content or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and 100 * n_passage_words <= 30 * len(words)
        and longest <= 500,
        "n_passage_words": n_passage_words,
        "longest_repeat": longest,
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_maximal_repeats_cover_same_positions_as_repeated_ngrams(values):
    symbols = [*values, -1]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    repeats = list(zip(*find_maximal_repeats(np.array(symbols))))
    for width in range(1, 12):
        spans = (
            range(start, start + length) for start, length in repeats if length >= width
        )
        assert {
            position for span in spans for position in span
        } == repeated_ngram_positions(values, width)


def test_edge_cases_and_duplicate_rows_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a #b|\n \na #b|\n \na #b|\r\n\n",
        "a a a a",
        text(49, 1),
        text(50, 1),
        text(200, 2, 4),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-2]), (0, texts[-2])]
    actual = collect_records(
        compute_repetition_metrics(documents(spark, rows, partitions=1)).drop(
            "passages"
        )
    )
    assert_same_rows(actual, [brute_force_repetition_stats(*row) for row in rows])


def test_keeps_documents_at_threshold_and_drops_those_above(spark):
    def build_repeated_text(n_repeated, n_filler):
        return f"{text(n_repeated, 'repeat')} {text(n_filler, 'others')} {text(n_repeated, 'repeat')}"

    rows = list(
        enumerate(
            [
                build_repeated_text(30, 140),
                build_repeated_text(30, 139),
                build_repeated_text(500, 9_000),
                build_repeated_text(501, 9_000),
            ]
        )
    )
    assert sorted_tuples(
        drop_repetitive(documents(spark, rows)).collect()
    ) == sorted_tuples(row + CLASHING_COLUMNS for row in rows[::2])
    assert compute_repetition_metrics(documents(spark, rows[:1])).first().passages == [
        (0, 30),
        (170, 200),
    ]


def test_very_long_texts_are_not_truncated(spark):
    rows = [(1, "a " * 700_000), (2, f"{text(300_000, 1, 10**9)} {text(25, 1, 10**9)}")]
    actual_df = compute_repetition_metrics(documents(spark, rows)).select(
        "doc_id", "n_repeat_words", "longest_repeat", "kept"
    )
    assert sorted_tuples(actual_df.collect()) == [
        (1, 700_000, 699_999, False),
        (2, 50, 25, True),
    ]


def test_handles_empty_input(spark):
    assert compute_repetition_metrics(documents(spark, [])).collect() == []


def test_report_matches_brute_force_without_shuffle(spark, tiny_dir):
    expected = [
        brute_force_repetition_stats(doc["doc_id"], doc["text"])
        for doc in records(tiny_dir, "documents")
    ]
    assert_same_rows(collect_records(repetition_report(spark, tiny_dir)), expected)
    assert "Exchange" not in get_executed_plan(repetition_report(spark, tiny_dir))
