import random

import pytest

from spinney.llm import substring_dedup
from spinney.llm.queries import repeated_passage_report
from spinney.llm.sql import REPEATED_PASSAGE_REPORT_SQL
from spinney.llm.substring_dedup import COVERS, remove_repeated_passages
from spinney.storage import checkpoint
from tests.helpers import assert_same_rows, collect_records, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    prose,
    text,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    seen = set()
    for doc_id, content in sorted(rows):
        words, removed = split_words(content), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), sorted(removed), deduped_text


def run_substring_dedup(spark, rows, **options):
    results = remove_repeated_passages(documents(spark, rows), **options).collect()
    return sorted_tuples(
        (
            *row[:3],
            [position for span in row.removed for position in range(*span)],
            row.text,
        )
        for row in results
    )


@pytest.mark.parametrize("period", COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(
        range(period)
    )


def test_removes_full_windows_but_not_shorter_passages_at_all_offsets(spark):
    texts = []
    for seed, (length, first_offset, second_offset) in enumerate(
        (n, a, b) for n in (19, 20) for a in range(13) for b in range(13)
    ):
        for copy_index, offset in enumerate((first_offset, second_offset)):
            padding = prose(offset + seed % 3, f"{seed}-{copy_index}", vocabulary=10**9)
            texts.append(
                " ".join(padding[:offset] + prose(length, seed) + padding[offset:])
            )
    rows = list(enumerate(texts))
    actual = run_substring_dedup(spark, rows, bucket_bytes=5_000)
    assert actual == sorted_tuples(brute_force_substring_dedup(rows, 20))
    assert sum(row[2] for row in actual) == 13 * 13 * 20


@pytest.mark.parametrize("window", [3, 20, 50])
def test_overlapping_edge_case_and_long_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    source_words = prose(400, 1)
    passages = [
        source_words[(start := rng.randrange(400)) : start + rng.randrange(70)]
        for _ in range(180)
    ]
    overlapping = [
        "\n".join(" ".join(words) for words in passages[offset::60])
        for offset in range(60)
    ]
    periodic = [
        "a " * 21,
        "a b " * 5_000,
        text(3_000, 2, vocabulary=2),
        f"{text(150_000, 3)} {text(900, 3)}",
    ]
    texts = [*overlapping, *periodic, *EDGE_CASE_TEXTS, *[overlapping[0]] * 40]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    assert run_substring_dedup(spark, rows, window=window) == sorted_tuples(
        brute_force_substring_dedup(rows, window)
    )


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    first, second, third = (text(30, seed) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (None, first),
        (None, second),
        (2, f"x {third}"),
        (2, f"y z {third}"),
    ]
    actual = run_substring_dedup(spark, rows)
    assert [row[2] for row in actual if row[0] == 1] == [0, 0]
    assert sorted(row[4] for row in actual if row[0] is None) == ["", second]
    assert sorted(row[2] for row in actual if row[0] == 2) == [0, 30]


def test_deduplicates_anchors_of_duplicate_rows(spark, monkeypatch):
    anchor_counts = []

    def checkpoint_spy(df, **options):
        checkpointed_df = checkpoint(df, **options)
        anchor_counts.extend(len(row.starts) for row in checkpointed_df.collect())
        return checkpointed_df

    monkeypatch.setattr(substring_dedup, "checkpoint", checkpoint_spy)
    first = (1, text(100, 1))
    second = (2, f"{text(60, 1)} {text(40, 2)}")
    assert run_substring_dedup(spark, [first, second] * 300) == sorted_tuples(
        [*brute_force_substring_dedup([first, second], 20)] * 300
    )
    assert len(anchor_counts) == 2 and max(anchor_counts) < 60


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_repeated_passage_report_matches_sql(spark, small_dir):
    expected = run_sql(
        small_dir, REPEATED_PASSAGE_REPORT_SQL, ["documents"]
    ).to_pylist()
    assert_same_rows(
        collect_records(repeated_passage_report(spark, small_dir)), expected
    )
