import re
import string

import pytest

from spinney.llm.decontamination import drop_contaminated, find_contamination
from spinney.llm.queries import contamination_report
from tests.helpers import get_executed_plan, records
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    shingles,
    text,
    split_words,
)


def normalized_shingles(content):
    return shingles(
        split_words(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (content or "").lower())
        )
    )


def brute_force_contamination(rows, items):
    item_shingles = [
        (item_id, normalized_shingles(content)) for item_id, content in set(items)
    ]
    for doc_id, content in rows:
        doc_shingles = normalized_shingles(content)
        containments = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in item_shingles
            if item
        ]
        yield doc_id, sorted_tuples(match for match in containments if match[1] >= 0.75)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [25_000, 2**20])
def test_detects_contamination_across_item_and_document_sizes(spark, block_bytes):
    sizes = [8, 12, 44, 404, 4_004]
    items = [(size, text(size, size)) for size in sizes]
    items += [
        items[0],
        (None, "two words"),
        (-1, None),
        (-2, "?!"),
        (-3, text(4_000, "elsewhere")),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words and then some",
        text(12, 12).upper().replace(" ", ",\n"),
    ]
    for size in sizes:
        at_threshold = 3 * (size - 4) // 4 + 4
        for padding in (0, 300, 30_000):
            texts += [
                f"{text(padding, padding)} {text(n, size)}"
                for n in (size, at_threshold, at_threshold - 1)
            ]
    rows = [*enumerate(texts), (None, texts[-2]), (0, texts[-3]), (0, texts[-3])]

    docs_df = documents(spark, rows)
    expected = list(brute_force_contamination(rows, items))
    actual = find_contamination(
        docs_df, benchmark(spark, items), block_bytes=block_bytes
    ).collect()
    assert sorted_tuples(
        (row.doc_id, sorted_tuples(row.matches)) for row in actual
    ) == sorted_tuples(expected)
    assert sum(bool(matches) for _, matches in expected) == 35
    expected_clean = (
        row + CLASHING_COLUMNS
        for row, (_, matches) in zip(rows, expected)
        if not matches
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, items), block_bytes=block_bytes
    )
    assert sorted_tuples(clean_df.collect()) == sorted_tuples(expected_clean)


def test_handles_empty_input(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).collect() == [(1, [])]
    assert (
        drop_contaminated(
            documents(spark, [(1, None)]), benchmark(spark, [(1, None)])
        ).count()
        == 1
    )


def test_report_matches_brute_force_without_shuffle(spark, small_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(small_dir, "documents")]
    items = [
        (item["item_id"], item["text"]) for item in records(small_dir, "benchmark")
    ]
    report_df = contamination_report(spark, small_dir)
    expected = [
        (doc_id, bool(matches), len(matches))
        for doc_id, matches in brute_force_contamination(rows, items)
    ]
    assert sorted_tuples(row[:3] for row in report_df.collect()) == sorted_tuples(
        expected
    ) and any(row[1] for row in expected)
    assert "Exchange" not in get_executed_plan(report_df)
