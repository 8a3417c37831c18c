import math
import os
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from spinney.llm.queries import token_length_histogram
from spinney.llm.token_counts import (
    length_histogram,
    length_quantiles,
    compute_truncation_totals,
)
from tests.helpers import records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, text


@pytest.fixture(scope="module")
def lengths_of():
    """Return a function that computes sorted token counts using an independent tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda texts: sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )


def assert_histogram_matches(histogram_df, lengths):
    rows = sorted(histogram_df.collect())
    assert [row.n_tokens for row in rows for _ in range(row.n_docs)] == lengths
    assert [row.previous_length for row in rows] == [
        None,
        *(row.n_tokens for row in rows[:-1]),
    ]
    for row in rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_total == sum(
            min(length, row.n_tokens) for length in lengths
        )


def test_truncation_totals_and_quantiles_match_brute_force(
    spark, many_partitions, lengths_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *(text(n % 23, n) for n in range(61)),
        *["the same"] * 30,
    ]
    histogram_df = length_histogram(
        documents(spark, [(None, content) for content in texts])
    )
    lengths = lengths_of(texts)
    assert_histogram_matches(histogram_df, lengths)

    limits = range(lengths[-1] + 3)
    excess_by_limit = [
        [length - limit for length in lengths if length > limit] for limit in limits
    ]
    expected = [
        (limit, len(excess), sum(excess), sum(lengths) - sum(excess))
        for limit, excess in zip(limits, excess_by_limit)
    ]
    assert sorted(compute_truncation_totals(histogram_df, limits).collect()) == expected
    expected = [
        (p / 100, lengths[max(math.ceil(Fraction(p, 100) * len(lengths)), 1) - 1])
        for p in range(101)
    ]
    assert (
        sorted(length_quantiles(histogram_df, [p / 100 for p in range(101)]).collect())
        == expected
    )


def test_counts_very_long_texts_without_truncation(spark, lengths_of):
    texts = [text(120_000, 1), f"a{' ' * 1_100_000}b", "ab" * 100_000]
    assert_histogram_matches(
        length_histogram(documents(spark, enumerate(texts))), lengths_of(texts)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_truncation_totals(length_histogram(documents(spark, [])), [8]).collect()
        == []
    )


def test_histogram_query_counts_all_documents(spark, tiny_dir, lengths_of):
    lengths = lengths_of(doc["text"] for doc in records(tiny_dir, "documents"))
    assert_histogram_matches(token_length_histogram(spark, tiny_dir), lengths)
