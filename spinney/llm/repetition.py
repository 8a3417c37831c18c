"""Quality filters for repetition within a document, computed from a word-level suffix array.

Adjacent suffixes in a suffix array share the longest common prefix (LCP). When their preceding words also differ,
that prefix is a maximal repeat, and the spans of these repeats cover every repeated passage in the text. All
documents in a chunk are sorted together, so the operator runs as a single map stage with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from spinney.arrays import (
    build_list_array,
    mark_run_starts,
    offsets_to_parent_indices,
    reduce_segments,
    build_struct_array,
    merge_overlapping_spans,
)
from spinney.llm.texts import column, map_texts
from spinney.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_passage_words long, longest_repeat long, passages array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must all meet. Every occurrence of a repeat counts, including the first.

    Attributes:
        min_words: Minimum number of words in a document.
        phrase_words, max_phrase_percent: Minimum length of a repeated phrase, and the maximum percentage of words
            that such repeats may cover.
        passage_words, max_passage_percent: The same thresholds for long repeats, which do not occur by chance.
        max_repeat_words: Maximum length of any repeat, in words.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 20
    max_passage_percent: int = 30
    max_repeat_words: int = 500


def compute_repetition_metrics(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, its repetition metrics and a ``kept`` flag.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``SYMBOLS``, and
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line. ``n_repeat_words`` and ``n_passage_words``
    count the words in repeated phrases and passages, and ``passages`` lists the latter as half-open spans of word
    indices. ``base_failed`` is true if the document fails the word count or phrase threshold.

    Each row's full text is evaluated independently, so null or duplicate IDs and duplicate rows pass through.
    Null or empty text has all counts 0 and is rejected as too short. A value equal to its threshold passes.
    """
    metrics_df = docs.select(
        column(id_column).alias("id"),
        _build_metrics_column(text_column, rules).alias("measures"),
    )
    return metrics_df.select(metrics_df.id.alias(id_column), "measures.*")


def drop_repetitive(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``compute_repetition_metrics`` flags as ``kept``, with all columns unchanged."""
    return docs.filter(_build_metrics_column(text_column, rules)["kept"])


def _build_metrics_column(text_column: str, rules: RepetitionRules) -> Column:
    return map_texts(
        text_column,
        partial(map, partial(_compute_chunk_metrics, rules)),
        _METRICS_SCHEMA,
    )


def _compute_chunk_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    n_words = words.counts
    symbols, offsets = _encode_words(words)
    starts, lengths = find_maximal_repeats(symbols)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, offsets_to_parent_indices(offsets)[starts], lengths)

    def compute_coverage(min_length: int) -> tuple[np.ndarray, pa.Array]:
        meets_min_length = lengths >= min_length
        span_starts, span_ends = merge_overlapping_spans(
            starts[meets_min_length],
            starts[meets_min_length] + lengths[meets_min_length],
        )
        span_offsets = span_starts.searchsorted(offsets)
        text_starts = offsets[offsets_to_parent_indices(span_offsets)]
        spans = build_list_array(
            span_offsets,
            build_struct_array(
                start=span_starts - text_starts, end=span_ends - text_starts
            ),
        )
        return reduce_segments(np.add, span_ends - span_starts, span_offsets), spans

    (n_phrase_words, _), (n_passage_words, passages) = compute_coverage(
        rules.phrase_words
    ), compute_coverage(rules.passage_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_phrase_words > rules.max_phrase_percent * n_words
    )
    is_repetitive = (100 * n_passage_words > rules.max_passage_percent * n_words) | (
        longest_repeat > rules.max_repeat_words
    )
    n_whitespace = pc.binary_length(texts).to_numpy() - reduce_segments(
        np.add, words.ends - words.starts, words.offsets
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return build_struct_array(
        n_words=n_words,
        word_chars=pc.utf8_length(texts).to_numpy() - n_whitespace,
        n_symbols=[
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        n_dup_lines=[_count_duplicate_lines(text) for text in raw_texts],
        n_repeat_words=n_phrase_words,
        base_failed=base_failed,
        kept=~(base_failed | is_repetitive),
        n_passage_words=n_passage_words,
        longest_repeat=longest_repeat,
        passages=passages,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _encode_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return integer word IDs that no two texts share, with a sentinel after each text, and the adjusted offsets."""
    codes = pa.array(words.hashes()).dictionary_encode().indices.to_numpy()
    text_indices = np.arange(len(words.offsets))
    symbols = np.insert(
        offsets_to_parent_indices(words.offsets) << 32 | codes,
        words.offsets[1:],
        -text_indices[1:],
    )
    return symbols, words.offsets + text_indices


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    suffix_array = np.argsort(symbols)
    rank = np.empty(len(suffix_array), np.int64)
    positions = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    prefix_length = 1
    while len(positions):
        is_run_start = mark_run_starts(keys)
        rank[suffix_array[positions]] = np.maximum.accumulate(positions * is_run_start)
        positions = positions[~(is_run_start & np.r_[is_run_start[1:], True])]
        tied_suffixes = suffix_array[positions]
        keys = (
            rank[tied_suffixes] * len(suffix_array)
            + rank[tied_suffixes + prefix_length]
        )
        sort_order = np.argsort(keys)
        suffix_array[positions], keys, prefix_length = (
            tied_suffixes[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal repeats. Every repeat is contained in one of them.

    Adjacent suffixes preceded by the same symbol are covered by a longer adjacent pair, so only the remaining
    pairs are compared. Their LCP lengths sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    suffix_array = build_suffix_array(symbols)
    pair_indices = np.flatnonzero(
        ~mark_run_starts(symbols[suffix_array])
        & mark_run_starts(symbols[suffix_array - 1])
    )
    lengths = _compute_lcp_lengths(
        symbols, suffix_array[pair_indices - 1], suffix_array[pair_indices]
    )
    return (
        np.r_[suffix_array[pair_indices - 1], suffix_array[pair_indices]],
        np.r_[lengths, lengths],
    )


def _compute_lcp_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing blocks that double in size. First symbols must match."""
    lengths, active, prefix_length = (
        np.ones(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active):
        block = np.arange(prefix_length, 2 * prefix_length)
        left, right = (
            symbols.take(starts[active, None] + block, mode="clip")
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), prefix_length
        )
        active, prefix_length = active[~has_mismatch], 2 * prefix_length
    return lengths
