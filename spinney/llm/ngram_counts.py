"""Compute the n-gram counts for Kneser-Ney smoothing, with one shuffle per order.

Tasks count the highest-order n-grams in their texts. Spark groups the partial counts by shard, and each shard is
aggregated and written. Every distinct n-gram then contributes to the continuation count of its suffix and to the
statistics of its context, which form the partial counts of the next lower order. No pruning is applied.

Partial counts are pre-aggregated before each shuffle and partitioned by the hash of the whole sequence, so frequent
words do not create hot keys. A shard's content depends only on the corpus, so task retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.arrays import flatten_to_numpy, pack_by_key, mark_run_starts
from spinney.llm.ngram_tables import (
    ShardLayout,
    Shard,
    NgramTable,
    hash_ngrams,
    extract_ngrams,
)
from spinney.llm.texts import split_batches
from spinney.operators.joins import union_by_name
from spinney.storage import checkpoint

_CHUNK_BYTES = 4 * 2**20
# N-grams are shuffled as their word hashes, and contexts as their hash key.
_PARTIAL_COUNTS_SCHEMA = (
    "shard int, is_context boolean, words array<long>, statistics array<long>"
)


def count_ngrams(texts: DataFrame, layout: ShardLayout) -> None:
    """Count the n-grams in the ``text`` column and write every table in the layout.

    Only unigram counts span multiple partitions (``layout.parts``). All higher orders are completed one partition
    at a time, and each partition's shuffle files are released before the next one starts.
    """
    unigram_counts = []
    for part in range(layout.parts):
        counts = _count_highest_order_ngrams(texts, layout, part)
        for width in range(layout.order, 1, -1):
            counts = _write_shards(counts, layout, width, part)
        unigram_counts.append(
            checkpoint(_merge_unigram_counts(counts, layout), release_shuffles=True)
        )
    checkpoint(
        _write_shards(union_by_name(unigram_counts), layout, width=1, part=0),
        release_shuffles=True,
    )


def _count_highest_order_ngrams(
    texts: DataFrame, layout: ShardLayout, part: int
) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, layout.parts * _CHUNK_BYTES):
            extracted = (
                extract_ngrams(chunk["text"], layout.order, part, layout.parts)
                for chunk in split_batches([batch])
            )
            ngrams = np.concatenate([chunk_ngrams for chunk_ngrams, _ in extracted])
            _, row_indices, counts = _add_up(
                hash_ngrams(ngrams), np.ones((len(ngrams), 1), np.int64)
            )
            yield _pack_by_shard(
                layout, False, ngrams.take(row_indices, axis=0), counts
            )

    return texts.mapInArrow(count_batches, _PARTIAL_COUNTS_SCHEMA)


def _write_shards(
    counts: DataFrame, layout: ShardLayout, width: int, part: int
) -> DataFrame:
    """Write the shards for one width, including empty ones, and return the next lower order's partial counts."""

    def write_shard(rows: pa.Table) -> pa.Table:
        table = NgramTable(width, rows["is_context"][0].as_py())
        shard = part * layout.shards + rows["shard"][0].as_py()
        keys, words, statistics = _aggregate_shard_rows(rows, layout, table)
        stored_statistics = (
            statistics if table.is_context or width == 1 else statistics[:, :1]
        )
        Shard.write(layout.location(table, shard), keys, stored_statistics)
        if table.is_context or width == 1:
            return rows[:0]
        return pa.Table.from_batches(
            _derive_lower_order_counts(layout, words, statistics)
        )

    ids = counts.sparkSession.range(2 * layout.shards, numPartitions=1)
    all_shards = ids.selectExpr("int(id DIV 2) AS shard", "id % 2 = 1 AS is_context")
    return (
        union_by_name([counts, all_shards])
        .groupBy("shard", "is_context")
        .applyInArrow(write_shard, _PARTIAL_COUNTS_SCHEMA)
    )


def _merge_unigram_counts(counts: DataFrame, layout: ShardLayout) -> DataFrame:
    def merge_shard(rows: pa.Table) -> pa.Table:
        is_context = rows["is_context"][0].as_py()
        _, words, statistics = _aggregate_shard_rows(
            rows, layout, NgramTable(1, is_context)
        )
        return pa.table(_pack_by_shard(layout, is_context, words, statistics))

    return counts.groupBy("shard", "is_context").applyInArrow(
        merge_shard, _PARTIAL_COUNTS_SCHEMA
    )


def _derive_lower_order_counts(
    layout: ShardLayout, ngrams: np.ndarray, statistics: np.ndarray
) -> Iterator[pa.RecordBatch]:
    count = statistics[:, 0]
    occurrences = statistics[:, -1]
    _, row_indices, sums = _add_up(
        hash_ngrams(ngrams[:, 1:]), np.column_stack([np.ones_like(count), occurrences])
    )
    yield _pack_by_shard(layout, False, ngrams.take(row_indices, axis=0)[:, 1:], sums)
    context_keys, _, sums = _add_up(
        hash_ngrams(ngrams[:, :-1]),
        np.column_stack([count, count == 1, count == 2, count > 2]),
    )
    yield _pack_by_shard(layout, True, context_keys[:, None], sums)


def _pack_by_shard(
    layout: ShardLayout, is_context: bool, words: np.ndarray, statistics: np.ndarray
) -> pa.RecordBatch:
    shard_ids = (words[:, 0] if is_context else hash_ngrams(words)) % layout.shards
    return pack_by_key(
        "shard",
        shard_ids,
        {"is_context": is_context},
        words=words,
        statistics=statistics,
    )


def _aggregate_shard_rows(
    rows: pa.Table, layout: ShardLayout, table: NgramTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys, word hashes and summed statistics of the distinct sequences in a shard."""
    words = (
        flatten_to_numpy(rows["words"])
        .view(np.uint64)
        .reshape(-1, 1 if table.is_context else table.width)
    )
    num_columns = 4 if table.is_context else 1 if table.width == layout.order else 2
    partial_counts = flatten_to_numpy(rows["statistics"]).reshape(-1, num_columns)
    keys, row_indices, sums = _add_up(
        words[:, 0] if table.is_context else hash_ngrams(words), partial_counts
    )
    return keys, words.take(row_indices, axis=0), sums


def _add_up(
    keys: np.ndarray, statistics: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum statistics by key, returning the sorted distinct keys, one representative row index per key, and the sums."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    last_indices = np.flatnonzero(np.roll(mark_run_starts(keys), -1))
    cumulative_sums = (
        statistics.take(sort_order, axis=0).cumsum(axis=0).take(last_indices, axis=0)
    )
    return (
        keys[last_indices],
        sort_order[last_indices],
        np.diff(cumulative_sums, axis=0, prepend=0),
    )
