"""Substring deduplication: remove passages that occur earlier in a corpus, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences produce every residue modulo a period. For any two
positions, some shift smaller than the period moves both onto cover positions. Two copies of a word window therefore
share an anchor (a shorter window starting at a cover position) at the same offset.

1. Hash and shuffle only the anchors (4 per 13 words for a window of 20) to find those that occur more than once.
2. Extend each repeated anchor to its surrounding windows. Match the windows on a 96-bit hash and mark all but the
   first occurrence of each as duplicates.
3. Remove the words covered by duplicate windows.

Duplicates within a chunk of texts are resolved map-side. Only one occurrence per chunk is shuffled by hash for
matching against other chunks, so even a passage shared by a third of the corpus does not create a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from spinney.arrays import (
    flatten_to_numpy,
    build_list_array,
    get_list_lengths,
    mix64,
    pack_by_key,
    mark_run_starts,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_segments,
    build_struct_array,
    merge_overlapping_spans,
)
from spinney.llm.texts import column, split_batches, count_text_bytes, sanitize_text
from spinney.llm.words import TokenizedTexts, hash_windows
from spinney.storage import checkpoint

# Perfect difference sets, keyed by period.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
# Shorter anchors would often match by chance.
MIN_ANCHOR_WORDS = 8
# Bytes of input text per hash bucket. A task matches one bucket at a time.
BUCKET_BYTES = 4 * 2**20
_CHUNK_BYTES = 4 * 2**20
_DOCUMENT = ["doc", "version"]
_PLACE = ["doc", "version", "start"]
_PLACES = "doc array<long>, version array<int>, start array<int>"
_BUCKETED = f"bucket int, settled boolean, key array<long>, check array<int>, {_PLACES}"
_STARTS = "doc long, version int, starts array<int>"
_RESULT = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove all words of any window that also occurs earlier in the same text or in a document with a smaller id.

    Windows are matched against the full original texts. Each output row has the id, ``n_words``, ``n_removed``,
    ``removed`` (half-open spans of word indices) and ``text`` (the remaining words joined by single spaces).

    A null or empty text has no words, and nothing is removed from a text shorter than the window. Ids are integers,
    and nulls sort last. Rows with the same id and text are treated as one document and get the same result.
    Different texts with the same id are ordered by hash.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    ).withColumns(
        {"doc": coalesce("id", lit(2**63 - 1)), "version": F.hash("text", isnull("id"))}
    )
    num_buckets = math.ceil(count_text_bytes(docs, text_column) / bucket_bytes)
    finder = _RepeatFinder(
        window, max(num_buckets, docs.sparkSession.sparkContext.defaultParallelism)
    )

    anchors = texts.mapInArrow(finder.anchors, _BUCKETED)
    repeated_anchors = checkpoint(
        _find_repeated_starts(anchors, finder.buckets, with_earliest=True),
        release_shuffles=True,
    )
    windows = texts.join(repeated_anchors, _DOCUMENT).mapInArrow(
        finder.windows, _BUCKETED
    )
    duplicate_windows = _find_repeated_starts(
        windows, finder.buckets, with_earliest=False
    )
    result = texts.join(duplicate_windows, _DOCUMENT, "left").mapInArrow(
        finder.cut, f"id long, {_RESULT}"
    )
    return result.withColumnRenamed("id", id_column)


class _Occurrences(NamedTuple):
    """Word sequence occurrences as parallel arrays, with two hashes and a start position per occurrence."""

    key: np.ndarray
    check: np.ndarray
    doc: np.ndarray
    version: np.ndarray
    start: np.ndarray

    def take(self, indices: np.ndarray) -> _Occurrences:
        return _Occurrences(*(values[indices] for values in self))

    def recurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two index arrays: all occurrences of repeated sequences, and those after each sequence's first."""
        order = np.argsort(self.key)
        order = order[~_is_singleton(mark_run_starts(self.key[order]))]
        order = order[np.lexsort(self.take(order)[::-1])]
        ordered = self.take(order)
        is_new_sequence = mark_run_starts(ordered.key, ordered.check)
        dense_rank = np.cumsum(mark_run_starts(*ordered))
        return (
            order[~_is_singleton(is_new_sequence)],
            order[dense_rank > np.maximum.accumulate(dense_rank * is_new_sequence)],
        )


def _is_singleton(is_run_start: np.ndarray) -> np.ndarray:
    return is_run_start & np.roll(is_run_start, -1)


def _find_repeated_starts(
    bucketed: DataFrame, num_buckets: int, with_earliest: bool
) -> DataFrame:
    """Return each document's ``starts`` of repeated sequences, including first occurrences if ``with_earliest``."""

    def match_bucket(bucket: pa.Table) -> pa.Table:
        resolved = bucket.filter(pc.field("settled"))
        unresolved = bucket.filter(~pc.field("settled"))
        occurrences = _Occurrences(
            *(flatten_to_numpy(unresolved[name]) for name in _Occurrences._fields)
        )
        repeated_idx, non_first_idx = occurrences.recurrences()
        matches = occurrences.take(repeated_idx if with_earliest else non_first_idx)
        positions = _sort_distinct_positions(
            *(
                np.r_[getattr(matches, name), flatten_to_numpy(resolved[name])]
                for name in _PLACE
            )
        )
        return pa.table(
            pack_by_key(
                "bucket",
                mix64(positions[0] ^ positions[1]) % num_buckets,
                {},
                **dict(zip(_PLACE, positions)),
            )
        )

    def group_by_document(bucket: pa.Table) -> pa.Table:
        doc, version, start = _sort_distinct_positions(
            *(flatten_to_numpy(bucket[name]) for name in _PLACE)
        )
        doc_offsets = np.flatnonzero(mark_run_starts(doc, version))
        starts = build_list_array(np.r_[doc_offsets, len(start)], start)
        return pa.table(
            {"doc": doc[doc_offsets], "version": version[doc_offsets], "starts": starts}
        )

    matched = bucketed.groupBy("bucket").applyInArrow(
        match_bucket, f"bucket int, {_PLACES}"
    )
    return matched.groupBy("bucket").applyInArrow(group_by_document, _STARTS)


def _sort_distinct_positions(
    doc: np.ndarray, version: np.ndarray, start: np.ndarray
) -> list[np.ndarray]:
    """Sort and deduplicate positions, so that a document never has more positions than words."""
    secondary_key = version.astype(np.int64) << 32 | start
    order = np.lexsort((secondary_key, doc))
    order = order[mark_run_starts(doc[order], secondary_key[order])]
    return [doc[order], version[order], start[order]]


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks and deduplicate each chunk to one row per document."""
    for chunk in split_batches(batches, _CHUNK_BYTES):
        doc, version = (chunk[name].to_numpy() for name in _DOCUMENT)
        order = np.lexsort((version, doc))
        yield chunk.take(order[mark_run_starts(doc[order], version[order])])


@dataclass(frozen=True)
class _RepeatFinder:
    """The ``mapInArrow`` functions for each step of the deduplication."""

    window: int
    buckets: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in COVERS
            if period == 1 or self.window - period + 1 >= MIN_ANCHOR_WORDS
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), COVERS[self.period])
        for chunk in _iter_document_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            num_starts = np.where(
                words.counts >= self.window, words.counts - width + 1, 0
            )
            text_idx = np.repeat(np.arange(len(chunk)), num_starts)
            start = concat_ranges(np.zeros_like(num_starts), num_starts)
            anchor_idx = np.flatnonzero(in_cover[start % self.period])
            text_idx = text_idx[anchor_idx]
            start = start[anchor_idx]
            key = hash_windows(words.hashes(), words.offsets[text_idx] + start, width)
            # An anchor hash collision only causes an unnecessary extension, so anchors skip the second hash.
            yield from self._send(
                chunk, text_idx, start, key, np.zeros_like(key), with_earliest=True
            )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_document_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            text_idx, anchor_starts = _flatten_starts(chunk, words)
            span_starts, span_ends = merge_overlapping_spans(
                np.maximum(anchor_starts - self.period + 1, words.offsets[text_idx]),
                np.minimum(anchor_starts, words.offsets[text_idx + 1] - self.window)
                + 1,
            )
            window_starts, hashes = (
                concat_ranges(span_starts, span_ends - span_starts),
                words.hashes(),
            )
            text_idx = words.offsets.searchsorted(window_starts, "right") - 1
            key, check = (
                hash_windows(hashes, window_starts, self.window, seed)
                for seed in (1, 2)
            )
            yield from self._send(
                chunk,
                text_idx,
                window_starts - words.offsets[text_idx],
                key,
                check,
                with_earliest=False,
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = TokenizedTexts.of(chunk["text"])
            _, duplicate_starts = _flatten_starts(chunk, words)
            span_starts, span_ends = merge_overlapping_spans(
                duplicate_starts, duplicate_starts + self.window
            )
            span_offsets = span_starts.searchsorted(words.offsets)
            base_offsets = words.offsets[offsets_to_parent_indices(span_offsets)]
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_words": words.counts,
                    "n_removed": reduce_segments(
                        np.add, span_ends - span_starts, span_offsets
                    ),
                    "removed": build_list_array(
                        span_offsets,
                        build_struct_array(
                            start=span_starts - base_offsets,
                            end=span_ends - base_offsets,
                        ),
                    ),
                    "text": words.joined(
                        np.delete(
                            np.arange(len(words.starts)),
                            concat_ranges(span_starts, span_ends - span_starts),
                        )
                    ),
                }
            )

    def _send(
        self,
        chunk: pa.RecordBatch,
        text: np.ndarray,
        start: np.ndarray,
        key: np.ndarray,
        check: np.ndarray,
        with_earliest: bool,
    ) -> Iterator[pa.RecordBatch]:
        """Bucket the chunk's first occurrences by sequence hash, and its locally resolved matches by document."""
        doc_keys = (chunk[name].to_numpy()[text] for name in _DOCUMENT)
        occurrences = _Occurrences(
            key, check.astype(np.int32), *doc_keys, start.astype(np.int32)
        )
        repeated_idx, non_first_idx = occurrences.recurrences()
        earliest = occurrences.take(np.delete(np.arange(len(key)), non_first_idx))
        yield pack_by_key(
            "bucket",
            earliest.key % self.buckets,
            {"settled": False},
            **earliest._asdict(),
        )
        resolved = occurrences.take(repeated_idx if with_earliest else non_first_idx)
        resolved.key[:] = resolved.check[:] = (
            0  # The hashes are not read again, and zeros compress well.
        )
        yield pack_by_key(
            "bucket",
            mix64(resolved.doc ^ resolved.version) % self.buckets,
            {"settled": True},
            **resolved._asdict(),
        )


def _flatten_starts(
    chunk: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``starts`` column, returning each entry's text index and its word index within the chunk."""
    text_idx = np.repeat(np.arange(len(chunk)), get_list_lengths(chunk["starts"]))
    return text_idx, words.offsets[text_idx] + flatten_to_numpy(chunk["starts"])
