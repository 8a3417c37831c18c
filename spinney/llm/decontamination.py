"""Detection of benchmark items in training documents, using size-partitioned MinHash containment search.

A short item inside a long document has very low Jaccard similarity with it, so no single sketch length suits all
pairs. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), sets are partitioned by size, and the size bounds of
two partitions convert the containment threshold into a minimum Jaccard similarity for matches between them. That
determines how many MinHash values a document uses to probe each item partition. Candidates are then verified against
their full shingle sets. The item index is broadcast to avoid shuffling the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, octet_length, size, sort_array

from spinney.arrays import (
    get_binary_buffers,
    build_binary_array,
    build_list_array,
    concat_ranges,
    build_struct_array,
)
from spinney.llm.texts import column, map_texts, sanitize_text
from spinney.llm.words import ShingleSets, intersection_size
from spinney.operators.ordering import with_running_totals
from spinney.parallel import share
from spinney.storage import checkpoint

# Maximum item text per broadcast index, exceeded by at most one item. Each extra block costs a pass over the corpus.
BLOCK_BYTES = 16 * 2**20
_ITEM_OVERHEAD_BYTES = 64
_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Matching settings: a document contains an item if at least ``threshold`` of the item's shingles occur in it.

    Words are compared in lowercase, without ASCII punctuation. ``miss_rate`` bounds the false negative probability
    for a pair at the threshold, and is split evenly between the item sketch and the document sketch.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and a shingle needs a word"
            )

    def shingles(self, texts: pa.Array) -> ShingleSets:
        data, offsets = get_binary_buffers(pc.utf8_lower(texts))
        normalized = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        return ShingleSets.of(
            build_binary_array(normalized, offsets), self.shingle_words
        )

    def sketch_length(self, match_probability: np.ndarray | float) -> np.ndarray:
        """Return the number of MinHash values needed to find a shared hash, given the per-hash match probability."""
        return np.ceil(-math.log(self.miss_rate / 2) / match_probability).astype(
            np.int64
        )

    def least_similarity(
        self, min_item_size: int, max_doc_sizes: np.ndarray
    ) -> np.ndarray:
        min_overlap = self.threshold * min_item_size
        return min_overlap / np.maximum(
            max_doc_sizes + min_item_size - min_overlap, min_overlap
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id and ``matches``: the ``item_id`` and exact ``containment`` of its items, sorted by item id.

    ``items`` has the columns ``item_id`` and ``text``. Item rows are deduplicated, and a null ``item_id`` is reported
    as null. An item shorter than one shingle matches only a document consisting of exactly those words. Null or
    empty text on either side never matches. Each document is searched independently and in full, so null ids,
    duplicate ids and duplicate rows pass through.
    """
    result_df = docs.select(
        column(id_column).alias("id"),
        column(text_column).alias("text"),
        array().cast(_MATCHES_SCHEMA).alias("matches"),
    )
    for block_idx, matches in enumerate(
        _iter_block_matches(items, containment, "text", block_bytes)
    ):
        result_df = (checkpoint(result_df) if block_idx else result_df).withColumn(
            "matches", concat("matches", matches)
        )
    return result_df.select(
        col("id").alias(id_column), sort_array("matches").alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with all columns unchanged."""
    for block_idx, matches in enumerate(
        _iter_block_matches(items, containment, text_column, block_bytes)
    ):
        docs = (checkpoint(docs) if block_idx else docs).filter(size(matches) == 0)
    return docs


def _iter_block_matches(
    items: DataFrame, containment: ContainmentConfig, text_column: str, block_bytes: int
) -> Iterator[Column]:
    for block in _iter_item_blocks(items, block_bytes):
        if block.num_rows:
            index = share(items.sparkSession, _ItemIndex(block, containment))
            yield map_texts(text_column, partial(_search_index, index), _MATCHES_SCHEMA)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = items.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    items = items.withColumn("bytes", octet_length("text") + _ITEM_OVERHEAD_BYTES)
    total_bytes = items.select(F.sum("bytes")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    cumulative_df = checkpoint(
        with_running_totals(items, [], ["item_id", "text"], ["bytes"])
    )
    for start in range(0, total_bytes, block_bytes):
        yield cumulative_df.filter(
            col("bytes_so_far").between(start + 1, start + block_bytes)
        ).toArrow()


def _search_index(index: Broadcast, chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return map(index.value.matches, chunks)


def _get_size_class(sizes: np.ndarray) -> np.ndarray:
    """Return each set's size class. Class c covers sizes 2 ** (c - 1) to 2 ** c - 1; class 0 is the empty set."""
    return np.frexp(sizes)[1].astype(np.int64)


def _compute_bottom_k_sketches(
    sets: ShingleSets, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``lengths[i]`` of the smallest hashes of each set ``i``, concatenated, and their end offsets."""
    lengths = np.minimum(lengths, sets.sizes)
    return sets.values[concat_ranges(sets.offsets[:-1], lengths)], np.cumsum(lengths)


class _SizeClassIndex:
    """Sorted MinHash values of the items in one size class, with a bitmap prefilter that rejects most probes."""

    def __init__(
        self, sets: ShingleSets, member_mask: np.ndarray, containment: ContainmentConfig
    ):
        self.containment = containment
        self.smallest = int(sets.sizes[member_mask].min())
        hashes, end_offsets = _compute_bottom_k_sketches(
            sets, member_mask * containment.sketch_length(containment.threshold)
        )
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = end_offsets.searchsorted(order, "right")
        self.filter = np.zeros(8 << len(hashes).bit_length(), bool)
        self.filter[self._slots(hashes)] = True

    def candidates(self, docs: ShingleSets) -> np.ndarray:
        """Return the (document, item) index pairs whose sketches share a hash."""
        min_similarity = self.containment.least_similarity(
            self.smallest, 2 ** _get_size_class(docs.sizes) - 1
        )
        probes, end_offsets = _compute_bottom_k_sketches(
            docs, self.containment.sketch_length(min_similarity)
        )
        filter_hits = np.flatnonzero(self.filter[self._slots(probes)])
        left, right = (
            self.hashes.searchsorted(probes[filter_hits], side)
            for side in ("left", "right")
        )
        doc_indices = end_offsets.searchsorted(
            np.repeat(filter_hits, right - left), "right"
        )
        return np.column_stack(
            [doc_indices, self.items[concat_ranges(left, right - left)]]
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.filter) - 1)


class _ItemIndex:
    def __init__(self, items: pa.Table, containment: ContainmentConfig):
        self.containment = containment
        self.ids = items["item_id"].combine_chunks()
        self.sets = containment.shingles(items["text"].combine_chunks())
        classes = _get_size_class(self.sets.sizes)
        self.partitions = [
            _SizeClassIndex(self.sets, classes == size_class, containment)
            for size_class in np.unique(classes)
            if size_class
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        docs = self.containment.shingles(texts)
        candidates = [
            np.empty((0, 2), np.int64),
            *(partition.candidates(docs) for partition in self.partitions),
        ]
        pairs = np.unique(np.concatenate(candidates), axis=0)
        overlaps = np.array(
            [
                intersection_size(self.sets.row(item), docs.row(doc))
                for doc, item in pairs.tolist()
            ]
        )
        scores = overlaps / self.sets.sizes[pairs[:, 1]]
        is_match = scores >= self.containment.threshold
        matches = build_struct_array(
            item_id=self.ids.take(pairs[is_match, 1]), containment=scores[is_match]
        )
        return build_list_array(
            pairs[is_match, 0].searchsorted(np.arange(len(texts) + 1)), matches
        )
