"""Tokenize a chunk of texts and compute 64-bit hashes of its words, word windows and shingles.

Words are delimited by ASCII whitespace: the space and U+0009 to U+000D.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spinney.arrays import (
    GOLDEN_RATIO_64,
    get_binary_buffers,
    build_binary_array,
    mix64,
    generate_hash_multipliers,
    lengths_to_offsets,
    mark_run_starts,
    concat_ranges,
)

# Masks that select the low 0 to 8 bytes of a 64-bit block.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Longer words are hashed individually instead of in the vectorized loop.
_LONG_WORD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Word ``k`` is ``data[starts[k]:ends[k]]``; text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        # Pad each text with one leading space and enough trailing spaces to read any word in 8-byte blocks.
        prefix, suffix, separator = (
            pa.scalar(" " * count, texts.type) for count in (1, 8, 0)
        )
        data, text_offsets = get_binary_buffers(
            pc.binary_join_element_wise(prefix, texts, suffix, separator)
        )
        is_whitespace = (data == 32) | (data - 9 <= 4)
        starts, ends = (
            (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending_idx = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - byte_offset
            block = (
                blocks[self.starts[pending_idx] + byte_offset]
                & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ block)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def joined(self, word_indices: np.ndarray) -> pa.Array:
        """Join each text's selected words with single spaces. ``word_indices`` must be in ascending order."""
        gaps_and_words = build_binary_array(
            self.data, np.r_[0, np.column_stack([self.starts, self.ends]).ravel()]
        )
        word_lists = pa.LargeListArray.from_arrays(
            word_indices.searchsorted(self.offsets),
            gaps_and_words.take(2 * word_indices + 1),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        )


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of ``width`` words beginning at each index in ``starts``."""
    sums = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(generate_hash_multipliers(width, seed)):
        sums += hashes[offset:][starts] * multiplier
    return mix64(sums)


class ShingleSets(NamedTuple):
    """The distinct word shingles of each text, stored as hashes in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the shingle sets. A text with fewer than ``width`` words is one shingle, or none if it has no words."""
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        counts = words.counts
        text_starts = words.offsets[:-1]
        window_counts = np.maximum(counts - width + 1, 0)
        offsets = lengths_to_offsets(np.maximum(window_counts, counts > 0))
        values = np.empty(offsets[-1], np.uint64)
        values[concat_ranges(offsets[:-1], window_counts)] = hash_windows(
            hashes, concat_ranges(text_starts, window_counts), width
        )
        for length in range(1, width):
            short_text_idx = np.flatnonzero(counts == length)
            values[offsets[short_text_idx]] = hash_windows(
                hashes, text_starts[short_text_idx], length
            )

        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_new = mark_run_starts(values)
        is_new[offsets[:-1][counts > 0]] = True
        return cls(
            values[is_new], offsets - np.flatnonzero(~is_new).searchsorted(offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return (
        int(
            np.count_nonzero(
                larger.take(larger.searchsorted(smaller), mode="clip") == smaller
            )
        )
        if len(larger)
        else 0
    )
