"""Extract n-grams and store their statistics as sorted hash arrays in Arrow files that tasks memory-map."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinney.arrays import (
    build_list_array,
    mix64,
    generate_hash_multipliers,
    lengths_to_offsets,
    build_struct_array,
)
from spinney.llm.files import is_local_path, resolve_filesystem, new_file, open_file
from spinney.llm.words import TokenizedTexts

# Sentinel word hashes that mark the start and end of a text.
START, END = 0, 1
# Size of each partition relative to the previous one, whose finished tables reduce the space left for shuffles.
_PARTITION_SIZE_RATIO = 0.8


def extract_ngrams(
    texts: pa.Array, order: int, part: int = 0, parts: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token of a partition as a row of word hashes, and each text's row offsets.

    Tokens are the ASCII-lowercased words plus one end marker. The preceding word determines a token's partition.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(words.counts + order)
    markers = np.tile(np.array([START] * (order - 1) + [END], np.uint64), len(texts))
    marker_positions = np.column_stack(
        [*[words.offsets[:-1]] * (order - 1), words.offsets[1:]]
    ).ravel()
    tokens = np.insert(words.hashes(), marker_positions, markers)
    is_ngram_start = _assign_partitions(tokens[order - 2 :], parts) == part
    is_ngram_start[
        np.minimum(
            padded_offsets[1:, None] - np.arange(1, order), len(is_ngram_start) - 1
        )
    ] = False
    starts = np.flatnonzero(is_ngram_start)
    return np.column_stack(
        [tokens[shift:].take(starts) for shift in range(order)]
    ), starts.searchsorted(padded_offsets)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return mix64(
        sum(
            words * multiplier
            for words, multiplier in zip(
                ngrams.T, generate_hash_multipliers(ngrams.shape[1], seed=0)
            )
        )
    )


def _assign_partitions(word_hashes: np.ndarray, parts: int) -> np.ndarray:
    upper_bounds = np.cumsum(_PARTITION_SIZE_RATIO ** np.arange(parts))
    partition_by_prefix = upper_bounds.searchsorted(
        np.linspace(0, upper_bounds[-1], 2**12, endpoint=False)
    ).astype(np.uint64)
    return partition_by_prefix.take((word_hashes >> 52).view(np.int64))


class NgramTable(NamedTuple):
    """Identifies the statistics table for sequences of ``width`` words, either as n-grams or as contexts.

    An n-gram table stores counts. Below the highest order these are continuation counts (the number of distinct
    preceding words), and unigrams also store their raw occurrence count in the last column. A context table stores
    the total count of each context's n-grams, and how many of them have a count of 1, 2, and 3 or more.
    """

    width: int
    is_context: bool


class ShardLayout(NamedTuple):
    """The storage location and sharding scheme of a model's tables.

    The word before the predicted word selects one of ``parts`` partitions, which are counted sequentially. The hash
    of the whole sequence selects one of that partition's ``shards``, so frequent words or contexts do not cause skew.
    """

    folder: str
    order: int
    parts: int
    shards: int

    @property
    def tables(self) -> list[NgramTable]:
        candidates = (
            NgramTable(width, is_context)
            for width in range(1, self.order + 1)
            for is_context in (False, True)
        )
        return list(candidates)[:-1]

    def shard_count(self, table: NgramTable) -> int:
        return self.shards * (self.parts if table.width > 1 else 1)

    def address(
        self, table: NgramTable, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard ID and lookup key in ``table`` for each highest-order n-gram."""
        end = self.order - table.is_context
        keys = hash_ngrams(ngrams[:, end - table.width : end])
        part = _assign_partitions(ngrams[:, -2], self.parts) if table.width > 1 else 0
        return part * self.shards + keys % self.shards, keys

    def location(self, table: NgramTable, shard: int) -> str:
        return f"{self.folder}/{'contexts' if table.is_context else 'ngrams'}-{table.width}/{shard}.arrow"


class Shard(NamedTuple):
    """Sorted hashes and their statistics, stored in about six bytes per entry.

    The leading bits of a hash select a bucket, which stores the next 32 bits (``tails``) of about six hashes, so the
    false positive rate is about one in a billion lookups. Statistics are dictionary-encoded, and the first
    dictionary entry, all zeros, represents a missing key.
    """

    offsets: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    statistics: np.ndarray

    @staticmethod
    def write(path: str, sorted_keys: np.ndarray, statistics: np.ndarray) -> None:
        bucket_bits = max(len(sorted_keys).bit_length() - 3, 1)
        num_columns = statistics.shape[1]
        buckets, tails = _split_keys(sorted_keys, bucket_bits)
        rows = np.vstack([np.zeros(num_columns, np.int64), statistics])
        encoded = pa.Array.from_buffers(
            pa.binary(8 * num_columns), len(rows), [None, pa.py_buffer(rows)]
        ).dictionary_encode()
        distinct_rows = np.frombuffer(
            encoded.dictionary.buffers()[1],
            np.int64,
            len(encoded.dictionary) * num_columns,
        )
        values = pa.DictionaryArray.from_arrays(
            encoded.indices.to_numpy()[1:].astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            pa.FixedSizeListArray.from_arrays(distinct_rows, num_columns),
        )
        offsets = lengths_to_offsets(np.bincount(buckets, minlength=2**bucket_bits))
        batch = pa.record_batch(
            {
                "entries": build_list_array(
                    offsets, build_struct_array(tail=tails, statistics=values)
                )
            }
        )
        with new_file(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)

    @classmethod
    def open(cls, path: str) -> Shard:
        """Memory-map a local shard so that all workers on a machine share its pages, or read a remote one."""
        with (
            pa.memory_map(resolve_filesystem(path)[1])
            if is_local_path(path)
            else open_file(path)
        ) as file:
            entries = pa.ipc.open_file(file).get_batch(0)["entries"]
        tails, values = entries.values.flatten()
        statistics = values.dictionary.values.to_numpy().reshape(
            len(values.dictionary), -1
        )
        return cls(
            entries.offsets.to_numpy(),
            tails.to_numpy(),
            values.indices.to_numpy(),
            statistics,
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the statistics for each key, using binary search within its bucket."""
        codes = np.zeros(len(keys), np.intp)
        if len(self.tails):
            buckets, tails = _split_keys(keys, len(self.offsets).bit_length() - 1)
            pos = self.offsets.take(buckets).astype(np.intp)
            last = self.offsets[1:].take(buckets) - 1
            for bit in reversed(range(int((last - pos).max(initial=0)).bit_length())):
                probe = np.minimum(pos + 2**bit, last)
                pos = np.maximum(pos, probe * (self.tails.take(probe) <= tails))
            found = (pos <= last) & (self.tails.take(pos, mode="clip") == tails)
            codes = self.codes.take(pos, mode="clip") * found
        return self.statistics.take(codes, axis=0)


def _split_keys(keys: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 64 - bucket_bits).view(np.int64), (keys >> 32 - bucket_bits).astype(
        np.uint32
    )
