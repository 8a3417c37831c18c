"""NumPy helpers for ragged arrays: many short segments stored contiguously, as in an Arrow list column.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    return mix64(mix64(np.array([seed])) + np.arange(count, dtype=np.uint64)) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to a scalar. Empty segments yield 0."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values[: offsets[-1]], offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge those that overlap. Adjacent spans are not merged."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = starts[1:] >= max_ends[:-1]
    return starts[np.r_[True, is_boundary]], max_ends[np.r_[is_boundary, True]]


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array. Spark has no unsigned types, so uint64 becomes int64 and uint8 lists become binary."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint8:
        return build_binary_array(values, offsets).cast(pa.binary())
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def get_list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def argsort_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group small integer keys, returning the stable sort order, the distinct keys and the group offsets."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(mark_run_starts(sorted_keys))
    return (
        order,
        sorted_keys[group_starts].astype(np.int64),
        np.r_[group_starts, len(keys)],
    )


def pack_by_key(
    name: str, row_keys: np.ndarray, constants: dict, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key, collecting each column's values for that key into a list.

    Spark shuffles one list far more cheaply than the equivalent rows. Multidimensional values are flattened.
    """
    order, distinct_keys, offsets = argsort_groups(row_keys)
    list_columns = {
        column: build_list_array(
            offsets * math.prod(values.shape[1:]), values.take(order, axis=0).ravel()
        )
        for column, values in columns.items()
    }
    constant_columns = {
        column: pa.repeat(value, len(distinct_keys))
        for column, value in constants.items()
    }
    return pa.record_batch(
        {name: pa.array(distinct_keys, pa.int32()), **constant_columns, **list_columns}
    )
