"""Helpers for passing texts to Python tasks in size-bounded chunks, regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from spinney.arrays import mark_run_starts
from spinney.operators.columns import quoted

CHUNK_BYTES = 2**20


def column(name: str, table: str | None = None) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(f"{table}.{quoted(name)}" if table else quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def count_text_bytes(docs: DataFrame, text_column: str) -> int:
    return (
        docs.select(F.sum(octet_length(column(text_column).cast("string")))).first()[0]
        or 0
    )


def slice_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's first row, is at most ``limit``."""
    starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes + 1) // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"], limit)
    )


def map_texts(
    text_column: str,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to text chunks as an Arrow UDF returning one value per text. No other column leaves the JVM."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[chunk_slice]
            for texts in batches
            for chunk_slice in iter_chunk_slices(texts, limit)
        )

    return arrow_udf(map_chunks, schema)(sanitize_text(text_column))
