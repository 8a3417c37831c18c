"""Serialize node records and binned rows as typed Spark columns, with many records per Spark row."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spinney.arrays import (
    get_binary_buffers,
    flatten_to_numpy,
    build_list_array,
    mark_run_starts,
)
from spinney.trees.binning import Binning
from spinney.trees.crown import RowBlock, TopTree

SHUFFLE_KEYS_PER_TASK = 48
# Approximate budget per shuffle: this many bytes per core or this many copies of the binned table, whichever is larger.
SHUFFLE_BYTES, SHUFFLE_COPIES = 2**28, 8
ROW_FIELDS = ("id", "part", "label")
BINNED_ROWS_SCHEMA = (
    "address int, id array<bigint>, part array<int>, label array<boolean>, codes binary"
)


def plan_shuffle_rounds(
    spark: SparkSession, item_bytes: np.ndarray, table_bytes: int
) -> list[range]:
    """Split items by size into one or more rounds, each to be shuffled after the previous round is released."""
    budget = max(
        SHUFFLE_BYTES * spark.sparkContext.defaultParallelism,
        SHUFFLE_COPIES * table_bytes,
    )
    starts = np.flatnonzero(
        mark_run_starts((item_bytes.cumsum() - item_bytes) // budget)
    )
    return [
        range(*bounds)
        for bounds in itertools.pairwise([0, *starts[1:].tolist(), len(item_bytes)])
    ]


def group_by_shuffle_key(
    df: DataFrame, n_keys: int, least_waves: int = 1
) -> GroupedData:
    """Group by the ``address`` shuffle key, distributing the keys evenly across tasks.

    Spark would otherwise size partitions by bytes, which underestimates the work per key.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = max(least_waves, math.ceil(n_keys / SHUFFLE_KEYS_PER_TASK / n_cores))
    return df.repartitionById(
        max(1, min(n_keys, n_waves * n_cores)), "address"
    ).groupBy("address")


def to_code_matrix(codes: pa.Array | pa.ChunkedArray, binning: Binning) -> np.ndarray:
    """Unpack a binary column of packed rows into a code matrix of shape (n_features, n_rows)."""
    data, _ = get_binary_buffers(
        codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    )
    return binning.unpack(data)


def to_row_block(table: pa.Table, binning: Binning) -> RowBlock:
    """Flatten the list columns of a ``BINNED_ROWS_SCHEMA`` table into a ``RowBlock``."""
    batch = pa.record_batch(
        {name: flatten_to_numpy(table[name]) for name in ROW_FIELDS}
    )
    return RowBlock(batch, to_code_matrix(table["codes"], binning), binning)


def nodes_to_row(nodes: np.ndarray, **extra_columns: np.ndarray) -> pa.Table:
    """Serialize nodes as one row with ``n_nodes`` and a list column for each node field and extra column."""
    fields = {
        **_fields(nodes),
        "cut": nodes["rules"]["cut"].astype(np.int32),
        **extra_columns,
    }
    list_columns = {
        name: build_list_array([0, values.size], values.ravel())
        for name, values in fields.items()
    }
    return pa.table({"n_nodes": [len(nodes)], **list_columns})


def node_schema(dtype: np.dtype, extra_ddl: str) -> StructType:
    return StructType(
        [
            *from_arrow_schema(nodes_to_row(np.empty(0, dtype)).schema),
            *StructType.fromDDL(extra_ddl),
        ]
    )


def iter_node_records(
    table: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the node records of each row serialized by ``nodes_to_row``. Fields with no column default to 0."""
    for row_idx, n_nodes in enumerate(table["n_nodes"].to_pylist()):
        nodes = np.zeros(n_nodes, dtype)
        for name, field in _fields(nodes).items():
            if name in table.column_names and field.size:
                cell = table[name][row_idx]
                values = (
                    np.frombuffer(cell.as_buffer(), np.uint8)
                    if name == "levels"
                    else np.asarray(cell.values)
                )
                field[...] = values.reshape(field.shape)
        yield nodes


def top_tree_to_row(top_tree: TopTree) -> pa.Table:
    return nodes_to_row(top_tree.nodes, homes=top_tree.parcel, roots=top_tree.root)


def top_tree_from_row(row: pa.Table, dtype: np.dtype) -> TopTree:
    [nodes] = iter_node_records(row, dtype)
    return TopTree(
        nodes, flatten_to_numpy(row["homes"]), flatten_to_numpy(row["roots"])
    )


def _fields(nodes: np.ndarray) -> dict[str, np.ndarray]:
    node_fields = {name: nodes[name] for name in nodes.dtype.names if name != "rules"}
    return node_fields | {
        name: nodes["rules"][name] for name in nodes["rules"].dtype.names
    }
