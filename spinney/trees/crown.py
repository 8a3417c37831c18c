"""The top levels of a tree group, and the routing of row blocks through them.

The top tree holds the nodes that have too many rows for one task. The subtrees below it are stored
in parcels. A parcel is a set of subtrees with a bounded number of training rows, grown by one
task and stored as one row of a Spark table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spinney.arrays import mix64
from spinney.trees.binning import Binning
from spinney.trees.routing import MAX_PAIRS_PER_CHUNK, Router

# Sentinel parcel ids: the node is stored in this top tree, or belongs to another tree group and is only used for routing.
NO_PARCEL, FOREIGN = -1, -2


class TopTree(NamedTuple):
    """Node records, tree roots first, with each subtree root's ``parcel`` id and ``root`` index within that parcel."""

    nodes: np.ndarray
    parcel: np.ndarray
    root: np.ndarray

    @property
    def trees(self) -> np.ndarray:
        return self.nodes["tree"][self.nodes["node"] == 1]

    def grafted(self, parcels: Mapping[int, np.ndarray]) -> TopTree:
        """Return the top tree with the subtrees of the given parcels attached at their subtree roots."""
        offsets = np.zeros(max(parcels, default=0) + 1, np.int64)
        n_nodes = len(self.nodes)
        for parcel_id, nodes in parcels.items():
            np.add(nodes["left"], n_nodes, out=nodes["left"], where=nodes["left"] > 0)
            offsets[parcel_id], n_nodes = n_nodes, n_nodes + len(nodes)
        nodes = np.concatenate([self.nodes, *parcels.values()])
        subtree_roots = np.flatnonzero(np.isin(self.parcel, list(parcels)))
        nodes[subtree_roots] = nodes[
            offsets[self.parcel[subtree_roots]] + self.root[subtree_roots]
        ]
        parcel_ids = np.r_[
            self.parcel, np.full(n_nodes - len(self.nodes), NO_PARCEL, np.int32)
        ]
        parcel_ids[subtree_roots] = NO_PARCEL
        return TopTree(nodes, parcel_ids, self.root)


class RowBlock:
    """A batch of binned rows: the code matrix, and each row's ``id``, ``part``, ``label`` and id hash (``ticket``)."""

    def __init__(self, batch: pa.RecordBatch, codes: np.ndarray, binning: Binning):
        self.batch = batch
        self.codes = np.ascontiguousarray(codes)
        self.binning = binning
        self.id, self.part, self.label = (
            np.asarray(batch[name]) for name in ("id", "part", "label")
        )
        self.ticket = mix64(self.id)

    @cached_property
    def bytes_by_row(self) -> np.ndarray:
        return self.binning.pack(self.codes)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int = MAX_PAIRS_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Concatenate Spark's small Arrow batches so that each task emits fewer partial results."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_rows := n_rows + batch.num_rows) >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffered)


def iter_tree_chunks(trees: np.ndarray, block: RowBlock) -> Iterator[np.ndarray]:
    chunk_size = max(1, MAX_PAIRS_PER_CHUNK // len(block.id))
    return (
        trees[start : start + chunk_size] for start in range(0, len(trees), chunk_size)
    )


def route_pairs(
    router: Router, block: RowBlock, roots: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, final top-tree node and weight of each (root, row) pair with a nonzero weight."""
    pair_idx = np.flatnonzero(weights > 0)
    tree_idx = pair_idx // len(block.id)
    row_idx = pair_idx - tree_idx * len(block.id)
    return (
        row_idx,
        router.descend(block.codes, row_idx, roots.take(tree_idx)),
        weights.take(pair_idx),
    )
