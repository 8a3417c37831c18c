"""Grow the remaining tree levels locally, for nodes whose rows have been shuffled to a single task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spinney.trees.histograms import (
    SparseHistogram,
    to_sparse_histogram,
    choose_splits,
    choose_surrogates,
    count_cells,
    to_dense_histogram,
    pack_counts,
    unpack_counts,
)
from spinney.trees.recipe import TrainingConfig
from spinney.trees.routing import Router, create_children, has_split
from spinney.trees.wide import iter_dense_histograms, is_wide, with_best_splits

# A split node's histogram is cached for its children if it has at least this many rows per bin.
_ROWS_PER_BIN = 4
# A node with more than this many bins per row is too sparse to scan as a dense histogram.
_BINS_PER_ROW = 12
# Histogram cells of a level held in memory at a time; the split scan uses over 100 bytes per cell.
LEVEL_CELLS = 2**18


class _ParentHistograms(NamedTuple):
    """Cached parent histograms. Subtracting the smaller child's (``siblings``) gives the larger child's (``heirs``)."""

    tables: np.ndarray
    heirs: np.ndarray
    siblings: np.ndarray

    def split_of_sibling(self, n_nodes: int) -> np.ndarray:
        """Map each smaller child in a level to the index of its parent's histogram, and all other nodes to -1."""
        parent_idx = np.full(n_nodes, -1)
        parent_idx[self.siblings] = np.arange(len(self.siblings))
        return parent_idx


def finish_subtrees(
    roots: np.ndarray,
    codes: np.ndarray,
    slot: np.ndarray,
    packed_counts: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Split nodes until none can be split and return all nodes, roots first. Row i belongs to ``roots[slot[i]]``."""
    nodes = np.empty(len(roots) + 2 * len(slot), roots.dtype)
    nodes[: len(roots)], n_nodes = roots, len(roots)
    rows = np.arange(len(slot))
    frontier = np.arange(n_nodes)
    draws = np.zeros(n_nodes, np.intp)
    hists = np.zeros((config.n_features, 0, config.binning.n_codes), np.int64)
    left_slots = np.zeros(0, np.intp)
    row_major_codes = np.ascontiguousarray(codes.T) if is_wide(config) else None
    while True:
        node_totals = np.zeros(len(frontier), np.int64)
        np.add.at(node_totals, slot, packed_counts)
        nodes["n_rows"][frontier], nodes["positives"][frontier] = unpack_counts(
            node_totals
        )
        is_active = config.may_split(nodes.take(frontier)) & (draws < config.max_draws)
        if not is_active.any():
            return nodes[:n_nodes]
        right_is_larger = (
            nodes["n_rows"][frontier[left_slots + 1]]
            > nodes["n_rows"][frontier[left_slots]]
        )
        is_reusable = is_active[left_slots + right_is_larger]
        larger_children = (left_slots + right_is_larger)[is_reusable]
        smaller_children = (left_slots + ~right_is_larger)[is_reusable]
        is_active[smaller_children] = True
        new_slot = is_active.cumsum() - 1
        parent_hists = _ParentHistograms(
            hists.compress(is_reusable, axis=1),
            new_slot[larger_children],
            new_slot[smaller_children],
        )
        frontier = frontier[is_active]
        draws = draws[is_active]
        slot, rows, packed_counts = filter_by_slots(
            is_active, slot, rows, packed_counts
        )

        level = nodes.take(frontier)
        if row_major_codes is not None:
            hists, parent_slots = _split_by_dense_subtraction(
                level,
                parent_hists,
                codes,
                row_major_codes,
                rows,
                slot,
                packed_counts,
                config,
            )
        elif config.width == config.n_features:
            hists, parent_slots = _split_by_subtraction(
                level, parent_hists, codes, rows, slot, packed_counts, config
            )
        else:
            features = config.candidates(level, draws)
            parent_slots = []
            choose_splits(
                level,
                features,
                count_cells(codes, rows, slot, packed_counts, features, config),
                config,
            )
        is_split = has_split(level)
        if config.surrogates and is_split.any():
            level[is_split] = _with_surrogates(
                level[is_split],
                codes,
                *filter_by_slots(is_split, slot, rows, packed_counts),
                config,
            )
        children = create_children(level.compress(is_split))
        level["left"][is_split] = np.arange(n_nodes, n_nodes + len(children), 2)
        nodes.put(frontier, level)
        nodes[n_nodes : n_nodes + len(children)] = children
        n_nodes += len(children)

        # Route the rows of split nodes to their children; unsplit nodes are retried with a new feature sample.
        slot_offsets = np.arange(len(level)) + is_split.cumsum() - is_split
        slot = slot_offsets.take(slot) + (
            is_split.take(slot) & ~Router(level).turn(codes, rows, slot).left
        )
        frontier = np.where(is_split, level["left"], frontier).repeat(1 + is_split)
        frontier[slot_offsets[is_split] + 1] += 1
        draws = np.where(is_split, 0, draws + 1).repeat(1 + is_split)
        left_slots = slot_offsets[parent_slots]


def filter_by_slots(
    slot_mask: np.ndarray, slot: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Filter rows to the slots in ``slot_mask``, returning their renumbered slots followed by their other columns."""
    row_idx = np.flatnonzero(slot_mask.take(slot))
    return [
        (slot_mask.cumsum() - 1).take(slot.take(row_idx)),
        *(column.take(row_idx) for column in columns),
    ]


def _split_by_subtraction(
    level: np.ndarray,
    parent_hists: _ParentHistograms,
    codes: np.ndarray,
    rows: np.ndarray,
    slot: np.ndarray,
    packed_counts: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Write splits into ``level`` using histogram subtraction; return the histograms and slots of large split nodes."""
    needs_count = np.ones(len(level), bool)
    is_large = level["n_rows"] >= _ROWS_PER_BIN * config.binning.n_codes
    needs_count[parent_hists.heirs] = False
    slot_to_parent = parent_hists.split_of_sibling(len(level))
    cached_hists, cached_slots = [], []

    def split_nodes(node_slots: np.ndarray, sparse_hist: SparseHistogram) -> None:
        nodes = level[node_slots]
        large_idx = np.flatnonzero(is_large[node_slots])
        hists = to_dense_histogram(sparse_hist, large_idx, len(node_slots), config)
        choose_splits(nodes, config.all_features(nodes), sparse_hist, config)
        level[node_slots] = nodes
        cached_hists.append(hists.compress(has_split(nodes)[large_idx], axis=1))
        cached_slots.append(node_slots[large_idx][has_split(nodes)[large_idx]])

    # Siblings are processed in the same chunk, so budget for the size of the larger one.
    sizes = level["n_rows"].copy()
    sizes[parent_hists.siblings] = sizes[parent_hists.heirs]
    for node_slots, sparse_hist in _count_in_chunks(
        sizes, needs_count, codes, rows, slot, packed_counts, config
    ):
        if (smaller_children := np.flatnonzero(slot_to_parent[node_slots] >= 0)).size:
            parent_idx = slot_to_parent[node_slots[smaller_children]]
            larger_child_hists = parent_hists.tables.take(
                parent_idx, axis=1
            ) - to_dense_histogram(
                sparse_hist, smaller_children, len(node_slots), config
            )
            split_nodes(
                parent_hists.heirs[parent_idx], to_sparse_histogram(larger_child_hists)
            )
        split_nodes(node_slots, sparse_hist)
    return np.concatenate(cached_hists, axis=1), np.concatenate(cached_slots)


def _count_in_chunks(
    sizes: np.ndarray,
    slot_mask: np.ndarray,
    codes: np.ndarray,
    rows: np.ndarray,
    slot: np.ndarray,
    packed_counts: np.ndarray,
    config: TrainingConfig,
) -> Iterator[tuple[np.ndarray, SparseHistogram]]:
    """Yield the selected slots and their histograms over all features, in chunks of up to about ``LEVEL_CELLS`` cells."""
    max_cells = (
        np.minimum(sizes, config.binning.n_codes).astype(np.int64)
        * config.n_features
        * slot_mask
    )
    chunk_ids = (max_cells.cumsum() - max_cells) // LEVEL_CELLS
    for chunk_id in np.unique(chunk_ids[slot_mask]):
        in_chunk = slot_mask & (chunk_ids == chunk_id)
        (chunk_slot, chunk_rows, chunk_counts), features = filter_by_slots(
            in_chunk, slot, rows, packed_counts
        ), config.all_features(sizes[in_chunk])
        yield np.flatnonzero(in_chunk), count_cells(
            codes, chunk_rows, chunk_slot, chunk_counts, features, config
        )


def _split_by_dense_subtraction(
    level: np.ndarray,
    parent_hists: _ParentHistograms,
    codes: np.ndarray,
    row_major_codes: np.ndarray,
    rows: np.ndarray,
    slot: np.ndarray,
    packed_counts: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Variant of ``_split_by_subtraction`` for many numeric features, with histograms indexed by (bin, node, feature)."""
    n_codes = config.binning.n_codes
    slot_to_parent = parent_hists.split_of_sibling(len(level))
    needs_dense_count = (level["n_rows"] >= n_codes / _BINS_PER_ROW) | (
        slot_to_parent >= 0
    )
    is_sparse = ~needs_dense_count
    needs_dense_count[parent_hists.heirs] = is_sparse[parent_hists.heirs] = False
    for node_slots, sparse_hist in _count_in_chunks(
        level["n_rows"], is_sparse, codes, rows, slot, packed_counts, config
    ):
        sparse_nodes = level[node_slots]
        choose_splits(
            sparse_nodes, config.all_features(sparse_nodes), sparse_hist, config
        )
        level[node_slots] = sparse_nodes

    cached_hists = [np.zeros((n_codes, 0, config.n_features), np.int64)]
    cached_slots = [np.zeros(0, np.intp)]

    def split_nodes(node_slots: np.ndarray, hists: np.ndarray) -> None:
        level[node_slots] = nodes = with_best_splits(level[node_slots], hists, config)
        is_large = has_split(nodes) & (nodes["n_rows"] >= _ROWS_PER_BIN * n_codes)
        cached_hists.append(hists.compress(is_large, axis=1))
        cached_slots.append(node_slots[is_large])

    row_idx = np.flatnonzero(needs_dense_count.take(slot))
    for node_slots, hists in iter_dense_histograms(
        row_major_codes,
        rows.take(row_idx),
        slot.take(row_idx),
        packed_counts.take(row_idx),
        config,
    ):
        split_nodes(node_slots, hists)
        if (smaller_children := np.flatnonzero(slot_to_parent[node_slots] >= 0)).size:
            parent_idx = slot_to_parent[node_slots[smaller_children]]
            split_nodes(
                parent_hists.heirs[parent_idx],
                parent_hists.tables.take(parent_idx, axis=1)
                - hists.take(smaller_children, axis=1),
            )
    return np.concatenate(cached_hists, axis=1), np.concatenate(cached_slots)


def _with_surrogates(
    splits: np.ndarray,
    codes: np.ndarray,
    slot: np.ndarray,
    rows: np.ndarray,
    packed_counts: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    goes_left, has_value = Router(splits).ask(0, codes, rows, slot)
    direction_counts = pack_counts(
        unpack_counts(packed_counts)[0] * has_value, goes_left
    )
    all_slots_mask = np.ones(len(splits), bool)
    for node_slots, sparse_hist in _count_in_chunks(
        splits["n_rows"], all_slots_mask, codes, rows, slot, direction_counts, config
    ):
        nodes = splits[node_slots]
        choose_surrogates(nodes, sparse_hist, config)
        splits[node_slots] = nodes
    return splits
