"""Find the split rules for a frontier of large nodes in a single pass over the binned rows.

Each partition builds partial histograms by node, feature and bin. These are shuffled as one array per small
group of nodes and aggregated incrementally. Rules are chosen from the totals, and only the rules are collected.

Trees that differ only in their stopping criteria mostly share their top levels, so nodes that hold the same
rows are deduplicated and counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spinney.arrays import (
    flatten_to_numpy,
    argsort_groups,
    get_list_lengths,
    pack_by_key,
    mark_run_starts,
    concat_ranges,
)
from spinney.parallel import share
from spinney.trees.columns import (
    to_row_block,
    group_by_shuffle_key,
    nodes_to_row,
    node_schema,
    iter_node_records,
)
from spinney.trees.crown import RowBlock, route_pairs, iter_tree_chunks
from spinney.trees.histograms import (
    CHUNK,
    SparseHistogram,
    choose_splits,
    choose_surrogates,
    count_cells,
    node_totals,
    pack_counts,
)
from spinney.trees.recipe import TrainingConfig
from spinney.trees.routing import Router

# Target number of histogram cells per shuffle group. One call chooses the rules for all nodes in a group.
GROUP_CELLS = 2**14
# Partitions are processed in blocks of this many rows; most fit in a single block.
BLOCK_ROWS = 2**20
_COUNTS = "address int, cell array<int>, n array<int>, ones array<int>"


def find_splits(
    binned_df: DataFrame,
    nodes: np.ndarray,
    frontier: np.ndarray,
    draw_counts: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frontier nodes with their counts and splits, and an upper bound on each child's row count."""
    broadcast = share(
        binned_df.sparkSession,
        (nodes, frontier, draw_counts, _HistogramSources.of(nodes, frontier, config)),
    )
    return _FrontierLevel(broadcast, config, for_splits=True).run(binned_df)


def find_surrogates(
    binned_df: DataFrame, nodes: np.ndarray, splits: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the nodes at the indices in ``splits`` with their surrogate rules filled in."""
    broadcast = share(
        binned_df.sparkSession,
        (nodes, splits, None, _HistogramSources.of(nodes, splits, config)),
    )
    return _FrontierLevel(broadcast, config, for_splits=False).run(binned_df)[0]


def iter_sampled_rows(
    batches: Iterator[pa.RecordBatch],
    nodes: np.ndarray,
    target_mask: np.ndarray,
    config: TrainingConfig,
) -> Iterator[tuple[RowBlock, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (block, row indices, node indices, weights) for the sampled rows that reach a leaf in ``target_mask``."""
    router = Router(nodes)
    trees = np.unique(nodes["tree"][target_mask])
    path_mask = router.narrow_to(target_mask)
    for block in _iter_blocks(batches, config):
        row_slices = [
            slice(start, start + CHUNK) for start in range(0, len(block.id), CHUNK)
        ]
        for tree_chunk in iter_tree_chunks(trees, block):
            weight_matrix = np.hstack(
                [
                    config.weights(tree_chunk, block.ticket[s], block.part[s])
                    for s in row_slices
                ]
            )
            roots = tree_chunk - nodes["tree"][0]
            if len(roots) == 1:
                rows, node_idx = router.gather(
                    block.codes, np.flatnonzero(weight_matrix > 0), roots[0], path_mask
                )
                weights = weight_matrix.take(rows)
            else:
                rows, node_idx, weights = route_pairs(
                    router, block, roots, weight_matrix
                )
                selected = np.flatnonzero(target_mask.take(node_idx))
                rows = rows.take(selected)
                node_idx = node_idx.take(selected)
                weights = weights.take(selected)
            if rows.size:
                yield block, rows, node_idx, weights


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], config: TrainingConfig
) -> Iterator[RowBlock]:
    buffer, n_rows = [], 0
    for batch in batches:
        for i, size in enumerate(get_list_lengths(batch["id"]).tolist()):
            buffer.append(batch.slice(i, 1))
            if (n_rows := n_rows + size) >= BLOCK_ROWS:
                yield to_row_block(pa.Table.from_batches(buffer), config.binning)
                buffer, n_rows = [], 0
    if n_rows:
        yield to_row_block(pa.Table.from_batches(buffer), config.binning)


def _first_equivalent_nodes(nodes: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Map each node to the index of the first node with the same rows, candidate features and rules."""
    canonical = np.arange(len(nodes))
    if config.bootstrap or config.width < config.n_features:
        return canonical
    rules = nodes["rules"].copy()
    rules["gain"] = 0
    _, rule_ids = np.unique(
        np.c_[rules.view(np.uint8), nodes["missing_left"]], axis=0, return_inverse=True
    )
    level = np.flatnonzero(nodes["node"] == 1)
    row_set_ids = config.part[nodes["tree"][level]]
    while level.size:
        _, first_idx, inverse = np.unique(
            row_set_ids * len(nodes) + rule_ids.take(level),
            return_index=True,
            return_inverse=True,
        )
        canonical[level] = level[first_idx[inverse]]
        splits = level[nodes["left"][level] > 0]
        level = (nodes["left"][splits, None] + (0, 1)).ravel()
        row_set_ids = (2 * canonical[splits, None] + (0, 1)).ravel()
    return canonical


class _HistogramSources(NamedTuple):
    """The deduplicated frontier ``slots`` for which histograms are computed.

    The histogram of source i is shared by the slots ``served[bounds[i]:bounds[i + 1]]``.
    """

    slots: np.ndarray
    served: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, frontier: np.ndarray, config: TrainingConfig
    ) -> _HistogramSources:
        grouped_slots, _, bounds = argsort_groups(
            _first_equivalent_nodes(nodes, config)[frontier]
        )
        return cls(grouped_slots[bounds[:-1]], grouped_slots, bounds)


class _FrontierLevel(NamedTuple):
    """One histogram aggregation pass that chooses the splits or surrogates for a frontier.

    A slot is an index into the frontier, and a candidate is an index into the features evaluated for that node.
    """

    frontier: Broadcast
    recipe: TrainingConfig
    for_splits: bool

    @property
    def width(self) -> int:
        return self.recipe.width if self.for_splits else self.recipe.n_features

    @property
    def group_size(self) -> int:
        return max(1, GROUP_CELLS // (self.width * self.recipe.binning.n_codes))

    def run(self, binned_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        def choose_rules(
            count_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from self._choose(*self._add_up(count_batches)).to_batches()

        (nodes, frontier, _, sources), config = self.frontier.value, self.recipe
        schema = node_schema(config.layout, "slots array<long>, ceilings array<long>")
        groups = group_by_shuffle_key(
            binned_df.mapInArrow(self._count, _COUNTS),
            math.ceil(len(sources.slots) / self.group_size),
        )
        rules_table = groups.applyInArrow(choose_rules, schema).toArrow()
        self.frontier.destroy()

        frontier_nodes = nodes[frontier]
        max_child_rows = np.zeros((len(frontier), 2), np.int64)
        if (slots := flatten_to_numpy(rules_table["slots"])).size:
            frontier_nodes[slots] = np.concatenate(
                list(iter_node_records(rules_table, config.layout))
            )
            max_child_rows[slots] = flatten_to_numpy(rules_table["ceilings"]).reshape(
                -1, 2
            )
        return frontier_nodes, max_child_rows

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, frontier, _, sources = self.frontier.value
        source_nodes = frontier[sources.slots]
        n_codes = self.recipe.binning.n_codes
        router = Router(nodes)
        node_to_source = np.full(len(nodes), len(source_nodes))
        node_to_local = np.zeros(len(nodes), np.intp)
        node_to_source[source_nodes] = np.arange(len(source_nodes))
        for block, rows, node_idx, weights in iter_sampled_rows(
            batches, nodes, node_to_source < len(source_nodes), self.recipe
        ):
            if self.for_splits:
                target = block.label.take(rows)
            else:
                target, has_value = router.ask(0, block.codes, rows, node_idx)
                rows, node_idx, weights, target = (
                    column.compress(has_value)
                    for column in (rows, node_idx, weights, target)
                )
            if (
                active_sources := np.unique(
                    node_to_source[node_idx[mark_run_starts(node_idx)]]
                )
            ).size:
                node_to_local[source_nodes[active_sources]] = np.arange(
                    len(active_sources)
                )
                source = node_to_local.take(node_idx)
                packed_counts = pack_counts(weights, target)
                features = self._features(sources.slots[active_sources])
                series, code, n, ones = count_cells(
                    block.codes, rows, source, packed_counts, features, self.recipe
                )
                candidate = series // len(active_sources)
                source = active_sources.take(series - candidate * len(active_sources))
                shuffle_key = source // self.group_size
                cell = (
                    (source - shuffle_key * self.group_size) * self.width + candidate
                ) * n_codes + code
                cell, n, ones = (column.astype(np.int32) for column in (cell, n, ones))
                yield pack_by_key("address", shuffle_key, {}, cell=cell, n=n, ones=ones)

    def _add_up(
        self, count_batches: Iterator[pa.RecordBatch]
    ) -> tuple[np.ndarray, ...]:
        """Sum one shuffle group's partial histograms into (source, candidate, code, n, ones) for the non-empty bins."""
        shape = (self.group_size, self.width, self.recipe.binning.n_codes)
        sums = {name: np.zeros(math.prod(shape), np.int64) for name in ("n", "ones")}
        for batch in count_batches:
            source_offset = batch["address"][0].as_py() * self.group_size
            cell = flatten_to_numpy(batch["cell"]).astype(np.intp)
            for name, total in sums.items():
                np.add.at(total, cell, flatten_to_numpy(batch[name]).astype(np.int64))
        non_empty = np.flatnonzero(sums["n"])
        source, candidate, code = np.unravel_index(non_empty, shape)
        return (
            source_offset + source,
            candidate,
            code,
            sums["n"][non_empty],
            sums["ones"][non_empty],
        )

    def _choose(
        self, source: np.ndarray, candidate: np.ndarray, *cell_columns: np.ndarray
    ) -> pa.Table:
        nodes, frontier, _, sources = self.frontier.value
        active_sources, starts, sizes = np.unique(
            source, return_index=True, return_counts=True
        )
        slot_counts = (
            sources.bounds[active_sources + 1] - sources.bounds[active_sources]
        )
        slots = sources.served[
            concat_ranges(sources.bounds[active_sources], slot_counts)
        ]
        sizes = sizes.repeat(slot_counts)
        cell_idx = concat_ranges(starts.repeat(slot_counts), sizes)
        series = candidate[cell_idx] * len(slots) + np.arange(len(slots)).repeat(sizes)
        order = np.argsort(series, kind="stable")
        histogram = SparseHistogram(
            series[order], *(column[cell_idx[order]] for column in cell_columns)
        )

        level_nodes = nodes[frontier[slots]]
        max_child_rows = np.zeros((len(slots), 2), np.int64)
        if self.for_splits:
            level_nodes["n_rows"], level_nodes["positives"] = node_totals(
                histogram, len(level_nodes)
            )
            max_child_rows = choose_splits(
                level_nodes, self._features(slots), histogram, self.recipe
            )
        else:
            choose_surrogates(level_nodes, histogram, self.recipe)
        return nodes_to_row(level_nodes, slots=slots, ceilings=max_child_rows)

    def _features(self, slots: np.ndarray) -> np.ndarray:
        nodes, frontier, draw_counts, _ = self.frontier.value
        level_nodes = nodes[frontier[slots]]
        return (
            self.recipe.candidates(level_nodes, draw_counts[slots])
            if self.for_splits
            else self.recipe.all_features(level_nodes)
        )
