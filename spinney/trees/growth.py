"""Distributed training of many histogram-based trees at once, based on PLANET (Panda et al., 2009).

1. Rows are binned once and checkpointed, using one byte per feature, or more for high-cardinality categories.
2. Roots, and all nodes with more than ``task_rows`` rows, are split level by level from histograms
   aggregated by Spark. These upper levels form the top tree. All trees share the same passes while the
   top tree is small enough to broadcast. Otherwise the tree group is split in half, within a tree if
   necessary, and each half is trained independently.
3. The rows of smaller nodes are shuffled once into evenly sized subtree batches, and each batch is
   trained locally in one task, so deep levels need no further passes over the table. Every tree needs
   its own copy of the rows, so the shuffle runs in rounds, with only one round on disk at a time.

No shuffle group exceeds twice ``task_rows`` rows, regardless of table size or skew, and the model
stays in Spark tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from spinney.arrays import flatten_to_numpy, get_list_lengths, pack_by_key
from spinney.formula import ModelFormula
from spinney.functions.labels import validated_label_sql
from spinney.operators.columns import quoted
from spinney.operators.joins import union_by_name
from spinney.parallel import share, run_concurrently
from spinney.storage import checkpoint
from spinney.trees.binning import MAX_BINS, Binning, fit_binning
from spinney.trees.columns import (
    BINNED_ROWS_SCHEMA,
    ROW_FIELDS,
    group_by_shuffle_key,
    to_code_matrix,
    top_tree_to_row,
    plan_shuffle_rounds,
    nodes_to_row,
    node_schema,
)
from spinney.trees.crown import FOREIGN, NO_PARCEL, RowBlock, TopTree, coalesce_batches
from spinney.trees.forest import Forest, TreeGroup
from spinney.trees.histograms import pack_counts
from spinney.trees.levels import (
    BLOCK_ROWS,
    find_splits,
    find_surrogates,
    iter_sampled_rows,
)
from spinney.trees.recipe import TrainingConfig
from spinney.trees.routing import create_children, has_split, create_leaves
from spinney.trees.spec import TreeSpec
from spinney.trees.subtrees import finish_subtrees

TASK_ROWS = 2**18
# Smaller nodes are combined into subtree batches of about this many rows.
SUBTREE_BATCH_ROWS = 2**16
# Size limit for a tree group's top tree, which has to be broadcast.
TOP_TREE_BYTES = 32 * 2**20
_BINNING_BATCH_ROWS = 2**14
_SUBTREE_ROOT_STATE = -3
_SHUFFLED_ROWS_SCHEMA = "bud int, weight array<tinyint>, codes binary, address int"


def grow_forest(
    df: DataFrame,
    formula: ModelFormula,
    specs: Sequence[TreeSpec],
    *,
    bootstrap: bool = False,
    rows_per_tree: int | None = None,
    features_per_node: int | None = None,
    surrogates: int = 0,
    bins: int | Binning = MAX_BINS,
    part_column: str | None = None,
    task_rows: int = TASK_ROWS,
    crown_bytes: int = TOP_TREE_BYTES,
) -> Forest:
    """Train one tree per spec on the labelled rows. A tree's id is its index in ``specs``.

    Labels must be 0, 1 or missing; any other value raises an error. ``task_rows`` and ``crown_bytes``
    do not affect the fitted trees.

    Args:
        bootstrap: Train each tree on its own sample, drawn with replacement.
        rows_per_tree: Draw each tree's bootstrap sample from its own random subset of about this many
            labelled rows, which bounds the tree size and shuffle volume. Defaults to all rows.
        features_per_node: Number of candidate features per node, tried in random order. Further sets of
            this size are drawn only while no split is found. Defaults to all features, in formula order.
        surrogates: Number of surrogate rules to learn per split. Rows that no rule can route go to the
            larger child.
        bins: Maximum number of bins per numeric feature, or a previously fitted ``Binning``.
        part_column: Column identifying the datasets that ``TreeSpec.part`` refers to.
        task_rows: Maximum row count of a node whose subtree is trained in a single task.
        crown_bytes: Maximum size of each top-tree broadcast, in bytes.
    """
    if not specs or not formula.features:
        raise ValueError("a forest needs at least one tree and one feature")
    if rows_per_tree is not None and (rows_per_tree < 1 or not bootstrap):
        raise ValueError("rows_per_tree must be positive, and needs bootstrap samples")
    label_sql = validated_label_sql(formula.label)
    part_sql = f"int({quoted(part_column) if part_column else 0})"
    spark, df = df.sparkSession, df.filter(f"{label_sql} IS NOT NULL")
    counts, binning = run_concurrently(
        spark,
        df.groupBy(expr(part_sql)).agg(count("*"), count_if(expr(label_sql))).collect,
        lambda: bins if isinstance(bins, Binning) else fit_binning(df, formula, bins),
    )
    totals = {part: (n, positives) for part, n, positives in counts}
    config = TrainingConfig(
        specs, binning, totals, bootstrap, features_per_node, surrogates, rows_per_tree
    )
    passthrough_exprs = [
        f"bigint({quoted(formula.id)}) AS id",
        f"{part_sql} AS part",
        f"{label_sql} AS label",
    ]
    binned_df = _bin_rows(
        df.selectExpr(*binning.inputs(df), *passthrough_exprs),
        binning,
        sum(n for n, _ in totals.values()),
    )

    groups = []
    pending = [_TopTreeBuilder.of_roots(config)]
    while pending:
        builder = pending.pop()
        if builder.is_too_large(crown_bytes):
            pending += builder.halves()
        elif builder.frontier.size:
            pending.append(builder.grown(binned_df, config, task_rows))
        else:
            groups.append(
                _finish_tree_group(
                    builder,
                    binned_df,
                    config,
                    task_rows,
                    is_alone=not groups and not pending,
                )
            )
    return Forest(spark, formula, config, groups)


def _bin_rows(input_df: DataFrame, binning: Binning, n_rows: int) -> DataFrame:
    """Bin the rows and checkpoint them packed into arrays, which later passes read much faster than single rows."""
    # Only repartition small tables; large ones already have enough partitions.
    parallelism = input_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = parallelism if n_rows < parallelism * BLOCK_ROWS else 1

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _BINNING_BATCH_ROWS):
            block = RowBlock(batch, binning.encode(batch), binning)
            fields = {name: getattr(block, name) for name in ROW_FIELDS}
            yield pack_by_key(
                "address",
                block.ticket % n_buckets,
                {},
                **fields,
                codes=block.bytes_by_row,
            )

    binned_df = input_df.mapInArrow(encode_batches, BINNED_ROWS_SCHEMA)
    return checkpoint(
        binned_df.repartitionById(n_buckets, "address") if n_buckets > 1 else binned_df
    )


class _TopTreeBuilder(NamedTuple):
    """A top tree under construction.

    For a frontier node, ``state`` is the number of failed feature draws. For any other node it is a
    negative sentinel indicating where the node is stored.
    """

    nodes: np.ndarray
    state: np.ndarray

    @classmethod
    def of_roots(cls, config: TrainingConfig) -> _TopTreeBuilder:
        nodes = create_leaves(config.layout, np.arange(len(config.specs)), 1)
        # A tree with an empty sample keeps these counts, so it predicts the overall positive rate.
        nodes["n_rows"], nodes["positives"] = config.n_rows, config.positives
        return cls(nodes, np.zeros(len(nodes), np.int32))

    @property
    def frontier(self) -> np.ndarray:
        return np.flatnonzero(self.state >= 0)

    def is_too_large(self, max_bytes: int) -> bool:
        projected_bytes = (
            len(self.nodes) + 2 * len(self.frontier)
        ) * self.nodes.itemsize
        return (
            projected_bytes > max_bytes and np.count_nonzero(self.state != FOREIGN) > 1
        )

    def halves(self) -> list[_TopTreeBuilder]:
        """Split the nodes into two builders in depth-first order, each including its nodes' ancestors."""
        owned_idx = np.flatnonzero(self.state != FOREIGN)
        position, depth = np.frexp(self.nodes["node"][owned_idx])
        dfs_order = owned_idx[
            np.lexsort((depth, position, self.nodes["tree"][owned_idx]))
        ]
        return [self._around(half) for half in np.array_split(dfs_order, 2)]

    def _around(self, owned_idx: np.ndarray) -> _TopTreeBuilder:
        left = self.nodes["left"]
        state = np.full_like(self.state, FOREIGN)
        state[owned_idx] = self.state[owned_idx]
        is_required = state != FOREIGN
        splits = np.flatnonzero(left)
        while (
            parents := splits[
                (is_required[left[splits]] | is_required[left[splits] + 1])
                & ~is_required[splits]
            ]
        ).size:
            is_required[parents] = True
        keep_mask = is_required.copy()
        left_children = left[splits[is_required[splits]]]
        keep_mask[left_children] = keep_mask[left_children + 1] = True
        nodes = self.nodes[keep_mask]
        nodes["left"] = np.where(
            is_required & (left > 0), keep_mask.cumsum()[left] - 1, 0
        )[keep_mask]
        return _TopTreeBuilder(nodes, state[keep_mask])

    def grown(
        self, binned_df: DataFrame, config: TrainingConfig, task_rows: int
    ) -> _TopTreeBuilder:
        """Grow the top tree by one level. The new nodes' ``n_rows`` values are upper bounds."""
        (nodes, state), frontier = self, self.frontier
        nodes[frontier], max_child_rows = find_splits(
            binned_df, nodes, frontier, state[frontier], config
        )
        is_split = has_split(nodes[frontier])
        n_draws = state[frontier] + 1
        should_retry = (
            ~is_split & config.may_split(nodes[frontier]) & (n_draws < config.max_draws)
        )
        state[frontier], parents = (
            np.where(should_retry, n_draws, NO_PARCEL),
            frontier[is_split],
        )
        if config.surrogates and parents.size:
            nodes[parents] = find_surrogates(binned_df, nodes, parents, config)

        children = create_children(nodes[parents])
        children["n_rows"] = max_child_rows[is_split].ravel()
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
        return _TopTreeBuilder(
            np.concatenate([nodes, children]),
            np.r_[
                state, np.where(children["n_rows"] > task_rows, 0, _SUBTREE_ROOT_STATE)
            ],
        )


def _finish_tree_group(
    builder: _TopTreeBuilder,
    binned_df: DataFrame,
    config: TrainingConfig,
    task_rows: int,
    is_alone: bool,
) -> TreeGroup:
    """Train the subtrees below a completed top tree.

    If there are several tree groups, each top tree is checkpointed to shared storage so that none stays in memory.
    """
    spark = binned_df.sparkSession
    subtree_roots = np.flatnonzero(builder.state == _SUBTREE_ROOT_STATE)
    subtree_roots = subtree_roots[
        np.argsort(builder.nodes["tree"][subtree_roots], kind="stable")
    ]
    sizes = builder.nodes["n_rows"][subtree_roots].astype(np.int64)
    rows_per_batch = max(
        1,
        min(
            task_rows,
            SUBTREE_BATCH_ROWS,
            sizes.sum() // (2 * spark.sparkContext.defaultParallelism),
        ),
    )
    _, root_batch_ids = np.unique(
        (sizes.cumsum() - sizes) // rows_per_batch, return_inverse=True
    )
    top_tree = TopTree(
        builder.nodes,
        builder.state.astype(np.int32),
        np.zeros(len(builder.nodes), np.int32),
    )
    top_tree.parcel[subtree_roots] = root_batch_ids
    top_tree.root[subtree_roots] = np.arange(len(subtree_roots)) - np.searchsorted(
        root_batch_ids, root_batch_ids
    )

    top_tree_bc = share(spark, top_tree)
    row_bytes = config.binning.row_bytes + 1
    table_bytes = row_bytes * sum(n_rows for n_rows, _ in config.totals.values())
    rounds = plan_shuffle_rounds(
        spark, row_bytes * np.bincount(root_batch_ids, sizes), table_bytes
    )
    round_results = [
        (
            batch_ids,
            _grow_subtree_batches(
                binned_df, _SubtreeShuffle(top_tree_bc, config, batch_ids)
            ),
        )
        for batch_ids in rounds
    ]
    top_tree_df = spark.createDataFrame(top_tree_to_row(top_tree))
    subtrees_df = union_by_name(df for _, df in round_results)
    top_tree_bc.unpersist()
    top_tree_df = top_tree_df if is_alone else checkpoint(top_tree_df)
    return TreeGroup(
        top_tree.trees.tolist(),
        len(builder.nodes),
        config.layout,
        top_tree_df,
        subtrees_df,
        round_results,
    )


def _grow_subtree_batches(binned_df: DataFrame, shuffle: _SubtreeShuffle) -> DataFrame:
    grouped = group_by_shuffle_key(
        binned_df.mapInArrow(shuffle.send, _SHUFFLED_ROWS_SCHEMA),
        len(shuffle.parcels),
        least_waves=3,
    )
    subtrees_df = grouped.applyInArrow(
        lambda table: shuffle.finish(table),
        node_schema(shuffle.recipe.layout, "parcel int"),
    )
    return checkpoint(subtrees_df, release_shuffles=True)


class _SubtreeShuffle(NamedTuple):
    """Map and reduce functions for one shuffle round, which groups rows by subtree batch.

    A negative weight encodes label 0.
    """

    crown: Broadcast
    recipe: TrainingConfig
    parcels: range

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_tree = self.crown.value
        in_round = (top_tree.parcel >= self.parcels.start) & (
            top_tree.parcel < self.parcels.stop
        )
        for block, row_idx, node_idx, weight in iter_sampled_rows(
            batches, top_tree.nodes, in_round, self.recipe
        ):
            signs = 2 * block.label.take(row_idx).view(np.int8) - 1
            codes = block.bytes_by_row.take(row_idx, axis=0)
            packed = pack_by_key(
                "bud", node_idx, {}, weight=signs * weight.view(np.int8), codes=codes
            )
            yield packed.append_column(
                "address", pa.array(top_tree.parcel.take(packed["bud"].to_numpy()))
            )

    def finish(self, table: pa.Table) -> pa.Table:
        top_tree = self.crown.value
        top_node_idx = table["bud"].to_numpy()
        weight = flatten_to_numpy(table["weight"])
        root_idx = top_tree.root.take(top_node_idx).astype(np.intp)
        subtree_roots = np.zeros(root_idx.max() + 1, np.intp)
        subtree_roots[root_idx] = top_node_idx
        codes = to_code_matrix(table["codes"], self.recipe.binning)
        node_idx = root_idx.repeat(get_list_lengths(table["weight"]))
        nodes = finish_subtrees(
            top_tree.nodes[subtree_roots],
            codes,
            node_idx,
            pack_counts(np.abs(weight), weight > 0),
            self.recipe,
        )
        return nodes_to_row(nodes).append_column("parcel", table["address"][:1])
