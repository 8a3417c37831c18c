"""Score a DataFrame with a forest, whether or not the forest is small enough to broadcast.

Rows traverse the broadcast top tree without a shuffle. The subtrees below it are grouped into bundles by
size, and a row is shuffled to a bundle once, however many of the bundle's trees it visits. Its votes in the
bundle are pre-aggregated locally. To handle skew, a bundle that receives many rows is replicated across
shards, which bounds the group size. Large bundles therefore replicate fewer rows and small ones fewer nodes,
so visits are counted first to choose the bundle size. Bundles are processed in shuffle rounds, with only one
round on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinney.arrays import pack_by_key, mark_run_starts
from spinney.operators.joins import union_by_name
from spinney.parallel import share, run_concurrently
from spinney.storage import checkpoint
from spinney.trees.columns import (
    BINNED_ROWS_SCHEMA,
    ROW_FIELDS,
    to_row_block,
    group_by_shuffle_key,
    plan_shuffle_rounds,
    iter_node_records,
)
from spinney.trees.crown import (
    FOREIGN,
    NO_PARCEL,
    RowBlock,
    TopTree,
    coalesce_batches,
    route_pairs,
    iter_tree_chunks,
)
from spinney.trees.recipe import TrainingConfig
from spinney.trees.routing import Router

# Maximum bundle size, and the divisors that give the candidate sizes.
BUNDLE_BYTES = 32 * 2**20
_BUNDLE_DIVISORS = (16, 4, 1)
# Votes are fixed-point probabilities in units of 2 ** -40, so sums do not depend on summation order.
VOTE_SCALE = 2**40
# Output columns of a traversal that returns summed votes per row instead of one record per visit.
VOTE_COLUMNS = ("part", "id", "vote", "n_trees")
_ROW_TYPES = {"id": "bigint", "part": "int", "label": "boolean"}
_COLUMN_TYPES = _ROW_TYPES | {
    "tree_id": "int",
    "node": "int",
    "probability": "double",
    "vote": "bigint",
    "n_trees": "bigint",
}
_ROW_FIELD_BYTES, _VOTE_BYTES = 13, 28


class TruncatedTree(NamedTuple):
    """One tree of a forest, truncated by depth and node size limits or pruned to the listed ``splits``."""

    tree_id: int
    max_depth: int
    min_split: int
    splits: Sequence[int] | None = None

    def stops_at(self, nodes: np.ndarray) -> np.ndarray:
        if self.splits is not None:
            return ~np.isin(nodes["node"], self.splits)
        return (nodes["node"] >> self.max_depth > 0) | (
            nodes["n_rows"] < self.min_split
        )


class TreeTraversal(NamedTuple):
    """The trees to visit and the columns to return (see ``Forest.leaves``), with the executor-side traversal steps."""

    crown: Broadcast | None
    recipe: TrainingConfig
    cut: TruncatedTree | None
    own_part_only: bool
    out_of_bag: bool
    columns: Sequence[str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in self.columns)

    def combine(self, results_df: DataFrame) -> DataFrame:
        if self.columns != VOTE_COLUMNS:
            return results_df
        return results_df.groupBy("part", "id").agg(
            F.sum("vote").alias("vote"), F.sum("n_trees").alias("n_trees")
        )

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[RowBlock]:
        binning = self.recipe.binning
        return (
            RowBlock(batch, binning.encode(batch), binning)
            for batch in coalesce_batches(batches)
        )

    def report(
        self, top_tree: TopTree, trees: np.ndarray, blocks: Iterable[RowBlock]
    ) -> Iterator[pa.RecordBatch]:
        """Yield results for visits that end within the top tree, passing through the ``kept`` column if present."""
        router = self._router(top_tree.nodes)
        leaves = _leaf_fields(top_tree.nodes)
        is_local = top_tree.parcel == NO_PARCEL
        for block in blocks:
            sums = {
                name: np.zeros(len(block.id), np.int64) for name in ("vote", "n_trees")
            }
            for rows, node_idx in self._visits(router, top_tree, trees, block):
                finished = np.flatnonzero(is_local.take(node_idx))
                rows = rows.take(finished)
                node_idx = node_idx.take(finished)
                if self.columns == VOTE_COLUMNS:
                    np.add.at(sums["vote"], rows, leaves["vote"].take(node_idx))
                    np.add.at(sums["n_trees"], rows, 1)
                else:
                    yield self._table(block, rows, leaves, node_idx)
            if self.columns == VOTE_COLUMNS:
                yield self._table(
                    block,
                    scored_rows := np.flatnonzero(sums["n_trees"]),
                    sums,
                    scored_rows,
                )

    def arrivals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the visits of binned rows by subtree ID, including sentinel IDs such as ``NO_PARCEL``."""
        top_tree = self.crown.value
        router = self._router(top_tree.nodes)
        counts = np.zeros(len(top_tree.nodes), np.int64)
        for block in self._binned_blocks(batches):
            for _, node_idx in self._visits(router, top_tree, top_tree.trees, block):
                np.add.at(counts, node_idx, 1)
        yield pa.record_batch(
            {"parcel": top_tree.parcel[counts > 0], "n": counts[counts > 0]}
        )

    def destinations(
        self, batches: Iterator[pa.RecordBatch], node_to_bundle: np.ndarray
    ) -> Iterator[tuple]:
        """Yield blocks of binned rows with their distinct (row, destination bundle) pairs.

        Bundles are in tree order, so tracking each row's last bundle is enough to deduplicate.
        Nodes with a negative bundle ID are skipped.
        """
        top_tree = self.crown.value
        router = self._router(top_tree.nodes)
        trees = np.unique(top_tree.nodes["tree"][node_to_bundle >= 0])
        for block in self._binned_blocks(batches):
            last_bundle = np.full(len(block.id), -1)
            for rows, node_idx in self._visits(router, top_tree, trees, block):
                bundles = node_to_bundle.take(node_idx)
                unseen = np.flatnonzero(bundles > last_bundle.take(rows))
                pairs = np.sort(
                    bundles.take(unseen) * len(last_bundle) + rows.take(unseen)
                )
                bundles, rows = np.divmod(
                    pairs[mark_run_starts(pairs)], len(last_bundle)
                )
                np.maximum.at(last_bundle, rows, bundles)
                yield block, rows, bundles

    def end_in_bundle(
        self, rows: pa.Table, bundle: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return iter(())
        top_tree = self.crown.value
        masked_top_tree = top_tree._replace(
            parcel=np.where(top_tree.parcel == NO_PARCEL, FOREIGN, top_tree.parcel)
        )
        subtrees = dict(
            zip(
                bundle["parcel"].to_pylist(),
                iter_node_records(bundle, self.recipe.layout),
            )
        )
        trees = np.unique(
            top_tree.nodes["tree"][np.isin(top_tree.parcel, list(subtrees))]
        )
        return self.report(
            masked_top_tree.grafted(subtrees),
            trees,
            [to_row_block(rows, self.recipe.binning)],
        )

    def _binned_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[RowBlock]:
        for packed in map(pa.table, batches):
            yield from (
                to_row_block(packed.slice(row, 1), self.recipe.binning)
                for row in range(packed.num_rows)
            )

    def _visits(
        self, router: Router, top_tree: TopTree, trees: np.ndarray, block: RowBlock
    ) -> Iterator[tuple]:
        config = self.recipe
        for chunk in iter_tree_chunks(
            trees[trees == self.cut.tree_id] if self.cut else trees, block
        ):
            if self.out_of_bag:
                visit_mask = config.weights(chunk, block.ticket, block.part) == 0
            else:
                visit_mask = (config.part[chunk, None] == block.part) | (
                    not self.own_part_only
                )
            yield route_pairs(
                router, block, chunk - top_tree.nodes["tree"][0], visit_mask
            )[:2]

    def _router(self, nodes: np.ndarray) -> Router:
        router = Router(nodes)
        if self.cut:
            router.left[self.cut.stops_at(nodes)] = 0
        return router

    def _table(
        self, block: RowBlock, rows: np.ndarray, results: dict, result_idx: np.ndarray
    ) -> pa.RecordBatch:
        names = [
            *self.columns,
            *(["kept"] if "kept" in block.batch.column_names else []),
        ]
        columns = (
            (
                results[name].take(result_idx)
                if name in results
                else block.batch[name].take(rows)
            )
            for name in names
        )
        return pa.record_batch(dict(zip(names, columns)))


def traverse_top_tree(traversal: TreeTraversal, input_df: DataFrame) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return traversal.report(
            traversal.crown.value,
            traversal.crown.value.trees,
            traversal.blocks(batches),
        )

    schema = StructType(
        [
            *StructType.fromDDL(traversal.schema),
            *(field for field in input_df.schema if field.name == "kept"),
        ]
    )
    return input_df.mapInArrow(score_partition, schema)


def traverse_subtrees(
    traversal: TreeTraversal,
    input_df: DataFrame,
    load_subtrees: Callable[[range], DataFrame],
    subtree_node_counts: np.ndarray,
    shard_rows: int,
) -> DataFrame:
    """Route rows through the top tree and its subtrees. Everything collected or broadcast is smaller than the top tree."""
    spark = input_df.sparkSession
    node_to_subtree = traversal.crown.value.parcel
    binned_df = _materialize_binned_rows(traversal, input_df)
    row_bytes = traversal.recipe.binning.row_bytes + _ROW_FIELD_BYTES
    visit_counts_df = (
        binned_df.mapInArrow(traversal.arrivals, "parcel int, n bigint")
        .groupBy("parcel")
        .sum("n")
    )
    visit_table, [n_rows] = run_concurrently(
        spark,
        visit_counts_df.toArrow,
        binned_df.selectExpr("coalesce(sum(size(id)), 0)").first,
    )
    visited_ids, counts = (column.to_numpy() for column in visit_table.columns)
    visit_counts = np.bincount(
        visited_ids[visited_ids >= 0],
        counts[visited_ids >= 0],
        len(subtree_node_counts),
    )

    # Every shard initializes the top tree, and that overhead would dominate for a bundle smaller than it.
    sizes = [
        min(
            max(BUNDLE_BYTES // divisor, traversal.crown.value.nodes.nbytes),
            BUNDLE_BYTES,
        )
        for divisor in _BUNDLE_DIVISORS
    ]
    subtree_bytes = subtree_node_counts * traversal.recipe.layout.itemsize
    subtree_to_bundle, shard_counts, shuffle_bytes = _plan_bundles(
        subtree_bytes, visit_counts, n_rows, row_bytes, shard_rows, sizes
    )
    node_to_bundle = share(
        spark,
        np.where(
            node_to_subtree >= 0,
            subtree_to_bundle.take(node_to_subtree, mode="clip"),
            -1,
        ),
    )
    shard_offsets = shard_counts.cumsum() - shard_counts
    schema = to_arrow_schema(StructType.fromDDL(traversal.schema))
    shard_ranges = pa.table(
        {
            "parcel": np.arange(len(subtree_to_bundle)),
            "first": shard_offsets[subtree_to_bundle],
            "shards": shard_counts[subtree_to_bundle],
        }
    )
    needs_node_ids = traversal.cut or {"tree_id", "node"} & set(traversal.columns)
    unused_columns = ["gain", *([] if needs_node_ids else ["tree", "node"])]

    def score_round(bundle_range: range) -> DataFrame:
        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            in_round = (node_to_bundle.value >= bundle_range.start) & (
                node_to_bundle.value < bundle_range.stop
            )
            for block, rows, bundles in traversal.destinations(
                batches, np.where(in_round, node_to_bundle.value, -1)
            ):
                if rows.size:
                    shard = (block.ticket.take(rows) >> 1).view(
                        np.int64
                    ) % shard_counts.take(bundles)
                    fields = {
                        name: getattr(block, name).take(rows) for name in ROW_FIELDS
                    }
                    codes = block.bytes_by_row.take(rows, axis=0)
                    yield pack_by_key(
                        "address",
                        shard_offsets.take(bundles) + shard,
                        {},
                        **fields,
                        codes=codes,
                    )

        subtree_range = range(
            *np.searchsorted(subtree_to_bundle, [bundle_range.start, bundle_range.stop])
        )
        shard_ranges_df = spark.createDataFrame(
            shard_ranges.slice(subtree_range.start, len(subtree_range))
        ).where("shards > 0")
        replicas_df = (
            load_subtrees(subtree_range)
            .drop(*unused_columns)
            .join(broadcast(shard_ranges_df), "parcel")
        )
        replicas_df = replicas_df.withColumn(
            "address", expr("explode(sequence(int(first), int(first + shards - 1)))")
        )
        n_shuffle_keys = int(shard_counts[bundle_range].sum())
        grouped_rows = group_by_shuffle_key(
            binned_df.mapInArrow(assign_shards, BINNED_ROWS_SCHEMA),
            n_shuffle_keys,
            least_waves=4,
        )
        return grouped_rows.cogroup(
            group_by_shuffle_key(replicas_df, n_shuffle_keys, least_waves=4)
        ).applyInArrow(
            lambda rows, bundle: pa.Table.from_batches(
                traversal.end_in_bundle(rows, bundle), schema
            ),
            traversal.schema,
        )

    result_dfs = [
        score_round(bundle_range)
        for bundle_range in plan_shuffle_rounds(
            spark, shuffle_bytes, n_rows * row_bytes
        )
    ]
    if len(result_dfs) > 1:
        result_dfs = [
            checkpoint(traversal.combine(round_df), release_shuffles=True)
            for round_df in result_dfs
        ]
    return union_by_name(
        [*result_dfs, traverse_top_tree(traversal, input_df)]
        if NO_PARCEL in visited_ids
        else result_dfs
    )


class _BundlePlan(NamedTuple):
    """The bundle ID of each subtree, and each bundle's shard count and estimated bytes shuffled in and out."""

    of_parcel: np.ndarray
    shards: np.ndarray
    moved: np.ndarray


def _plan_bundles(
    subtree_bytes: np.ndarray,
    visit_counts: np.ndarray,
    n_rows: int,
    row_bytes: int,
    shard_rows: int,
    sizes: Sequence[int],
) -> _BundlePlan:
    """Plan with the first of the ascending ``sizes`` whose shuffle volume is near minimal; small bundles use less memory."""
    plans = []
    for size in sizes:
        _, subtree_to_bundle = np.unique(
            (subtree_bytes.cumsum() - subtree_bytes) // size, return_inverse=True
        )
        max_rows = np.minimum(np.bincount(subtree_to_bundle, visit_counts), n_rows)
        shard_counts = np.ceil(max_rows / shard_rows).astype(np.int64)
        shuffle_bytes = max_rows * (
            row_bytes + _VOTE_BYTES
        ) + shard_counts * np.bincount(subtree_to_bundle, subtree_bytes)
        plans.append(_BundlePlan(subtree_to_bundle, shard_counts, shuffle_bytes))
    min_shuffle_bytes = min(plan.moved.sum() for plan in plans)
    return next(plan for plan in plans if plan.moved.sum() <= 1.25 * min_shuffle_bytes)


def _materialize_binned_rows(
    traversal: TreeTraversal, input_df: DataFrame
) -> DataFrame:
    """Checkpoint the bin codes, one block per DataFrame row, so later passes do not repeat the binning."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in traversal.blocks(batches):
            fields = {name: getattr(block, name) for name in ROW_FIELDS}
            yield pack_by_key(
                "address",
                np.zeros(len(block.id), np.uint8),
                {},
                **fields,
                codes=block.bytes_by_row,
            )

    return checkpoint(input_df.mapInArrow(encode, BINNED_ROWS_SCHEMA))


def _leaf_fields(nodes: np.ndarray) -> dict[str, np.ndarray]:
    probability = nodes["positives"] / np.maximum(nodes["n_rows"], 1)
    vote = (probability * VOTE_SCALE).astype(np.int64)
    return {
        "tree_id": nodes["tree"].copy(),
        "node": nodes["node"].copy(),
        "probability": probability,
        "vote": vote,
    }
