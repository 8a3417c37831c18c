"""Fitted forest model of any size, with node table export and distributed scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get

from spinney.formula import ModelFormula
from spinney.functions.labels import validated_label_sql
from spinney.operators.columns import create_literal_table, quoted
from spinney.operators.joins import shuffled, union_by_name
from spinney.parallel import share
from spinney.storage import checkpoint
from spinney.trees.binning import FIRST_LEVEL_CODE, Binning
from spinney.trees.columns import top_tree_from_row, iter_node_records
from spinney.trees.crown import NO_PARCEL, TopTree
from spinney.trees.node_tables import keep_splits, truncate_trees
from spinney.trees.pruning import select_surviving_splits
from spinney.trees.recipe import TrainingConfig
from spinney.trees.routing import NO_FEATURE
from spinney.trees.scoring import (
    VOTE_SCALE,
    VOTE_COLUMNS,
    TruncatedTree,
    TreeTraversal,
    traverse_top_tree,
    traverse_subtrees,
)
from spinney.trees.spec import MAX_DEPTH

# A forest below this total size is broadcast in full, so scoring needs no shuffle.
BROADCAST_BYTES = 32 * 2**20
SHARD_ROWS = 2**18

_RULE_TYPE = "struct<feature: string, threshold: double, left_levels: array<string>, flip: boolean, gain: double>"
_DECODED_SCHEMA = f"tree_id bigint, node bigint, n_rows bigint, positives bigint, side boolean, rules array<{_RULE_TYPE}>"


@dataclass(frozen=True)
class TreeGroup:
    """Trees, or parts of trees, that were trained together.

    ``crown_table`` stores the top tree (the upper levels) and ``parcels`` stores the subtree batches.
    If ``parcels`` is a union, ``lots`` pairs each range of batch ids with the DataFrame that contains it.
    """

    trees: Sequence[int]
    crown_nodes: int
    layout: np.dtype
    crown_table: DataFrame
    parcels: DataFrame
    lots: Sequence[tuple[range, DataFrame]] = ()

    def parcels_in(self, batch_ids: range) -> DataFrame:
        """Return the given subtree batches, skipping DataFrames and Parquet row groups that contain none of them."""
        matching_dfs = [
            df
            for ids, df in self.lots
            if ids.start < batch_ids.stop and batch_ids.start < ids.stop
        ]
        return union_by_name(matching_dfs or [self.parcels]).filter(
            col("parcel").between(batch_ids.start, batch_ids.stop - 1)
        )

    @cached_property
    def parcel_nodes(self) -> np.ndarray:
        """Node count of each subtree batch. There are always fewer batches than top-tree nodes."""
        sizes = self.parcels.select("parcel", "n_nodes").toArrow()
        return np.bincount(
            sizes["parcel"].to_numpy(), sizes["n_nodes"].to_numpy(), self.crown_nodes
        ).astype(np.int64)

    @property
    def n_nodes(self) -> int:
        return self.crown_nodes + int(self.parcel_nodes.sum())

    def read_crown(self) -> TopTree:
        return top_tree_from_row(self.crown_table.toArrow(), self.layout)

    @cached_property
    def whole_trees(self) -> Broadcast:
        subtree_table = self.parcels.toArrow()
        subtrees = dict(
            zip(
                subtree_table["parcel"].to_pylist(),
                iter_node_records(subtree_table, self.layout),
            )
        )
        return share(self.parcels.sparkSession, self.read_crown().grafted(subtrees))


@dataclass(frozen=True)
class Forest:
    """Fitted model returned by ``grow_forest``."""

    spark: SparkSession
    formula: ModelFormula
    recipe: TrainingConfig
    stands: list[TreeGroup]
    cut: TruncatedTree | None = None
    broadcast_bytes: int = BROADCAST_BYTES
    shard_rows: int = SHARD_ROWS

    def tree(
        self, tree_id: int, max_depth: int = MAX_DEPTH, min_split: int = 1
    ) -> Forest:
        """Return one tree, truncated to the given limits.

        This is equivalent to retraining with those limits, since they never affect which split is chosen.
        """
        groups = [group for group in self.stands if tree_id in group.trees]
        return replace(
            self, stands=groups, cut=TruncatedTree(tree_id, max_depth, min_split)
        )

    def pruned(self, complexity: float) -> Forest:
        """Apply cost-complexity pruning to a single tree, leaving fewer than 1 / ``complexity`` splits."""
        if not self.cut or complexity <= 0:
            raise ValueError("choose one tree first, and a positive complexity")
        splits = tuple(
            split.node
            for split in select_surviving_splits(self.nodes(), complexity).collect()
        )
        return replace(self, cut=self.cut._replace(splits=splits))

    def nodes(self) -> DataFrame:
        """Return the node table with training counts. ``gain`` is the impurity decrease times the row count."""
        node_dtype = self.recipe.layout
        binning = self.recipe.binning
        truncation = self.cut

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for records, locations in zip(
                    iter_node_records(batch, node_dtype), batch["homes"]
                ):
                    records = (
                        records[locations.values.to_numpy() == NO_PARCEL]
                        if locations.is_valid
                        else records
                    )
                    yield _decode_nodes(
                        (
                            records[records["tree"] == truncation.tree_id]
                            if truncation
                            else records
                        ),
                        binning,
                    )

        encoded_df = union_by_name(
            df for group in self.stands for df in (group.parcels, group.crown_table)
        )
        decoded_df = encoded_df.mapInArrow(decode_batches, _DECODED_SCHEMA)
        nodes_df = decoded_df.filter("n_rows > 0").withColumn("rule", get("rules", 0))
        nodes_df = nodes_df.selectExpr(
            "tree_id",
            "node",
            "length(bin(node)) - 1 AS depth",
            "rule.feature",
            "rule.threshold",
            "rule.left_levels",
            "if(rule IS NULL, NULL, side) AS missing_left",
            "if(rule IS NULL, NULL, slice(rules, 2, size(rules))) AS surrogates",
            "rule.gain",
            "n_rows",
            "positives",
            "try_divide(positives, n_rows) AS probability",
        )
        if not truncation or truncation == TruncatedTree(
            truncation.tree_id, MAX_DEPTH, 1
        ):
            return nodes_df
        if truncation.splits is None:
            return truncate_trees(nodes_df, truncation.max_depth, truncation.min_split)
        split_keys = [(truncation.tree_id, node) for node in truncation.splits]
        return keep_splits(
            nodes_df,
            create_literal_table(self.spark, split_keys, "tree_id bigint, node bigint"),
        )

    def leaves(
        self,
        df: DataFrame,
        columns: Sequence[str],
        part_column: str | None = None,
        out_of_bag: bool = False,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Route rows to their leaves and return the requested ``columns`` for each (row, tree) pair.

        Available columns are the row's ``id``, ``part`` and ``label``, and the leaf's ``tree_id``, ``node``
        and ``probability``. Requesting the label filters out unlabelled rows.

        Args:
            part_column: If set, score each row only with the trees trained on its part.
            out_of_bag: Score each row only with the trees that did not sample it. If no tree was trained
                on the row's part, all trees qualify.
            keep: Input columns to pass through in the ``kept`` struct. ``columns`` must include the id.
        """
        label_sql = (
            validated_label_sql(self.formula.label) if "label" in columns else "false"
        )
        input_df = self._inputs(df, part_column, label_sql, keep).filter(
            "label IS NOT NULL"
        )
        return self._route(
            input_df,
            TreeTraversal(
                None, self.recipe, self.cut, bool(part_column), out_of_bag, columns
            ),
        )

    def predict_proba(
        self,
        df: DataFrame,
        part_column: str | None = None,
        out_of_bag: bool = False,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the part, id, ``keep`` columns, ``n_trees`` and mean ``probability`` of each row scored by any tree."""
        input_df = self._inputs(df, part_column, "false", keep)
        return self._route(
            input_df,
            TreeTraversal(
                None, self.recipe, self.cut, bool(part_column), out_of_bag, VOTE_COLUMNS
            ),
        ).selectExpr(
            *([f"part AS {quoted(part_column)}"] if part_column else []),
            f"id AS {quoted(self.formula.id)}",
            *(["kept.*"] if keep else []),
            "int(n_trees)",
            f"vote / (n_trees * {VOTE_SCALE}L) AS probability",
        )

    def predict_leaf(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each row's id, ``keep`` columns, ``leaf`` and leaf ``probability`` for a single tree."""
        leaves_df = self.leaves(df, ["id", "node", "probability"], keep=keep)
        passthrough_exprs = [
            f"id AS {quoted(self.formula.id)}",
            *(["kept.*"] if keep else []),
        ]
        return leaves_df.selectExpr(
            *passthrough_exprs, "bigint(node) AS leaf", "probability"
        )

    def leaf_counts(self, df: DataFrame, part_column: str | None = None) -> DataFrame:
        """Count the labelled rows and the positives in each leaf."""
        by_leaf = self.leaves(df, ["tree_id", "node", "label"], part_column).groupBy(
            "tree_id", "node"
        )
        counts_df = by_leaf.agg(
            count("*").alias("n_rows"), count_if("label").alias("positives")
        )
        return counts_df.selectExpr(
            "bigint(tree_id)", "bigint(node)", "n_rows", "positives"
        )

    def _inputs(
        self,
        df: DataFrame,
        part_column: str | None,
        label_sql: str,
        keep: Sequence[str],
    ) -> DataFrame:
        return df.selectExpr(
            *self.recipe.binning.inputs(df),
            f"bigint({quoted(self.formula.id)}) AS id",
            f"int({quoted(part_column) if part_column else 0}) AS part",
            f"{label_sql} AS label",
            *([f"struct({', '.join(map(quoted, keep))}) AS kept"] if keep else []),
        )

    def _route(self, input_df: DataFrame, traversal: TreeTraversal) -> DataFrame:
        """Score in one map stage if the forest is small enough to broadcast, otherwise broadcast one top tree at a time."""
        first_group, *other_groups = self.stands
        if (
            not other_groups
            and first_group.n_nodes * self.recipe.layout.itemsize < self.broadcast_bytes
        ):
            return traverse_top_tree(
                traversal._replace(crown=first_group.whole_trees), input_df
            )

        results = []
        for group in self.stands:
            group_traversal = traversal._replace(
                crown=share(self.spark, group.read_crown())
            )
            scored_df = traverse_subtrees(
                group_traversal,
                input_df.drop("kept"),
                group.parcels_in,
                group.parcel_nodes,
                self.shard_rows,
            )
            if other_groups:
                scored_df = checkpoint(
                    traversal.combine(scored_df), release_shuffles=True
                )
                group_traversal.crown.destroy()
            results.append(scored_df)
        scored_df = traversal.combine(union_by_name(results))
        if "kept" not in input_df.columns:
            return scored_df
        join_keys = [name for name in ("part", "id") if name in traversal.columns]
        return scored_df.join(shuffled(input_df.select(*join_keys, "kept")), join_keys)


def _decode_nodes(nodes: np.ndarray, binning: Binning) -> pa.RecordBatch:
    """Decode binned node records into feature names, thresholds and category names."""
    is_used = nodes["rules"]["feature"] != NO_FEATURE
    rules = nodes["rules"][is_used]
    feature = rules["feature"]
    is_nominal = binning.is_nominal[rules["feature"]]
    levels = [binning.levels.get(name, []) for name in binning.features]
    rule_idx, code = np.nonzero(
        np.unpackbits(rules["levels"], axis=1, bitorder="little")
    )
    feature_offsets = np.cumsum([0, *map(len, levels)])
    level_names = pa.array(sum(levels, []), pa.string()).take(
        feature_offsets[feature[rule_idx]] + code - FIRST_LEVEL_CODE
    )
    level_offsets = np.searchsorted(rule_idx, np.arange(len(rules) + 1)).astype(
        np.int32
    )
    fields = {
        "feature": pa.array(binning.features).take(feature),
        "threshold": pa.array(
            binning.thresholds[feature, rules["cut"]], mask=is_nominal
        ),
        "left_levels": pa.ListArray.from_arrays(
            level_offsets, level_names, mask=pa.array(~is_nominal)
        ),
        "flip": pa.array(rules["flip"]),
        "gain": pa.array(rules["gain"].astype(float)),
    }
    rule_offsets = np.r_[0, is_used.sum(axis=1).cumsum()].astype(np.int32)
    return pa.record_batch(
        {
            "tree_id": nodes["tree"].astype(np.int64),
            **{
                name: nodes[name].astype(np.int64)
                for name in ("node", "n_rows", "positives")
            },
            "side": nodes["missing_left"],
            "rules": pa.ListArray.from_arrays(
                rule_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
            ),
        }
    )
