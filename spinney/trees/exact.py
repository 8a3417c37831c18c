"""Trees with exact thresholds, grown level by level with plain DataFrame operations.

Each level runs one split search over the rows still in open nodes. Only the chosen rules are collected
to the driver, so this suits trees whose size is bounded by a depth, gain or complexity limit.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    expr,
    get,
    lit,
    when,
)

from spinney.formula import ModelFormula
from spinney.functions.impurity import split_gain
from spinney.operators.columns import drop_incomplete_rows, create_literal_table
from spinney.operators.ordering import top_k
from spinney.storage import checkpoint
from spinney.trees import splits
from spinney.trees.binning import MAX_LEVELS
from spinney.trees.node_tables import depth
from spinney.trees.pruning import split_price, find_surviving_splits
from spinney.trees.screening import count_candidate_values
from spinney.trees.spec import TreeSpec

MAX_OPEN_NODES = 2**13
# Above this many numeric values in a node, a second scan to rule out most cuts is cheaper than shuffling them all.
SCREENED_VALUES = 5_000_000
_RULE_SCHEMA = "threshold double, left_levels array<string>"
# When several trees are grown together, a row's ``node`` key is tree index * stride + node id.
_TREE_KEY_STRIDE = 2**32


@dataclass
class _Node:
    node: int
    n_rows: int = 0
    positives: int = 0
    feature_no: int | None = None
    threshold: float | None = None
    left_levels: list[str] | None = None
    gain: float | None = None

    @property
    def errors(self) -> int:
        return min(self.positives, self.n_rows - self.positives)


@dataclass(frozen=True)
class ExactTree:
    """A decision tree stored as a mapping from node id to node."""

    nodes: dict[int, _Node]

    @property
    def savings(self) -> dict[int, int]:
        """The reduction in misclassified rows from each split, keyed by node id."""
        nodes = self.nodes
        return {
            k: nodes[k].errors - nodes[2 * k].errors - nodes[2 * k + 1].errors
            for k in nodes
            if 2 * k in nodes
        }

    def pruned(self, complexity: Fraction | float) -> ExactTree:
        retained_splits = find_surviving_splits(
            self.savings, split_price(complexity, self.nodes[1].errors)
        )
        reachable = (
            (k, node)
            for k, node in self.nodes.items()
            if k == 1 or k // 2 in retained_splits
        )
        return ExactTree(
            {
                k: (
                    node
                    if k in retained_splits
                    else _Node(k, node.n_rows, node.positives)
                )
                for k, node in reachable
            }
        )

    def leaf(self, node_id: int = 1) -> Column:
        """Build a column expression for the id of the leaf that a packed row reaches."""
        node = self.nodes[node_id]
        if node.feature_no is None:
            return lit(node_id)
        if node.left_levels:
            goes_left = get("texts", node.feature_no).isin(node.left_levels)
        else:
            goes_left = get("numbers", node.feature_no) < node.threshold
        return when(goes_left, self.leaf(2 * node_id)).otherwise(
            self.leaf(2 * node_id + 1)
        )

    def predicts(self, node_id: int) -> bool:
        """Return the predicted class of a node, or of its nearest remaining ancestor if it was pruned."""
        while node_id not in self.nodes:
            node_id //= 2
        return 2 * self.nodes[node_id].positives > self.nodes[node_id].n_rows

    def open_nodes(self, level: int, spec: TreeSpec) -> list[_Node]:
        """Return the splittable nodes at a depth that would survive pruning if each were split into pure leaves."""
        min_rows = max(spec.min_split, 2 * spec.min_leaf)
        nodes = [
            node
            for node_id, node in self.nodes.items()
            if node_id >> level == 1 and node.n_rows >= min_rows
        ]
        split_penalty = split_price(spec.complexity, self.nodes[1].errors)
        viable_ids = find_surviving_splits(
            self.savings | {node.node: node.errors for node in nodes}, split_penalty
        )
        return [node for node in nodes if node.node in viable_ids]

    def split(self, node: _Node, cut: Row, gain: float) -> None:
        node.feature_no, node.gain = cut.feature_no, gain
        node.threshold, node.left_levels = cut.threshold, cut.asDict().get(
            "left_levels"
        )
        left = _Node(2 * node.node, cut.left_rows, cut.left_positives)
        right = _Node(
            left.node + 1, node.n_rows - left.n_rows, node.positives - left.positives
        )
        self.nodes.update({left.node: left, right.node: right})


def grow_exact_tree(
    df: DataFrame,
    formula: ModelFormula,
    spec: TreeSpec,
    tolerance: float = 1e-15,
    **limits: int,
) -> DataFrame:
    """Grow a tree on the rows with no missing label or feature and return its node table, empty if there are none.

    ``gain`` is a split's impurity decrease weighted by its node's fraction of the rows. Gains within ``tolerance``
    are tied, and ties are broken by feature order, then by cut order. For ``limits`` see ``grow_exact_trees``.
    """
    [tree] = grow_exact_trees(
        pack_complete_rows(df, formula, lit(0).alias("tree")),
        spec,
        1,
        tolerance,
        **limits,
    )
    feature_names = dict(enumerate(formula.features))
    nodes = [
        asdict(node) | {"feature": feature_names.get(node.feature_no)}
        for node in tree.nodes.values()
        if node.n_rows
    ]
    schema = f"node bigint, feature string, {_RULE_SCHEMA}, gain double, n_rows bigint, positives bigint"
    nodes_df = create_literal_table(df.sparkSession, nodes, schema)
    return nodes_df.select("node", depth().alias("depth"), *nodes_df.columns[1:])


def pack_complete_rows(
    df: DataFrame, formula: ModelFormula, *extra_cols: Column
) -> DataFrame:
    complete_df = drop_incomplete_rows(df, [*formula.features, formula.label])
    return checkpoint(
        splits.pack_features(
            complete_df, formula, *extra_cols, splits.label_outcome(formula)
        )
    )


def grow_exact_trees(
    packed_df: DataFrame,
    spec: TreeSpec,
    n_trees: int,
    tolerance: float = 1e-15,
    max_open_nodes: int = MAX_OPEN_NODES,
    max_levels: int = MAX_LEVELS,
) -> list[ExactTree]:
    """Grow one tree per ``tree`` index in the packed rows. All trees share each level's split search.

    ``max_open_nodes`` and ``max_levels`` bound the data collected and broadcast per level: one rule per open node,
    which may list categories of one feature. Exceeding either raises an error; the category count is approximate.
    """
    category_count_df = packed_df.selectExpr("explode(texts) AS level").select(
        approx_count_distinct("level")
    )
    if category_count_df.first()[0] > max_levels:
        raise ValueError(
            f"over {max_levels} categories; raise max_levels or encode them"
        )
    agg_exprs = map(
        expr,
        [
            "count(*)",
            "count_if(outcome)",
            "max(size(array_compact(numbers))) AS n_numeric",
        ],
    )
    root_stats = {
        root.tree: root for root in packed_df.groupBy("tree").agg(*agg_exprs).collect()
    }
    trees = [
        ExactTree({1: _Node(1, *root_stats.get(tree_idx, ())[1:3])})
        for tree_idx in range(n_trees)
    ]
    total_rows = max(tree.nodes[1].n_rows for tree in trees)
    n_numeric = max((root.n_numeric for root in root_stats.values()), default=0)

    df = packed_df.withColumn("node", col("tree") * _TREE_KEY_STRIDE + 1).drop("tree")
    parents = {}
    for level in range(spec.max_depth):
        open_nodes = {
            i * _TREE_KEY_STRIDE + node.node: node
            for i, tree in enumerate(trees)
            for node in tree.open_nodes(level, spec)
        }
        if not open_nodes:
            break
        if len(open_nodes) > max_open_nodes:
            raise ValueError(
                f"over {max_open_nodes} nodes are open at once; raise max_open_nodes or use grow_forest"
            )
        if parents:
            df = checkpoint(_route_to_children(df, parents, set(open_nodes)))
        if spec.splitter == "best":
            max_node_rows = max(node.n_rows for node in open_nodes.values())
            cuts = _find_best_cuts(
                df,
                spec,
                total_rows,
                tolerance,
                max_node_rows,
                max_node_rows * n_numeric > SCREENED_VALUES,
            )
        else:
            cuts = _find_random_cuts(df, spec, total_rows)
        parents = {}
        for cut in cuts:
            tree = trees[cut.node // _TREE_KEY_STRIDE]
            gain = cut.gain * (total_rows / tree.nodes[1].n_rows)
            if gain > 0 and gain >= spec.min_gain:
                parents[cut.node] = open_nodes[cut.node]
                tree.split(open_nodes[cut.node], cut, gain)
    return [tree.pruned(spec.complexity) if spec.complexity else tree for tree in trees]


def _route_to_children(
    df: DataFrame, parents: dict[int, _Node], open_keys: set[int]
) -> DataFrame:
    """Route rows to their child nodes, dropping those that reach a leaf."""
    rules = []
    for key, node in parents.items():
        left_key = key + node.node
        rules.append(
            asdict(node)
            | {
                "node": key,
                "left": left_key,
                "open_children": open_keys & {left_key, left_key + 1},
            }
        )
    schema = f"node bigint, left bigint, feature_no int, {_RULE_SCHEMA}, open_children array<bigint>"
    rules = create_literal_table(df.sparkSession, rules, schema)
    goes_left = "coalesce(numbers[feature_no] < threshold, array_contains(left_levels, get(texts, feature_no)))"
    routed_df = df.join(broadcast(rules), "node").withColumn(
        "node", expr(f"left + if({goes_left}, 0, 1)")
    )
    return routed_df.filter("array_contains(open_children, node)").selectExpr(
        *df.columns
    )


def _filter_valid_cuts(
    cuts_df: DataFrame, spec: TreeSpec, total_rows: int
) -> DataFrame:
    valid_df = cuts_df.filter(
        f"least(left_rows, n_rows - left_rows) >= {spec.min_leaf}"
    )
    return valid_df.withColumn("gain", split_gain(spec.criterion) / total_rows)


def _find_best_cuts(
    df: DataFrame,
    spec: TreeSpec,
    total_rows: int,
    tolerance: float,
    max_node_rows: int,
    use_screening: bool,
) -> list[Row]:
    exploded_df = splits.explode_features(df)
    if use_screening:
        counts_df = count_candidate_values(
            exploded_df, spec, (tolerance + 1e-12) * total_rows, max_node_rows
        )
    else:
        counts_df = splits.count_values(exploded_df, ["node"])
    candidates_df = splits.enumerate_cuts(counts_df, ["node"], max_node_rows)
    best_df = splits.select_best_cut(
        _filter_valid_cuts(candidates_df, spec, total_rows), ["node"], tolerance
    )
    cuts = best_df.collect()
    if all(cut.level is None for cut in cuts):
        return cuts
    return splits.with_left_levels(
        create_literal_table(df.sparkSession, cuts, best_df.schema),
        exploded_df,
        ["node"],
    ).collect()


def _find_random_cuts(df: DataFrame, spec: TreeSpec, total_rows: int) -> list[Row]:
    """Draw one threshold per numeric feature between its min and max in each node, and return the best per node."""
    exploded_df = splits.explode_features(df).filter("value IS NOT NULL")
    uniform_expr = f"(shiftrightunsigned(xxhash64({spec.seed}, node, feature_no), 11) + 1) / {2**53}D"
    threshold = expr(
        f"min(value) + {uniform_expr} * (max(value) - min(value)) AS threshold"
    )
    cuts_df = (
        exploded_df.join(
            broadcast(exploded_df.groupBy("node", "feature_no").agg(threshold)),
            ["node", "feature_no"],
        )
        .groupBy("node", "feature_no", "threshold")
        .agg(
            expr("count_if(value < threshold) AS left_rows"),
            expr("count_if(value < threshold AND outcome) AS left_positives"),
            expr("count(*) AS n_rows"),
            expr("count_if(outcome) AS positives"),
        )
    )
    return top_k(
        _filter_valid_cuts(cuts_df, spec, total_rows),
        [desc("gain"), "feature_no"],
        1,
        ["node"],
    ).collect()
