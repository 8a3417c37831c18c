"""Cost-complexity pruning of node tables (Breiman et al., 1984).

At complexity c, each split incurs a penalty of c times the root's error count, and a tree is pruned to the
smallest subtree that minimizes errors plus penalties. A node whose error count does not exceed the penalty
can never keep its split, so Spark filters those out first. Regardless of tree size, that leaves at most 1 / c
splits per level for the bottom-up step that runs per tree. The complexity table needs every split, so it
processes each tree in layers of subtrees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, desc, expr, lit

from spinney.storage import checkpoint
from spinney.trees.node_tables import NODE_KEY, depth, errors, keep_splits
from spinney.trees.spec import MAX_DEPTH

# Tree levels per layer, which limits a group to 1,023 splits.
LAYER_DEPTH = 10
# A set of splits that are pruned together: (error reduction per split, total error reduction, number of splits).
PruningLink = tuple[Fraction, int, int]


def split_price(complexity: Fraction | float, root_errors: int) -> Fraction:
    return Fraction(str(complexity)) * root_errors


def find_surviving_splits(
    error_reductions: Mapping[int, int], penalty: Fraction
) -> set[int]:
    """Return the splits that survive pruning, given each split's error reduction and the penalty per split."""
    net_gain = {}
    for node in sorted(error_reductions, reverse=True):
        net_gain[node] = max(
            0,
            error_reductions[node]
            - penalty
            + net_gain.get(2 * node, 0)
            + net_gain.get(2 * node + 1, 0),
        )
    surviving = set()
    for node in sorted(error_reductions):
        if net_gain[node] > 0 and (node == 1 or node // 2 in surviving):
            surviving.add(node)
    return surviving


def select_surviving_splits(nodes: DataFrame, complexity: float) -> DataFrame:
    """Return the ``tree_id`` and ``node`` of each split that survives pruning."""

    def filter_splits(splits: pa.Table) -> pa.Table:
        error_reductions = dict(
            zip(splits["node"].to_pylist(), splits["saved"].to_pylist())
        )
        surviving = find_surviving_splits(
            error_reductions, split_price(complexity, splits["root_errors"][0].as_py())
        )
        return splits.select(NODE_KEY).filter(
            [node in surviving for node in error_reductions]
        )

    return (
        _error_reductions(nodes, complexity)
        .groupBy("tree_id")
        .applyInArrow(filter_splits, "tree_id bigint, node bigint")
    )


def prune(nodes: DataFrame, complexity: float) -> DataFrame:
    """Return the node table after pruning each tree at the given complexity."""
    return keep_splits(nodes, select_surviving_splits(nodes, complexity))


def complexity_table(
    nodes: DataFrame, min_cp: float = 0.0, layer_depth: int = LAYER_DEPTH
) -> DataFrame:
    """Return each tree's nested pruned subtrees, with the smallest complexity ``cp >= min_cp`` that produces each.

    Weakest links are computed per subtree, from the deepest layer up. Each subtree emits one row per distinct
    link strength (error reduction per split), so a group holds only its own layer and those aggregates,
    even for a large tree.
    """
    splits = checkpoint(
        _error_reductions(nodes, min_cp).selectExpr(
            *NODE_KEY, "saved", "bigint(NULL) AS splits"
        )
    )
    links = splits.limit(0)
    root_errors = _root_errors(nodes)
    for start_depth in reversed(range(0, MAX_DEPTH, layer_depth)):
        layer = splits.filter(
            depth().between(start_depth, start_depth + layer_depth - 1)
        ).union(links)
        subtrees = layer.groupBy(
            "tree_id", expr(f"shiftright(node, length(bin(node)) - {start_depth + 1})")
        )
        links = subtrees.applyInArrow(
            _compute_subtree_links, "tree_id long, node long, saved long, splits long"
        )
    cp = expr(f"greatest(saved / (double(splits) * root_errors), {min_cp}D)")
    pruning_steps = (
        links.join(root_errors, "tree_id")
        .unionByName(root_errors, allowMissingColumns=True)
        .groupBy("tree_id", "root_errors", cp.alias("cp"))
        .agg(F.sum("saved").alias("saved"), F.sum("splits").alias("splits"))
    )
    higher_cp_window = (
        Window.partitionBy("tree_id")
        .orderBy(desc("cp"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: coalesce(F.sum(name).over(higher_cp_window), lit(0))
        for name in ("saved", "splits")
    }
    return pruning_steps.withColumns(running_totals).selectExpr(
        "tree_id",
        "int(splits) AS n_splits",
        "cp",
        "root_errors - saved AS errors",
        "try_divide(root_errors - saved, root_errors) AS rel_error",
    )


def find_weakest_links(
    error_reductions: Mapping[int, int],
    subtree_links: Mapping[int, list[PruningLink]] | None = None,
) -> list[PruningLink]:
    """Compute a subtree's pruning links from its splits' error reductions and the links of any child subtrees."""
    subtree_links = dict(subtree_links or {})
    for node in sorted(error_reductions, reverse=True):
        links = sorted(
            subtree_links.pop(2 * node, []) + subtree_links.pop(2 * node + 1, [])
        )
        reduction, n_splits = error_reductions[node], 1
        while links and links[-1][0] * n_splits >= reduction:
            _, link_reduction, link_splits = links.pop()
            reduction = reduction + link_reduction
            n_splits = n_splits + link_splits
        subtree_links[node] = [
            *links,
            (Fraction(reduction, n_splits), reduction, n_splits),
        ]
    return [link for links in subtree_links.values() for link in links]


def _compute_subtree_links(rows: pa.Table) -> pa.Table:
    """Compute one subtree's pruning links, aggregated by link strength.

    An input row is a split in this layer if ``splits`` is null, and otherwise a link from the layer below.
    """
    error_reductions = {}
    subtree_links = defaultdict(list)
    totals_by_strength = defaultdict(lambda: [0, 0])
    for node, reduction, n_splits in zip(
        *rows.select(["node", "saved", "splits"]).to_pydict().values()
    ):
        if n_splits is None:
            error_reductions[node] = reduction
        else:
            subtree_links[node].append(
                (Fraction(reduction, n_splits), reduction, n_splits)
            )
    for strength, reduction, n_splits in find_weakest_links(
        error_reductions, subtree_links
    ):
        totals_by_strength[strength][0] += reduction
        totals_by_strength[strength][1] += n_splits
    total_reductions, split_counts = zip(*totals_by_strength.values())
    key_columns = {
        "tree_id": rows["tree_id"][: len(split_counts)],
        "node": [min(error_reductions)] * len(split_counts),
    }
    return pa.table({**key_columns, "saved": total_reductions, "splits": split_counts})


def _root_errors(nodes: DataFrame) -> DataFrame:
    return nodes.filter("node = 1").select("tree_id", errors().alias("root_errors"))


def _error_reductions(nodes: DataFrame, complexity: float) -> DataFrame:
    """Return the error reduction (``saved``) of each split that could survive pruning at this complexity."""
    node_and_parent_expr = (
        "stack(2, node, _errors, 0L, false, node DIV 2, 0L, _errors, true)"
    )
    splits = (
        nodes.withColumn("_errors", errors())
        .selectExpr(
            "tree_id", f"{node_and_parent_expr} AS (node, own, below, has_child)"
        )
        .groupBy(*NODE_KEY)
        .agg(
            F.sum("own").alias("own"),
            expr("sum(own - below) AS saved"),
            bool_or("has_child").alias("is_split"),
        )
        .filter("is_split AND node > 0")
    )
    return splits.join(broadcast(_root_errors(nodes)), "tree_id").filter(
        f"own > {complexity}D * root_errors"
    )
