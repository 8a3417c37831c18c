"""Operations on node tables: one row per ``tree_id`` and ``node``, where ``feature`` is null at a leaf.

The root is node 1 and the children of k are 2k and 2k + 1, so a node's number encodes its path
and ancestors are found with bit shifts instead of repeated joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, try_divide

from spinney.operators.joins import shuffled

NODE_KEY = ["tree_id", "node"]
RULE_COLUMNS = (
    "feature",
    "threshold",
    "left_levels",
    "missing_left",
    "surrogates",
    "gain",
)


def depth() -> Column:
    return expr("length(bin(node)) - 1")


def path() -> Column:
    """Return an array column containing the node and all its ancestors."""
    return expr(
        "transform(sequence(0, length(bin(node)) - 1), up -> shiftright(node, up))"
    )


def errors() -> Column:
    """Return the number of rows a node would misclassify as a leaf, which is its minority class count."""
    return expr("least(positives, n_rows - positives)")


def roll_up_counts(leaf_counts: DataFrame) -> DataFrame:
    """Aggregate leaf counts into ``n_rows`` and ``positives`` for every node that receives rows."""
    return (
        leaf_counts.withColumn("node", explode(path()))
        .groupBy(*NODE_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("positives").alias("positives"))
    )


def with_held_out_counts(nodes: DataFrame, leaf_counts: DataFrame) -> DataFrame:
    """Add ``held_positives`` and ``held_negatives``, the counts of held-out rows that reach each node."""
    count_exprs = [
        "positives AS held_positives",
        "n_rows - positives AS held_negatives",
    ]
    held_out_counts = roll_up_counts(leaf_counts).selectExpr(*NODE_KEY, *count_exprs)
    return nodes.join(shuffled(held_out_counts), NODE_KEY, "left").fillna(
        0, ["held_positives", "held_negatives"]
    )


def keep_splits(nodes: DataFrame, splits: DataFrame) -> DataFrame:
    """Prune each tree to the given splits. ``splits`` must include the ancestors of every split it contains."""
    split_flags = splits.selectExpr(
        "tree_id", "posexplode(array(node, 2 * node, 2 * node + 1)) AS (role, node)"
    )
    split_flags = split_flags.groupBy(*NODE_KEY).agg(expr("min(role) = 0 AS _splits"))
    retained_nodes = nodes.join(shuffled(split_flags), NODE_KEY, "left").filter(
        "node = 1 OR _splits IS NOT NULL"
    )
    rule_exprs = {
        name: expr(f"if(_splits, {name}, NULL)")
        for name in RULE_COLUMNS
        if name in nodes.columns
    }
    return retained_nodes.withColumns(rule_exprs).select(*nodes.columns)


def truncate_trees(nodes: DataFrame, max_depth: int, min_split: int) -> DataFrame:
    """Return the trees as if they had been trained with a lower ``max_depth`` or a higher ``min_split``."""
    return keep_splits(
        nodes,
        nodes.filter(
            f"feature IS NOT NULL AND depth < {max_depth} AND n_rows >= {min_split}"
        ),
    )


def node_summary(nodes: DataFrame) -> DataFrame:
    """Add the columns shown in a tree diagram: ``positive_rate``, ``predicted`` class and ``share`` of rows."""
    root_counts = nodes.filter("node = 1").selectExpr("tree_id", "n_rows AS _root_rows")
    summary_exprs = {
        "positive_rate": try_divide("positives", "n_rows"),
        "predicted": expr("if(n_rows > 0, int(2 * positives > n_rows), NULL)"),
        "share": try_divide("n_rows", "_root_rows"),
    }
    return (
        nodes.join(broadcast(root_counts), "tree_id")
        .withColumns(summary_exprs)
        .drop("_root_rows")
    )
