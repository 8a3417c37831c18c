"""Grid search over a tree's maximum depth, minimum split size and minimum leaf size.

Maximum depth and minimum split size only determine whether a node splits, never which split is chosen.
Every trial's tree is therefore a truncation of one deep tree per leaf size, and the validation rows
are routed only once. The default grid of 8,750 trials requires training just ten trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, posexplode

from spinney.formula import ModelFormula
from spinney.operators.metrics import CONFUSION_COLUMNS, hard_label_auc, flag_best_trial
from spinney.storage import checkpoint
from spinney.trees.binning import MAX_BINS, Binning
from spinney.trees.forest import Forest
from spinney.trees.growth import grow_forest
from spinney.trees.node_tables import with_held_out_counts
from spinney.trees.spec import DEFAULT_SURROGATES, TreeSpec

LIMIT_PARAMS = ("max_depth", "min_split", "min_bucket")


@dataclass(frozen=True)
class ParamGrid:
    """Inclusive upper bounds of the search. Each hyperparameter ranges from 1 to its bound."""

    max_depth: int = 25
    min_split: int = 35
    min_bucket: int = 10


FULL_GRID = ParamGrid()


@dataclass(frozen=True)
class GridSearchResult:
    """Result of ``grid_search``.

    ``trials`` has one row per ``part`` and ``trial_id``, with validation counts, ``auc`` and ``is_best``.
    """

    grid: ParamGrid
    parts: Sequence[int]
    forest: Forest
    trials: DataFrame

    @cached_property
    def winners(self) -> dict[int, Row]:
        return {trial.part: trial for trial in self.trials.filter("is_best").collect()}

    def tree(self, trial: Row, part: int = 0) -> Forest:
        """Return the tree fitted to the training rows of ``part`` with the trial's hyperparameters."""
        tree_id = self.parts.index(part) * self.grid.min_bucket + trial.min_bucket - 1
        return self.forest.tree(tree_id, trial.max_depth, trial.min_split)


def build_param_grid(spark: SparkSession, grid: ParamGrid) -> DataFrame:
    """Return every hyperparameter combination. ``trial_id`` starts at 1 and ``min_bucket`` varies fastest."""
    return spark.range(
        grid.max_depth * grid.min_split * grid.min_bucket, numPartitions=1
    ).selectExpr(
        "int(id + 1) AS trial_id",
        f"int(id DIV {grid.min_split * grid.min_bucket} + 1) AS max_depth",
        f"int(id DIV {grid.min_bucket} % {grid.min_split} + 1) AS min_split",
        f"int(id % {grid.min_bucket} + 1) AS min_bucket",
    )


def grid_search(
    train_df: DataFrame,
    validation_df: DataFrame,
    formula: ModelFormula,
    grid: ParamGrid = FULL_GRID,
    part_column: str | None = None,
    parts: Sequence[int] = (0,),
    bins: int | Binning = MAX_BINS,
) -> GridSearchResult:
    """Score every trial by the AUC of its predicted classes on the validation set.

    If the inputs contain several datasets identified by ``part_column``, one search runs per part and
    all searches share the same passes over the data.
    """
    leaf_sizes = range(1, grid.min_bucket + 1)
    specs = [
        TreeSpec(max_depth=grid.max_depth, min_leaf=leaf_size, part=part)
        for part in parts
        for leaf_size in leaf_sizes
    ]
    forest = grow_forest(
        train_df,
        formula,
        specs,
        surrogates=DEFAULT_SURROGATES,
        bins=bins,
        part_column=part_column,
    )
    nodes_df = with_held_out_counts(
        forest.nodes(), forest.leaf_counts(validation_df, part_column)
    )

    trials_df = (
        build_param_grid(train_df.sparkSession, grid)
        .select("*", posexplode(lit(list(parts))).alias("part_no", "part"))
        .withColumn("tree_id", expr(f"part_no * {grid.min_bucket} + min_bucket - 1"))
        .join(
            _confusion_deltas(nodes_df, grid),
            ["tree_id", "max_depth", "min_split"],
            "left",
        )
        .fillna(0, list(CONFUSION_COLUMNS))
        .repartition("part")
    )
    for fixed_param, sort_order in (
        ("min_split", col("max_depth")),
        ("max_depth", desc("min_split")),
    ):
        window = Window.partitionBy("part", "min_bucket", fixed_param).orderBy(
            sort_order
        )
        trials_df = trials_df.withColumns(
            {name: F.sum(name).over(window) for name in CONFUSION_COLUMNS}
        )
    row_count = expr("tp + fp + tn + fn AS validation_rows")
    trials_df = trials_df.select(
        "part",
        "trial_id",
        *LIMIT_PARAMS,
        row_count,
        *CONFUSION_COLUMNS,
        hard_label_auc().alias("auc"),
    )
    return GridSearchResult(
        grid,
        list(parts),
        forest,
        checkpoint(flag_best_trial(trials_df, "trial_id", ["part"])),
    )


def _confusion_deltas(nodes_df: DataFrame, grid: ParamGrid) -> DataFrame:
    """Compute the change in confusion counts from each split, aggregated by the strictest limits that allow it.

    A split adds its children's counts and subtracts its own. The root is treated as the child of a
    virtual node 0, so its counts are added at the strictest limits in the grid.
    """
    prediction_sql = "int(2 * positives > n_rows)"
    count_exprs = {
        "tp": f"{prediction_sql} * held_positives",
        "fp": f"{prediction_sql} * held_negatives",
        "tn": f"(1 - {prediction_sql}) * held_negatives",
        "fn": f"(1 - {prediction_sql}) * held_positives",
    }
    signed_df = nodes_df.selectExpr(
        "*", "explode(if(feature IS NULL, array(1), array(1, -1))) AS sign"
    )
    deltas_df = signed_df.groupBy(
        "tree_id", expr("if(sign < 0, node, node DIV 2)")
    ).agg(
        expr("max(if(sign < 0, depth + 1, 1)) AS max_depth"),
        expr(
            f"int(least(min(if(sign < 0, n_rows, NULL)), {grid.min_split})) AS min_split"
        ),
        *(
            expr(f"sum(sign * {count_sql}) AS {name}")
            for name, count_sql in count_exprs.items()
        ),
    )
    return deltas_df.groupBy("tree_id", "max_depth", "min_split").agg(
        *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
    )


def auc_by_parameter(
    trials_df: DataFrame, parameters: Sequence[str] = LIMIT_PARAMS
) -> DataFrame:
    """Return the trial count and the min, mean and max ``auc`` for each ``parameter`` and ``setting``."""
    settings_df = trials_df.unpivot(["auc"], list(parameters), "parameter", "setting")
    return settings_df.groupBy("parameter", "setting").agg(
        count("*").alias("trials"),
        F.min("auc").alias("min_auc"),
        avg("auc").alias("mean_auc"),
        F.max("auc").alias("max_auc"),
    )
