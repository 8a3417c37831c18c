"""Standard tree models, implemented as wrappers around ``grow_forest``."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinney.formula import ModelFormula
from spinney.operators.joins import shuffled
from spinney.trees.binning import MAX_BINS, Binning
from spinney.trees.forest import Forest
from spinney.trees.growth import grow_forest
from spinney.trees.spec import DEFAULT_TREE_SPEC, DEFAULT_SURROGATES, TreeSpec

N_TREES = 500
# Ensembles can use fewer bins, because averaging over many trees compensates for the coarser thresholds.
ENSEMBLE_BINS = 63


def fit_tree(
    df: DataFrame,
    formula: ModelFormula,
    spec: TreeSpec = DEFAULT_TREE_SPEC,
    surrogates: int = DEFAULT_SURROGATES,
    bins: int | Binning = MAX_BINS,
) -> Forest:
    """Fit a single decision tree, pruning it if ``spec.complexity`` is set."""
    tree = grow_forest(df, formula, [spec], surrogates=surrogates, bins=bins).tree(0)
    return tree.pruned(spec.complexity) if spec.complexity else tree


def fit_forest(
    df: DataFrame,
    formula: ModelFormula,
    seed: int,
    n_trees: int = N_TREES,
    features_per_node: int | None = None,
    bins: int | Binning = ENSEMBLE_BINS,
    rows_per_tree: int | None = None,
) -> Forest:
    """Fit a random forest of unpruned Gini trees. By default each node considers sqrt(n_features) features.

    Every tree samples from all labelled rows, unless limited by ``rows_per_tree`` (see ``grow_forest``).
    """
    specs = [TreeSpec(seed=seed * n_trees + tree_idx) for tree_idx in range(n_trees)]
    max_features = features_per_node or math.isqrt(len(formula.features))
    return grow_forest(
        df,
        formula,
        specs,
        bootstrap=True,
        features_per_node=max_features,
        bins=bins,
        rows_per_tree=rows_per_tree,
    )


def fit_bagging(
    df: DataFrame,
    formula: ModelFormula,
    seed: int,
    n_trees: int = N_TREES,
    bins: int | Binning = ENSEMBLE_BINS,
    rows_per_tree: int | None = None,
) -> Forest:
    """Fit unpruned Gini trees on bootstrap samples, considering every feature at every node."""
    return fit_forest(
        df, formula, seed, n_trees, len(formula.features), bins, rows_per_tree
    )


def spec_to_dataframe(spark: SparkSession, spec: TreeSpec) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in asdict(spec).items())
    )


def oob_scores(forest: Forest, train_df: DataFrame) -> DataFrame:
    """Return each training row's out-of-bag tree count (``oob_trees``) and those trees' mean ``probability``."""
    formula = forest.formula
    predictions_df = forest.predict_proba(train_df, out_of_bag=True).withColumnRenamed(
        "n_trees", "oob_trees"
    )
    return (
        train_df.select(formula.id, formula.label)
        .join(shuffled(predictions_df), formula.id, "left")
        .fillna(0, ["oob_trees"])
    )
