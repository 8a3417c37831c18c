"""Split search and decision tree models for bankruptcy prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinney.jobs import job
from spinney.operators.metrics import roc_auc
from spinney.operators.sampling import filter_splits
from spinney.plans.firms.datasets import LABEL, labelled_firms, with_three_splits
from spinney.plans.studies import N_TRIALS, TRIAL_SEED, refit_best, search_trees
from spinney.schemas import FIRM_FORMULA
from spinney.sources.output import OutputWriter
from spinney.storage import checkpoint
from spinney.trees.exact import grow_exact_tree
from spinney.trees.fitting import spec_to_dataframe
from spinney.trees.spec import TreeSpec
from spinney.trees.splits import find_best_splits

ENTROPY_TREE = TreeSpec(
    criterion="entropy", max_depth=6, min_split=20, min_leaf=10, min_gain=0.001
)
RANDOM_SPLIT_TREE = TreeSpec(
    splitter="random", max_depth=10, min_split=20, min_leaf=10, seed=TRIAL_SEED
)
# Per-row gains that differ by less than this are treated as ties.
GAIN_TOLERANCE = 1e-12


@job
def firm_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best split threshold for each feature under the Gini and entropy criteria."""
    firms = labelled_firms(spark, data_dir)
    splits = find_best_splits(
        firms, FIRM_FORMULA, ("gini", "entropy"), per_row=True, tolerance=GAIN_TOLERANCE
    )
    return splits.drop("left_levels")


@job
def firm_entropy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact entropy tree with a minimum weighted gain and return its nodes.

    Uses only labelled firms with no missing values.
    """
    firms = labelled_firms(spark, data_dir)
    return grow_exact_tree(firms, FIRM_FORMULA, ENTROPY_TREE, GAIN_TOLERANCE).drop(
        "left_levels"
    )


@job
def firm_random_split_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree that evaluates one random threshold per feature and return its nodes.

    Uses only labelled firms with no missing values.
    """
    firms = labelled_firms(spark, data_dir)
    return grow_exact_tree(firms, FIRM_FORMULA, RANDOM_SPLIT_TREE).drop(
        "left_levels", "gain"
    )


@job
def firm_tree_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
) -> DataFrame:
    """Run an adaptive hyperparameter search (500 trials by default) and return the trials.

    Later trials are guided by earlier results. Writes ``best_settings``.
    """
    search = search_trees(
        with_three_splits(checkpoint(labelled_firms(spark, data_dir))),
        FIRM_FORMULA,
        n_trials,
    )
    OutputWriter(spark, output_dir, "firm_tree_search").table(
        "best_settings", spec_to_dataframe(spark, search.best)
    )
    return search.trials


@job
def firm_tuned_tree_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
) -> DataFrame:
    """Tune a tree, refit it with the best hyperparameters on all non-test rows, and score every labelled firm.

    Writes ``best_settings`` and ``test_auc``.
    """
    firms = with_three_splits(checkpoint(labelled_firms(spark, data_dir)))
    search = search_trees(firms, FIRM_FORMULA, n_trials)
    scored = checkpoint(
        refit_best(firms, FIRM_FORMULA, search).predict_leaf(
            firms, keep=[LABEL, "split"]
        )
    )
    output = OutputWriter(spark, output_dir, "firm_tuned_tree_scores")
    output.tables(
        best_settings=spec_to_dataframe(spark, search.best),
        test_auc=roc_auc(filter_splits(scored, "test"), LABEL),
    )
    param_columns = {
        "max_depth": lit(search.best.max_depth),
        "min_leaf": lit(search.best.min_leaf),
    }
    return scored.withColumns(param_columns).select(
        "firm_id", LABEL, "split", *param_columns, "leaf", "probability"
    )
