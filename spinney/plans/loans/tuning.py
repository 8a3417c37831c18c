"""Hyperparameter grid search for the loan decision tree, and jobs that use the best model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, row_number, try_divide

from spinney.jobs import job
from spinney.operators.joins import union_with_source
from spinney.operators.metrics import classification_report, roc_auc
from spinney.operators.sampling import filter_splits
from spinney.parallel import run_concurrently
from spinney.plans.loans.datasets import split_complete_loans, split_labelled_loans
from spinney.plans.loans.models import (
    LABEL,
    fit_default_tree,
    fit_and_score_logistic,
    score_with_tree,
)
from spinney.schemas import LOAN_FORMULA
from spinney.sources.output import OutputWriter
from spinney.storage import checkpoint
from spinney.trees.forest import Forest
from spinney.trees.grid_search import (
    FULL_GRID,
    LIMIT_PARAMS,
    ParamGrid,
    GridSearchResult,
    auc_by_parameter,
    grid_search,
)
from spinney.trees.importance import tree_importance
from spinney.trees.pruning import complexity_table

# Complexity parameter that prunes the tuned tree to an interpretable size.
PRUNING_COMPLEXITY = 0.00258133


def run_loan_grid_search(loans: DataFrame, grid: ParamGrid) -> GridSearchResult:
    return grid_search(
        filter_splits(loans, "train"),
        filter_splits(loans, "validation"),
        LOAN_FORMULA,
        grid,
    )


def fit_tuned_tree(loans: DataFrame, grid: ParamGrid) -> Forest:
    search_result = run_loan_grid_search(loans, grid)
    return search_result.tree(search_result.winners[0])


def rank_feature_importance(nodes_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Return each feature's gains, ``share`` of total importance and rank (``place``) per model."""
    model_window = Window.partitionBy("model")
    return (
        tree_importance(
            union_with_source(nodes_by_model, "model"),
            nodes_by_model,
            LOAN_FORMULA.features,
        )
        .withColumn(
            "share", try_divide("importance", F.sum("importance").over(model_window))
        )
        .withColumn(
            "place",
            row_number().over(model_window.orderBy(desc("importance"), "feature")),
        )
    )


@job
def loan_grid_search(
    spark: SparkSession, data_dir: str, grid: ParamGrid = FULL_GRID
) -> DataFrame:
    """Evaluate all 8,750 combinations of depth, minimum split and leaf size on the validation set."""
    return run_loan_grid_search(
        split_labelled_loans(spark, data_dir), grid
    ).trials.drop("part")


@job
def loan_auc_by_parameter(
    spark: SparkSession, data_dir: str, grid: ParamGrid = FULL_GRID
) -> DataFrame:
    """Summarize validation AUC by hyperparameter value across all grid search trials."""
    return auc_by_parameter(loan_grid_search(spark, data_dir, grid))


@job
def loan_tuned_tree_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ParamGrid = FULL_GRID,
) -> DataFrame:
    """Score every labelled loan with the best tree from the grid search and write ``metrics`` per split."""
    loans = split_labelled_loans(spark, data_dir)
    writer = OutputWriter(spark, output_dir, "loan_tuned_tree_scores")
    search_result = run_loan_grid_search(loans, grid)
    best_trial = search_result.winners[0]
    scored = score_with_tree(search_result.tree(best_trial), loans).withColumns(
        {name: lit(best_trial[name]) for name in LIMIT_PARAMS}
    )
    scored = checkpoint(
        scored.select(
            "loan_id", LABEL, "split", *LIMIT_PARAMS, "leaf", "probability", "predicted"
        )
    )
    writer.table(
        "metrics", classification_report(scored, LABEL, by=["split", *LIMIT_PARAMS])
    )
    return scored


@job
def loan_tuned_tree_complexity(
    spark: SparkSession, data_dir: str, grid: ParamGrid = FULL_GRID
) -> DataFrame:
    """Return the tuned tree's pruning path, with each subtree's size and training error, to help choose a complexity."""
    tree = fit_tuned_tree(split_labelled_loans(spark, data_dir), grid)
    return complexity_table(checkpoint(tree.nodes())).drop("tree_id")


@job
def loan_importance_comparison(
    spark: SparkSession, data_dir: str, grid: ParamGrid = FULL_GRID
) -> DataFrame:
    """Compare feature importance and rank between the default and tuned trees, including surrogate split gains.

    ``places_gained`` is positive for a feature that ranks higher in the tuned tree.
    """
    loans = split_labelled_loans(spark, data_dir)
    default_tree, tuned_tree = run_concurrently(
        spark, partial(fit_default_tree, loans), partial(fit_tuned_tree, loans, grid)
    )
    nodes_by_model = {"default": default_tree.nodes(), "tuned": tuned_tree.nodes()}
    agg_exprs = (
        first(name).alias(name)
        for name in ("importance", "surrogate_gain", "share", "place")
    )
    comparison = (
        rank_feature_importance(nodes_by_model)
        .groupBy("feature")
        .pivot("model", list(nodes_by_model))
        .agg(*agg_exprs)
    )
    return comparison.withColumn(
        "places_gained", col("default_place") - col("tuned_place")
    )


@job
def loan_model_comparison(
    spark: SparkSession, data_dir: str, grid: ParamGrid = FULL_GRID
) -> DataFrame:
    """Compare the default tree, tuned tree and logistic regression on the same complete-case test set."""
    loans = split_complete_loans(spark, data_dir)
    test_loans = filter_splits(loans, "test")
    scorers = {
        "default_tree": lambda: score_with_tree(
            fit_default_tree(loans), test_loans
        ).drop("leaf"),
        "tuned_tree": lambda: score_with_tree(
            fit_tuned_tree(loans, grid), test_loans
        ).drop("leaf"),
        "logistic": lambda: filter_splits(fit_and_score_logistic(loans), "test"),
    }
    scored = checkpoint(
        union_with_source(
            dict(zip(scorers, run_concurrently(spark, *scorers.values()))), "model"
        )
    )
    auc_by_model = roc_auc(scored, LABEL, by=["model"]).selectExpr(
        "model", "auc AS roc_auc"
    )
    return classification_report(scored, LABEL, by=["model"]).join(
        auc_by_model, "model"
    )
