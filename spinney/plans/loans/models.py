"""Split search, decision tree models and a logistic regression benchmark for the loan dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, transform

from spinney.functions.probabilities import predict_class
from spinney.jobs import job
from spinney.linear.logistic import fit_logistic
from spinney.operators.columns import nan_to_null
from spinney.operators.encoding import OneHot
from spinney.operators.joins import union_by_name
from spinney.operators.metrics import classification_report, confusion_matrix, roc_auc
from spinney.operators.sampling import filter_splits
from spinney.plans.loans.datasets import (
    read_loans,
    split_complete_loans,
    split_labelled_loans,
)
from spinney.schemas import LOAN_FORMULA
from spinney.sources.output import OutputWriter
from spinney.storage import checkpoint
from spinney.trees.cross_validation import cross_validate
from spinney.trees.exact import grow_exact_tree
from spinney.trees.fitting import fit_tree, spec_to_dataframe
from spinney.trees.forest import Forest
from spinney.trees.spec import DEFAULT_TREE_SPEC, TreeSpec
from spinney.trees.splits import find_best_splits, find_surrogate_splits
from spinney.trees.store import save_forest

# Hyperparameters selected by an earlier grid search.
SIZE_LIMITED_TREE = TreeSpec(max_depth=20, min_split=1, min_leaf=10)
# Threshold of the loan tree's second split, on the ratio of loan amount to annual income.
INCOME_SHARE_THRESHOLD = 0.26
LABEL = LOAN_FORMULA.label
_SPLIT_RULE_COLUMNS = ("feature", "threshold", "left_levels")


def fit_default_tree(loans: DataFrame) -> Forest:
    return fit_tree(filter_splits(loans, "train"), LOAN_FORMULA, DEFAULT_TREE_SPEC)


def score_with_tree(tree: Forest, loans: DataFrame) -> DataFrame:
    return tree.predict_leaf(loans, keep=[LABEL, "split"]).withColumn(
        "predicted", predict_class()
    )


@job
def loan_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best root-node Gini split for each numeric or categorical feature."""
    return find_best_splits(read_loans(spark, data_dir), LOAN_FORMULA).drop("criterion")


@job
def loan_surrogate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best surrogates for the tree's top two splits: previous default, then loan-to-income ratio."""
    loans = nan_to_null(read_loans(spark, data_dir)).dropna(subset=LABEL)
    defaulted = col("previous_loan_defaults_on_file") == "Yes"
    primary_splits = [
        (1, loans, "previous_loan_defaults_on_file", defaulted),
        (
            3,
            loans.filter(~defaulted),
            "loan_percent_income",
            col("loan_percent_income") < INCOME_SHARE_THRESHOLD,
        ),
    ]
    routed = union_by_name(
        node_df.withColumns(
            {
                "node": lit(node).cast("bigint"),
                "split_feature": lit(feature),
                "goes_left": goes_left,
            }
        )
        for node, node_df, feature, goes_left in primary_splits
    )
    return find_surrogate_splits(routed, LOAN_FORMULA)


@job
def loan_default_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and prune the exact default tree on loans with no missing values and return its nodes."""
    nodes = grow_exact_tree(
        read_loans(spark, data_dir), LOAN_FORMULA, DEFAULT_TREE_SPEC
    )
    return nodes.drop("gain").withColumn(
        "predicted", expr("int(2 * positives > n_rows)")
    )


@job
def loan_tree_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 10
) -> DataFrame:
    """Compute the cross-validation error of each pruned size of the exact default tree and flag the best size."""
    return cross_validate(
        read_loans(spark, data_dir), LOAN_FORMULA, DEFAULT_TREE_SPEC, n_folds
    )


@job
def loan_missing_value_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default tree on all labelled loans, with surrogate splits for missing values, and return its nodes."""
    nodes = fit_tree(read_loans(spark, data_dir), LOAN_FORMULA).nodes()
    surrogates = transform(
        "surrogates", lambda surrogate: surrogate.dropFields("gain")
    ).alias("surrogates")
    return nodes.select(
        "node", *_SPLIT_RULE_COLUMNS, "missing_left", surrogates, "n_rows", "positives"
    )


@job
def loan_size_limited_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a deep tree, constrained only by size limits, on loans with no missing values and return its nodes.

    Saves the model as ``tree``, which can be loaded with ``load_forest`` for scoring.
    """
    tree = fit_tree(
        read_loans(spark, data_dir).dropna(), LOAN_FORMULA, SIZE_LIMITED_TREE
    )
    save_forest(tree, OutputWriter(spark, output_dir, "loan_size_limited_tree"), "tree")
    return tree.nodes().select(
        "node", "depth", *_SPLIT_RULE_COLUMNS, "n_rows", "positives"
    )


@job
def loan_baseline_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the default tree on the training split and score every labelled loan.

    Writes ``settings``, ``nodes``, ``test_confusion_matrix`` and ``test_metrics``.
    """
    loans = split_labelled_loans(spark, data_dir)
    tree = fit_default_tree(loans)
    scored = checkpoint(score_with_tree(tree, loans))
    OutputWriter(spark, output_dir, "loan_baseline_tree_scores").tables(
        settings=spec_to_dataframe(spark, DEFAULT_TREE_SPEC),
        nodes=tree.nodes(),
        test_confusion_matrix=confusion_matrix(filter_splits(scored, "test"), LABEL),
        test_metrics=classification_report(filter_splits(scored, "test"), LABEL),
    )
    return scored


def fit_and_score_logistic(loans: DataFrame) -> DataFrame:
    """Fit one-hot encoders and a logistic regression on the training split, then score all rows.

    Expects ``loans`` to have no missing values.
    """
    encoded = loans
    for encoder in OneHot.fit_each(
        filter_splits(loans, "train"), LOAN_FORMULA.nominal(loans), flag_null=False
    ):
        encoded = encoder.transform(encoded)
    model = fit_logistic(
        filter_splits(encoded, "train"),
        encoded.drop("loan_id", LABEL, "split").columns,
        LABEL,
    )
    scored = encoded.select(
        "loan_id", LABEL, "split", model.probability().alias("probability")
    )
    return scored.withColumn("predicted", predict_class())


@job
def loan_logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score loans with no missing values using logistic regression on one-hot features, and write ``test_metrics``."""
    scored = checkpoint(fit_and_score_logistic(split_complete_loans(spark, data_dir)))
    test = filter_splits(scored, "test")
    test_auc = roc_auc(test, LABEL, by=["split"]).selectExpr("split", "auc AS roc_auc")
    metrics = classification_report(test, LABEL, by=["split"]).join(test_auc, "split")
    OutputWriter(spark, output_dir, "loan_logistic_scores").table(
        "test_metrics", metrics
    )
    return scored
