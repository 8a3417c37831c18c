"""Batch scoring and evaluation of saved tree models on current loans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, isnotnull

from spinney.functions.probabilities import class_probabilities, predict_class
from spinney.jobs import job
from spinney.operators import metrics
from spinney.operators.columns import fill_missing_groups, ensure_min_partitions
from spinney.plans.loans.datasets import read_loans
from spinney.plans.loans.tuning import PRUNING_COMPLEXITY
from spinney.schemas import LOAN_FORMULA
from spinney.sources.output import OutputWriter
from spinney.sources.tables import read_table
from spinney.storage import checkpoint
from spinney.trees import importance
from spinney.trees.grid_search import FULL_GRID
from spinney.trees.node_tables import node_summary
from spinney.trees.pruning import complexity_table, prune
from spinney.trees.saved import NO_MASKED_FEATURE, SavedModels, pack_trees

LABEL_COLUMN = LOAN_FORMULA.label


def read_models(spark: SparkSession, data_dir: str) -> SavedModels:
    return SavedModels(read_table(spark, data_dir, "saved_trees"), LOAN_FORMULA)


def _read_all_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_loans(spark, data_dir))


def _read_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_loans(spark, data_dir).filter(isnotnull(LABEL_COLUMN))
    )


def _confusion_counts(
    scored: DataFrame, group_values: Mapping[str, Iterable], **extra_counts: Column
) -> DataFrame:
    """Compute confusion matrix counts and ``extra_counts`` for every group, including groups with no loans."""
    agg_exprs = [
        *metrics.confusion_aggregates(LABEL_COLUMN),
        *(expr.alias(name) for name, expr in extra_counts.items()),
    ]
    counts = (
        scored.withColumn("predicted", predict_class())
        .groupBy(*group_values)
        .agg(*agg_exprs)
    )
    return fill_missing_groups(
        counts, group_values, [*metrics.CONFUSION_COLUMNS, *extra_counts]
    )


def _node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        read_models(spark, data_dir).node_counts(_read_labelled_loans(spark, data_dir))
    )


@job
def saved_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every loan with each saved model and write ``predictions`` as CSV, partitioned by model."""
    scored = checkpoint(
        read_models(spark, data_dir).scores(_read_all_loans(spark, data_dir))
    )
    writer = OutputWriter(spark, output_dir, "saved_model_scores")
    writer.csv(
        "predictions",
        metrics.format_predictions(scored, "loan_id", "model"),
        partition_by=["model"],
    )
    scored = scored.withColumns(
        {"class_probabilities": class_probabilities(), "predicted": predict_class()}
    )
    return scored.select(
        "loan_id", "model", "class_probabilities", "probability", "predicted"
    )


@job
def saved_model_surrogate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every loan using surrogate splits for missing values, counting surrogate and majority-branch fallbacks."""
    scored = read_models(spark, data_dir).scores(
        _read_all_loans(spark, data_dir), surrogates=True
    )
    predicted = predict_class().alias("predicted")
    return scored.select(
        "loan_id",
        "model",
        "probability",
        predicted,
        "surrogate_steps",
        "majority_steps",
    )


@job
def saved_model_pruned_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prune the saved trees on current loans and score every loan with the pruned models.

    The trees are written to ``pruned_trees`` with the same schema as ``saved_trees``.
    """
    pruned_trees = pack_trees(prune(_node_counts(spark, data_dir), PRUNING_COMPLEXITY))
    pruned_trees = OutputWriter(spark, output_dir, "saved_model_pruned_scores").table(
        "pruned_trees", pruned_trees
    )
    leaf_counts = pruned_trees.groupBy("model").agg(
        F.expr("sum((size(nodes) + 1) DIV 2) AS model_leaves")
    )
    scored = (
        SavedModels(pruned_trees, LOAN_FORMULA)
        .scores(_read_all_loans(spark, data_dir))
        .join(broadcast(leaf_counts), "model")
    )
    return scored.select(
        "loan_id",
        "model",
        "probability",
        predict_class().alias("predicted"),
        "model_leaves",
    )


@job
def saved_tree_node_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved tree node on current loans: split rule, predicted class, positive rate and share of rows."""
    node_cols = ["tree_id", "node", "depth", "feature", "threshold", "left_levels"]
    return node_summary(
        _node_counts(spark, data_dir).select(*node_cols, "n_rows", "positives")
    )


@job
def saved_tree_complexity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved tree's pruning path, with each subtree's complexity, size and error on current loans."""
    return complexity_table(_node_counts(spark, data_dir))


@job
def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gini feature importance for each saved model on current loans, including surrogate split gains."""
    return importance.measured_importance(
        read_models(spark, data_dir), _read_labelled_loans(spark, data_dir)
    )


@job
def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall, F1 and hard-label AUC of each saved model."""
    models = read_models(spark, data_dir)
    scored = models.scores(_read_labelled_loans(spark, data_dir), [LABEL_COLUMN])
    return metrics.with_classification_metrics(
        _confusion_counts(scored, {"model": models.names})
    )


@job
def saved_model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved model, overall and by loan intent."""
    scored = read_models(spark, data_dir).scores(
        _read_labelled_loans(spark, data_dir), [LABEL_COLUMN, "loan_intent"]
    )
    segments = F.expr(
        "explode(array('all', coalesce(concat('intent:', loan_intent), 'no intent')))"
    )
    return metrics.roc_auc(
        scored.withColumn("segment", segments), LABEL_COLUMN, by=["model", "segment"]
    )


@job
def saved_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of each saved model, with precision at every threshold."""
    scored = read_models(spark, data_dir).scores(
        _read_labelled_loans(spark, data_dir), [LABEL_COLUMN]
    )
    return metrics.roc_curve(scored, LABEL_COLUMN, by=["model"])


@job
def saved_model_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model truncated at every depth from 1 to 25, and flag the best depth."""
    models = read_models(spark, data_dir)
    scored = models.scores_by_depth(
        _read_labelled_loans(spark, data_dir), FULL_GRID.max_depth, [LABEL_COLUMN]
    )
    counts = _confusion_counts(
        scored, {"model": models.names, "max_depth": range(1, FULL_GRID.max_depth + 1)}
    )
    return metrics.flag_best_trial(
        counts.withColumn("auc", metrics.hard_label_auc()), "max_depth", ["model"]
    )


@job
def saved_model_missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact on each saved model of masking one feature at a time and falling back to surrogate splits."""
    models = read_models(spark, data_dir)
    scored = models.scores_without_each_feature(
        _read_labelled_loans(spark, data_dir), [LABEL_COLUMN]
    )
    group_values = {
        "model": models.names,
        "blanked": [NO_MASKED_FEATURE, *LOAN_FORMULA.features],
    }
    counts = _confusion_counts(
        scored,
        group_values,
        changed=count_if(predict_class() != predict_class("full_probability")),
    )
    return counts.select(
        *group_values,
        *metrics.CONFUSION_COLUMNS,
        metrics.hard_label_auc().alias("auc"),
        "changed",
    )
