"""The missing-data experiment and the end-to-end loan study pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from spinney.functions.probabilities import predict_class
from spinney.jobs import job
from spinney.operators.columns import create_literal_table, ensure_min_partitions
from spinney.operators.joins import union_with_source
from spinney.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    hard_label_auc,
    with_classification_metrics,
)
from spinney.operators.profiling import label_balance
from spinney.operators.sampling import filter_splits
from spinney.parallel import run_concurrently
from spinney.plans.loans import reports
from spinney.plans.loans.datasets import (
    MISSING_PERCENTS,
    inject_missing_features,
    read_loans,
    split_labelled_loans,
)
from spinney.plans.loans.models import LABEL, fit_default_tree
from spinney.plans.loans.tuning import PRUNING_COMPLEXITY, rank_feature_importance
from spinney.schemas import LOAN_FORMULA
from spinney.sources.output import OutputWriter
from spinney.storage import checkpoint
from spinney.trees.binning import fit_binning
from spinney.trees.forest import Forest
from spinney.trees.grid_search import FULL_GRID, LIMIT_PARAMS, ParamGrid, grid_search
from spinney.trees.node_tables import node_summary
from spinney.trees.pruning import complexity_table
from spinney.trees.spec import DEFAULT_TREE_SPEC

_DEFAULT_LIMITS = (
    DEFAULT_TREE_SPEC.max_depth,
    DEFAULT_TREE_SPEC.min_split,
    DEFAULT_TREE_SPEC.min_leaf,
)
_LIMIT_SCHEMA = ", ".join(f"{name} int" for name in LIMIT_PARAMS)


@dataclass(frozen=True)
class CandidateModel:
    """A fitted tree with its size-limit hyperparameters and test set."""

    tree: Forest
    limits: tuple[int, int, int]
    test: DataFrame

    def predictions(self) -> DataFrame:
        return self.tree.leaves(self.test, ["label", "probability"]).withColumn(
            "predicted", predict_class()
        )


class MissingnessExperiment:
    """Run one grid search per missing-value percentage, including the 0% baseline, using the same data split."""

    percents = (0, *MISSING_PERCENTS)

    def __init__(self, loans: DataFrame, grid: ParamGrid):
        self.copies, binning = run_concurrently(
            loans.sparkSession,
            lambda: checkpoint(
                inject_missing_features(
                    ensure_min_partitions(loans), self.percents
                ).drop("blanked")
            ),
            partial(fit_binning, filter_splits(loans, "train"), LOAN_FORMULA),
        )
        train = filter_splits(self.copies, "train")
        validation = filter_splits(self.copies, "validation")
        self.search = grid_search(
            train, validation, LOAN_FORMULA, grid, "missing_pct", self.percents, binning
        )
        self.trials = self.search.trials.withColumnRenamed("part", "missing_pct")

    def winner(self, missing_pct: int, refit_on: str = "clean") -> CandidateModel:
        """Return the model with the best hyperparameters for ``missing_pct``, paired with the masked test set.

        ``refit_on`` selects whether the tree is fitted on the 'clean' or the 'masked' training data.
        """
        best_trial = self.search.winners[missing_pct]
        tree = self.search.tree(
            best_trial, {"clean": 0, "masked": missing_pct}[refit_on]
        )
        test = filter_splits(self.copies, "test").filter(
            col("missing_pct") == missing_pct
        )
        return CandidateModel(
            tree, tuple(best_trial[name] for name in LIMIT_PARAMS), test
        )


def evaluate_candidates(
    spark: SparkSession, candidates: Mapping[tuple, CandidateModel], key_schema: str
) -> DataFrame:
    """Return one row per candidate with its key, hyperparameters, test confusion counts and hard-label AUC."""
    param_rows = [
        (index, *key, *candidate.limits)
        for index, (key, candidate) in enumerate(candidates.items())
    ]
    scored = union_with_source(
        dict(enumerate(candidate.predictions() for candidate in candidates.values())),
        "number",
    )
    params_df = create_literal_table(
        spark, param_rows, f"number int, {key_schema}, {_LIMIT_SCHEMA}"
    )
    return (
        params_df.join(
            confusion_counts(scored, "label", by=["number"]), "number", "left"
        )
        .fillna(0, list(CONFUSION_COLUMNS))
        .selectExpr(
            *params_df.columns[1:], "tp + fp + tn + fn AS test_rows", *CONFUSION_COLUMNS
        )
        .withColumn("auc", hard_label_auc())
    )


@job
def loan_missingness_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ParamGrid = FULL_GRID,
) -> DataFrame:
    """Measure how a tuned tree degrades when 20%, 50% or 75% of each feature is missing, and write all ``trials``."""
    experiment = MissingnessExperiment(split_labelled_loans(spark, data_dir), grid)
    OutputWriter(spark, output_dir, "loan_missingness_curve").table(
        "trials", experiment.trials
    )
    cases = [
        (percent, refit_on)
        for percent in experiment.percents
        for refit_on in ("clean", "masked")
    ]
    return evaluate_candidates(
        spark,
        {case: experiment.winner(*case) for case in cases},
        "missing_pct int, refit_on string",
    )


@job
def loan_tree_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ParamGrid = FULL_GRID,
) -> DataFrame:
    """Run the full loan study: profiling, baseline tree, grid search, pruning, feature importance and missing data.

    Returns test metrics for six trees. Writes the data profile (``missing_cells``, ``moments``,
    ``box_stats``, ``category_counts``, ``default_share``, ``label_balance``), ``trials``, ``base_nodes``,
    ``tuned_nodes``, ``pruned_nodes``, ``base_metrics``, ``complexity_table`` and ``importance``.
    """
    loans = split_labelled_loans(spark, data_dir)
    output = OutputWriter(spark, output_dir, "loan_tree_study")
    experiment, base_tree, _ = run_concurrently(
        spark,
        partial(MissingnessExperiment, loans, grid),
        partial(fit_default_tree, loans),
        partial(_write_profile, spark, data_dir, output),
    )
    tuned = experiment.winner(0)
    candidates = {
        "base": CandidateModel(base_tree, _DEFAULT_LIMITS, tuned.test),
        "tuned": tuned,
        "pruned": CandidateModel(
            tuned.tree.pruned(PRUNING_COMPLEXITY), tuned.limits, tuned.test
        ),
        **{
            f"missing_{percent}": experiment.winner(percent)
            for percent in MISSING_PERCENTS
        },
    }
    all_nodes = union_with_source(
        {model: candidate.tree.nodes() for model, candidate in candidates.items()},
        "model",
    )
    results = evaluate_candidates(
        spark,
        {(model,): candidate for model, candidate in candidates.items()},
        "model string",
    )
    all_nodes, results = checkpoint(all_nodes.hint("rebalance")), checkpoint(results)

    nodes_by_model = {
        model: all_nodes.filter(col("model") == model).drop("model")
        for model in ("base", "tuned", "pruned")
    }
    output.tables(
        trials=experiment.trials,
        base_metrics=with_classification_metrics(
            results.filter("model = 'base'").select(*CONFUSION_COLUMNS)
        ),
        complexity_table=complexity_table(nodes_by_model["tuned"]),
        importance=rank_feature_importance(nodes_by_model),
        **{
            f"{model}_nodes": node_summary(nodes)
            for model, nodes in nodes_by_model.items()
        },
    )
    leaf_counts = all_nodes.groupBy("model").agg(
        count_if(isnull("feature")).alias("leaves")
    )
    results = results.join(leaf_counts, "model", "left").fillna(1, ["leaves"])
    return results.select(
        "model", *LIMIT_PARAMS, "leaves", "test_rows", *CONFUSION_COLUMNS, "auc"
    )


def _write_profile(spark: SparkSession, data_dir: str, output: OutputWriter) -> None:
    output.tables(
        missing_cells=reports.loan_missing_report(spark, data_dir),
        moments=reports.loan_numeric_summary(spark, data_dir),
        box_stats=reports.loan_box_stats(spark, data_dir),
        category_counts=reports.loan_category_counts(spark, data_dir),
        default_share=reports.loan_default_share(spark, data_dir),
        label_balance=label_balance(read_loans(spark, data_dir), LABEL),
    )
