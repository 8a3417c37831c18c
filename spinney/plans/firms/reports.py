"""Data profiling reports for the firm variables and univariate AUC of each feature as a bankruptcy predictor."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from spinney.jobs import job
from spinney.operators.columns import fill_missing_groups, melt_numeric
from spinney.operators.metrics import approximate_roc_auc, roc_auc
from spinney.operators.profiling import describe_columns, numeric_summary
from spinney.operators.quantiles import quantile_cuts
from spinney.plans.firms.datasets import labelled_firms
from spinney.schemas import FIRM_FEATURES, FIRM_FORMULA
from spinney.sources.tables import read_table

QUANTILE_BINS = 32
FEATURES = FIRM_FORMULA.features
LABEL = FIRM_FORMULA.label


@job
def firm_variable_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every firm variable and validate the data against the supplier's data dictionary."""
    feature_profile = describe_columns(
        read_table(spark, data_dir, "firm_features", FIRM_FEATURES[:1])
    )
    observed = feature_profile.unionByName(
        describe_columns(read_table(spark, data_dir, "firm_targets").select(LABEL))
    )
    declared = read_table(spark, data_dir, "firm_variables").withColumn(
        "is_declared", lit(True)
    )
    finding = (
        when(isnull("n_rows"), "not_delivered")
        .when(isnull("is_declared"), "not_declared")
        .when(expr("NOT allows_missing AND n_missing > 0"), "unexpected_missing")
        .when(expr("declared_type = 'binary' AND NOT is_binary"), "not_binary")
        .otherwise("ok")
    )
    return (
        declared.join(
            observed.withColumnRenamed("column_name", "variable_name"),
            "variable_name",
            "full",
        )
        .withColumn("finding", finding)
        .select(
            "variable_name",
            "variable_role",
            "declared_type",
            "n_rows",
            "n_missing",
            "finding",
        )
    )


@job
def firm_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, grouped by bankruptcy label."""
    summary = numeric_summary(labelled_firms(spark, data_dir), FEATURES, by=[LABEL])
    return summary.withColumnRenamed("column_name", "feature").drop("variance")


@job
def firm_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate boundaries of 32 equal-frequency bins per feature, for use as candidate split thresholds."""
    cuts = quantile_cuts(
        read_table(spark, data_dir, "firm_features"), FEATURES, QUANTILE_BINS
    )
    return cuts.withColumnRenamed("column_name", "feature")


@job
def firm_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature. Values below 0.5 are not flipped to ``1 - AUC``."""
    return _compute_feature_auc(labelled_firms(spark, data_dir), roc_auc)


@job
def firm_feature_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of each feature to within 0.005, in a single pass that shuffles only sketches."""
    return _compute_feature_auc(labelled_firms(spark, data_dir), approximate_roc_auc)


def _compute_feature_auc(
    firms: DataFrame, auc_fn: Callable[..., DataFrame]
) -> DataFrame:
    aucs = auc_fn(
        melt_numeric(firms, FEATURES, [LABEL]), LABEL, "value", ["column_name"]
    )
    return fill_missing_groups(
        aucs.withColumnRenamed("column_name", "feature"),
        {"feature": FEATURES},
        ["positives", "negatives"],
    )
