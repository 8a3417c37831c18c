"""Binary classification metrics for 0/1 labels. Each accepts grouping columns, so one job evaluates many models.

A metric is null when its denominator is zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    row_number,
)

from spinney.operators.columns import fill_missing_groups, quoted
from spinney.operators.ordering import with_running_totals

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def confusion_matrix(
    scored: DataFrame, label: str, prediction: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for each observed pair of true and predicted class."""
    return (
        scored.dropna(subset=label)
        .groupBy(*by, label, prediction)
        .agg(count("*").alias("n_rows"))
    )


def confusion_counts(
    scored: DataFrame, label: str, prediction: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as the columns ``tp``, ``fp``, ``tn`` and ``fn``."""
    return scored.groupBy(*by).agg(*confusion_aggregates(label, prediction))


def confusion_aggregates(label: str, prediction: str = "predicted") -> list[Column]:
    return [
        expr(
            f"count_if(int({quoted(label)}) = {y_true} AND {quoted(prediction)} = {y_pred}) AS {name}"
        )
        for name, (y_true, y_pred) in zip(
            CONFUSION_COLUMNS, [(1, 1), (0, 1), (0, 0), (1, 0)]
        )
    ]


def accuracy() -> Column:
    return expr("try_divide(tp + tn, tp + fp + tn + fn)")


def precision() -> Column:
    return expr("try_divide(tp, tp + fp)")


def recall() -> Column:
    return expr("try_divide(tp, tp + fn)")


def f1() -> Column:
    return expr("try_divide(2 * tp, 2 * tp + fp + fn)")


def hard_label_auc() -> Column:
    """Return the AUC of predicted classes (balanced accuracy), using one division so rounding cannot break ties."""
    return expr(
        "try_divide(double(tp) * (tn + fp) + double(tn) * (tp + fn), 2D * (tp + fn) * (tn + fp))"
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add a column for each metric derived from the confusion counts."""
    metrics = (accuracy, precision, recall, f1, hard_label_auc)
    return counts.withColumns({metric.__name__: metric() for metric in metrics})


def classification_report(
    scored: DataFrame, label: str, prediction: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    return with_classification_metrics(confusion_counts(scored, label, prediction, by))


def count_labels_by_score(
    scored: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``ones`` and ``zeros`` per distinct ``score``, excluding rows with a missing label or score."""
    return (
        scored.dropna(subset=[label, score])
        .groupBy(*by, col(score).alias("score"))
        .agg(
            expr(f"count_if(int({label}) = 1) AS ones"),
            expr(f"count_if(int({label}) = 0) AS zeros"),
        )
    )


def roc_auc(
    scored: DataFrame, label: str, score: str = "probability", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC ``auc`` and the ``positives`` and ``negatives`` counts. Tied scores count as half."""
    return roc_auc_from_counts(count_labels_by_score(scored, label, score, by), by)


def roc_auc_from_counts(
    counts: DataFrame,
    by: Sequence[str] = (),
    largest_group: int | None = None,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute ``roc_auc`` from per-score counts and sum ``sum_columns``. A running total avoids pairwise comparison."""
    cumulative = with_running_totals(counts, by, ["score"], ["zeros"], largest_group)
    return cumulative.groupBy(*by).agg(
        expr("coalesce(sum(ones), 0) AS positives"),
        expr("coalesce(sum(zeros), 0) AS negatives"),
        expr(
            "try_divide(sum(ones * (zeros_so_far - zeros / 2)), double(sum(ones)) * sum(zeros)) AS auc"
        ),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def approximate_roc_auc(
    scored: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    error: float = 0.005,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``error`` in one pass that shuffles only a quantile sketch per class.

    Each class is summarized by m evenly spaced quantiles. This shifts its CDF by at most
    1 / 2m plus the sketch's rank error, and the AUC by at most the sum over both classes.
    """
    m = round(2 / error)
    probabilities = ", ".join(f"{(i + 0.5) / m}D" for i in range(m))
    sketches = (
        scored.dropna(subset=[label, score])
        .groupBy(*by, expr(f"int({label}) = 1").alias("_is_one"))
        .agg(
            count("*").alias("_n"),
            expr(f"percentile_approx({score}, array({probabilities}), {2 * m})").alias(
                "_scores"
            ),
        )
    )
    counts = (
        sketches.withColumn("score", explode("_scores"))
        .groupBy(*by, "score")
        .agg(
            expr("sum(if(_is_one, _n, 0)) AS ones"),
            expr("sum(if(_is_one, 0, _n)) AS zeros"),
        )
    )
    auc_df = roc_auc_from_counts(counts, by, largest_group=2 * m)
    return auc_df.selectExpr(
        *by, f"positives DIV {m} AS positives", f"negatives DIV {m} AS negatives", "auc"
    )


def compare_models(scored: DataFrame, models: Iterable[str], label: str) -> DataFrame:
    """Compute ``roc_auc`` for each of the given models from the union of their scores."""
    return fill_missing_groups(
        roc_auc(scored, label, by=["model"]),
        {"model": models},
        ["positives", "negatives"],
    )


def roc_curve(
    scored: DataFrame, label: str, score: str = "probability", by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, highest first, counting rows at or above that threshold."""
    counts = count_labels_by_score(scored, label, score, by).withColumn(
        "points", lit(1)
    )
    return with_running_totals(
        counts, by, [desc("score")], ["points", "ones", "zeros"]
    ).selectExpr(
        *by,
        "points_so_far AS point_no",
        "score",
        "ones_so_far AS tp",
        "zeros_so_far AS fp",
        "try_divide(ones_so_far, ones_total) AS tpr",
        "try_divide(zeros_so_far, zeros_total) AS fpr",
        "try_divide(ones_so_far, ones_so_far + zeros_so_far) AS precision",
    )


def flag_best_trial(
    trials: DataFrame, tie_breaker: str, by: Sequence[str]
) -> DataFrame:
    """Flag each group's highest ``auc`` as ``is_best``, taking the first by ``tie_breaker`` if tied or all null."""
    window = Window.partitionBy(*by).orderBy(desc_nulls_last("auc"), tie_breaker)
    return trials.withColumn("is_best", row_number().over(window) == 1)


def format_predictions(
    scored: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Format predictions for submission: ``ID``, and the probability of class 1 as ``TARGET``."""
    return scored.select(
        col(id_column).alias("ID"), col("probability").alias("TARGET"), *extra_columns
    )
