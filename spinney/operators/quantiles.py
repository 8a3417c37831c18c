"""Exact and approximate box plot statistics, and equal-frequency cut points.

Every table broadcast in this module has one row per input column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, first, lit, percentile_approx

from spinney.operators.columns import fill_missing_groups, melt_numeric
from spinney.operators.ordering import with_running_totals
from spinney.storage import checkpoint

WHISKER_IQR_MULTIPLIER = 1.5
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact median, Tukey hinges, whiskers and outlier count per column."""
    counts = _cumulative_value_counts(df, columns)
    return _with_whiskers(counts, _compute_tukey_hinges(counts), columns)


def approximate_box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``box_stats`` with approximate quartiles as hinges, which avoids shuffling the distinct values."""
    values = _melt_non_null(df, columns)
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], SKETCH_ACCURACY)
    hinges = values.groupBy("column_name").agg(quartiles.alias("q"))
    hinges = hinges.selectExpr(
        "column_name", "q[0] AS lower_hinge", "q[1] AS median", "q[2] AS upper_hinge"
    )
    return _with_whiskers(values.withColumn("n", lit(1)), hinges, columns)


def outliers(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Return one row per value outside its column's exact Tukey fences."""
    with_fences = _join_fences(
        _melt_non_null(df, columns, [id_column]),
        _compute_tukey_hinges(_cumulative_value_counts(df, columns)),
    )
    return with_fences.filter("NOT inside").selectExpr(
        id_column,
        "column_name",
        "value AS observed",
        "if(value < lower_fence, 'low', 'high') AS side",
        "if(value < lower_fence, lower_fence, upper_fence) AS fence",
    )


def quantile_cuts(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Compute approximate cut points for ``n_bins`` equal-frequency bins, with the exact cumulative count at each."""
    values = _melt_non_null(df, columns)
    probabilities = ", ".join(f"{i / n_bins}D" for i in range(1, n_bins))
    sketch = expr(
        f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY})"
    )
    cuts = checkpoint(
        values.groupBy("column_name").agg(count("*").alias("n"), sketch.alias("cuts"))
    )

    # Binary search for the number of cut points below each value, using one projection per step.
    binned = values.join(broadcast(cuts), "column_name").withColumn("below", lit(0))
    for step in (2**power for power in reversed(range((n_bins - 1).bit_length()))):
        binned = binned.withColumn(
            "below",
            expr(f"below + if(get(cuts, below + {step - 1}) < value, {step}, 0)"),
        )
    return (
        cuts.selectExpr("column_name", "n", "posexplode(cuts) AS (below, cut)")
        .join(
            binned.groupBy("column_name", "below").count(),
            ["column_name", "below"],
            "left",
        )
        .selectExpr(
            "column_name",
            "below + 1 AS cut_no",
            "n",
            "cut",
            "sum(count) OVER (PARTITION BY column_name ORDER BY below) AS rows_up_to",
        )
    )


def _melt_non_null(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return melt_numeric(df, columns, id_columns).filter("value IS NOT NULL")


def _cumulative_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = (
        _melt_non_null(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    return with_running_totals(counts, ["column_name"], ["value"], ["n"])


def _compute_tukey_hinges(counts: DataFrame) -> DataFrame:
    hinge_rank = "((n_total + 3) DIV 2) / 2"
    ranks = {
        "lower_hinge": hinge_rank,
        "median": "(n_total + 1) / 2",
        "upper_hinge": f"n_total + 1 - {hinge_rank}",
    }
    agg_exprs = []
    for name, rank in ranks.items():
        lower, upper = (
            f"min(if(n_so_far >= {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        agg_exprs.append(expr(f"{lower} / 2 + {upper} / 2 AS {name}"))
    return counts.groupBy("column_name").agg(*agg_exprs)


def _join_fences(values: DataFrame, hinges: DataFrame) -> DataFrame:
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (upper_hinge - lower_hinge)"
    fences = hinges.selectExpr(
        "*",
        f"lower_hinge - {fence_offset} AS lower_fence",
        f"upper_hinge + {fence_offset} AS upper_fence",
    )
    is_inlier = expr("value BETWEEN lower_fence AND upper_fence")
    return values.join(broadcast(fences), "column_name").withColumn("inside", is_inlier)


def _with_whiskers(
    counts: DataFrame, hinges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    stats = (
        _join_fences(counts, hinges)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            expr("min(if(inside, value, NULL)) AS lower_whisker"),
            *(
                first(name).alias(name)
                for name in ("lower_hinge", "median", "upper_hinge")
            ),
            expr("max(if(inside, value, NULL)) AS upper_whisker"),
            expr("sum(if(inside, 0, n)) AS outliers"),
        )
    )
    return fill_missing_groups(stats, {"column_name": columns}, ["n", "outliers"])
