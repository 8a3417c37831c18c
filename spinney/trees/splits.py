"""Exact split search with the DataFrame API: count by value, compute running totals, select the best cut.

These functions work on long-format data, with one row per input row and feature. A numeric cut sends left
the values below a threshold midway between two adjacent values. A categorical cut sorts the levels by
positive rate, which makes the best subset a prefix, and sends that prefix left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    when,
)

from spinney.formula import ModelFormula
from spinney.functions.impurity import split_gain
from spinney.functions.labels import validated_label_sql
from spinney.operators.columns import create_literal_table, quoted
from spinney.operators.ordering import SLICE_COLUMN, with_running_totals, top_k
from spinney.storage import checkpoint
from spinney.trees.spec import DEFAULT_SURROGATES


def pack_features(
    df: DataFrame, formula: ModelFormula, *passthrough_cols: str | Column
) -> DataFrame:
    """Pack the features into ``numbers`` and ``texts`` arrays indexed by feature number; NaN becomes null."""
    nominal = formula.nominal(df)
    numeric_exprs = (
        "NULL" if name in nominal else f"nanvl(double({quoted(name)}), NULL)"
        for name in formula.features
    )
    nominal_exprs = (
        quoted(name) if name in nominal else "NULL"
        for name in formula.features
        if nominal
    )
    return df.select(
        *passthrough_cols,
        expr(f"CAST(array({', '.join(numeric_exprs)}) AS array<double>) AS numbers"),
        expr(f"CAST(array({', '.join(nominal_exprs)}) AS array<string>) AS texts"),
    )


def label_outcome(formula: ModelFormula) -> Column:
    return expr(f"{validated_label_sql(formula.label)} AS outcome")


def explode_features(packed_df: DataFrame) -> DataFrame:
    """Explode to one row per non-null feature, with ``feature_no`` and its ``value`` or ``level``."""
    values_df = packed_df.selectExpr(
        "*", "posexplode_outer(numbers) AS (feature_no, value)"
    )
    values_df = values_df.selectExpr(
        "* EXCEPT (numbers, texts)", "get(texts, feature_no) AS level"
    )
    return values_df.filter("value IS NOT NULL OR level IS NOT NULL")


def count_values(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows and positive outcomes per distinct value, and add the sort key ``position``."""
    agg_exprs = map(expr, ["count(*) AS n", "count_if(outcome) AS ones"])
    counts_df = values_df.groupBy(*group_cols, "feature_no", "value", "level").agg(
        *agg_exprs
    )
    return counts_df.selectExpr(
        "*", "value AS highest", "coalesce(value, ones / n) AS position"
    )


def enumerate_cuts(
    counts_df: DataFrame, group_cols: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Return the cut before each entry, with its left-side counts; the first cut has an empty left side.

    A numeric entry covers the range from ``value`` to ``highest``.
    """
    feature_keys = [*group_cols, "feature_no"]
    midpoint = "highest_before / 2 + value / 2"
    return with_running_totals(
        counts_df,
        feature_keys,
        ["position", "level"],
        ["n", "ones"],
        max_group_size,
        ["highest"],
    ).selectExpr(
        "*",
        f"if({midpoint} <= highest_before, value, {midpoint}) AS threshold",
        "n_so_far - n AS left_rows",
        "ones_so_far - ones AS left_positives",
        "n_total AS n_rows",
        "ones_total AS positives",
    )


def select_best_cut(
    cuts_df: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Select the first cut in each group whose ``gain`` is within ``tolerance`` of the maximum.

    That cut has a higher gain than all preceding cuts in its slice and is within tolerance of the slice's maximum.
    Each slice is pre-filtered on those conditions, so few cuts reach the final window even when millions tie.
    """
    for partition_cols, order_by in (
        ([*group_cols, "feature_no", SLICE_COLUMN], "left_rows"),
        (group_cols, "feature_no, left_rows"),
    ):
        window_prefix = f"PARTITION BY {', '.join(dict.fromkeys(partition_cols))} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        cuts_df = cuts_df.drop("earlier", "bar").selectExpr(
            "*",
            f"coalesce(max(gain) OVER ({window_prefix} 1 PRECEDING), double('-Infinity')) AS earlier",
            f"max(gain) OVER ({window_prefix} UNBOUNDED FOLLOWING) - {tolerance}D AS bar",
        )
        cuts_df = cuts_df.filter("gain > earlier AND gain >= bar")
    return cuts_df.filter("earlier < bar").drop("earlier", "bar")


def with_left_levels(
    selected_df: DataFrame, values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the sorted levels that each categorical cut sends left. Expects at most a few cuts per group and feature."""
    join_keys = [*group_cols, "feature_no"]
    cuts_df = broadcast(
        selected_df.filter("level IS NOT NULL").selectExpr(
            *join_keys, "left_rows", "(position, level) AS cut"
        )
    )
    left_df = (
        count_values(values_df.filter("level IS NOT NULL"), group_cols)
        .join(cuts_df, join_keys)
        .filter("(position, level) < cut")
    )
    levels_df = left_df.groupBy(*join_keys, "left_rows").agg(
        array_sort(collect_set("level")).alias("left_levels")
    )
    return selected_df.join(levels_df, [*join_keys, "left_rows"], "left")


def find_best_splits(
    df: DataFrame,
    formula: ModelFormula,
    criteria: Sequence[str] = ("gini",),
    per_row: bool = False,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Find the best split for each feature and criterion, using the labelled rows where the feature is not missing.

    Args:
        per_row: Report the decrease in mean impurity instead of that decrease times the row count.
        tolerance: Gains within this tolerance are treated as ties, and the first cut is selected.
    """
    values_df = explode_features(
        pack_features(df, formula, label_outcome(formula)).filter("outcome IS NOT NULL")
    )
    is_valid_cut = col("left_rows") > 0
    gains = [
        when(
            is_valid_cut, split_gain(name) / (col("n_rows") if per_row else 1)
        ).otherwise(-1)
        for name in criteria
    ]
    gain_by_criterion = explode(
        map_from_arrays(lit(list(criteria)), array(*gains))
    ).alias("criterion", "gain")
    cuts_df = enumerate_cuts(count_values(values_df, []), []).select(
        "*", gain_by_criterion
    )
    best_df = select_best_cut(cuts_df, ["feature_no", "criterion"], tolerance)
    if formula.nominal(df):
        best_df = with_left_levels(checkpoint(best_df), values_df, [])
    else:
        best_df = best_df.withColumn("left_levels", lit(None).cast("array<string>"))

    feature_criteria = [
        (feature_no, name, criterion)
        for feature_no, name in enumerate(formula.features)
        for criterion in criteria
    ]
    split_cols = ("threshold", "left_levels", "left_rows", "left_positives", "gain")
    return (
        create_literal_table(
            df.sparkSession,
            feature_criteria,
            "feature_no int, feature string, criterion string",
        )
        .join(best_df, ["feature_no", "criterion"], "left")
        .fillna(0, ["n_rows"])
        .select(
            "feature",
            "criterion",
            "n_rows",
            *(when(is_valid_cut, col(name)).alias(name) for name in split_cols),
        )
    )


def find_surrogate_splits(
    routed_df: DataFrame,
    formula: ModelFormula,
    max_surrogates: int = DEFAULT_SURROGATES,
) -> DataFrame:
    """Find the splits on other features that best match each node's primary split and outperform the majority rule.

    Args:
        routed_df: The features of each row at each ``node``, with the node's ``split_feature`` and
            ``goes_left``, which is null where that feature is missing.

    Returns:
        ``agree`` counts the rows that a surrogate routes the same way as the primary split; missing values never agree.
        ``adjusted`` is the fraction of the majority rule's errors that the surrogate avoids.
    """
    non_null_df = routed_df.filter("goes_left IS NOT NULL")
    node_counts_df = non_null_df.groupBy("node", "split_feature").agg(
        expr("greatest(count_if(goes_left), count_if(NOT goes_left)) AS larger_side"),
        expr("least(count_if(goes_left), count_if(NOT goes_left)) AS smaller_side"),
    )
    values_df = explode_features(
        pack_features(non_null_df, formula, "node", expr("NOT goes_left AS outcome"))
    )
    cuts_df = (
        enumerate_cuts(count_values(values_df, ["node"]), ["node"])
        .filter("left_rows > 0")
        .selectExpr(
            "*",
            "(left_rows - left_positives) + (positives - left_positives) AS straight",
        )
        .selectExpr("*", "level IS NULL AND n_rows - straight > straight AS flip")
        .selectExpr("*", "if(flip, n_rows - straight, straight) AS gain")
    )
    candidates_df = (
        select_best_cut(cuts_df, ["node", "feature_no"], 0.0)
        .withColumns(
            {
                "feature": get(lit(list(formula.features)), "feature_no"),
                "agree": col("gain"),
            }
        )
        .join(node_counts_df, "node")
        .filter("feature != split_feature AND agree > larger_side")
    )
    surrogates_df = with_left_levels(
        checkpoint(
            top_k(
                candidates_df, [desc("agree"), "feature_no"], max_surrogates, ["node"]
            )
        ),
        values_df,
        ["node"],
    )
    adjusted_expr = "(agree - larger_side) / smaller_side AS adjusted"
    return surrogates_df.selectExpr(
        "node",
        "place",
        "feature",
        "threshold",
        "left_levels",
        "flip",
        "agree",
        adjusted_expr,
    )
