"""Impurity reduction of a split on a binary label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def split_gain(criterion: str) -> Column:
    """Return the parent node's impurity minus that of its two children, each weighted by row count.

    Requires the columns ``n_rows``, ``positives``, ``left_rows`` and ``left_positives``. The gain is
    exactly 0, with no floating-point noise, when both children have the same positive rate.
    """
    cross_diff = "(double(left_positives) * n_rows - double(positives) * left_rows)"
    if criterion == "gini":
        gain = f"2 * {cross_diff} * {cross_diff} / (double(left_rows) * (n_rows - left_rows) * n_rows)"
    else:
        children = [
            ("left_rows", "left_positives"),
            ("n_rows - left_rows", "positives - left_positives"),
        ]
        gain = f"({' + '.join(_weighted_divergence_sql(*child) for child in children)}) / ln(2)"
    return expr(f"if({cross_diff} = 0, 0D, {gain})")


def _weighted_divergence_sql(row_count: str, positive_count: str) -> str:
    """Return SQL for a child's row count times the KL divergence of its label distribution from the parent's."""
    classes = [
        (f"({positive_count})", "positives"),
        (f"({row_count} - ({positive_count}))", "(n_rows - positives)"),
    ]
    terms = (
        f"if({n} = 0, 0D, {n} * ln(double({n}) * n_rows / (double({row_count}) * {total})))"
        for n, total in classes
    )
    return f"({' + '.join(terms)})"
