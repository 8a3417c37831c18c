"""Cross-validated error for each pruned size of an exact tree (Breiman et al., 1984, section 3.4).

The full tree and all fold trees are grown together, and the held-out rows are routed once. A positive
complexity bounds the size of each tree, so the remaining work is driver-side arithmetic on their nodes.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, when

from spinney.formula import ModelFormula
from spinney.operators.columns import create_literal_table, quoted
from spinney.trees.exact import grow_exact_trees, pack_complete_rows
from spinney.trees.pruning import find_weakest_links
from spinney.trees.spec import TreeSpec

_CV_RESULT_SCHEMA = "n_splits int, cp double, errors bigint, cv_errors bigint, is_best boolean, root_errors bigint"


def cross_validate(
    df: DataFrame, formula: ModelFormula, spec: TreeSpec, n_folds: int = 10
) -> DataFrame:
    """Fit on the complete rows and return one row per pruned tree, from the complexity in ``spec`` upward.

    ``cp`` is the lowest such complexity that yields the tree. A row's fold is its id modulo ``n_folds``. Each fold is
    classified by the tree trained on the other folds, pruned at the geometric mean of ``cp`` and the next larger
    ``cp``, and ``cv_errors`` counts the misclassifications. ``is_best`` marks the smallest tree with the lowest
    ``cv_errors``. Empty input gives an empty result.
    """
    if spec.complexity <= 0 or n_folds < 2:
        raise ValueError(
            "cross-validation needs a positive complexity and at least two folds"
        )
    fold_col = pmod(col(quoted(formula.id)), lit(n_folds)).alias("fold")
    packed_df = pack_complete_rows(df, formula, fold_col)
    train_df = packed_df.withColumn(
        "tree", explode(lit(list(range(n_folds + 1))))
    ).filter("tree != fold")
    *fold_trees, full_tree = grow_exact_trees(train_df.drop("fold"), spec, n_folds + 1)
    leaf_col = coalesce(
        *(
            when(col("fold") == fold, tree.leaf())
            for fold, tree in enumerate(fold_trees)
        )
    )
    holdout_counts = packed_df.groupBy("fold", leaf_col, "outcome").count().collect()

    root_errors = full_tree.nodes[1].errors
    results = []
    cp_values = sorted(
        {alpha / root_errors for alpha, *_ in find_weakest_links(full_tree.savings)},
        reverse=True,
    )
    for larger_cp, cp in zip(
        [None, *cp_values], [*cp_values, Fraction(str(spec.complexity))]
    ):
        tree, fold_cp = full_tree.pruned(cp), (
            _geometric_mean(cp, larger_cp) if larger_cp else Fraction(1)
        )
        pruned_trees = [fold_tree.pruned(fold_cp) for fold_tree in fold_trees]
        cv_errors = sum(
            n
            for fold, node_id, outcome, n in holdout_counts
            if pruned_trees[fold].predicts(node_id) != outcome
        )
        results.append(
            (
                len(tree.savings),
                float(cp),
                root_errors - sum(tree.savings.values()),
                cv_errors,
            )
        )

    best = min(results, key=lambda result: result[-1])
    records = [
        (*result, result is best, root_errors) for result in results if holdout_counts
    ]
    return create_literal_table(df.sparkSession, records, _CV_RESULT_SCHEMA).selectExpr(
        "n_splits",
        "cp",
        "errors",
        "try_divide(errors, root_errors) AS rel_error",
        "cv_errors",
        "try_divide(cv_errors, root_errors) AS cv_rel_error",
        "is_best",
    )


def _geometric_mean(a: Fraction, b: Fraction) -> Fraction:
    """Return the geometric mean, exact when rational, as only then can it tie with a split's pruning threshold."""
    numerator, denominator = (a * b).as_integer_ratio()
    return Fraction(math.isqrt(numerator * denominator << 256), denominator << 128)
