"""Independent DuckDB reference queries used to test the saved-model jobs."""

from spinney.schemas import LOAN_FORMULA, LOANS

_FEATURE_NAMES = list(LOAN_FORMULA.features)
_CATEGORICAL_FEATURES = [
    name for name in _FEATURE_NAMES if LOANS[name].dataType.simpleString() == "string"
]
_NUMERIC_FEATURES = [
    name for name in _FEATURE_NAMES if name not in _CATEGORICAL_FEATURES
]


def _goes_left_expr(split_alias: str) -> str:
    """Build a SQL predicate for whether a split routes a loan left; null if the split feature is missing or masked."""
    categorical_cases = [
        f"WHEN '{name}' THEN list_contains({split_alias}.left_levels, {name})"
        for name in _CATEGORICAL_FEATURES
    ]
    numeric_cases = [
        f"WHEN '{name}' THEN if(isnan({name}), NULL, {name} < {split_alias}.threshold)"
        for name in _NUMERIC_FEATURES
    ]
    return f"(CASE nullif({split_alias}.feature, blanked) {' '.join(categorical_cases + numeric_cases)} END)"


def _build_traversal_cte(
    surrogates: bool = False, blanked: tuple[str, ...] = ("none",)
) -> str:
    """Build the traversal CTEs: ``visits`` has one row per node on a loan's path, and ``scores`` one per loan and model."""
    surrogate_expr = (
        f"list_any_value([{_goes_left_expr('s')} <> s.flip FOR s IN n.surrogates])"
        if surrogates
        else "NULL"
    )
    return f"""
    WITH RECURSIVE nodes AS (SELECT tree_id, model, unnest(nodes, max_depth := 2) FROM saved_trees),
    walk AS (
        SELECT loan_id, tree_id, unnest({list(blanked)}) AS blanked, 1::BIGINT AS node, 0 AS depth,
               0 AS by_surrogate, 0 AS by_majority
        FROM (SELECT loan_id, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id FROM loans)
        UNION ALL
        SELECT loan_id, tree_id, blanked, 2 * node + (NOT coalesce(own, stand_in, missing_left))::INT, depth + 1,
               by_surrogate + (own IS NULL AND stand_in IS NOT NULL)::INT,
               by_majority + (own IS NULL AND stand_in IS NULL)::INT
        FROM (
            SELECT *, {_goes_left_expr("n")} AS own, if(own IS NULL, {surrogate_expr}, NULL)::BOOLEAN AS stand_in
            FROM walk JOIN nodes AS n USING (tree_id, node) JOIN loans USING (loan_id) WHERE n.feature IS NOT NULL
        )
    ),
    visits AS MATERIALIZED (FROM walk JOIN nodes USING (tree_id, node) JOIN loans USING (loan_id)),
    scores AS (
        SELECT loan_id, model, blanked, loan_status, loan_intent, avg(probability) AS score,
               (avg(probability) > 0.5)::INT AS predicted, sum(by_surrogate)::BIGINT AS surrogate_steps,
               sum(by_majority)::BIGINT AS majority_steps
        FROM visits WHERE feature IS NULL GROUP BY ALL
    ),
    labelled AS (FROM scores WHERE loan_status IS NOT NULL)
    """


TRAVERSAL_CTE = _build_traversal_cte()
_CONFUSION_COUNT_EXPRS = """
    count(*) FILTER (loan_status = 1 AND predicted = 1) AS tp,
    count(*) FILTER (loan_status = 0 AND predicted = 1) AS fp,
    count(*) FILTER (loan_status = 0 AND predicted = 0) AS tn,
    count(*) FILTER (loan_status = 1 AND predicted = 0) AS fn
"""
_MEAN_RECALL_EXPR = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2"

SAVED_MODEL_SCORES_SQL = f"""
    {TRAVERSAL_CTE}
    SELECT loan_id, model, [1 - score, score] AS class_probabilities, score AS probability, predicted FROM scores
"""

SAVED_MODEL_SURROGATE_SCORES_SQL = f"""
    {_build_traversal_cte(surrogates=True)}
    SELECT loan_id, model, score AS probability, predicted, surrogate_steps, majority_steps FROM scores
"""

SAVED_MODEL_METRICS_SQL = f"""
    {TRAVERSAL_CTE}
    SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
           tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
           {_MEAN_RECALL_EXPR} AS hard_label_auc
    FROM (SELECT model, {_CONFUSION_COUNT_EXPRS} FROM labelled GROUP BY model)
"""

SAVED_MODEL_ROC_AUC_SQL = f"""
    {TRAVERSAL_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY model, segment ORDER BY score)
                  + (count(*) OVER (PARTITION BY model, segment, score) - 1) / 2 AS midrank
        FROM (SELECT *, unnest(['all', coalesce('intent:' || loan_intent, 'no intent')]) AS segment FROM labelled)
    )
    SELECT model, segment, count(*) FILTER (loan_status = 1) AS positives,
           count(*) FILTER (loan_status = 0) AS negatives,
           (sum(midrank * loan_status) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY model, segment
"""

SAVED_MODEL_ROC_CURVE_SQL = f"""
    {TRAVERSAL_CTE},
    points AS (
        SELECT DISTINCT model, dense_rank() OVER down AS point_no, score, sum(loan_status) OVER down::BIGINT AS tp,
               sum(1 - loan_status) OVER down::BIGINT AS fp
        FROM labelled WINDOW down AS (PARTITION BY model ORDER BY score DESC)
    )
    SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr,
           fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr, tp / (tp + fp) AS precision
    FROM points
"""

SAVED_MODEL_DEPTH_CURVE_SQL = f"""
    {TRAVERSAL_CTE},
    stops AS (
        SELECT *, unnest(range(depth, if(feature IS NULL, 26, depth + 1)))::INT AS max_depth
        FROM visits WHERE loan_status IS NOT NULL
    ),
    cut AS (
        SELECT loan_id, loan_status, model, max_depth, (avg(probability) > 0.5)::INT AS predicted
        FROM stops WHERE max_depth BETWEEN 1 AND 25 GROUP BY ALL
    )
    SELECT *, {_MEAN_RECALL_EXPR} AS auc, row_number() OVER best_first = 1 AS is_best
    FROM (SELECT model, max_depth, {_CONFUSION_COUNT_EXPRS} FROM cut GROUP BY ALL)
    WINDOW best_first AS (PARTITION BY model ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, max_depth)
"""

SAVED_MODEL_MISSING_FEATURE_IMPACT_SQL = f"""
    {_build_traversal_cte(surrogates=True, blanked=("none", *_FEATURE_NAMES))},
    unblanked AS (SELECT loan_id, model, predicted AS before FROM labelled WHERE blanked = 'none')
    SELECT model, blanked, tp, fp, tn, fn, {_MEAN_RECALL_EXPR} AS auc, changed
    FROM (
        SELECT model, blanked, {_CONFUSION_COUNT_EXPRS}, count(*) FILTER (predicted <> before) AS changed
        FROM labelled JOIN unblanked USING (loan_id, model) GROUP BY ALL
    )
"""

SAVED_TREE_NODE_SUMMARY_SQL = f"""
    {TRAVERSAL_CTE},
    counts AS (SELECT tree_id, node, count(loan_status) AS n, sum(loan_status) AS p FROM visits GROUP BY ALL)
    SELECT tree_id, node, (length(bin(node)) - 1)::INT AS depth, feature, threshold, left_levels,
           coalesce(n, 0) AS n_rows, coalesce(p, 0)::BIGINT AS positives, p / nullif(n, 0) AS positive_rate,
           (positive_rate > 0.5)::INT AS predicted,
           n_rows / (SELECT nullif(count(loan_status), 0) FROM loans) AS share
    FROM nodes LEFT JOIN counts USING (tree_id, node)
"""

SAVED_MODEL_IMPORTANCE_SQL = f"""
    {TRAVERSAL_CTE},
    decided AS (SELECT *, {_goes_left_expr("visits")} AS l FROM visits WHERE loan_status IS NOT NULL AND l IS NOT NULL),
    sides AS (SELECT model, tree_id, node, feature, l, count(*) AS g, sum(loan_status) AS p FROM decided GROUP BY ALL),
    splits AS (
        SELECT model, tree_id, node, feature, sum(g) AS n, max(g) AS m,
               2 * sum(p) * sum(g - p) / sum(g) - sum(2 * p * (g - p) / g) AS gain
        FROM sides GROUP BY ALL
    ),
    agreements AS (
        SELECT tree_id, node, s.feature AS stand_in, count(*) FILTER (({_goes_left_expr("s")} <> s.flip) = l) AS a
        FROM (SELECT *, unnest(surrogates) AS s FROM decided) GROUP BY ALL
    ),
    earnings AS (
        SELECT model, feature, gain AS own, 0 AS lent FROM splits
        UNION ALL
        SELECT model, stand_in, 0, gain * (a - m) / (n - m) FROM splits JOIN agreements USING (tree_id, node)
        WHERE a > m
        UNION ALL SELECT model, unnest({_FEATURE_NAMES}), 0, 0 FROM saved_trees
    )
    SELECT model, feature, sum(own) AS primary_gain, sum(lent) AS surrogate_gain, sum(own + lent) AS importance
    FROM earnings GROUP BY model, feature
"""
