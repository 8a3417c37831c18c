"""DuckDB reference queries that independently compute the expected firm reports and best splits for tests."""

from spinney.schemas import FIRM_FORMULA

_FEATURE_LIST_SQL = ", ".join(FIRM_FORMULA.features)
_CELLS_CTE = f"""
    cells AS (
        SELECT feature, bankrupt, if(isnan(value), NULL, value) AS value
        FROM (FROM firm_features JOIN firm_targets USING (firm_id) WHERE bankrupt IS NOT NULL)
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATURE_LIST_SQL}))
    )
"""

FIRM_LOAD_LABELLED_SQL = f"""
    SELECT firm_id,
           CASE WHEN f.firm_id IS NULL THEN 'no_features' WHEN t.firm_id IS NULL THEN 'no_target'
                WHEN bankrupt IS NULL THEN 'null_label' ELSE 'labelled' END AS status,
           if(f.firm_id IS NULL, NULL, [if(isnan(x), NULL, x) FOR x IN [{_FEATURE_LIST_SQL}]]) AS features,
           (len(features) - list_count(features))::INT AS n_missing, bankrupt
    FROM firm_features AS f FULL JOIN firm_targets AS t USING (firm_id)
"""

FIRM_VARIABLE_REPORT_SQL = """
    WITH cells AS (
        FROM (SELECT COLUMNS(*)::DOUBLE FROM firm_features)
        UNPIVOT INCLUDE NULLS (value FOR variable_name IN (COLUMNS(*)))
        UNION ALL SELECT 'bankrupt', bankrupt FROM firm_targets
    ),
    delivered AS (
        SELECT variable_name, count(*) AS n_rows, count(*) - count(if(isnan(value), NULL, value)) AS n_missing,
               bool_or(if(isnan(value), NULL, value) NOT IN (0, 1)) AS has_other
        FROM cells GROUP BY variable_name
    )
    SELECT variable_name, variable_role, declared_type, n_rows, n_missing,
           CASE WHEN n_rows IS NULL THEN 'not_delivered' WHEN declared.variable_name IS NULL THEN 'not_declared'
                WHEN NOT allows_missing AND n_missing > 0 THEN 'unexpected_missing'
                WHEN declared_type = 'binary' AND has_other THEN 'not_binary' ELSE 'ok' END AS finding
    FROM firm_variables AS declared FULL JOIN delivered USING (variable_name)
"""

FIRM_FEATURE_SUMMARY_SQL = f"""
    WITH {_CELLS_CTE}
    SELECT feature, bankrupt, count(value) AS n, count(*) - count(value) AS n_missing, min(value) AS minimum,
           max(value) AS maximum, avg(value) AS mean, stddev_samp(value) AS stddev
    FROM cells GROUP BY feature, bankrupt
"""

FIRM_FEATURE_AUC_SQL = f"""
    WITH {_CELLS_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
                  + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank
        FROM cells WHERE value IS NOT NULL
    )
    SELECT feature, count(*) FILTER (bankrupt = 1) AS positives, count(*) FILTER (bankrupt = 0) AS negatives,
           (sum(midrank * bankrupt) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT DISTINCT feature FROM cells) LEFT JOIN ranked USING (feature) GROUP BY feature
"""


def _impurity_sql(n_rows: str, positives: str) -> str:
    rate = f"(({positives}) / ({n_rows}))"
    entropy = f"if({rate} IN (0, 1), 0, -{rate} * log2({rate}) - (1 - {rate}) * log2(1 - {rate}))"
    return f"({n_rows}) * if(criterion = 'gini', 2 * {rate} * (1 - {rate}), {entropy})"


FIRM_BEST_SPLITS_SQL = f"""
    WITH {_CELLS_CTE},
    cases AS (SELECT feature, unnest(['gini', 'entropy']) AS criterion, count(value) AS n_rows FROM cells GROUP BY 1),
    cuts AS (
        SELECT feature, (value + lead(value) OVER sweep) / 2 AS threshold, sum(count(*)) OVER sweep AS ln,
               sum(sum(bankrupt)) OVER sweep AS lp, sum(sum(bankrupt)) OVER (PARTITION BY feature) AS p
        FROM cells WHERE value IS NOT NULL GROUP BY feature, value
        WINDOW sweep AS (PARTITION BY feature ORDER BY value)
    ),
    gains AS (
        SELECT *, ({_impurity_sql("n_rows", "p")} - {_impurity_sql("ln", "lp")} - {_impurity_sql("n_rows - ln", "p - lp")})
                  / n_rows AS gain
        FROM cuts JOIN cases USING (feature) WHERE threshold IS NOT NULL
        QUALIFY gain >= max(gain) OVER (PARTITION BY feature, criterion) - 1e-12
    ),
    best AS (FROM gains QUALIFY threshold = min(threshold) OVER (PARTITION BY feature, criterion))
    SELECT feature, criterion, n_rows, threshold, ln::BIGINT AS left_rows, lp::BIGINT AS left_positives, gain
    FROM cases LEFT JOIN best USING (feature, criterion, n_rows)
"""
