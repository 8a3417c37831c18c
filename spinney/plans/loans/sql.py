"""DuckDB reference queries that independently compute the expected loan reports and split search results for tests."""

from spinney.schemas import LOANS

_CELL_SQL_BY_TYPE = {"string": "NULL::DOUBLE AS value, {0} AS level, 'nominal' AS kind"}
_NUMERIC_CELL_SQL = "if(isnan({0}::DOUBLE), NULL, {0}::DOUBLE) AS value, NULL::VARCHAR AS level, 'numeric' AS kind"
_UNPIVOT_SQL = " UNION ALL ".join(
    f"""SELECT loan_id, loan_status, {index} AS column_no, '{field.name}' AS column_name,
               {_CELL_SQL_BY_TYPE.get(field.dataType.simpleString(), _NUMERIC_CELL_SQL).format(field.name)} FROM loans"""
    for index, field in enumerate(LOANS)
)
_CELLS_CTE = f"""
    cells AS ({_UNPIVOT_SQL}),
    main AS (FROM cells WHERE column_name IN ('person_age', 'person_income', 'loan_amnt', 'credit_score')),
    features AS (FROM cells WHERE column_name NOT IN ('loan_id', 'loan_status'))
"""

_BOX_STATS_CTE = """
    boxes AS (
        SELECT column_name, len(v) AS n, (n + 3) // 2 / 2 AS h, (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS median,
               (v[floor(h)::BIGINT] + v[ceil(h)::BIGINT]) / 2 AS lower_hinge,
               (v[-floor(h)::BIGINT] + v[-ceil(h)::BIGINT]) / 2 AS upper_hinge,
               lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS low,
               upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS high
        FROM (
            SELECT column_name, coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS v
            FROM main GROUP BY column_name
        )
    )
"""

LOAN_MISSING_REPORT_SQL = f"""
    WITH {_CELLS_CTE}
    SELECT column_name,
           CASE column_name WHEN 'loan_id' THEN 'id' WHEN 'loan_status' THEN 'label' ELSE kind END AS column_role,
           count(*) AS n_rows, count(*) - count(value) - count(level) AS n_missing,
           bool_or(n_missing > 0) OVER () AS table_has_missing
    FROM cells GROUP BY column_name, kind
"""

LOAN_NUMERIC_SUMMARY_SQL = f"""
    WITH {_CELLS_CTE}
    SELECT column_name, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance,
           stddev_samp(value) AS stddev
    FROM main GROUP BY column_name
"""

LOAN_BOX_STATS_SQL = f"""
    WITH {_CELLS_CTE}, {_BOX_STATS_CTE}
    SELECT column_name, n, min(value) FILTER (value >= low) AS lower_whisker, lower_hinge, median, upper_hinge,
           max(value) FILTER (value <= high) AS upper_whisker, count(*) FILTER (value < low OR value > high) AS outliers
    FROM main JOIN boxes USING (column_name) GROUP BY ALL
"""

LOAN_OUTLIER_ROWS_SQL = f"""
    WITH {_CELLS_CTE}, {_BOX_STATS_CTE}
    SELECT loan_id, column_name, value AS observed, if(value < low, 'low', 'high') AS side,
           if(value < low, low, high) AS fence
    FROM main JOIN boxes USING (column_name) WHERE value < low OR value > high
"""

LOAN_CATEGORY_COUNTS_SQL = f"""
    WITH {_CELLS_CTE}
    SELECT column_name,
           if(level IS NULL, 0, row_number() OVER (PARTITION BY column_name ORDER BY level))::INT AS level_no,
           level AS category, count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM loans) AS percent,
           avg(loan_status) AS positive_rate
    FROM cells WHERE kind = 'nominal' GROUP BY column_name, level
"""

LOAN_DEFAULT_SHARE_SQL = """
    WITH counts AS (
        SELECT unnest(['has defaulted', 'Never defaulted']) AS category, unnest([yes, n - yes]) AS n_rows, n
        FROM (SELECT count(*) AS n, count(*) FILTER (previous_loan_defaults_on_file = 'Yes') AS yes FROM loans)
    ),
    shares AS (
        SELECT *, 1000 * n_rows // nullif(n, 0) AS whole, 2 * (1000 * n_rows - whole * n) AS rest,
               whole + (rest > n OR rest = n AND whole % 2 = 1)::INT AS tenths
        FROM counts
    )
    SELECT category, n_rows, tenths / 10 AS percent,
           (tenths // 10) || if(tenths % 10 = 0, '', '.' || (tenths % 10)) || '%' AS label
    FROM shares
"""

LOAN_BEST_SPLITS_SQL = f"""
    WITH {_CELLS_CTE},
    counts AS (
        SELECT column_name AS feature, value, level, count(*) AS n, sum(loan_status) AS p
        FROM features WHERE loan_status IS NOT NULL AND (value IS NOT NULL OR level IS NOT NULL) GROUP BY ALL
    ),
    cuts AS (
        SELECT feature, (value + lead(value) OVER sweep) / 2 AS threshold,
               list_sort(list(level) FILTER (level IS NOT NULL) OVER sweep) AS left_levels,
               sum(n) OVER sweep AS ln, sum(p) OVER sweep AS lp, sum(n) OVER whole AS tn, sum(p) OVER whole AS tp
        FROM counts
        WINDOW whole AS (PARTITION BY feature), sweep AS (PARTITION BY feature ORDER BY value, p / n, level)
    ),
    gains AS (
        SELECT *, 2 * (tp * (tn - tp) / tn - lp * (ln - lp) / ln - (tp - lp) * (tn - ln - tp + lp) / (tn - ln)) AS gain
        FROM cuts WHERE ln < tn QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-9
    ),
    best AS (FROM gains QUALIFY ln = min(ln) OVER (PARTITION BY feature))
    SELECT feature, (SELECT coalesce(sum(n), 0)::BIGINT FROM counts WHERE counts.feature = names.feature) AS n_rows,
           threshold, left_levels, ln::BIGINT AS left_rows, lp::BIGINT AS left_positives, gain
    FROM (SELECT DISTINCT column_name AS feature FROM features) AS names LEFT JOIN best USING (feature)
"""

LOAN_SURROGATE_SPLITS_SQL = f"""
    WITH {_CELLS_CTE},
    routed AS (
        SELECT 1 AS node, loan_id, 'previous_loan_defaults_on_file' AS own, previous_loan_defaults_on_file = 'Yes' AS l
        FROM loans WHERE loan_status IS NOT NULL AND previous_loan_defaults_on_file IS NOT NULL
        UNION ALL
        SELECT 3, loan_id, 'loan_percent_income', loan_percent_income < 0.26 FROM loans
        WHERE loan_status IS NOT NULL AND previous_loan_defaults_on_file <> 'Yes' AND NOT isnan(loan_percent_income)
    ),
    sizes AS (SELECT node, count(*) AS n, greatest(count_if(l), count_if(NOT l)) AS m FROM routed GROUP BY node),
    counts AS (
        SELECT node, column_no, column_name, value, level, count_if(l) AS lefts, count_if(NOT l) AS rights
        FROM routed JOIN features USING (loan_id) WHERE column_name <> own GROUP BY ALL
    ),
    cuts AS (
        SELECT node, column_no, column_name, (value + lead(value) OVER up) / 2 AS threshold,
               sum(lefts) OVER up + sum(rights) OVER down - rights AS straight,
               sum(rights) OVER up + sum(lefts) OVER down - lefts AS flipped
        FROM counts WHERE value IS NOT NULL
        WINDOW up AS (PARTITION BY node, column_no ORDER BY value),
               down AS (PARTITION BY node, column_no ORDER BY value DESC)
    ),
    offers AS (
        SELECT node, column_no, column_name, threshold, NULL::VARCHAR[] AS left_levels, flipped > straight AS flip,
               greatest(straight, flipped) AS agree
        FROM cuts WHERE threshold IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY node, column_no ORDER BY agree DESC, threshold) = 1
        UNION ALL
        SELECT node, column_no, column_name, NULL, list(level ORDER BY level) FILTER (lefts > rights), false,
               sum(greatest(lefts, rights))
        FROM counts WHERE level IS NOT NULL GROUP BY node, column_no, column_name
    )
    SELECT node::BIGINT AS node, row_number() OVER (PARTITION BY node ORDER BY agree DESC, column_no)::INT AS place,
           column_name AS feature, threshold, left_levels, flip, agree::BIGINT AS agree,
           (agree - m) / (n - m) AS adjusted
    FROM offers JOIN sizes USING (node) WHERE agree > m QUALIFY place <= 5
"""
