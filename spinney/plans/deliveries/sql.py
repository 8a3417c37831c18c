"""DuckDB reference queries that independently compute the expected output of the CSV ingestion jobs for tests."""

from spinney.schemas import LOANS, PLAYS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'NaN', 'None', 'null')"
_SPLIT_FIELDS_SQL = f"""
    CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
        [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)]
    END
"""

_PLAY_LINES_CTE = f"""
    WITH split AS (SELECT *, [if(f IN {_NULL_TOKENS_SQL}, NULL, f) FOR f IN {_SPLIT_FIELDS_SQL}] AS f FROM play_csv),
    judged AS (
        SELECT *, CASE
            WHEN line_no = 1 THEN 'header'
            WHEN len(f) IS DISTINCT FROM 13 THEN 'malformed'
            WHEN try_cast(f[1] AS BIGINT) IS NULL OR NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_id'
            WHEN lower(f[12]) IN ('true', 'false') AND lower(f[13]) IN ('true', 'false') THEN 'accepted'
            ELSE 'bad_flag' END AS outcome
        FROM split
    )
"""

PLAY_CSV_INGEST_SQL = f"""
    {_PLAY_LINES_CTE}
    SELECT record_id, f[1]::BIGINT AS id,
           {", ".join(f"f[{index}] AS {name}" for index, name in enumerate(PLAYS.names[1:-2], 2))},
           lower(f[12]) = 'true' AS shuffle, lower(f[13]) = 'true' AS target
    FROM judged WHERE outcome = 'accepted'
"""

PLAY_CSV_FILE_AUDIT_SQL = f"""
    {_PLAY_LINES_CTE}
    SELECT file_name, count(*) FILTER (outcome <> 'header') AS data_lines,
           count(*) FILTER (outcome = 'malformed') AS malformed, count(*) FILTER (outcome = 'bad_id') AS bad_id,
           count(*) FILTER (outcome = 'bad_flag') AS bad_flag, count(*) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome = 'accepted' AND arrival > 1) AS repeated
    FROM (
        SELECT *, row_number() OVER (PARTITION BY outcome, try_cast(f[1] AS BIGINT) ORDER BY record_id) AS arrival
        FROM judged
    )
    GROUP BY file_name
"""

_LOAN_FIELDS = [
    (f"f[{index}]", field.name, field.dataType.simpleString())
    for index, field in enumerate(LOANS)
][1:]
_LOAN_NUMBERS_VALID_SQL = " AND ".join(
    f"({expr} IS NULL OR regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite(try_cast({expr} AS DOUBLE)))"
    for expr, _, dtype in _LOAN_FIELDS
    if dtype == "double"
)

LOAN_CSV_INGEST_SQL = f"""
    SELECT record_id, row_number() OVER (ORDER BY file_name, line_no, record_id) AS row_no,
           {", ".join(f"try_cast({expr} AS {dtype}) AS {name}" for expr, name, dtype in _LOAN_FIELDS)}
    FROM (SELECT *, [if(f IN ('', 'NA'), NULL, f) FOR f IN {_SPLIT_FIELDS_SQL}] AS f FROM loan_csv WHERE line_no <> 1)
    WHERE len(f) = 14 AND coalesce(f[14], '0') IN ('0', '1') AND {_LOAN_NUMBERS_VALID_SQL}
"""

CSV_TYPE_INFERENCE_SQL = f"""
    WITH lines AS (
        SELECT *, {_SPLIT_FIELDS_SQL} AS f
        FROM (SELECT 'play_csv' AS source, * FROM play_csv UNION ALL SELECT 'loan_csv', * FROM loan_csv)
    ),
    cells AS (
        SELECT source, file_name, line_no, len(f) AS width, generate_subscripts(f, 1) AS field_no, unnest(f) AS text
        FROM lines
    ),
    data AS (SELECT *, if(text IN {_NULL_TOKENS_SQL}, NULL, text) AS value FROM cells WHERE line_no <> 1)
    SELECT source, file_name, field_no::INT AS field_no, if(header.text = '', 'id', header.text) AS column_name,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+'))
                     AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '{_DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(value) AS n_values, count(data.text) - count(value) AS n_null
    FROM cells AS header LEFT JOIN data USING (source, file_name, width, field_no)
    WHERE header.line_no = 1
    GROUP BY source, file_name, field_no, header.text
"""
