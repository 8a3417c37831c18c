"""Independent DuckDB reference queries used to test the listening-history jobs."""

from spinney.schemas import NAME_COLUMNS

PARSED_TIMESTAMP_EXPR = r"""
    CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ') AND ts NOT LIKE '0000%'
    THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') END
"""
_OS_EXPR = r"coalesce(nullif(lower(regexp_extract(platform, '^[\p{L}\p{N}_]+')), ''), 'missing')"

# Union of both play tables, with row-level derived features.
DERIVED_CTE = f"""
    derived AS (
        SELECT *, hour(time)::INT AS hour, (isodow(time) - 1)::INT AS weekday, month(time)::INT AS month,
               {_OS_EXPR} AS os, coalesce(contains(platform, 'ios') OR contains(platform, 'iOS'), false)::INT AS is_iphone,
               coalesce(conn_country, 'missing') AS country, coalesce(reason_start, 'missing') AS reason
        FROM (
            SELECT *, {PARSED_TIMESTAMP_EXPR} AS time
            FROM (SELECT 'plays' AS source, * FROM plays UNION ALL SELECT 'plays_to_score', *, NULL FROM plays_to_score)
        )
    )
"""
REASON_LEVELS_SUBQUERY = """(
    SELECT list_append(coalesce(list(DISTINCT reason_start ORDER BY reason_start), []), NULL)
    FROM plays WHERE reason_start IS NOT NULL
)"""
REASON_ONE_HOT_EXPR = (
    "[(level IS NOT DISTINCT FROM reason_start)::INT FOR level IN levels]"
)

NAME_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, {column} AS name, count(*) AS n_plays, count(*) / (SELECT count(*) FROM plays) AS share
    FROM plays WHERE {column} IS NOT NULL GROUP BY {column}
    """ for kind, column in NAME_COLUMNS.items())

PLAY_TIMESTAMP_VALIDATION_SQL = rf"""
    WITH {DERIVED_CTE}
    SELECT source, id, ts,
           CASE WHEN coalesce(ts, '') = '' THEN 'missing'
                WHEN regexp_full_match(ts, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN 'impossible'
                ELSE 'wrong_form' END AS reason
    FROM derived WHERE time IS NULL
"""

PLAY_PREVIEW_SQL = f"""
    WITH {DERIVED_CTE}
    SELECT source, id, row_number() OVER (PARTITION BY source ORDER BY id)::INT AS row_no, hour, weekday, month,
           country AS conn_country, reason AS reason_start, shuffle::INT AS shuffle, target::INT AS target
    FROM derived QUALIFY row_no <= 5
"""

PLAY_CALENDAR_PROFILE_SQL = f"""
    WITH {DERIVED_CTE}
    SELECT coalesce(month, -1) AS month, coalesce(weekday, -1) AS weekday, coalesce(hour, -1) AS hour,
           count(*) AS n_plays, count(*) FILTER (target) AS positives, avg(target::INT) AS positive_rate
    FROM derived WHERE source = 'plays' GROUP BY ALL
"""

PLAY_PLATFORM_FEATURES_SQL = f"""
    WITH {DERIVED_CTE}
    SELECT os, is_iphone, count(*) AS n_plays, count(DISTINCT platform) AS n_platforms,
           avg(target::INT) AS positive_rate
    FROM derived WHERE source = 'plays' GROUP BY ALL
"""

PLAY_TOP_NAMES_SQL = f"""
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY n_plays DESC, name)::INT AS place, name, n_plays, share,
           100 * n_plays / max(n_plays) OVER (PARTITION BY kind) AS scaled
    FROM ({NAME_COUNTS_SQL}) QUALIFY place <= 10
"""

PLAY_COLUMN_PROFILE_SQL = """
    WITH counts AS (
        SELECT column_name, value, count(*) AS n
        FROM plays UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, shuffle, target))))
        GROUP BY ALL
    )
    SELECT column_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
           count(value) AS n_distinct, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows, count(value) <= 1 AS is_constant
    FROM counts GROUP BY column_name
"""

_SOURCE_FREQUENCY_EXPRS = ", ".join(
    f"nullif(count({column}) OVER (PARTITION BY source, {column}), 0) / count(*) OVER (PARTITION BY source) AS {kind}_prop"
    for kind, column in NAME_COLUMNS.items()
)

PLAY_FOREST_FEATURES_SQL = f"""
    WITH {DERIVED_CTE}
    SELECT source, id, hour, weekday AS day_of_week, month, is_iphone, shuffle::INT AS shuffle,
           {REASON_ONE_HOT_EXPR} AS reason_flags, duration_ms, popularity, {_SOURCE_FREQUENCY_EXPRS}, target::INT AS target
    FROM (SELECT *, {REASON_LEVELS_SUBQUERY} AS levels FROM derived) LEFT JOIN tracks ON uri = track_uri
"""

_VOCABULARY_CTE = """
    vocabulary AS (
        SELECT source, column_name, category, count(*) AS n,
               (row_number() OVER (PARTITION BY source, column_name ORDER BY category) - 1)::INT AS code
        FROM (SELECT source, os AS platform, country AS conn_country, reason AS reason_start FROM derived)
        UNPIVOT (category FOR column_name IN (platform, conn_country, reason_start))
        GROUP BY source, column_name, category
    )
"""
_LABEL_CODE_EXPRS = ", ".join(
    f"""(SELECT coalesce(max(if(category = derived.{derived_col}, code, NULL)), count(*))::INT
         FROM vocabulary WHERE source = 'plays' AND column_name = '{source_col}') AS {prefix}_code"""
    for prefix, source_col, derived_col in [
        ("platform", "platform", "os"),
        ("country", "conn_country", "country"),
        ("reason", "reason_start", "reason"),
    ]
)

PLAY_LOGISTIC_FEATURES_SQL = f"""
    WITH {DERIVED_CTE}, {_VOCABULARY_CTE}
    SELECT source, id, hour, weekday, month, {_LABEL_CODE_EXPRS}, shuffle::INT AS shuffle, target::INT AS target FROM derived
"""

PLAY_LABEL_VOCABULARY_SQL = f"""
    WITH {DERIVED_CTE}, {_VOCABULARY_CTE}
    SELECT column_name, category, a.code AS labelled_code, b.code AS scoring_code, coalesce(a.n, 0) AS labelled_rows,
           coalesce(b.n, 0) AS scoring_rows, coalesce(a.code = b.code, false) AS agrees
    FROM (FROM vocabulary WHERE source = 'plays') AS a
    FULL JOIN (FROM vocabulary WHERE source <> 'plays') AS b USING (column_name, category)
"""

PLAY_REASON_ONE_HOT_SQL = f"""
    WITH {DERIVED_CTE},
    flags AS (
        SELECT source, generate_subscripts(levels, 1)::INT AS column_no, unnest(levels) AS level
        FROM (SELECT unnest(['plays', 'plays_to_score']) AS source, {REASON_LEVELS_SUBQUERY} AS levels)
    )
    SELECT source, column_no, 'reason_' || coalesce(level, 'nan') AS column_name,
           count(id) FILTER (reason_start IS NOT DISTINCT FROM level) AS ones,
           count(id) FILTER (reason_start IS DISTINCT FROM level) AS zeros
    FROM flags LEFT JOIN derived USING (source) GROUP BY ALL
"""

HISTORY_FREQUENCY_EXPRS = ", ".join(f"""if(play.{column} IS NULL, NULL,
           (SELECT count(*) FROM plays WHERE plays.{column} = play.{column}) / (SELECT greatest(count(*), 1) FROM plays)
        ) AS {kind}_prop""" for kind, column in NAME_COLUMNS.items())

PLAY_FREQUENCY_ENCODE_SQL = (
    f"SELECT id, {HISTORY_FREQUENCY_EXPRS} FROM plays_to_score AS play"
)

PLAY_TRACK_ENRICH_SQL = """
    SELECT id, track_uri, uri IS NOT NULL AS matched, duration_ms, popularity
    FROM plays LEFT JOIN tracks ON uri = track_uri
"""

PLAY_FEATURES_CSV_EXPORT_SQL = f"""
    WITH {DERIVED_CTE}
    SELECT id, {", ".join(f"nullif({column}, '') AS {column}" for column in [*NAME_COLUMNS.values(), "track_uri"])},
           shuffle, hour, weekday AS day_of_week, month, is_iphone, duration_ms, popularity
    FROM derived LEFT JOIN tracks ON uri = track_uri WHERE source = 'plays_to_score'
"""
