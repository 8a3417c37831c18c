"""Independent DuckDB SQL reference queries for the streaming jobs' final tables, used by the tests."""

from spinney.plans.deliveries.sql import PLAY_CSV_INGEST_SQL
from spinney.plans.plays.sql import (
    DERIVED_CTE,
    HISTORY_FREQUENCY_EXPRS,
    NAME_COUNTS_SQL,
    REASON_ONE_HOT_EXPR,
    REASON_LEVELS_SUBQUERY,
    PARSED_TIMESTAMP_EXPR,
)
from spinney.plans.saved.sql import TRAVERSAL_CTE
from spinney.plans.tracks.sql import RESPONSE_LOG_CTE

STREAM_PLAY_CSV_INGEST_SQL = f"""
    SELECT * EXCLUDE (record_id), record_id FROM ({PLAY_CSV_INGEST_SQL})
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
"""

STREAM_TRACK_UPSERT_SQL = f"""
    WITH {RESPONSE_LOG_CTE}, seen AS (SELECT uri, count(DISTINCT response_id) AS n_responses FROM records GROUP BY uri)
    SELECT uri, duration_ms, popularity, response_id, n_responses FROM newest JOIN seen USING (uri)
"""

STREAM_PLAY_FREQUENCIES_SQL = NAME_COUNTS_SQL

STREAM_PLAY_LABEL_BALANCE_SQL = f"""
    SELECT coalesce(strftime({PARSED_TIMESTAMP_EXPR}, '%Y-%m-%d'), 'unknown') AS day, count(*) AS n_plays,
           count(*) FILTER (target) AS positives, avg(target::INT) AS positive_rate
    FROM plays GROUP BY 1
"""

STREAM_LOAN_CONFUSION_MATRIX_SQL = f"""
    {TRAVERSAL_CTE}
    SELECT model, loan_status, predicted, count(*) AS n_rows FROM labelled GROUP BY ALL
"""

STREAM_PLAY_FEATURES_SQL = f"""
    WITH {DERIVED_CTE}
    SELECT id, hour, weekday AS day_of_week, month, is_iphone, shuffle::INT AS shuffle,
           {REASON_ONE_HOT_EXPR} AS reason_flags, duration_ms, popularity, {HISTORY_FREQUENCY_EXPRS}
    FROM (SELECT *, {REASON_LEVELS_SUBQUERY} AS levels FROM derived WHERE source = 'plays_to_score') AS play
    LEFT JOIN tracks ON uri = track_uri
"""
