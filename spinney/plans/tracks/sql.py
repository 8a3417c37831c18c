"""Independent DuckDB reference queries used to test the track lookup jobs."""

_PLAYED_KEYS_CTE = """
    played AS (
        SELECT 'plays' AS source, id, track_uri FROM plays
        UNION ALL SELECT 'plays_to_score', id, track_uri FROM plays_to_score
    )
"""

# CTEs for the logged calls, their flattened records, and the latest record per track.
RESPONSE_LOG_CTE = """
    calls AS (
        SELECT *, CASE WHEN http_status IS NULL THEN 'no_reply'
                       WHEN http_status <> 200 THEN 'http_error'
                       WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                       WHEN json_type(reply, '$.tracks') = 'ARRAY' THEN 'ok'
                       ELSE 'no_list' END AS outcome,
               if(outcome = 'ok', json_extract(reply, '$.tracks[*]'), []) AS elements
        FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS reply FROM track_responses)
    ),
    records AS (
        SELECT response_id, fetched_at, element_no, element ->> 'uri' AS uri,
               (element ->> 'duration_ms')::BIGINT AS duration_ms, (element ->> 'popularity')::INT AS popularity
        FROM (SELECT *, generate_subscripts(elements, 1)::INT AS element_no, unnest(elements) AS element FROM calls)
        WHERE json_type(element) = 'OBJECT'
    ),
    newest AS (
        FROM records WHERE uri IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, response_id DESC, element_no DESC) = 1
    )
"""

TRACK_DISTINCT_KEYS_SQL = f"""
    WITH {_PLAYED_KEYS_CTE}
    SELECT track_uri, count(*) FILTER (source = 'plays') AS labelled_plays,
           count(*) FILTER (source <> 'plays') AS scoring_plays, labelled_plays = 0 AS scoring_only
    FROM played WHERE track_uri IS NOT NULL GROUP BY track_uri
"""

TRACK_BATCHED_LOOKUP_SQL = f"""
    WITH {_PLAYED_KEYS_CTE},
    batches AS (
        SELECT source, track_uri, (row_number() OVER (PARTITION BY source ORDER BY min(id)) + 49) // 50 AS batch_no
        FROM played WHERE track_uri IS NOT NULL GROUP BY source, track_uri
    ),
    sent AS (
        SELECT *, bool_and(starts_with(track_uri, 'music:track:')) OVER (PARTITION BY source, batch_no) AS served
        FROM batches
    )
    SELECT source, track_uri, batch_no,
           CASE WHEN NOT served THEN 'failed' WHEN uri IS NULL THEN 'not_found' ELSE 'found' END AS status,
           duration_ms, popularity
    FROM sent LEFT JOIN tracks ON uri = if(served, track_uri, NULL)
"""

TRACK_RESPONSES_FLATTEN_SQL = f"WITH {RESPONSE_LOG_CTE} SELECT response_id, element_no, uri, duration_ms, popularity FROM records"

TRACK_DIMENSION_UPSERT_SQL = f"WITH {RESPONSE_LOG_CTE} SELECT uri, duration_ms, popularity, response_id FROM newest"

TRACK_LOOKUP_RESUME_SQL = f"""
    WITH {_PLAYED_KEYS_CTE}, {RESPONSE_LOG_CTE}, wanted AS (SELECT DISTINCT track_uri FROM played WHERE track_uri IS NOT NULL)
    SELECT track_uri, 'log' AS origin, duration_ms, popularity FROM wanted JOIN newest ON uri = track_uri
    UNION ALL
    SELECT track_uri, if(uri IS NULL, 'not_found', 'fetched'), duration_ms, popularity
    FROM wanted LEFT JOIN tracks ON uri = track_uri WHERE track_uri NOT IN (SELECT uri FROM newest)
"""

TRACK_LOOKUP_FAILURES_SQL = f"""
    WITH {RESPONSE_LOG_CTE}, returned AS (SELECT response_id, count(*) AS n FROM records GROUP BY ALL)
    SELECT strftime(fetched_at, '%Y-%m') AS month, outcome, count(*) AS calls,
           sum(len(requested))::BIGINT AS keys_requested, coalesce(sum(n), 0)::BIGINT AS tracks_returned,
           sum(len(elements) - coalesce(n, 0))::BIGINT AS tracks_unavailable
    FROM calls LEFT JOIN returned USING (response_id) GROUP BY ALL
"""

PLAY_LOOKUP_COVERAGE_SQL = f"""
    WITH {_PLAYED_KEYS_CTE}, {RESPONSE_LOG_CTE},
    covered AS (
        SELECT *, count(*) OVER (PARTITION BY source) AS source_rows,
               CASE WHEN track_uri IS NULL THEN 'no_key'
                    WHEN track_uri IN (SELECT uri FROM newest) THEN 'answered'
                    WHEN track_uri IN (SELECT unnest(requested) FROM calls) THEN 'unanswered'
                    ELSE 'never_requested' END AS coverage
        FROM played
    )
    SELECT source, coverage, count(*) AS n_plays, count(DISTINCT track_uri) AS n_keys,
           count(*) / any_value(source_rows) AS share
    FROM covered GROUP BY source, coverage
"""
