"""DuckDB SQL equivalents of the scheduling and state maintenance queries."""

from pollwright.queries.common_sql import NOW_MS, VALID_EDITS, whole

DUE_ENDPOINTS = f"""
SELECT doc_id, id, execute_time, sync_value,
       CASE WHEN metastat = 'invalid' THEN 'disabled'
            WHEN schedule < -1 THEN 'never'
            WHEN schedule = -1 THEN if(execute_time IS NULL, 'waiting', 'due')
            WHEN schedule > 0 AND {NOW_MS} <= schedule + coalesce(execute_time, 0) THEN 'waiting'
            ELSE 'due' END AS decision
FROM endpoints LEFT JOIN poll_state USING (id)"""

SYNC_URL_NUMBER = rf"""
WITH templated AS (
    SELECT doc_id, id, url AS stored_url, nullif(sync_value, '-') AS stored,
           regexp_extract(url, '.*\{{syncValue::([A-Z]+)::([0-9_]+)::(.*)\}}',
                          ['kind', 'steps', 'arg']) AS template
    FROM endpoints LEFT JOIN poll_state USING (id))
SELECT doc_id, id,
       ({whole("coalesce(stored, template.arg)")} + {whole("template.steps")})::VARCHAR next_cursor,
       regexp_replace(stored_url, '\{{.*\}}', next_cursor) AS url
FROM templated WHERE template.kind NOT IN ('', 'DATE')"""

POLL_STATE_CLEANUP = f"""
WITH {VALID_EDITS},
deciding AS (SELECT id, last(op ORDER BY edited_at, edit_id) AS op FROM valid_edits GROUP BY id)
SELECT id, execute_time, sync_value,
       CASE WHEN op = 'delete' THEN 'deleted' WHEN op = 'save' THEN 'reset'
            WHEN id IN (SELECT id FROM endpoints) THEN 'kept' ELSE 'orphaned' END AS fate
FROM poll_state LEFT JOIN deciding USING (id)"""
