"""DuckDB reference SQL for the output of the configured jobs."""

from pollwright.queries.common_sql import LATEST_RESPONSES, PLAY_RECORDS

POLL_LOG_JOB = f"""
WITH {LATEST_RESPONSES}
SELECT doc_id, concat_ws(chr(9), '[' || ip || ']', '[' || logtype || ']', '[' || url || ']',
       '[' || appname || ']', '2024-02-01 00:00:00 [INFO] ' || coalesce(body, '')) AS line
FROM endpoints e JOIN latest_responses r USING (url)
WHERE r.method = 'GET' AND status = 200 AND (e.method || ip || logtype || appname) IS NOT NULL"""

VIDEO_DICT_SYNC_JOB = """
SELECT video_id, v.album_id, v.title, episode, duration_s, released_on, v.updated_at,
       a.title AS album_title, category
FROM videos v LEFT JOIN albums a USING (album_id) WHERE state = 'online'"""

ALBUM_DICT_SYNC_JOB = """
SELECT a.album_id, a.title, category, area, price, count(video_id) AS videos,
       count(DISTINCT episode) AS episodes, max(episode) AS last_episode,
       coalesce(sum(duration_s) FILTER (duration_s > 0), 0)::BIGINT AS total_seconds,
       max(released_on) AS last_release
FROM albums a LEFT JOIN videos v ON v.album_id = a.album_id AND state = 'online' GROUP BY ALL"""

JSON_SQL_SINK_JOB = f"WITH {PLAY_RECORDS} SELECT * FROM play_records"
