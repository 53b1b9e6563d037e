"""DuckDB SQL equivalents of the config-driven reports, as plain queries without skew handling."""

from pollwright.queries.common_sql import (
    NOW,
    PLAY_RECORDS,
    VALID_EDITS,
    json_member_text,
    try_parse_json,
    whole,
)

SQL_CHANGED_VIDEOS = f"""
SELECT video_id, album_id, title, state, updated_at FROM videos
WHERE updated_at >= {NOW} - INTERVAL 168 HOUR AND updated_at < {NOW}
  AND state IS DISTINCT FROM 'review'"""

SQL_CATEGORY_DAILY_PLAYS = f"""
WITH {PLAY_RECORDS}
SELECT pday, category, sum(plays)::BIGINT AS plays, sum(seconds)::BIGINT AS seconds,
       count(DISTINCT video_id) AS videos, sum(seconds) / nullif(sum(plays), 0) AS seconds_per_play
FROM play_records JOIN videos USING (video_id) JOIN albums USING (album_id)
GROUP BY pday, category"""

SQL_CATALOGUE_GAPS = f"""
WITH {PLAY_RECORDS}
SELECT 'unplayed' AS finding, video_id FROM videos ANTI JOIN play_records USING (video_id)
WHERE state = 'online'
UNION SELECT 'played_not_online', video_id FROM videos SEMI JOIN play_records USING (video_id)
WHERE state IS DISTINCT FROM 'online'
UNION SELECT 'unknown_video', video_id FROM play_records ANTI JOIN videos USING (video_id)
UNION SELECT 'unknown_album', video_id FROM videos ANTI JOIN albums USING (album_id)
WHERE album_id IS NOT NULL"""

SQL_EDIT_IMPACT = f"""
WITH {VALID_EDITS}
SELECT edit_id, id,
       count(*) FILTER (polled_at < edited_at) AS polls_before,
       count(*) FILTER (polled_at < edited_at AND status IS DISTINCT FROM 200) AS failed_before,
       count(*) FILTER (polled_at >= edited_at) AS polls_after,
       count(*) FILTER (polled_at >= edited_at AND status IS DISTINCT FROM 200) AS failed_after
FROM valid_edits
LEFT JOIN (SELECT DISTINCT * FROM polls)
  ON endpoint_id = id AND polled_at >= edited_at - INTERVAL 6 HOUR
 AND polled_at < edited_at + INTERVAL 6 HOUR
GROUP BY edit_id, id"""

SQL_PLAYS_CUBE = f"""
WITH {PLAY_RECORDS}
SELECT ['day_platform', 'day', 'platform', 'total'][grouping(pday, platform) + 1] AS grain,
       pday, platform, count(*) AS records, sum(plays)::BIGINT AS plays,
       sum(seconds)::BIGINT AS seconds, count(DISTINCT video_id) AS videos
FROM play_records GROUP BY CUBE (pday, platform) HAVING count(*) > 0"""

_VIDEO_DAYS = f"""{PLAY_RECORDS},
video_days AS (SELECT video_id, pday, sum(plays)::BIGINT AS plays FROM play_records GROUP BY ALL)"""

SQL_TRAILING_PLAYS = f"""
WITH {_VIDEO_DAYS}
SELECT *, (sum(plays) OVER (w RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS plays_7d,
       (sum(plays) OVER w)::BIGINT AS plays_to_date, plays - lag(plays) OVER w AS plays_change
FROM video_days WINDOW w AS (PARTITION BY video_id ORDER BY pday)"""

SQL_TOP_VIDEOS = f"""
WITH {_VIDEO_DAYS}
SELECT pday,
       (row_number() OVER (PARTITION BY pday ORDER BY plays DESC, video_id))::INTEGER AS place,
       video_id, plays, title
FROM video_days LEFT JOIN videos USING (video_id) QUALIFY place <= 10"""

SQL_WEEKLY_TURNOVER = f"""
WITH {PLAY_RECORDS},
earlier AS (
    SELECT video_id, platform FROM play_records WHERE pday BETWEEN '2024-01-18' AND '2024-01-24'),
later AS (
    SELECT video_id, platform FROM play_records WHERE pday BETWEEN '2024-01-25' AND '2024-01-31')
SELECT *, 'stayed' AS movement FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'appeared' FROM (FROM later EXCEPT FROM earlier)"""

SQL_VIDEO_LABELS = r"""
SELECT video_id,
       coalesce(nullif(trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' '), ''), 'untitled')
           AS clean_title,
       length(clean_title)::INTEGER AS title_length,
       ceil(s / 60)::INTEGER AS minutes,
       printf('%d:%02d:%02d', s // 3600, s // 60 % 60, s % 60) AS runtime,
       date_trunc('week', released_on)::DATE AS release_week,
       (DATE '2024-02-01' - released_on)::INTEGER AS age_days
FROM (SELECT *, if(duration_s > 0, duration_s, NULL) AS s FROM videos)"""

SQL_TAG_RENDITIONS = f"""
WITH tags AS (
    SELECT DISTINCT video_id, lower(trim(unnest(string_split(tags, ',')), ' ')) AS tag FROM videos),
offered AS (
    SELECT video_id, {json_member_text("rendition", "quality")} AS quality,
           {whole(json_member_text("rendition", "kbps"))} AS kbps
    FROM (SELECT video_id, unnest(json_extract({try_parse_json("attrs")}, '$.renditions[*]')) AS rendition
          FROM videos))
SELECT tag, quality, count(DISTINCT video_id) AS videos, count(*) AS renditions,
       max(kbps) AS max_kbps, avg(kbps) AS mean_kbps
FROM tags JOIN offered USING (video_id)
WHERE tag <> '' AND quality IS NOT NULL AND kbps IS NOT NULL GROUP BY tag, quality"""

SQL_CHAINED_ALBUM_SHARE = f"""
WITH {PLAY_RECORDS},
per_album AS (
    SELECT album_id, category, sum(total)::BIGINT AS plays,
           first(video_id ORDER BY total DESC, video_id) AS top_video
    FROM (SELECT video_id, sum(plays) AS total FROM play_records GROUP BY video_id)
    JOIN videos USING (video_id) JOIN albums USING (album_id) GROUP BY album_id, category)
SELECT *, plays / nullif(sum(plays) OVER (PARTITION BY category), 0) AS share,
       (rank() OVER (PARTITION BY category ORDER BY plays DESC))::INTEGER AS category_rank
FROM per_album"""
