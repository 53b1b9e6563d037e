-- Each video's daily plays with a seven-day sum, a running total and the change. The windows see
-- one row per day, however popular the video is.
WITH video_days AS (
    SELECT video_id, pday, sum(plays) AS plays FROM play_records GROUP BY video_id, pday
)
SELECT video_id, pday, plays,
       sum(plays) OVER (PARTITION BY video_id ORDER BY pday RANGE 6 PRECEDING) AS plays_7d,
       sum(plays) OVER by_day AS plays_to_date,
       plays - lag(plays) OVER by_day AS plays_change
FROM video_days
WINDOW by_day AS (PARTITION BY video_id ORDER BY pday)
