-- Plays per day and category. They are summed per video first, so that a popular video meets the
-- catalogue as one row a day.
WITH video_days AS (
    SELECT video_id, pday, sum(plays) AS plays, sum(seconds) AS seconds
    FROM play_records
    GROUP BY video_id, pday
)
SELECT pday, category, sum(plays) AS plays, sum(seconds) AS seconds, count(*) AS videos,
       try_divide(sum(seconds), sum(plays)) AS seconds_per_play
FROM video_days
JOIN videos USING (video_id)
JOIN albums USING (album_id)
GROUP BY pday, category
