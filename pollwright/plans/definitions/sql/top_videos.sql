-- The most played videos of each day. Spark applies the limit on the place in every task before
-- the shuffle, so a day's videos never meet in one task.
WITH ranked AS (
    SELECT pday, video_id, sum(plays) AS plays,
           row_number() OVER (PARTITION BY pday ORDER BY sum(plays) DESC, video_id) AS place
    FROM play_records
    GROUP BY pday, video_id
)
SELECT pday, place, video_id, plays, title
FROM ranked
LEFT JOIN videos USING (video_id)
WHERE place <= :places
