-- Harvested plays per day and category. They are summed per video first, so that a popular video
-- meets the catalogue as one row a day.
WITH members AS (
    SELECT pday, map_from_entries(fields) AS member FROM harvest WHERE output = 'plays'
),
video_days AS (
    SELECT pday, member.video_id, count(*) AS records,
           sum(try_cast(member.plays AS BIGINT)) AS plays
    FROM members
    WHERE member.plays RLIKE r'^-?[0-9]{1,15}\z'
    GROUP BY ALL
)
SELECT pday, category, sum(records) AS records, sum(plays) AS plays,
       count(DISTINCT video_id) AS videos
FROM video_days
LEFT JOIN videos USING (video_id)
LEFT JOIN albums USING (album_id)
GROUP BY pday, category
