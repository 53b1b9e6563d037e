-- Plays by day and platform with all subtotals. The cube is built on sums per video, so that only
-- those, not the records, are multiplied by its four grains.
WITH per_video AS (
    SELECT pday, platform, video_id,
           count(*) AS records, sum(plays) AS plays, sum(seconds) AS seconds
    FROM play_records
    GROUP BY pday, platform, video_id
)
SELECT CASE grouping_id() WHEN 0 THEN 'day_platform' WHEN 1 THEN 'day' WHEN 2 THEN 'platform'
                          ELSE 'total' END AS grain,
       pday, platform, sum(records) AS records, sum(plays) AS plays, sum(seconds) AS seconds,
       count(DISTINCT video_id) AS videos
FROM per_video
GROUP BY CUBE (pday, platform)
