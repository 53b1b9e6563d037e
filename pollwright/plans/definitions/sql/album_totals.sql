-- Totals of each album's online videos.
SELECT album_id,
       count(*) AS videos,
       count(DISTINCT episode) AS episodes,
       max(episode) AS last_episode,
       sum(greatest(duration_s, 0)) AS total_seconds,
       max(released_on) AS last_release
FROM videos
WHERE state = 'online'
GROUP BY album_id
