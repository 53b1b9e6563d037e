-- Every album with its totals, which are zero if it has no online video.
SELECT album_id, title, category, area, price,
       coalesce(videos, 0) AS videos,
       coalesce(episodes, 0) AS episodes,
       last_episode,
       coalesce(total_seconds, 0) AS total_seconds,
       last_release
FROM albums
LEFT JOIN album_totals USING (album_id)
