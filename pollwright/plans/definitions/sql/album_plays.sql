-- Plays and most played video per known album.
WITH totals AS (
    SELECT album_id, sum(plays) AS plays, min_by(video_id, struct(-plays, video_id)) AS top_video
    FROM video_plays
    JOIN videos USING (video_id)
    GROUP BY album_id
)
SELECT album_id, category, plays, top_video FROM totals JOIN albums USING (album_id)
