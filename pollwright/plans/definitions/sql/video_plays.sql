-- Plays per video.
SELECT video_id, sum(plays) AS plays FROM play_records GROUP BY video_id
