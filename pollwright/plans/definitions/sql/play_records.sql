-- The valid play records; a line that was delivered twice counts once.
SELECT DISTINCT line_id, video_id, pday, platform, plays, seconds
FROM typed_lines
WHERE is_play
