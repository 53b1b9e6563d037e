-- Where the play feed and the dictionaries disagree.
WITH played AS (
    SELECT DISTINCT video_id FROM typed_lines WHERE is_play
),
compared AS (
    SELECT CASE WHEN v.video_id IS NULL THEN 'unknown_video'
                WHEN p.video_id IS NULL AND v.state = 'online' THEN 'unplayed'
                WHEN p.video_id IS NOT NULL AND v.state IS DISTINCT FROM 'online'
                    THEN 'played_not_online'
           END AS finding,
           coalesce(v.video_id, p.video_id) AS video_id
    FROM videos v
    FULL JOIN played p ON p.video_id = v.video_id
)
SELECT finding, video_id FROM compared WHERE finding IS NOT NULL
UNION ALL
SELECT 'unknown_album', video_id
FROM videos
LEFT ANTI JOIN albums USING (album_id)
WHERE album_id IS NOT NULL
