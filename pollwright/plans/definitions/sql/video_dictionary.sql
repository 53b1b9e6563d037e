-- The online videos, each with the title and category of its album.
SELECT v.video_id, v.album_id, v.title, v.episode, v.duration_s, v.released_on, v.updated_at,
       a.title AS album_title, a.category
FROM videos v
LEFT JOIN albums a ON a.album_id = v.album_id
WHERE v.state = 'online'
