-- Each album's share of the plays of its category, and its rank there.
SELECT a.album_id, a.category, a.plays, a.top_video,
       try_divide(a.plays, s.category_plays) AS share,
       int(s.category_rank) AS category_rank
FROM album_plays a
JOIN category_standings s ON s.category <=> a.category AND s.plays = a.plays
