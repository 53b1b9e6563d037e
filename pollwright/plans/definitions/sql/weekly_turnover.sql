-- Which videos stayed, appeared or dropped out on each platform from the week before last to the
-- last week.
SELECT video_id, platform,
       CASE WHEN max(pday) < :today - 7 THEN 'dropped'
            WHEN min(pday) >= :today - 7 THEN 'appeared'
            ELSE 'stayed' END AS movement
FROM typed_lines
WHERE is_play AND pday >= :today - 14 AND pday < :today
GROUP BY video_id, platform
