-- Display fields for the video dictionary.
WITH cleaned AS (
    SELECT video_id, released_on,
           coalesce(nullif(trim(regexp_replace(title, r'[ \t\r\n]+', ' ')), ''), 'untitled')
               AS clean_title,
           if(duration_s > 0, duration_s, NULL) AS seconds
    FROM videos
)
SELECT video_id, clean_title,
       length(clean_title) AS title_length,
       int(ceil(seconds / 60)) AS minutes,
       concat(seconds div 3600, ':', lpad(seconds div 60 % 60, 2, '0'), ':',
              lpad(seconds % 60, 2, '0')) AS runtime,
       released_on - weekday(released_on) AS release_week,
       datediff(:today, released_on) AS age_days
FROM cleaned
