-- Lines and videos per data set; a line that was delivered twice counts once.
SELECT output, count(*) AS lines, count(DISTINCT video_id) AS videos,
       max(received_at) AS last_received
FROM (
    SELECT DISTINCT line_id, received_at, string(record.output) AS output, record.video_id
    FROM feed
    WHERE record IS NOT NULL
)
GROUP BY output
