-- Which picture qualities exist per tag.
SELECT tag, quality,
       count(DISTINCT video_id) AS videos,
       count(*) AS renditions,
       max(bigint(kbps)) AS max_kbps,
       avg(bigint(kbps)) AS mean_kbps
FROM described_videos
LATERAL VIEW explode(array_distinct(transform(split(tags, ','), tag -> lower(trim(tag))))) AS tag
LATERAL VIEW inline(record.renditions) AS kbps, quality
WHERE tag <> '' AND quality IS NOT NULL AND kbps RLIKE r'^-?[0-9]{1,15}\z'
GROUP BY tag, quality
