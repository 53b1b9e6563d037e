-- Each poll, and three marks for each valid edit: the start of its period, the edit and the end.
--
-- The timeline is cut into slices of about equal size, also within a burst on one endpoint.
WITH valid_edits AS (
    SELECT DISTINCT edit_id, id, edited_at
    FROM posted_edits
    WHERE id <> ''
      AND (op = 'delete' OR op = 'save' AND form IS NOT NULL AND (
               form.schedule IS NULL
               OR try_cast(regexp_substr(form.schedule, r'^-?[0-9]{1,15}\z') AS INT) IS NOT NULL))
),
events AS (
    SELECT id, unix_micros(edited_at) + side * 3600000000 * :impact_hours AS at,
           edit_id AS arrival, side, 0 AS polls, 0 AS failed
    FROM valid_edits LATERAL VIEW explode(array(-1, 0, 1)) AS side
    UNION ALL
    SELECT endpoint_id, unix_micros(polled_at), poll_id, NULL, 1, int(status IS DISTINCT FROM 200)
    FROM (SELECT DISTINCT poll_id, endpoint_id, polled_at, status FROM polls)
)
SELECT *, spark_partition_id() AS slice
FROM (SELECT /*+ REPARTITION_BY_RANGE(id, at, polls, arrival) */ * FROM events)
