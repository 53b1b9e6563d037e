-- Polls and failures in the hours before and after each valid edit.
--
-- A range join would pair every edit of a busy endpoint with all its polls. Instead each mark of an
-- edit learns how many polls lie before it, and the counts are differences. Counting runs within
-- slices and then over slices, so no task gets a whole endpoint.
WITH earlier_slices AS (
    SELECT id, slice,
           sum(sum(polls)) OVER earlier AS polls, sum(sum(failed)) OVER earlier AS failed
    FROM edit_timeline
    GROUP BY id, slice
    WINDOW earlier AS (
        PARTITION BY id ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
same_slice AS (
    SELECT id, slice, arrival, side,
           sum(polls) OVER earlier AS polls, sum(failed) OVER earlier AS failed
    FROM edit_timeline
    WINDOW earlier AS (PARTITION BY id, slice ORDER BY at, polls)
),
marks AS (
    SELECT arrival AS edit_id, id, side,
           coalesce(e.polls, 0) + s.polls AS polls,
           coalesce(e.failed, 0) + s.failed AS failed
    FROM same_slice s
    JOIN earlier_slices e USING (id, slice)
    WHERE side IS NOT NULL
)
SELECT edit_id, id,
       edit_polls - start_polls AS polls_before,
       edit_failed - start_failed AS failed_before,
       end_polls - edit_polls AS polls_after,
       end_failed - edit_failed AS failed_after
FROM marks
PIVOT (max(polls) AS polls, max(failed) AS failed FOR side IN (-1 AS start, 0 AS edit, 1 AS end))
