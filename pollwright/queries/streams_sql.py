"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from pollwright.queries.common_sql import (
    ELEMENTS,
    FEED,
    json_member_text,
    number,
    reading,
    whole,
)

STREAM_NODE_READINGS = f"""
WITH {ELEMENTS}
SELECT poll_id, endpoint_id, polled_at, ip, metric,
       {number("json_extract_string(element, '/' || metric)")} AS value
FROM (SELECT *, unnest(json_keys(element)) AS metric FROM readings)
WHERE metric <> 'ip' AND value IS NOT NULL"""

STREAM_FAILURE_WINDOWS = """
SELECT appname, to_timestamp((epoch_ms(polled_at) // 1800000 - back) * 1800) AS window_start,
       count(*) FILTER (NOT is_late) AS polls,
       count(*) FILTER (NOT is_late AND status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (is_late) AS late,
       failed / nullif(count(*) - late, 0) AS failure_rate
FROM (SELECT DISTINCT *, logged_at > polled_at + INTERVAL 10 MINUTE AS is_late FROM polls),
     unnest([0, 1]) windows(back)
GROUP BY appname, window_start"""

STREAM_COUNTER_TOTALS = f"""
WITH {ELEMENTS},
counters AS (
    SELECT *, {whole(json_member_text("element", "bulk.refused"))} AS value FROM readings
    WHERE kind = 'pools' AND value IS NOT NULL),
steps AS (
    SELECT *, value - lag(value) OVER w AS delta FROM counters
    WINDOW w AS (PARTITION BY endpoint_id, ip ORDER BY polled_at, poll_id))
SELECT endpoint_id, ip, count(*) AS points,
       coalesce(sum(if(delta < 0, value, delta)), 0)::BIGINT AS refused,
       count(*) FILTER (delta < 0) AS restarts,
       last(value ORDER BY polled_at, poll_id) AS latest_value, max(polled_at) AS latest_at
FROM steps GROUP BY endpoint_id, ip"""

STREAM_OUTAGE_SESSIONS = """
WITH marked AS (
    SELECT *, polled_at > lag(polled_at) OVER w + INTERVAL 60 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM polls WHERE status IS DISTINCT FROM 200 AND appname IS NOT NULL)
    WINDOW w AS (PARTITION BY appname ORDER BY polled_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY appname ORDER BY polled_at) AS outage
    FROM marked)
SELECT appname, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS failures,
       count(*) FILTER (status IS NULL) AS network_errors, count(DISTINCT endpoint_id) AS endpoints
FROM numbered GROUP BY appname, outage HAVING count(*) >= 3"""

STREAM_UNHEALTHY_NODES = f"""
WITH {ELEMENTS},
heaps AS (SELECT *, {reading("heap.pct")} AS heap FROM readings WHERE kind = 'nodes')
SELECT h.poll_id, appname, health, count(*) AS readings, max(heap) AS worst_heap,
       first(ip ORDER BY heap DESC, ip) AS worst_ip
FROM healths h JOIN heaps n USING (appname)
WHERE health <> 'green' AND heap IS NOT NULL
  AND abs(epoch_us(n.polled_at) - epoch_us(h.polled_at)) <= 30000000
GROUP BY ALL"""

STREAM_ROUTE_RECORDS = f"""
WITH {FEED},
routed AS (
    SELECT *, CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                   WHEN coalesce(output, '') = '' THEN 'no_output'
                   WHEN pday IS NULL THEN 'bad_day' ELSE 'stored' END AS route
    FROM feed)
SELECT route, if(route = 'stored', output, NULL) AS output,
       if(route = 'stored', pday, NULL) AS pday,
       count(*) AS line_count, max(received_at) AS last_received
FROM routed GROUP BY 1, 2, 3"""

STREAM_SCORE_UPSERT = f"""
WITH {FEED}
SELECT video_id, pday, line_id, {number(json_member_text("record", "score"))} AS score,
       {whole(json_member_text("record", "votes"))} AS votes
FROM feed
WHERE output = 'scores' AND video_id IS NOT NULL AND pday IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY pday DESC, line_id DESC) = 1"""
