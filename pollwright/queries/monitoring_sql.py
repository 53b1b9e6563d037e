"""DuckDB SQL equivalents of the monitoring queries, using plain window functions and joins."""

from pollwright.queries.common_sql import (
    CURRENT_ENDPOINTS,
    ELEMENTS,
    NOW,
    json_member_text,
    number,
    reading,
    whole,
)

_BY_ENDPOINT = "WINDOW w AS (PARTITION BY endpoint_id ORDER BY polled_at, poll_id)"
_BY_NODE = "WINDOW w AS (PARTITION BY endpoint_id, ip ORDER BY polled_at, poll_id)"
_HEAPS = f"""
heaps AS (
    SELECT *, {reading("heap.pct")} AS heap FROM readings
    WHERE kind = 'nodes' AND heap IS NOT NULL)"""

COUNTER_DELTA = f"""
WITH {ELEMENTS},
points AS (
    SELECT poll_id, endpoint_id, ip, counter, polled_at,
           {whole("json_extract_string(element, '/' || counter)")} AS value
    FROM readings, unnest(['bulk.refused', 'write.refused', 'query.refused']) counters(counter)
    WHERE kind = 'pools' AND value IS NOT NULL)
SELECT *, value - lag(value) OVER w AS delta, delta < 0 AS restarted
FROM points
WINDOW w AS (PARTITION BY endpoint_id, ip, counter ORDER BY polled_at, poll_id)
QUALIFY delta IS NOT NULL"""

INGEST_RATE = f"""
WITH {ELEMENTS},
counts AS (
    SELECT poll_id, endpoint_id, polled_at, {whole(json_member_text("element", "docs"))} AS docs
    FROM elements WHERE kind = 'count' AND place = 1 AND docs IS NOT NULL)
SELECT *, docs - lag(docs) OVER w AS delta,
       (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w)) / 1e6 AS seconds,
       if(delta >= 0 AND seconds > 0, delta / seconds, NULL) AS docs_per_second
FROM counts {_BY_ENDPOINT}
QUALIFY delta IS NOT NULL"""

HEALTH_SPANS = f"""
WITH {ELEMENTS},
marked AS (
    SELECT *, health IS DISTINCT FROM lag(health) OVER w AS opens FROM healths {_BY_ENDPOINT}),
numbered AS (SELECT *, count_if(opens) OVER w AS span FROM marked {_BY_ENDPOINT}),
starts AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint_id, span) AS polls FROM numbered QUALIFY opens)
SELECT endpoint_id, poll_id AS first_poll_id, health, lag(health) OVER w AS previous_health,
       polled_at AS started_at, lead(polled_at) OVER w AS ended_at, polls
FROM starts {_BY_ENDPOINT}"""

HEALTH_WITH_NODE_LOAD = f"""
WITH {ELEMENTS},
loads AS (
    SELECT poll_id, appname, polled_at, count(*) AS nodes, avg({reading("heap.pct")}) AS mean_heap,
           max({reading("heap.pct")}) AS max_heap, avg({reading("load")}) AS mean_load
    FROM readings WHERE kind = 'nodes' GROUP BY ALL)
SELECT h.poll_id, h.appname, h.polled_at, health, l.poll_id AS nodes_poll_id, nodes, mean_heap,
       max_heap, mean_load
FROM healths h
LEFT JOIN loads l
  ON l.appname = h.appname AND l.polled_at BETWEEN h.polled_at - INTERVAL 3 HOUR AND h.polled_at
QUALIFY row_number() OVER (PARTITION BY h.poll_id ORDER BY l.polled_at DESC, l.poll_id DESC) = 1"""

NODE_METRIC_ROLLUP = f"""
WITH {ELEMENTS},
points AS (
    SELECT *, {number("json_extract_string(element, '/' || metric)")} AS value
    FROM readings, unnest(['heap.pct', 'ram.pct', 'load', 'writes.open', 'queries.open']) m(metric)
    WHERE kind = 'nodes' AND value IS NOT NULL)
SELECT endpoint_id, ip, metric,
       to_timestamp(epoch_ms(polled_at) // 21600000 * 21600) AS period_start,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, last(value ORDER BY polled_at, poll_id) AS closing_value
FROM points GROUP BY ALL"""


def _latest(kind: str, metric: str) -> str:
    return f"""last({reading(metric)} ORDER BY polled_at, poll_id)
               FILTER (kind = '{kind}' AND {reading(metric)} IS NOT NULL)"""


NODE_STATUS_BOARD = f"""
WITH {ELEMENTS}
SELECT appname, ip, {_latest("nodes", "heap.pct")} AS heap_pct,
       {_latest("nodes", "load")} AS node_load, {_latest("disks", "disk.pct")} AS disk_pct,
       {_latest("pools", "bulk.refused")} AS bulk_refused,
       max(polled_at) AS last_seen, max(polled_at) < {NOW} - INTERVAL 2 HOUR AS stale
FROM readings WHERE appname IS NOT NULL GROUP BY appname, ip"""

HEAP_ALERTS = f"""
WITH {ELEMENTS}, {_HEAPS},
stretches AS (SELECT *, count_if(heap < 75) OVER w AS clears FROM heaps {_BY_NODE}),
alerting AS (
    SELECT * FROM stretches
    QUALIFY max(heap) OVER (PARTITION BY endpoint_id, ip, clears ORDER BY polled_at, poll_id) >= 85)
SELECT a.endpoint_id, a.ip, first(a.poll_id ORDER BY a.polled_at, a.poll_id) AS first_poll_id,
       min(a.polled_at) AS opened_at, min(c.polled_at) AS closed_at, count(*) AS readings,
       max(a.heap) AS peak
FROM alerting a
LEFT JOIN (FROM stretches WHERE heap < 75) c
  ON c.endpoint_id = a.endpoint_id AND c.ip = a.ip AND c.clears = a.clears + 1
GROUP BY a.endpoint_id, a.ip, a.clears"""

METRIC_RESAMPLE = f"""
WITH {ELEMENTS}, {_HEAPS},
grid AS (
    SELECT endpoint_id, ip, to_timestamp(1800 * unnest(generate_series(
               ceil(epoch(min(polled_at)) / 1800)::BIGINT,
               floor(epoch(max(polled_at)) / 1800)::BIGINT))) AS grid_at
    FROM heaps GROUP BY endpoint_id, ip)
SELECT endpoint_id, ip, grid_at, polled_at AS read_at,
       if(polled_at >= grid_at - INTERVAL 2 HOUR, heap, NULL) AS heap_pct
FROM grid JOIN heaps USING (endpoint_id, ip)
WHERE polled_at <= grid_at
QUALIFY row_number() OVER (
    PARTITION BY endpoint_id, ip, grid_at ORDER BY polled_at DESC, poll_id DESC) = 1"""

NODE_MEMBERSHIP_CHANGES = f"""
WITH {ELEMENTS},
members AS (
    SELECT endpoint_id, poll_id, polled_at, list(ip) AS ips FROM readings
    WHERE kind = 'nodes' GROUP BY ALL),
compared AS (
    SELECT *, lag(ips) OVER w AS old_ips, lag(polled_at) OVER w AS previous_at
    FROM members {_BY_ENDPOINT})
SELECT endpoint_id, poll_id, ip, if(list_contains(ips, ip), 'joined', 'left') AS movement,
       polled_at, previous_at
FROM (SELECT *, unnest(list_concat(ips, old_ips)) AS ip FROM compared)
WHERE list_contains(ips, ip) <> list_contains(old_ips, ip)"""

HOST_AVAILABILITY = """
SELECT if(contains(url, '://'), lower(regexp_extract(url, '://([^/:?#]*)', 1)), NULL) AS host,
       timezone('UTC', polled_at)::DATE AS poll_day,
       count(*) AS polls,
       count(*) FILTER (status = 200 AND json_valid(body)) AS usable,
       count(*) FILTER (status = 200 AND json_valid(body) IS NOT TRUE) AS broken,
       count(*) FILTER (status <> 200) AS http_errors,
       count(*) FILTER (status IS NULL) AS network_errors,
       count(DISTINCT endpoint_id) AS endpoints,
       usable / count(*) AS availability
FROM (SELECT DISTINCT * FROM polls) GROUP BY host, poll_day"""

MISSED_POLLS = f"""
WITH {CURRENT_ENDPOINTS},
gaps AS (
    SELECT poll_id, endpoint_id, greatest(coalesce(schedule, 0), 10000)::BIGINT AS period_ms,
           lag(polled_at) OVER w AS gap_start, polled_at AS gap_end
    FROM (SELECT DISTINCT * FROM polls) JOIN current_endpoints ON id = endpoint_id
    WHERE metastat IS DISTINCT FROM 'invalid' AND coalesce(schedule, 0) >= 0 {_BY_ENDPOINT})
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // (period_ms * 1000) - 1 AS missed
FROM gaps WHERE epoch_us(gap_end) - epoch_us(gap_start) > period_ms * 2000"""

LOAD_ANOMALIES = f"""
WITH {ELEMENTS},
loads AS (
    SELECT poll_id, endpoint_id, ip, {reading("load")} AS node_load
    FROM readings WHERE kind = 'nodes' AND node_load IS NOT NULL),
centred AS (
    SELECT *, quantile_disc(node_load, 0.5) OVER node AS usual FROM loads
    WINDOW node AS (PARTITION BY endpoint_id, ip) QUALIFY count(*) OVER node >= 12)
SELECT *, (node_load - usual)
          / nullif(1.4826 * quantile_disc(abs(node_load - usual), 0.5) OVER node, 0) AS score
FROM centred WINDOW node AS (PARTITION BY endpoint_id, ip) QUALIFY abs(score) > 3.5"""

DISK_FULL_FORECAST = f"""
WITH {ELEMENTS},
disks AS (
    SELECT *, {reading("disk.pct")} AS pct, (epoch_us(polled_at) - epoch_us({NOW})) / 864e8 AS days
    FROM readings WHERE kind = 'disks' AND pct IS NOT NULL)
SELECT endpoint_id, ip, count(*) AS points, regr_slope(pct, days) AS pct_per_day,
       regr_intercept(pct, days) AS pct_now,
       CASE WHEN pct_now >= 90 THEN 0 WHEN pct_per_day > 0.01 THEN (90 - pct_now) / pct_per_day
       END AS days_to_90
FROM disks GROUP BY endpoint_id, ip HAVING count(DISTINCT polled_at) >= 10"""

STALE_ANSWERS = """
WITH compared AS (
    SELECT endpoint_id, polled_at,
           body <> lag(body) OVER (PARTITION BY endpoint_id ORDER BY polled_at, poll_id) AS changed
    FROM (SELECT DISTINCT * FROM polls WHERE status = 200 AND body IS NOT NULL))
SELECT endpoint_id, count(*) AS polls, count(*) FILTER (changed) AS changes,
       max(polled_at) FILTER (changed IS NOT FALSE) AS same_since, max(polled_at) AS last_polled
FROM compared GROUP BY endpoint_id"""

RETRY_OUTCOMES = """
WITH tries AS (
    SELECT method, status, lead(status) OVER in_order AS next_status,
           epoch(lead(recorded_at) OVER in_order - recorded_at) AS wait
    FROM responses
    WINDOW in_order AS (PARTITION BY method, url ORDER BY recorded_at, response_id))
SELECT method, status, count(*) AS failures, count(wait) AS retried,
       count(*) FILTER (next_status = 200) AS recovered,
       avg(wait) FILTER (next_status = 200) AS mean_wait_seconds
FROM tries WHERE status IS DISTINCT FROM 200 GROUP BY method, status"""
