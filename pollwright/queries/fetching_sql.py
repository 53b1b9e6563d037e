"""DuckDB reference SQL for fetching from recorded responses."""

from pollwright.queries.common_sql import LATEST_RESPONSES

FETCH_DISTINCT_REQUESTS = f"""
WITH {LATEST_RESPONSES}
SELECT e.url, count(*) AS endpoints, min(id) AS first_id, status,
       if(status = 200, body, NULL) AS result
FROM endpoints e LEFT JOIN latest_responses r ON r.url = e.url AND r.method = 'GET'
WHERE e.url IS NOT NULL GROUP BY ALL"""
