"""Schemas of the library's input tables, as Spark DDL strings."""

# Endpoint document fields, excluding id, in admin form order.
ENDPOINT_FIELDS = (
    "metaref",
    "metastat",
    "logtype",
    "appname",
    "apptype",
    "url",
    "method",
    "schedule",
    "output",
    "headers",
    "params",
    "metrics",
    "metrics_ext",
    "ip",
)

ENDPOINT_DOCUMENT = ", ".join(
    f"{name} {'int' if name == 'schedule' else 'string'}"
    for name in ("id", *ENDPOINT_FIELDS)
)
ENDPOINTS = f"doc_id bigint, {ENDPOINT_DOCUMENT}"
ENDPOINT_DOCS = "doc_id bigint, id string, doc string"
POLL_STATE = "id string, execute_time bigint, sync_value string"
ENDPOINT_EDITS = "edit_id bigint, edited_at timestamp, op string, id string, doc string"
RESPONSES = "response_id bigint, method string, url string, recorded_at timestamp, status int, body string"
POLLS = (
    "poll_id bigint, endpoint_id string, appname string, url string, polled_at timestamp, "
    "logged_at timestamp, status int, elapsed_ms int, body string"
)
# Sort keys for polls.
POLL_ORDER = ("polled_at", "poll_id")
FEED_LINES = "line_id bigint, received_at timestamp, line string"
VIDEOS = (
    "video_id string, album_id bigint, title string, episode int, duration_s int, state string, "
    "tags string, attrs string, released_on date, updated_at timestamp"
)
ALBUMS = (
    "album_id bigint, title string, category string, area string, price decimal(8,2), "
    "updated_at timestamp"
)
SQL_JOBS = (
    "save_id bigint, job string, steps array<struct<sql: array<string>, result_name: string>>, "
    "params array<struct<name: string, value: string>>"
)

TABLES = {
    "endpoints": ENDPOINTS,
    "endpoint_docs": ENDPOINT_DOCS,
    "poll_state": POLL_STATE,
    "endpoint_edits": ENDPOINT_EDITS,
    "responses": RESPONSES,
    "polls": POLLS,
    "service_polls": POLLS,
    "feed_lines": FEED_LINES,
    "videos": VIDEOS,
    "albums": ALBUMS,
    "sql_jobs": SQL_JOBS,
}
