"""SQL fragments shared by the DuckDB reference queries."""

NOW = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"
NOW_MS = 1_706_745_600_000


def json_member_text(json_expr: str, field_name: str) -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"""json_extract_string({json_expr}, '$."{field_name}"')"""


def whole(expr: str) -> str:
    """Return SQL that casts a string to BIGINT, yielding null if it is invalid."""
    return f"if(regexp_full_match({expr}, '-?[0-9]{{1,15}}'), try_cast({expr} AS BIGINT), NULL)"


def number(expr: str) -> str:
    """Return SQL that casts a string to DOUBLE, yielding null if it is invalid."""
    pattern = r"-?[0-9]{1,15}(\.[0-9]+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


def try_parse_json(expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null if it is malformed."""
    return f"if(json_valid({expr}), {expr}, NULL)::JSON"


CURRENT_ENDPOINTS = """
current_endpoints AS (
    SELECT * FROM endpoints QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_id DESC) = 1)"""

LATEST_RESPONSES = """
latest_responses AS (
    SELECT * FROM responses
    QUALIFY row_number() OVER (
        PARTITION BY method, url ORDER BY recorded_at DESC, response_id DESC) = 1)"""

VALID_EDITS = f"""
valid_edits AS (
    SELECT * FROM (SELECT DISTINCT *, {try_parse_json("doc")} AS form FROM endpoint_edits)
    WHERE id <> '' AND (op = 'delete' OR op = 'save' AND json_type(form) = 'OBJECT' AND (
        {json_member_text("form", "schedule")} IS NULL
        OR try_cast({whole(json_member_text("form", "schedule"))} AS INTEGER) IS NOT NULL)))"""

FEED = f"""
feed AS (
    SELECT line_id, received_at, record,
           {json_member_text("record", "output")} AS output,
           {json_member_text("record", "video_id")} AS video_id,
           try_strptime(regexp_extract({json_member_text("record", "pday")}, '^[0-9]{{8}}$'), '%Y%m%d')::DATE
               AS pday
    FROM (SELECT DISTINCT line_id, received_at, {try_parse_json("line")} AS record FROM feed_lines))"""

PLAY_RECORDS = f"""{FEED},
play_records AS (
    SELECT line_id, received_at, video_id, pday,
           {json_member_text("record", "platform")} AS platform,
           {whole(json_member_text("record", "plays"))} AS plays,
           {whole(json_member_text("record", "seconds"))} AS seconds,
           {whole("json_extract_string(record, '$.ads.shown')")} AS ads_shown
    FROM feed
    WHERE output = 'plays' AND video_id IS NOT NULL AND pday IS NOT NULL
      AND plays >= 0 AND seconds >= 0)"""

ELEMENTS = f"""
elements AS (
    SELECT poll_id, endpoint_id, appname, polled_at, kind,
           unnest(objects) AS element, generate_subscripts(objects, 1) AS place
    FROM (SELECT DISTINCT poll_id, endpoint_id, appname, polled_at,
                 regexp_extract(url, '/stats/([a-z]+)$', 1) AS kind,
                 json_extract({try_parse_json("body")}, '$[*]') AS objects
          FROM polls WHERE status = 200)),
readings AS (
    SELECT *, {json_member_text("element", "ip")} AS ip FROM elements
    WHERE kind IN ('nodes', 'disks', 'pools') AND ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, ip ORDER BY place) = 1),
healths AS (
    SELECT *, lower({json_member_text("element", "status")}) AS health FROM elements
    WHERE kind = 'health' AND place = 1 AND health IN ('green', 'yellow', 'red'))"""


def reading(field_name: str) -> str:
    """Return SQL that extracts a reading's field as a DOUBLE, yielding null if it is invalid."""
    return number(json_member_text("element", field_name))
