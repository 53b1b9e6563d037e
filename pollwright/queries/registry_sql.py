"""DuckDB SQL equivalents of the registry reports, using window functions and recursive CTEs."""

from pollwright.queries.common_sql import (
    CURRENT_ENDPOINTS,
    VALID_EDITS,
    json_member_text,
)
from pollwright.schemas import ENDPOINT_FIELDS

_POSTED = ", ".join(
    f"{json_member_text('form', name)} AS {name}" for name in ENDPOINT_FIELDS
)

ENDPOINT_EDIT_MERGE = f"""
WITH {CURRENT_ENDPOINTS}, {VALID_EDITS},
saved AS (
    SELECT id, {_POSTED} FROM valid_edits
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1
        AND op = 'save')
SELECT * EXCLUDE (doc_id), 'kept' AS origin FROM current_endpoints ANTI JOIN valid_edits USING (id)
UNION ALL
SELECT * REPLACE (try_cast(schedule AS INTEGER) AS schedule),
       if(id IN (SELECT id FROM endpoints), 'replaced', 'created')
FROM saved"""

ENDPOINT_PAGES = """
SELECT doc_id, id, appname, place // 10 + 1 AS page, (place % 10 + 1)::INTEGER AS row_in_page,
       records, (records + 9) // 10 AS total_pages, page < total_pages AS has_next,
       page > 1 AS has_previous
FROM (SELECT *, row_number() OVER (ORDER BY appname NULLS LAST, id, doc_id) - 1 AS place,
             count(*) OVER () AS records
      FROM endpoints)"""

POLLS_AS_OF_EDITS = f"""
WITH {CURRENT_ENDPOINTS}, {VALID_EDITS}
SELECT poll_id, endpoint_id, edit_id,
       CASE WHEN op = 'delete' THEN 'deleted'
            WHEN op IS NULL AND c.id IS NULL THEN 'unknown'
            WHEN if(op = 'save', {json_member_text("form", "metastat")}, metastat) = 'invalid' THEN 'disabled'
            ELSE 'enabled' END AS standing
FROM polls
LEFT JOIN valid_edits e ON e.id = endpoint_id AND edited_at <= polled_at
LEFT JOIN current_endpoints c ON c.id = endpoint_id
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY edited_at DESC, edit_id DESC) = 1"""

_CHAINS = """
chains(id, enabled, ancestor_id, parent, seen) AS (
    SELECT id, metastat IS DISTINCT FROM 'invalid', id, nullif(metaref, '-'), [id] FROM nodes
    UNION ALL
    SELECT c.id, enabled, n.id, nullif(n.metaref, '-'), list_append(seen, n.id)
    FROM chains c JOIN nodes n ON n.id = c.parent WHERE NOT list_contains(seen, n.id))"""

ANCESTOR_CHAINS = f"""
WITH RECURSIVE nodes AS (FROM endpoints QUALIFY count(*) OVER (PARTITION BY id) = 1), {_CHAINS}
SELECT id, ancestor_id, (len(seen) - 1)::INTEGER AS distance, parent IS NULL AS is_root
FROM chains"""

DESCENDANT_IMPACT = f"""
WITH RECURSIVE {CURRENT_ENDPOINTS}, nodes AS (FROM current_endpoints), {_CHAINS}
SELECT ancestor_id AS id, count(*) FILTER (len(seen) = 2) AS children, count(*) - 1 AS descendants,
       count(*) FILTER (enabled AND len(seen) > 1) AS enabled_descendants,
       (max(len(seen)) - 1)::INTEGER AS height
FROM chains GROUP BY ancestor_id"""
