"""Reference implementations for polling schemaless or edited endpoints and for time zone cursors."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace
from zoneinfo import ZoneInfo

from pollwright.schemas import ENDPOINT_FIELDS
from tests.brute_force import full_paths, polling, registry
from tests.brute_force.basics import (
    NOW,
    current,
    listed,
    get_member_text,
    parse,
    split_spec,
    whole,
)

_UNITS = ["yyyy", "MM", "dd", "HH", "mm", "ss", "SSS"]


def _documents(tables):
    latest_by_id = {
        row.id: row for row in sorted(tables.endpoint_docs, key=lambda row: row.doc_id)
    }
    for row in latest_by_id.values():
        if isinstance(document := parse(row.doc), dict):
            fields = {name: get_member_text(document, name) for name in ENDPOINT_FIELDS}
            schedule = whole(fields["schedule"])
            fields["schedule"] = (
                schedule if -(2**31) <= (schedule or 0) < 2**31 else None
            )
            state = whole(get_member_text(document, "executeTime")), get_member_text(
                document, "syncValue"
            )
            yield SimpleNamespace(
                doc_id=row.doc_id, id=row.id, stored=document, state=state, **fields
            )


def _extract_metrics(row, body):
    specs = (
        spec for name, spec in sorted(row.stored.items()) if name.startswith("metrics")
    )
    raw_entries = (
        entry for spec in specs if isinstance(spec, str) for entry in split_spec(spec)
    )
    entries = (entry.split(":", 1) for entry in raw_entries if ":" in entry)
    return {name: full_paths.read(body, path) for name, path in entries}


def _build_fields(row, url, bound, body):
    return (
        row.stored
        | {"url": url, "syncValue": row.cursor}
        | bound
        | _extract_metrics(row, body)
    )


def service_report_metrics(tables):
    by_id = {row.id: row for row in _documents(tables)}
    for poll in tables.service_polls:
        if poll.status == 200 and poll.endpoint_id in by_id:
            for name, value in listed(
                _extract_metrics(by_id[poll.endpoint_id], poll.body)
            ):
                yield poll.poll_id, name, value


def open_document_poll_job(tables):
    rows = list(_documents(tables))
    run = polling.tick(
        tables, {row.id: row.state for row in rows}, rows=rows, fields=_build_fields
    )
    completed = [
        (r.row.id, r.url, r.level, True, listed(r.metrics)) for r in run.records
    ]
    return completed + [(row.id, row.url, None, False, None) for row in run.waiting]


def edited_store_poll_job(tables):
    state = {row.id: (row.execute_time, row.sync_value) for row in tables.poll_state}
    first_run = polling.tick(tables, state, rows=current(tables).values())
    merged = [
        SimpleNamespace(
            doc_id=index, **dict(zip(("id", *ENDPOINT_FIELDS, "origin"), row))
        )
        for index, row in enumerate(registry.endpoint_edit_merge(tables))
    ]
    retained_state = {
        row.id: first_run.state.get(row.id, (None, None))
        for row in merged
        if row.origin == "kept"
    }
    second_run = polling.tick(
        tables, retained_state, NOW + timedelta(seconds=10), rows=merged
    )
    counts_before, counts_after = (
        Counter(record.row.id for record in run.records)
        for run in (first_run, second_run)
    )
    for row in merged:
        state = second_run.state.get(row.id, (None, None))
        yield row.id, row.origin, row.url, row.schedule, *state, counts_before[
            row.id
        ], counts_after[row.id]


def _next_local_cursor(steps, pattern, stored, now, zone):
    tokens = [match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", pattern)]
    units = [token for token in tokens if token.isalpha()]
    if None in steps or not units or sorted(units) != sorted(_UNITS[: len(units)]):
        return None

    def format_cursor(timestamp):
        local = timestamp.astimezone(zone)
        values = dict(zip(_UNITS, [*local.timetuple()[:6], local.microsecond // 1000]))
        return "".join(
            str(values[t]).zfill(len(t)) if t in values else t.strip("'")
            for t in tokens
        )

    def parse_cursor(cursor):
        regex_parts = (
            f"(?P<{t}>[0-9]{{{len(t)}}})" if t in units else re.escape(t.strip("'"))
            for t in tokens
        )
        groups = re.fullmatch("".join(regex_parts), cursor).groupdict()
        *values, millis = (
            int(groups.get(unit, unit in ("MM", "dd"))) for unit in _UNITS
        )
        return datetime(*values, 1000 * millis, zone).astimezone(UTC)

    target = parse_cursor(format_cursor(now))
    try:
        start = target if stored is None else parse_cursor(stored)
    except (AttributeError, ValueError):
        return None
    eligible_steps = [
        delta
        for step in steps
        if (delta := timedelta(milliseconds=step)) <= target - start
    ]
    return (
        format_cursor(start + max(eligible_steps) if eligible_steps else target)
        if stored in (None, format_cursor(start))
        else None
    )


def zoned_date_cursors(tables):
    now = NOW + timedelta(hours=2, minutes=45, seconds=30.75)
    for row in _documents(tables):
        kind, steps, pattern = polling.template(row.url) or [None] * 3
        for zone in ("America/New_York", "Asia/Kolkata") if kind == "DATE" else ():
            stored_cursor = None if row.state[1] == "-" else row.state[1]
            steps_ms = [whole(step) for step in steps.split("_")]
            cursor = _next_local_cursor(
                steps_ms, pattern, stored_cursor, now, ZoneInfo(zone)
            )
            yield zone, row.id, cursor, polling.with_cursor(row.url, cursor)
