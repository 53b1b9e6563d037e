"""Reference implementations for requests, schedules, cursors and nested polling."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import count, product
from types import SimpleNamespace

from tests.brute_force.basics import (
    ABSENT,
    BROKEN,
    NOW,
    current,
    enabled,
    entries,
    group_by,
    host,
    is_root,
    listed,
    extract_row_metrics,
    parse,
    pieces,
    read,
    text,
    whole,
)

_FORMATS = {
    "yyyyMMdd": "%Y%m%d",
    "yyyy-MM-dd": "%Y-%m-%d",
    "yyyyMMddHH": "%Y%m%d%H",
    "yyyyMMddHHmm": "%Y%m%d%H%M",
}
_PLACEHOLDER = "(?<=/):(key_[A-Za-z0-9_]*)"
_NO_ANSWER = SimpleNamespace(status=None, body=None)


@cache
def _latest_responses(tables):
    ordered = sorted(tables.responses, key=lambda r: (r.recorded_at, r.response_id))
    return {(response.method, response.url): response for response in ordered}


def _lookup_response(tables, url, method="GET"):
    return _latest_responses(tables).get(
        ("POST" if method == "POST" else "GET", url), _NO_ANSWER
    )


def _stored_state(tables):
    return {row.id: (row.execute_time, row.sync_value) for row in tables.poll_state}


def _stored_cursor(state, row):
    value = state.get(row.id, (None, None))[1]
    return None if value == "-" else value


def _to_epoch_millis(dt):
    return int(dt.timestamp() * 1000)


def template(url):
    matches = re.finditer(r"\{syncValue::([A-Z]+)::([0-9_]+)::", url or "")
    closed = [match for match in matches if "}" in url[match.end() :]]
    return (
        (*closed[-1].groups(), url[closed[-1].end() : url.rindex("}")])
        if closed
        else None
    )


def _next_cursor(url, stored, now):
    if not template(url):
        return "-"
    kind, steps, arg = template(url)
    if kind != "DATE":
        start, step = whole(arg if stored is None else stored), whole(steps)
        return None if None in (start, step) else str(start + step)
    steps, fmt = [whole(step) for step in steps.split("_")], _FORMATS.get(arg)
    if fmt is None or None in steps:
        return None
    target = datetime.strptime(now.strftime(fmt), fmt)
    try:
        start = target if stored is None else datetime.strptime(stored, fmt)
    except ValueError:
        return None
    if stored not in (None, start.strftime(fmt)):
        return None
    eligible = [
        step for step in steps if step <= (target - start).total_seconds() * 1000
    ]
    return (
        start + timedelta(milliseconds=max(eligible)) if eligible else target
    ).strftime(fmt)


def with_cursor(url, cursor):
    if not template(url):
        return url
    return cursor and url[: url.index("{")] + cursor + url[url.rindex("}") + 1 :]


def _is_due(row, state, now):
    last_run = state.get(row.id, (None, None))[0]
    schedule = row.schedule or 0
    if schedule > 0:
        return _to_epoch_millis(now) > schedule + (last_run or 0)
    return schedule == 0 or (schedule == -1 and last_run is not None)


def _select_endpoints(tables, state, now, everything=False, rows=None):
    selected = []
    for row in sorted(rows or tables.endpoints, key=lambda row: row.doc_id):
        if enabled(row) and (everything or _is_due(row, state, now)):
            cursor = _next_cursor(row.url, _stored_cursor(state, row), now)
            overrides = {"url": with_cursor(row.url, cursor), "cursor": cursor}
            selected.append(SimpleNamespace(**{**vars(row), **overrides}))
    return selected


def _advance_state(state, selected, now):
    updated = dict(state)
    for row in selected:
        updated[row.id] = (
            _to_epoch_millis(now),
            row.cursor or state.get(row.id, (None, None))[1],
        )
    return updated


def _expand_placeholders(url, metrics):
    names = sorted(set(re.findall(_PLACEHOLDER, url or "")) & set(metrics))
    lists = [
        value if isinstance(value, list) else [value]
        for value in map(metrics.get, names)
    ]
    for values in product(
        *([text(v) for v in items if text(v) is not None] for items in lists)
    ):
        bindings = dict(zip(names, values))
        yield url and re.sub(
            _PLACEHOLDER, lambda m, b=bindings: b.get(m[1], m[0]), url
        ), bindings


def _fetch(tables, rows, levels, fields=None):
    run = SimpleNamespace(records=[], failed=[], served={})

    def send_request(row, url, level, bindings):
        response = _lookup_response(tables, url, row.method)
        if response.status == 200:
            body = response.body
            metrics = (
                fields(row, url, bindings, body)
                if fields
                else bindings | extract_row_metrics(row, body)
            )
            run.records.append(
                SimpleNamespace(row=row, url=url, level=level, metrics=metrics)
            )
        else:
            run.failed.append(SimpleNamespace(row=row, url=url, answer=response))

    for root in filter(is_root, rows):
        run.served[root.doc_id] = (root.id, 0, 0)
        send_request(root, root.url, 0, {})
    for level in range(1, levels + 1):
        records_by_id = group_by(run.records, lambda r: r.row.id)
        served_before = len(run.served)
        for child in rows:
            if child.doc_id not in run.served and child.metaref in records_by_id:
                run.served[child.doc_id] = (
                    child.id,
                    level,
                    len(records_by_id[child.metaref]),
                )
                for parent in records_by_id[child.metaref]:
                    for url, bindings in _expand_placeholders(
                        child.url, parent.metrics
                    ):
                        send_request(child, url, level, bindings)
        if len(run.served) == served_before:
            break
    run.waiting = [row for row in rows if row.doc_id not in run.served]
    return run


def tick(
    tables, state=None, now=NOW, levels=3, everything=False, rows=None, fields=None
):
    state = _stored_state(tables) if state is None else state
    selected = _select_endpoints(tables, state, now, everything, rows)
    run = _fetch(tables, [row for row in selected if row.cursor], levels, fields)
    run.selected, run.state = selected, _advance_state(state, selected, now)
    return run


def _build_result_rows(run):
    fetched = [
        (r.row.doc_id, r.row.id, r.url, r.level, True, listed(r.metrics))
        for r in run.records
    ]
    return fetched + [
        (row.doc_id, row.id, row.url, None, False, None) for row in run.waiting
    ]


def _successful_get_responses(tables):
    responses = ((row, _lookup_response(tables, row.url)) for row in tables.endpoints)
    return [
        (row, response.body) for row, response in responses if response.status == 200
    ]


def flat_poll_job(tables):
    return [
        (
            row.doc_id,
            row.id,
            row.appname,
            row.url,
            listed(extract_row_metrics(row, body)),
        )
        for row, body in _successful_get_responses(tables)
    ]


def poll_log_job(tables):
    for row, body in _successful_get_responses(tables):
        labels = [row.ip, row.logtype, row.url, row.appname]
        if None not in (*labels, row.method):
            parts = [f"[{label}]" for label in labels] + ["2024-02-01 00:00:00 [INFO] "]
            yield row.doc_id, "\t".join(parts) + (body or "")


def nested_poll_job(tables):
    return _build_result_rows(tick(tables))


def record_harvest_job(tables):
    for record in tick(tables).records:
        row = record.row
        value = record.metrics.get("key_records")
        for position, element in enumerate(
            value if isinstance(value, list) else [value]
        ):
            if isinstance(element, dict):
                pday = text(element.get("date", element.get("pday")))
                fields = {
                    k: v
                    for k, v in element.items()
                    if k not in ("date", "pday", "output")
                }
                yield row.doc_id, record.url, position, row.output, pday, listed(fields)


def rest_to_sql_job(tables):
    categories = {album.album_id: album.category for album in tables.albums}
    category_by_video = {
        video.video_id: categories.get(video.album_id) for video in tables.videos
    }
    plays = [
        (pday, dict(fields).get("video_id"), whole(dict(fields).get("plays")))
        for *_, output, pday, fields in record_harvest_job(tables)
        if output == "plays" and whole(dict(fields).get("plays")) is not None
    ]
    for key, group in group_by(
        plays, lambda p: (p[0], category_by_video.get(p[1]))
    ).items():
        yield *key, len(group), sum(p[2] for p in group), len(
            {p[1] for p in group} - {None}
        )


def scheduled_poll_stream(tables):
    state = _stored_state(tables)
    for now in (NOW + timedelta(seconds=seconds) for seconds in (0, 10, 20)):
        run = tick(tables, state, now)
        record_counts = Counter(record.row.doc_id for record in run.records)
        yield from (
            (now, r.doc_id, r.id, r.cursor, record_counts[r.doc_id])
            for r in run.selected
        )
        state = _advance_state(state, run.selected, now)


def endpoint_dry_run(tables):
    by_id = group_by(tables.endpoints, lambda row: row.id)
    unique_by_id = {id_: rows[0] for id_, rows in by_id.items() if len(rows) == 1}
    for target_id, row in unique_by_id.items():
        chain = {}
        while row and row.id not in chain:
            chain[row.id] = row
            row = None if is_root(row) else unique_by_id.get(row.metaref)
        run = _fetch(tables, list(filter(enabled, chain.values())), 5)
        yield from ((target_id, *result[1:]) for result in _build_result_rows(run))


def validate_paths(tables):
    for row in tables.endpoints:
        response = _lookup_response(tables, row.url)
        for entry in pieces(row):
            extracted = read(response.body, entry.path or "")
            checks = {
                "no_colon": entry.path is None,
                "unsupported_path": entry.kind == "unsupported",
                "fetch_failed": response.status != 200,
                "broken_body": extracted is BROKEN,
                "no_match": extracted is ABSENT
                or (entry.kind != "definite" and not extracted),
                "null_value": extracted is None,
            }
            status = next((name for name, applies in checks.items() if applies), "ok")
            value = text(extracted) if status == "ok" else None
            yield row.doc_id, entry.position, entry.name, entry.path, status, value


def _form_encode(plain):
    escaped = re.sub(
        rb"[^\w.* -]", lambda match: b"%%%02X" % ord(match[0]), plain.encode()
    )
    return escaped.decode().replace(" ", "+")


def build_requests(tables):
    for row in tables.endpoints:
        if enabled(row) and row.url is not None:
            raw_json = row.params if row.method == "POST" else row.headers
            parsed = {} if raw_json in (None, "", "-") else parse(raw_json)
            malformed = not isinstance(parsed, dict)
            pairs = (
                []
                if malformed
                else [(k, text(v)) for k, v in parsed.items() if v is not None]
            )
            if row.method == "POST":
                form = "&".join("=".join(map(_form_encode, pair)) for pair in pairs)
                yield row.doc_id, "POST", row.url, [], form, malformed
            else:
                yield row.doc_id, "GET", row.url, sorted(pairs), None, malformed


def fetch_distinct_requests(tables):
    for url, rows in group_by(tables.endpoints, lambda row: row.url).items():
        if url is not None:
            response = _lookup_response(tables, url)
            body = response.body if response.status == 200 else None
            yield url, len(rows), min(row.id for row in rows), response.status, body


def _fetch_roots(tables):
    for row in tables.endpoints:
        response = _lookup_response(tables, row.url, row.method)
        if enabled(row) and is_root(row) and response.status == 200:
            yield row, response.body


def fetch_extract_flat(tables):
    for row, body in _fetch_roots(tables):
        for entry in entries(row):
            value = read(body, entry.path)
            yield row.doc_id, row.id, entry.position, entry.name, text(value), type(
                value
            ) is list


def child_request_fanout(tables):
    eligible = [
        r
        for r in tables.endpoints
        if enabled(r) and not is_root(r) and r.url is not None
    ]
    children = group_by(eligible, lambda row: row.metaref)
    for root, body in _fetch_roots(tables):
        for child in children[root.id]:
            for url, bindings in _expand_placeholders(
                child.url, extract_row_metrics(root, body)
            ):
                yield root.doc_id, child.doc_id, url, listed(bindings)


def fetch_failures(tables):
    run = tick(tables)
    for (doc_id, url), attempts in group_by(
        run.failed, lambda f: (f.row.doc_id, f.url)
    ).items():
        response = attempts[0].answer
        reason = "network error" if response.status is None else response.body or ""
        reason = "no url" if url is None else reason
        yield doc_id, attempts[0].row.id, url, len(attempts), response.status, reason
    yield from (
        (r.doc_id, r.id, None, 0, None, "bad cursor")
        for r in run.selected
        if not r.cursor
    )


def unresolved_children(tables):
    run = tick(tables)
    by_id = group_by(tables.endpoints, lambda row: row.id)
    due_ids = {row.id for row in run.selected}
    waiting_ids = {row.id for row in run.waiting}
    max_depth_ids = {record.row.id for record in run.records if record.level == 3}
    for child in run.waiting:
        checks = {
            "missing": not by_id[child.metaref],
            "disabled": not any(map(enabled, by_id[child.metaref])),
            "not_due": child.metaref not in due_ids,
            "too_deep": child.metaref in max_depth_ids,
            "waiting": child.metaref in waiting_ids,
        }
        reason = next((name for name, applies in checks.items() if applies), "failed")
        yield child.doc_id, child.id, child.metaref, reason


def nested_fetch_full_depth(tables):
    run = tick(tables, levels=len(tables.endpoints), everything=True)
    ok, failed = (
        Counter(r.row.doc_id for r in results) for results in (run.records, run.failed)
    )
    return [
        (doc, *stats, ok[doc] + failed[doc], ok[doc])
        for doc, stats in run.served.items()
    ]


def host_request_load(tables):
    run = tick(tables)
    sent = [request for request in run.records + run.failed if request.url is not None]
    for name, requests in group_by(sent, lambda request: host(request.url)).items():
        failed = sum(hasattr(request, "answer") for request in requests)
        yield name, len(requests), failed, len(
            {(r.row.method == "POST", r.url) for r in requests}
        )


def due_endpoints(tables):
    state = _stored_state(tables)
    for row in tables.endpoints:
        decision = "due" if _is_due(row, state, NOW) else "waiting"
        decision = "never" if (row.schedule or 0) < -1 else decision
        decision = decision if enabled(row) else "disabled"
        yield row.doc_id, row.id, *state.get(row.id, (None, None)), decision


def _build_sync_urls(tables, dated):
    state = _stored_state(tables)
    now = datetime(2024, 2, 1, 7, 45, 30, tzinfo=UTC)
    for row in tables.endpoints:
        if template(row.url) and (template(row.url)[0] == "DATE") == dated:
            cursor = _next_cursor(row.url, _stored_cursor(state, row), now)
            yield row.doc_id, row.id, cursor, with_cursor(row.url, cursor)


def sync_url_date(tables):
    return _build_sync_urls(tables, dated=True)


def sync_url_number(tables):
    return _build_sync_urls(tables, dated=False)


def advance_poll_state(tables):
    state = _stored_state(tables)
    selected = _select_endpoints(tables, state, NOW)
    advanced_ids = {row.id for row in selected}
    return [
        (id_, *values, id_ in advanced_ids)
        for id_, values in _advance_state(state, selected, NOW).items()
    ]


def advance_state_on_success(tables):
    state = _stored_state(tables)
    result = {id_: (*values, "untouched") for id_, values in state.items()}
    for row in filter(is_root, _select_endpoints(tables, state, NOW)):
        if row.cursor and _lookup_response(tables, row.url, row.method).status == 200:
            result[row.id] = (_to_epoch_millis(NOW), row.cursor, "advanced")
        else:
            result[row.id] = (*state.get(row.id, (None, None)), "retry")
    return [(id_, *values) for id_, values in result.items()]


def cursor_catch_up(tables):
    state = _stored_state(tables)
    for row in tables.endpoints:
        if enabled(row) and is_root(row) and template(row.url):
            stored = _stored_cursor(state, row)
            body_sizes = []
            stop_reason = None
            while not stop_reason:
                cursor = _next_cursor(row.url, stored, NOW)
                response = _lookup_response(
                    tables, with_cursor(row.url, cursor), row.method
                )
                if cursor is None or cursor == stored:
                    stop_reason = "caught_up" if cursor else "bad_cursor"
                elif response.status != 200:
                    stop_reason = "failed"
                else:
                    stored = cursor
                    body_sizes.append(len((response.body or "").encode()))
            yield row.doc_id, row.id, len(body_sizes), sum(
                body_sizes
            ), stored, stop_reason


def date_backfill_plan(tables):
    state = _stored_state(tables)
    for row in tables.endpoints:
        if enabled(row) and template(row.url) and template(row.url)[0] == "DATE":
            stored = _stored_cursor(state, row)
            for step in count(1):
                cursor = _next_cursor(row.url, stored, NOW)
                if cursor in (None, stored):
                    break
                yield row.doc_id, step, cursor, with_cursor(row.url, cursor)
                stored = cursor


def cursor_lag(tables):
    state = _stored_state(tables)
    plans = group_by(date_backfill_plan(tables), lambda step: step[0])
    for row in tables.endpoints:
        if not (enabled(row) and template(row.url) and template(row.url)[0] == "DATE"):
            continue
        stored = _stored_cursor(state, row)
        plan = plans[row.doc_id]
        if _next_cursor(row.url, stored, NOW) is None:
            yield row.doc_id, row.id, stored, None, 0, "bad"
            continue
        fmt = _FORMATS[template(row.url)[2]]
        target = NOW.strftime(fmt)
        lag = datetime.strptime(target, fmt) - datetime.strptime(stored or target, fmt)
        if stored is None or stored >= target:
            status = {None: "new", target: "current"}.get(stored, "ahead")
        else:
            status = "behind" if plan and plan[-1][2] == target else "stuck"
        yield row.doc_id, row.id, stored, int(lag.total_seconds()), len(plan), status


def poll_archive_job(tables):
    selected = _select_endpoints(tables, _stored_state(tables), NOW, everything=True)
    requested = [row for row in selected if is_root(row) and row.url is not None]
    for poll_id, row in enumerate(requested, _to_epoch_millis(NOW) * 10**6):
        response = _lookup_response(tables, row.url, row.method)
        yield poll_id, row.id, row.appname, row.url, NOW, NOW, response.status, None, response.body


def placeholder_audit(tables):
    def get_placeholders(row):
        return set() if is_root(row) else set(re.findall(_PLACEHOLDER, row.url or ""))

    def resolve_source(chain, name):
        if chain[-1].metaref not in rows:
            return "no_parent"
        parent = rows[chain[-1].metaref]
        kinds = {entry.name: entry.kind for entry in entries(parent)}
        if name in kinds:
            source = "metric" if len(chain) == 1 else "inherited"
            return "unsupported_path" if kinds[name] == "unsupported" else source
        should_recurse = name in get_placeholders(parent) and parent not in chain
        return (
            resolve_source([*chain, parent], name) if should_recurse else "not_offered"
        )

    rows = current(tables)
    for row in rows.values():
        for name in get_placeholders(row):
            yield row.id, row.metaref, name, resolve_source([row], name)


def mergeable_endpoints(tables):
    request_keys = {
        request[0]: repr(request[1:5]) for request in build_requests(tables)
    }
    first_by_request = {}
    for row in sorted(tables.endpoints, key=lambda row: row.doc_id):
        if enabled(row) and is_root(row) and row.url and not template(row.url):
            first = first_by_request.setdefault(request_keys[row.doc_id], row)
            if first is not row:
                paths, first_paths = (
                    {e.name: e.path for e in entries(r)} for r in (row, first)
                )
                yield row.doc_id, row.id, first.id, paths == first_paths
