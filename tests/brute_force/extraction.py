"""Reference implementations for extracting metrics, records and schemas from responses and feeds."""

from collections import defaultdict
from itertools import zip_longest

from tests.brute_force.basics import (
    BROKEN,
    JsonNumber,
    current,
    entries,
    group_by,
    sort_polls,
    json_type,
    listed,
    extract_row_metrics,
    parse,
    pieces,
    read,
    text,
)


def _successful_polls_with_endpoints(tables):
    endpoints = current(tables)
    successful = [
        poll
        for poll in tables.polls
        if poll.status == 200 and poll.endpoint_id in endpoints
    ]
    return [(poll, endpoints[poll.endpoint_id]) for poll in sort_polls(successful)]


def _extract_matches(tables, kind):
    for poll, row in _successful_polls_with_endpoints(tables):
        for entry in entries(row):
            if entry.kind == kind:
                yield (poll.poll_id, entry.position, entry.name), read(
                    poll.body, entry.path
                )


def _matches_to_text(matches):
    return None if matches is BROKEN else [text(value) for value in matches]


def list_metric_specs(tables):
    for row in tables.endpoints:
        yield from (
            (row.doc_id, row.id, *vars(entry).values()) for entry in pieces(row)
        )


def extract_definite(tables):
    return [
        (*key, json_type(match), text(match))
        for key, match in _extract_matches(tables, "definite")
    ]


def extract_deep_scan(tables):
    return [
        (*key, _matches_to_text(matches))
        for key, matches in _extract_matches(tables, "scan")
    ]


def extract_wildcard(tables):
    return [
        (*key, _matches_to_text(matches))
        for key, matches in _extract_matches(tables, "wildcard")
    ]


def extract_metrics_only(tables):
    return [
        (poll.poll_id, listed(extract_row_metrics(row, poll.body)))
        for poll, row in _successful_polls_with_endpoints(tables)
    ]


def metric_path_yield(tables):
    outcomes_by_metric = defaultdict(list)
    for poll, row in _successful_polls_with_endpoints(tables):
        for entry in entries(row):
            if entry.kind != "unsupported" and parse(poll.body) is not BROKEN:
                result = read(poll.body, entry.path)
                is_hit = (
                    text(result) is not None
                    if entry.kind == "definite"
                    else result != []
                )
                key = (row.id, entry.position, entry.name, entry.path)
                outcomes_by_metric[key].append(is_hit and poll.polled_at)
    for key, outcomes in outcomes_by_metric.items():
        hit_times = list(filter(None, outcomes))
        yield *key, len(outcomes), len(hit_times) / len(outcomes), max(
            hit_times, default=None
        )


def stream_latest_metrics(tables):
    latest_metrics = {}
    for poll, row in _successful_polls_with_endpoints(tables):
        for name, value in listed(extract_row_metrics(row, poll.body)):
            if value is not None:
                latest_metrics[row.id, name] = (
                    row.id,
                    name,
                    value,
                    poll.poll_id,
                    poll.polled_at,
                )
    return latest_metrics.values()


def per_node_rows(tables):
    for poll, row in _successful_polls_with_endpoints(tables):
        values_by_metric = {
            e.name: _matches_to_text(read(poll.body, e.path))
            for e in entries(row)
            if e.kind == "scan"
        }
        ips = values_by_metric.pop("key_node", None)
        for metric, values in values_by_metric.items() if ips is not None else ():
            for position, pair in enumerate(zip_longest(ips, values)):
                yield poll.poll_id, metric, position, *pair, len(ips) == len(values)


def backslash_lookup(tables):
    for poll in tables.polls:
        if poll.status == 200 and poll.url.endswith("/quorum"):
            for subpath in (
                "role",
                "leader",
                "note",
                "zone",
                "peers",
                "latency",
                "latency.avg",
            ):
                match = read(poll.body, f"$.server.{subpath}")
                value_type, value = json_type(match), text(match)
                if value_type == "number":
                    value_type = "integer" if value.lstrip("-").isdigit() else "double"
                value = {"null": "null", "array": None, "object": None}.get(
                    value_type, value
                )
                yield poll.poll_id, f"server.{subpath}".replace(
                    ".", "\\"
                ), value_type, value


def unnest_archived_records(tables):
    for poll, row in _successful_polls_with_endpoints(tables):
        value = extract_row_metrics(row, poll.body).get("key_records")
        for position, element in enumerate(
            value if isinstance(value, list) else [value]
        ):
            if isinstance(element, dict):
                record = element | {"output": row.output}
                if "date" in record:
                    record["pday"] = record.pop("date")
                yield from (
                    (poll.poll_id, position, *field) for field in listed(record)
                )


def _walk_json(value, path, ancestors=()):
    yield path, value, ancestors
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _walk_json(child, f"{path}.{name}", (*ancestors, path))
    elif isinstance(value, list):
        for child in value:
            yield from _walk_json(child, f"{path}[]", (*ancestors, path))


def _column_type(value):
    if isinstance(value, JsonNumber):
        is_bigint = (
            value.spelling.lstrip("-").isdigit()
            and -(2**63) <= int(value.spelling) < 2**63
        )
        return "bigint" if is_bigint else "double"
    return json_type(value).replace("object", "struct")


def infer_json_schema(tables):
    types = defaultdict(set)
    non_null_line_ids = defaultdict(set)
    ancestors_by_path = {}
    for row in tables.feed_lines:
        for name, field_value in (
            parse(row.line).items() if isinstance(parse(row.line), dict) else ()
        ):
            for path, value, ancestors in _walk_json(field_value, name):
                ancestors_by_path[path] = ancestors
                if value is not None:
                    types[path].add(_column_type(value))
                    non_null_line_ids[path].add(row.line_id)

    def resolve_common_type(path):
        if len(types[path]) == 1:
            return min(types[path])
        return "double" if types[path] == {"bigint", "double"} else "string"

    for path, ancestors in ancestors_by_path.items():
        if "string" not in map(resolve_common_type, ancestors):
            yield path, resolve_common_type(path), len(non_null_line_ids[path])


def response_schema_drift(tables):
    valid_polls = [
        poll
        for poll in tables.polls
        if poll.status == 200 and parse(poll.body) is not BROKEN
    ]
    for endpoint, polls in group_by(valid_polls, lambda poll: poll.endpoint_id).items():
        timestamps_by_field = defaultdict(list)
        for poll in polls:
            for field in {
                (path, json_type(v)) for path, v, _ in _walk_json(parse(poll.body), "$")
            }:
                timestamps_by_field[field].append(poll.polled_at)
        for (path, value_type), timestamps in timestamps_by_field.items():
            if value_type not in ("array", "object") and len(timestamps) < len(polls):
                yield endpoint, path, value_type, len(timestamps), len(polls), min(
                    timestamps
                ), max(timestamps)
