"""Helpers for in-memory tables, JSON values, JSONPath expressions and metric specs."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

NOW = datetime(2024, 2, 1, tzinfo=UTC)
BROKEN, ABSENT = object(), object()


class Tables:
    """Lazily loads the tables in a data folder as lists of deduplicated rows."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        distinct_rows = {tuple(row.values()): SimpleNamespace(**row) for row in rows}
        setattr(self, name, list(distinct_rows.values()))
        return getattr(self, name)


class JsonNumber:
    def __init__(self, spelling):
        self.spelling = spelling


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def mean(values):
    return sum(values) / len(values) if values else None


@cache
def parse(source):
    try:
        return json.loads(
            source, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return BROKEN


def dump(value):
    if isinstance(value, JsonNumber):
        return value.spelling
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(name)}:{dump(child)}" for name, child in value.items())
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)


def text(value):
    if value is None or value is ABSENT or value is BROKEN:
        return None
    return value if isinstance(value, str) else dump(value)


def json_type(value):
    if value is BROKEN or value is ABSENT:
        return "broken" if value is BROKEN else "missing"
    type_names = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "null")


def get_member_text(value, name):
    return text(value.get(name)) if isinstance(value, dict) else None


def whole(spelling):
    return int(spelling) if re.fullmatch("-?[0-9]{1,15}", spelling or "") else None


def number(spelling):
    return (
        float(spelling)
        if re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]+)?", spelling or "")
        else None
    )


def parse_compact_date(spelling):
    try:
        return (
            date.fromisoformat(spelling)
            if re.fullmatch("[0-9]{8}", spelling or "")
            else None
        )
    except ValueError:
        return None


def enabled(row):
    return row.metastat != "invalid"


def is_root(row):
    return row.metaref in (None, "-")


def host(url):
    _, separator, rest = url.partition("://")
    return re.split("[/:?#]", rest)[0].lower() if separator else None


def current(tables):
    return {row.id: row for row in sorted(tables.endpoints, key=lambda row: row.doc_id)}


def sort_polls(polls):
    return sorted(polls, key=lambda poll: (poll.polled_at, poll.poll_id))


_PATH_STEP_PATTERN = r"\.([A-Za-z0-9_]+)|\.?\[('[^']*'|[0-9]+|\*)\]"


def classify_path(path):
    if re.fullmatch(r"\$\.\.([A-Za-z0-9_]+|\['[^']*'\])", path):
        return "scan"
    if not re.fullmatch(rf"\$({_PATH_STEP_PATTERN})*", path):
        return "unsupported"
    return (
        "wildcard" if ("", "*") in re.findall(_PATH_STEP_PATTERN, path) else "definite"
    )


@cache
def split_spec(column):
    parts = [""]
    for index, char in enumerate(column or ""):
        next_bracket = next(
            (candidate for candidate in column[index:] if candidate in "[]"), None
        )
        if char == "," and next_bracket != "]":
            parts.append("")
        else:
            parts[-1] += char
    return [part for part in parts if part]


def pieces(row):
    parsed_specs = []
    for position, spec in enumerate(
        split_spec(row.metrics) + split_spec(row.metrics_ext), 1
    ):
        name, colon, path = spec.partition(":")
        path, kind = (path, classify_path(path)) if colon else (None, "no_colon")
        parsed_specs.append(
            SimpleNamespace(position=position, name=name, path=path, kind=kind)
        )
    return parsed_specs


def entries(row):
    return [spec for spec in pieces(row) if spec.path is not None]


def scan(value, name):
    if isinstance(value, dict):
        return ([value[name]] if name in value else []) + scan(
            list(value.values()), name
        )
    return (
        [match for child in value for match in scan(child, name)]
        if isinstance(value, list)
        else []
    )


def _follow(value, steps):
    if not steps:
        return [value]
    (name, subscript), remaining_steps = steps[0], steps[1:]
    if name or subscript.startswith("'"):
        name = name or subscript[1:-1]
        return (
            _follow(value[name], remaining_steps)
            if isinstance(value, dict) and name in value
            else []
        )
    if not isinstance(value, list):
        return []
    elements = value if subscript == "*" else value[int(subscript) : int(subscript) + 1]
    return [
        match for element in elements for match in _follow(element, remaining_steps)
    ]


def read(body, path):
    """Evaluate a JSONPath on ``body``; return a value, a list of matches, ABSENT or BROKEN."""
    kind, document = classify_path(path), parse(body)
    if kind == "unsupported":
        return ABSENT
    if document is BROKEN:
        return BROKEN
    if kind == "scan":
        return scan(document, path[5:-2] if path[3] == "[" else path[3:])
    matches = _follow(document, re.findall(_PATH_STEP_PATTERN, path))
    return matches if kind == "wildcard" else next(iter(matches), ABSENT)


def extract_row_metrics(row, body):
    return {entry.name: read(body, entry.path) for entry in entries(row)}


def listed(values):
    return [(name, text(values[name])) for name in sorted(values)]
