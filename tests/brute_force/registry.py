"""Reference implementations for the endpoint registry, its edits and its hierarchy."""

from collections import defaultdict
from datetime import timedelta
from types import SimpleNamespace

from tests.brute_force.basics import (
    current,
    enabled,
    group_by,
    is_root,
    get_member_text,
    parse,
    whole,
)

_FIELDS = (
    "metaref metastat logtype appname apptype url method schedule output headers params metrics "
    "metrics_ext ip"
).split()


def _is_valid_edit(edit):
    if not edit.id or edit.op != "save":
        return bool(edit.id) and edit.op == "delete"
    schedule = get_member_text(parse(edit.doc), "schedule")
    is_valid_schedule = schedule is None or (
        whole(schedule) is not None and -(2**31) <= int(schedule) < 2**31
    )
    return isinstance(parse(edit.doc), dict) and is_valid_schedule


def _edits_by_id(tables):
    ordered = sorted(
        tables.endpoint_edits, key=lambda edit: (edit.edited_at, edit.edit_id)
    )
    return group_by(filter(_is_valid_edit, ordered), lambda edit: edit.id)


def _parse_form_fields(edit):
    return {name: get_member_text(parse(edit.doc), name) for name in _FIELDS}


def endpoint_edit_merge(tables):
    rows = current(tables)
    merged = {
        id_: (*(vars(row)[name] for name in _FIELDS), "kept")
        for id_, row in rows.items()
    }
    for id_, (*_, latest_edit) in _edits_by_id(tables).items():
        merged.pop(id_, None)
        if latest_edit.op == "save":
            form = _parse_form_fields(latest_edit)
            form["schedule"] = whole(form["schedule"])
            merged[id_] = (*form.values(), "replaced" if id_ in rows else "created")
    return [(id_, *values) for id_, values in merged.items()]


def poll_state_cleanup(tables):
    edits = _edits_by_id(tables)
    rows = current(tables)
    for state in tables.poll_state:
        outcome = "kept" if state.id in rows else "orphaned"
        if state.id in edits:
            outcome = "deleted" if edits[state.id][-1].op == "delete" else "reset"
        yield state.id, state.execute_time, state.sync_value, outcome


def endpoint_version_history(tables):
    for id_, edits in _edits_by_id(tables).items():
        versions = []
        for edit, next_edit in zip(edits, [*edits[1:], None]):
            if edit.op == "save":
                versions.append(_parse_form_fields(edit))
                changed = sorted(
                    f for f in _FIELDS if versions[-2:][0][f] != versions[-1][f]
                )
                end = (next_edit.edited_at, next_edit.op) if next_edit else (None, None)
                yield edit.edit_id, id_, len(versions), edit.edited_at, *end, changed


def polls_as_of_edits(tables):
    edits = _edits_by_id(tables)
    rows = current(tables)
    for poll in tables.polls:
        edit_id, status = None, "unknown"
        if poll.endpoint_id in rows:
            status = "enabled" if enabled(rows[poll.endpoint_id]) else "disabled"
        for edit in [
            e for e in edits[poll.endpoint_id] if e.edited_at <= poll.polled_at
        ][-1:]:
            status = (
                "disabled"
                if get_member_text(parse(edit.doc), "metastat") == "invalid"
                else "enabled"
            )
            edit_id = edit.edit_id
            status = "deleted" if edit.op == "delete" else status
        yield poll.poll_id, poll.endpoint_id, edit_id, status


def sql_edit_impact(tables):
    polls = group_by(tables.polls, lambda poll: poll.endpoint_id)
    window = timedelta(hours=6)
    for id_, edits in _edits_by_id(tables).items():
        for edit in edits:
            counts = []
            for start in (edit.edited_at - window, edit.edited_at):
                window_polls = [
                    p for p in polls[id_] if start <= p.polled_at < start + window
                ]
                counts += [
                    len(window_polls),
                    sum(p.status != 200 for p in window_polls),
                ]
            yield edit.edit_id, id_, *counts


def endpoint_snapshot_scan(tables):
    defaults = {
        "id": None,
        "metaref": "-",
        "metastat": "valid",
        "appname": None,
        "url": None,
    }
    defaults |= {
        "method": "GET",
        "schedule": 0,
        "headers": "-",
        "params": "-",
        "metrics": None,
    }
    for row in map(vars, tables.endpoints):
        if (row["apptype"], row["logtype"]) == ("ES", "REST"):
            yield [
                value if row[name] is None else row[name]
                for name, value in defaults.items()
            ]


def endpoint_pages(tables):
    rows = sorted(
        tables.endpoints, key=lambda r: (r.appname is None, r.appname, r.id, r.doc_id)
    )
    pages = [rows[start : start + 10] for start in range(0, len(rows), 10)]
    for page, page_rows in enumerate(pages, 1):
        for position, row in enumerate(page_rows, 1):
            pagination = (len(rows), len(pages), page < len(pages), page > 1)
            yield row.doc_id, row.id, row.appname, page, position, *pagination


def endpoint_validation(tables):
    by_id = dict(group_by(tables.endpoints, lambda row: row.id))
    domains = {
        "metastat": "valid invalid",
        "logtype": "REST FLUME",
        "method": "GET POST",
    }
    domains["apptype"] = "OPENAPI ES STORM YARN ZOOKEEPER"
    limits = {"id": 80, "metaref": 80, "appname": 80, "output": 100}
    limits |= {"url": 1000, "headers": 1000, "params": 1000}
    for row in tables.endpoints:
        values = vars(row)
        checks = {
            **{
                (f, "domain"): values[f] not in (None, *ok.split())
                for f, ok in domains.items()
            },
            **{
                (f, "too_long"): len(values[f] or "") > limit
                for f, limit in limits.items()
            },
            ("url", "missing"): not row.url,
            ("schedule", "range"): (row.schedule or 0) < -1,
            ("id", "duplicate"): len(by_id[row.id]) > 1,
            ("metaref", "unknown_parent"): not is_root(row)
            and row.metaref not in by_id,
        }
        for name in ("headers", "params"):
            if values[name] not in (None, "", "-"):
                checks[name, "not_json_object"] = not isinstance(
                    parse(values[name]), dict
                )
        yield from (
            (row.doc_id, row.id, *rule) for rule, violated in checks.items() if violated
        )


def _get_ancestor_chain(row, rows):
    chain = {}
    while row and row.id not in chain:
        chain[row.id] = row
        row = None if is_root(row) else rows.get(row.metaref)
    return list(chain.values())


def edit_fallout(tables):
    def find_reachable(rows):
        rows = sorted(
            filter(enabled, rows),
            key=lambda row: (row.metaref is not None, row.metaref),
        )
        reachable, parent_ids = {}, {None, "-"}
        for level in range(4):
            for row in rows:
                if row.metaref in parent_ids:
                    reachable.setdefault(row.id, (row.metaref, level))
            parent_ids = set(reachable)
        return reachable

    merged = list(endpoint_edit_merge(tables))
    unedited = {row[0] for row in merged if row[-1] == "kept"}
    upserted = [
        SimpleNamespace(id=r[0], metaref=r[1], metastat=r[2])
        for r in merged
        if r[-1] != "kept"
    ]
    reachable_after = find_reachable(
        [row for row in tables.endpoints if row.id in unedited] + upserted
    )
    return [
        (id_, *parent_and_level)
        for id_, parent_and_level in find_reachable(tables.endpoints).items()
        if id_ in unedited - set(reachable_after)
    ]


def ancestor_chains(tables):
    by_id = group_by(tables.endpoints, lambda row: row.id)
    unique_by_id = {id_: rows[0] for id_, rows in by_id.items() if len(rows) == 1}
    for row in unique_by_id.values():
        for distance, ancestor in enumerate(_get_ancestor_chain(row, unique_by_id)):
            yield row.id, ancestor.id, distance, is_root(ancestor)


def endpoint_tree_audit(tables):
    by_id = group_by(tables.endpoints, lambda row: row.id)
    for row in tables.endpoints:
        chain, error = [row], None
        while not error and not is_root(chain[-1]):
            parents = by_id[chain[-1].metaref]
            if len(parents) != 1:
                error = "ambiguous_parent" if parents else "missing_parent"
            elif parents[0] in chain:
                error = "cycle"
            chain += parents
        if error:
            yield row.doc_id, row.id, error, None, None, False
        else:
            fetchable = len(chain) <= 4 and all(map(enabled, chain))
            yield row.doc_id, row.id, "rooted", chain[-1].id, len(chain) - 1, fetchable


def descendant_impact(tables):
    rows = current(tables)
    descendants = defaultdict(list)
    for row in rows.values():
        for distance, ancestor in enumerate(_get_ancestor_chain(row, rows)[1:], 1):
            descendants[ancestor.id].append((distance, enabled(row)))
    for id_ in rows:
        distances = [distance for distance, _ in descendants[id_]]
        n_enabled = sum(is_enabled for _, is_enabled in descendants[id_])
        yield id_, distances.count(1), len(distances), n_enabled, max(
            distances, default=0
        )
