"""Reference implementations for monitoring analyses of archived polls."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import median_low

import numpy as np

from tests.brute_force.basics import (
    BROKEN,
    NOW,
    current,
    enabled,
    group_by,
    host,
    sort_polls,
    mean,
    get_member_text,
    number,
    parse,
    whole,
)

HOUR = timedelta(hours=1)
HALF_HOUR = timedelta(minutes=30)


def _successful_polls(tables, *kinds):
    suffixes = tuple(f"/stats/{kind}" for kind in kinds)
    return sort_polls(
        p for p in tables.polls if p.status == 200 and p.url.endswith(suffixes)
    )


def _elements(poll):
    return parse(poll.body) if isinstance(parse(poll.body), list) else []


def _readings_by_ip(poll):
    by_ip = {
        get_member_text(element, "ip"): element for element in reversed(_elements(poll))
    }
    return {ip: element for ip, element in by_ip.items() if ip is not None}


def _numeric_values_by_ip(poll, name):
    values = {
        ip: number(get_member_text(reading, name))
        for ip, reading in _readings_by_ip(poll).items()
    }
    return {ip: value for ip, value in values.items() if value is not None}


def series(tables, kind, *names, convert=number):
    """Return (poll, value, ...) series by endpoint and IP, keeping readings with all named metrics."""
    points_by_node = defaultdict(list)
    for poll in _successful_polls(tables, kind):
        for ip, reading in _readings_by_ip(poll).items():
            values = [convert(get_member_text(reading, name)) for name in names]
            if None not in values:
                points_by_node[poll.endpoint_id, ip].append((poll, *values))
    return points_by_node


def _first_element_values(tables, kind, name):
    return [
        (p, get_member_text(_elements(p)[0], name))
        for p in _successful_polls(tables, kind)
        if _elements(p)
    ]


def _health_reports(tables):
    statuses = _first_element_values(tables, "health", "status")
    reports = ((poll, (status or "").lower()) for poll, status in statuses)
    return [report for report in reports if report[1] in ("green", "yellow", "red")]


def _group_by_endpoint(points):
    return group_by(points, lambda point: point[0].endpoint_id).items()


def _floor_to_half_hour(timestamp):
    return timestamp.replace(
        minute=timestamp.minute // 30 * 30, second=0, microsecond=0
    )


def counter_delta(tables):
    for counter in ("bulk.refused", "write.refused", "query.refused"):
        for node, points in series(tables, "pools", counter, convert=whole).items():
            for (_, old), (poll, new) in pairwise(points):
                yield poll.poll_id, *node, counter, poll.polled_at, new, new - old, new < old


def ingest_rate(tables):
    counts = (
        (poll, whole(docs))
        for poll, docs in _first_element_values(tables, "count", "docs")
    )
    for endpoint, points in _group_by_endpoint(
        count for count in counts if count[1] is not None
    ):
        for (prev_poll, old), (poll, new) in pairwise(points):
            seconds = (poll.polled_at - prev_poll.polled_at).total_seconds()
            rate = (new - old) / seconds if seconds and new >= old else None
            yield poll.poll_id, endpoint, poll.polled_at, new, new - old, seconds, rate


def health_spans(tables):
    for endpoint, reports in _group_by_endpoint(_health_reports(tables)):
        spans = [[endpoint, None, None, None, None, None, 0]]
        for poll, health in reports:
            if health != spans[-1][2]:
                spans[-1][5] = start = poll.polled_at
                spans.append(
                    [endpoint, poll.poll_id, health, spans[-1][2], start, None, 0]
                )
            spans[-1][6] += 1
        yield from spans[1:]


def daily_health_time(tables):
    daily_durations = defaultdict(Counter)
    for endpoint, reports in _group_by_endpoint(_health_reports(tables)):
        for (poll, health), next_polled_at in zip(
            reports, [p.polled_at for p, _ in reports[1:]] + [NOW]
        ):
            start = poll.polled_at
            end = min(next_polled_at, poll.polled_at + 3 * HOUR, NOW)
            while start < end:
                segment_end = min(
                    end,
                    _floor_to_half_hour(start).replace(hour=0, minute=0) + 24 * HOUR,
                )
                daily_durations[endpoint, start.date()][health] += (
                    segment_end - start
                ).total_seconds()
                start = segment_end
    for key, durations in daily_durations.items():
        seconds = [float(durations[status]) for status in ("green", "yellow", "red")]
        yield *key, *seconds, seconds[0] / sum(seconds)


def health_with_node_load(tables):
    node_polls = (
        p
        for p in _successful_polls(tables, "nodes")
        if p.appname is not None and _readings_by_ip(p)
    )
    candidates = group_by(node_polls, lambda poll: poll.appname)
    for poll, health in _health_reports(tables):
        stats, reported_at, cutoff = (
            (None,) * 5,
            poll.polled_at,
            poll.polled_at - 3 * HOUR,
        )
        for node_poll in [
            p for p in candidates[poll.appname] if cutoff <= p.polled_at <= reported_at
        ][-1:]:
            heap_pcts, loads = (
                _numeric_values_by_ip(node_poll, name).values()
                for name in ("heap.pct", "load")
            )
            node_count = len(_readings_by_ip(node_poll))
            stats = (
                node_poll.poll_id,
                node_count,
                mean(heap_pcts),
                max(heap_pcts, default=None),
                mean(loads),
            )
        yield poll.poll_id, poll.appname, reported_at, health, *stats


def node_metric_rollup(tables):
    def get_window_start(point):
        polled_at = point[0].polled_at
        return _floor_to_half_hour(polled_at).replace(
            hour=polled_at.hour // 6 * 6, minute=0
        )

    for metric in ("heap.pct", "ram.pct", "load", "writes.open", "queries.open"):
        for node, points in series(tables, "nodes", metric).items():
            for start, window_points in group_by(points, get_window_start).items():
                values = [value for _, value in window_points]
                yield *node, metric, start, len(values), min(values), max(values), mean(
                    values
                ), values[-1]


def node_status_board(tables):
    metric_sources = {
        "heap.pct": "nodes",
        "load": "nodes",
        "disk.pct": "disks",
        "bulk.refused": "pools",
    }
    status_by_node = defaultdict(lambda: dict.fromkeys(metric_sources))
    for poll in _successful_polls(tables, "nodes", "disks", "pools"):
        for ip, reading in (
            _readings_by_ip(poll).items() if poll.appname is not None else ()
        ):
            status_by_node[poll.appname, ip]["seen"] = poll.polled_at
            for name, kind in metric_sources.items():
                if (
                    poll.url.endswith(kind)
                    and number(get_member_text(reading, name)) is not None
                ):
                    status_by_node[poll.appname, ip][name] = number(
                        get_member_text(reading, name)
                    )
    return [
        (*key, *row.values(), NOW - row["seen"] > 2 * HOUR)
        for key, row in status_by_node.items()
    ]


def heap_alerts(tables):
    alerts = []
    for node, points in series(tables, "nodes", "heap.pct").items():
        alert = None
        for poll, heap_pct in points:
            if alert and heap_pct < 75:
                alert[4], alert = poll.polled_at, None
            elif alert:
                alert[5:] = alert[5] + 1, max(alert[6], heap_pct)
            elif heap_pct >= 85:
                alert = [*node, poll.poll_id, poll.polled_at, None, 1, heap_pct]
                alerts.append(alert)
    return alerts


def shard_balance(tables):
    latest_by_endpoint = {}
    for poll in _successful_polls(tables, "disks"):
        shards = {
            ip: whole(get_member_text(reading, "shards"))
            for ip, reading in _readings_by_ip(poll).items()
        }
        if counts_by_ip := {
            ip: count for ip, count in shards.items() if count is not None
        }:
            latest_by_endpoint[poll.endpoint_id] = poll, counts_by_ip
    for endpoint, (poll, counts_by_ip) in latest_by_endpoint.items():
        counts = list(counts_by_ip.values())
        disk_usage = [
            (ip, pct)
            for ip, pct in _numeric_values_by_ip(poll, "disk.pct").items()
            if ip in counts_by_ip
        ]
        fullest_node = min(
            disk_usage, key=lambda node: (-node[1], node[0]), default=(None, None)
        )
        without_ip = (
            element
            for element in _elements(poll)
            if get_member_text(element, "ip") is None
        )
        unassigned_counts = [
            whole(get_member_text(element, "shards")) or 0 for element in without_ip
        ]
        imbalance = max(counts) / mean(counts) if mean(counts) else None
        yield endpoint, poll.poll_id, len(counts), sum(
            counts
        ), imbalance, *fullest_node, sum(unassigned_counts)


def node_membership_changes(tables):
    snapshots = (
        (poll, set(_readings_by_ip(poll)))
        for poll in _successful_polls(tables, "nodes")
        if _readings_by_ip(poll)
    )
    for endpoint, points in _group_by_endpoint(snapshots):
        for (prev_poll, prev_ips), (poll, ips) in pairwise(points):
            for ip in prev_ips ^ ips:
                change_type = "joined" if ip in ips else "left"
                yield endpoint, poll.poll_id, ip, change_type, poll.polled_at, prev_poll.polled_at


def metric_resample(tables):
    for node, points in series(tables, "nodes", "heap.pct").items():
        sample_time = _floor_to_half_hour(points[0][0].polled_at)
        while sample_time <= points[-1][0].polled_at:
            for poll, heap_pct in [
                point for point in points if point[0].polled_at <= sample_time
            ][-1:]:
                is_fresh = sample_time - poll.polled_at <= 2 * HOUR
                yield *node, sample_time, poll.polled_at, heap_pct if is_fresh else None
            sample_time += HALF_HOUR


def host_availability(tables):
    for key, polls in group_by(
        tables.polls, lambda p: (host(p.url), p.polled_at.date())
    ).items():
        parsed_ok = [
            parse(poll.body) is not BROKEN for poll in polls if poll.status == 200
        ]
        no_response = sum(poll.status is None for poll in polls)
        counts = (
            sum(parsed_ok),
            len(parsed_ok) - sum(parsed_ok),
            len(polls) - len(parsed_ok) - no_response,
            no_response,
        )
        endpoint_count = len({poll.endpoint_id for poll in polls})
        yield *key, len(polls), *counts, endpoint_count, sum(parsed_ok) / len(polls)


def missed_polls(tables):
    polls = group_by(sort_polls(tables.polls), lambda poll: poll.endpoint_id)
    for row in current(tables).values():
        if enabled(row) and (row.schedule or 0) >= 0:
            period_ms = max(row.schedule or 0, 10_000)
            period = timedelta(milliseconds=period_ms)
            for prev_poll, poll in pairwise(polls[row.id]):
                start, end = prev_poll.polled_at, poll.polled_at
                if end - start > 2 * period:
                    yield poll.poll_id, row.id, period_ms, start, end, (
                        end - start
                    ) // period - 1


def load_anomalies(tables):
    for node, points in series(tables, "nodes", "load").items():
        median_load = median_low(load for _, load in points)
        median_abs_deviation = median_low(abs(load - median_load) for _, load in points)
        for poll, load in points if len(points) >= 12 and median_abs_deviation else ():
            if (
                abs(score := (load - median_load) / (1.4826 * median_abs_deviation))
                > 3.5
            ):
                yield poll.poll_id, *node, load, median_load, score


def disk_full_forecast(tables):
    for node, points in series(tables, "disks", "disk.pct").items():
        day_offsets = [(poll.polled_at - NOW) / (24 * HOUR) for poll, _ in points]
        if len(set(day_offsets)) >= 10:
            slope, intercept = map(
                float, np.polyfit(day_offsets, [pct for _, pct in points], 1)
            )
            days_remaining = (90 - intercept) / slope if slope > 0.01 else None
            yield *node, len(points), slope, intercept, (
                0.0 if intercept >= 90 else days_remaining
            )


def node_load_model(tables):
    by_node = series(tables, "nodes", "load", "writes.open", "queries.open")
    for endpoint, points in _group_by_endpoint(
        point for group in by_node.values() for point in group
    ):
        train_mask = np.array(
            [point[0].polled_at < NOW - 12 * HOUR for point in points]
        )
        features = np.array([(1, *point[2:]) for point in points])
        loads = np.array([point[1] for point in points])
        if train_mask.sum() >= 20:
            weights, _, rank, _ = np.linalg.lstsq(
                features[train_mask], loads[train_mask]
            )
            errors = (features @ weights - loads)[~train_mask]
            rmse = float(np.sqrt(np.mean(errors**2))) if len(errors) else None
            fit = (*weights.tolist(), rmse) if rank == 3 else (None,) * 4
            yield endpoint, int(train_mask.sum()), len(errors), *fit


def stream_node_readings(tables):
    for poll in _successful_polls(tables, "nodes", "disks", "pools"):
        for ip, reading in _readings_by_ip(poll).items():
            for name in reading.keys() - {"ip"}:
                if (value := number(get_member_text(reading, name))) is not None:
                    yield poll.poll_id, poll.endpoint_id, poll.polled_at, ip, name, value


def stream_failure_windows(tables):
    windows = defaultdict(list)
    for poll in tables.polls:
        for start in (
            _floor_to_half_hour(poll.polled_at),
            _floor_to_half_hour(poll.polled_at) - HALF_HOUR,
        ):
            windows[poll.appname, start].append(poll)
    for key, polls in windows.items():
        failed = [
            p.status != 200 for p in polls if p.logged_at - p.polled_at <= HOUR / 6
        ]
        yield *key, len(failed), sum(failed), len(polls) - len(failed), mean(failed)


def stream_counter_totals(tables):
    for node, points in series(tables, "pools", "bulk.refused", convert=whole).items():
        value_pairs = list(pairwise(value for _, value in points))
        total_refused = sum(new if new < old else new - old for old, new in value_pairs)
        reset_count = sum(new < old for old, new in value_pairs)
        yield *node, len(points), total_refused, reset_count, points[-1][1], points[-1][
            0
        ].polled_at


def stream_outage_sessions(tables):
    failed_polls = sort_polls(
        p for p in tables.polls if p.status != 200 and p.appname is not None
    )
    for appname, polls in group_by(failed_polls, lambda poll: poll.appname).items():
        sessions = [polls[:1]]
        for prev_poll, poll in pairwise(polls):
            if poll.polled_at - prev_poll.polled_at > HOUR:
                sessions.append([])
            sessions[-1].append(poll)
        for session in sessions:
            if len(session) >= 3:
                no_response = sum(p.status is None for p in session)
                endpoints = {p.endpoint_id for p in session}
                time_range = (session[0].polled_at, session[-1].polled_at)
                yield appname, *time_range, len(session), no_response, len(endpoints)


def stream_unhealthy_nodes(tables):
    candidates = group_by(_successful_polls(tables, "nodes"), lambda poll: poll.appname)
    for poll, health in _health_reports(tables):
        if health != "green" and poll.appname is not None:
            matched = [
                (-heap_pct, ip)
                for node_poll in candidates[poll.appname]
                if abs(node_poll.polled_at - poll.polled_at) <= timedelta(seconds=30)
                for ip, heap_pct in _numeric_values_by_ip(node_poll, "heap.pct").items()
            ]
            if matched:
                negated_heap_pct, ip = min(matched)
                yield poll.poll_id, poll.appname, health, len(
                    matched
                ), -negated_heap_pct, ip


def stale_answers(tables):
    polls_with_body = sort_polls(
        p for p in tables.polls if p.status == 200 and p.body is not None
    )
    for endpoint, polls in group_by(
        polls_with_body, lambda poll: poll.endpoint_id
    ).items():
        changes = [curr for prev, curr in pairwise(polls) if curr.body != prev.body]
        unchanged_since = [polls[0], *changes][-1].polled_at
        yield endpoint, len(polls), len(changes), unchanged_since, polls[-1].polled_at


def retry_outcomes(tables):
    sorted_responses = sorted(
        tables.responses, key=lambda r: (r.recorded_at, r.response_id)
    )
    failures = defaultdict(list)
    for attempts in group_by(
        sorted_responses, lambda response: (response.method, response.url)
    ).values():
        for attempt, retry in pairwise([*attempts, None]):
            if attempt.status != 200:
                failures[attempt.method, attempt.status].append((attempt, retry))
    for key, pairs in failures.items():
        retried = [(attempt, retry) for attempt, retry in pairs if retry]
        recovery_seconds = [
            (retry.recorded_at - attempt.recorded_at).total_seconds()
            for attempt, retry in retried
            if retry.status == 200
        ]
        yield *key, len(pairs), len(retried), len(recovery_seconds), mean(
            recovery_seconds
        )
