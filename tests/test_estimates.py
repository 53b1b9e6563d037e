"""Tests for sketch and model error bounds, using exact results and holdout data."""

import json
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from pollwright.monitoring import learning, statistics
from pollwright.queries import monitoring, reports
from tests.brute_force.basics import NOW, Tables, group_by
from tests.brute_force.catalogue import exact_video_reach
from tests.brute_force.monitoring import health_with_node_load, series
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["larger_dir", "odd_dir"])
def tables(request):
    return Tables(request.getfixturevalue(request.param))


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def poll(poll_id: int, kind: str, hours_ago: int, *records: dict) -> dict:
    metadata = {
        "poll_id": poll_id,
        "endpoint_id": "e",
        "appname": "app",
        "url": f"/stats/{kind}",
    }
    response = {"status": 200, "body": json.dumps(records)}
    return metadata | response | {"polled_at": NOW - timedelta(hours=hours_ago)}


def test_latency_quantiles_are_within_rank_error_bound(spark, tables):
    timed_polls = (
        p for p in tables.polls if p.status == 200 and p.elapsed_ms is not None
    )
    polls_by_app = group_by(timed_polls, lambda p: p.appname)
    rows = collect_rows(monitoring.approx_latency_quantiles(spark, tables.folder))
    assert {row[:2] for row in rows} == {
        (app, len(polls)) for app, polls in polls_by_app.items()
    }
    for appname, poll_count, *estimates in rows:
        latencies, tolerance = (
            sorted(p.elapsed_ms for p in polls_by_app[appname]),
            0.005 * poll_count + 1,
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            assert any(abs(rank - quantile * poll_count) <= tolerance for rank in ranks)


def test_approx_distinct_response_counts_are_within_tolerance(spark, tables):
    successful_polls = (
        p for p in tables.polls if p.status == 200 and p.body is not None
    )
    polls_by_endpoint = group_by(successful_polls, lambda p: p.endpoint_id)
    rows = collect_rows(monitoring.approx_distinct_answers(spark, tables.folder))
    assert {row[:2] for row in rows} == {
        (id_, len(polls)) for id_, polls in polls_by_endpoint.items()
    }
    for endpoint_id, poll_count, estimate in rows:
        assert 1 <= estimate <= poll_count
        assert is_close(estimate, len({p.body for p in polls_by_endpoint[endpoint_id]}))


def test_approx_video_reach_is_within_tolerance(spark, tables):
    rows = sorted(collect_rows(reports.approx_video_reach(spark, tables.folder)))
    for estimated, exact in zip(rows, sorted(exact_video_reach(tables)), strict=True):
        assert estimated[:2] == exact[:2]
        assert all(map(is_close, estimated[2:], exact[2:]))


def _squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _min_clustering_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(300):
        initial_centroids = points[rng.choice(len(points), 4, replace=False)]
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(25):
            distances = _squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_node_profile_clustering_converges_with_low_cost(spark, tables):
    result_df = monitoring.node_profiles(spark, tables.folder)
    readings = series(
        tables, "nodes", "heap.pct", "ram.pct", "writes.open", "queries.open"
    )
    expected_means = [
        (*node, *np.mean([p[1:] for p in samples], axis=0).tolist())
        for node, samples in readings.items()
    ]
    assert_same_rows(result_df.drop("profile"), expected_means)

    rows = collect_rows(result_df)
    points = np.array([row[2:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = _squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(rows)), labels].sum() <= 1.2 * _min_clustering_cost(
        points
    )


def test_fewer_distinct_nodes_than_profiles(spark):
    usage = {"ram.pct": 0.1, "writes.open": 1, "queries.open": 1}
    nodes = [{"ip": n, "heap.pct": n % 2, **usage} for n in range(6)]
    result_df = learning.node_profiles(
        make_df(spark, "polls", [poll(1, "nodes", 0, *nodes)])
    )
    assignments = {(row.mean_heap, row.profile) for row in result_df.collect()}
    assert assignments in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def _roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_risk_model_generalizes_to_holdout_day(spark, larger_dir):
    complete_rows = [
        row for row in health_with_node_load(Tables(larger_dir)) if None not in row[6:]
    ]
    splits = group_by(
        complete_rows,
        lambda row: "train" if row[2] < NOW - timedelta(days=1) else "score",
    )
    result_df = monitoring.health_risk_model(spark, larger_dir)
    assert_same_rows(
        result_df.drop("risk"), [(r[0], r[6], r[3] != "green") for r in splits["score"]]
    )

    _, heap_usage, labels, risks = map(np.array, zip(*collect_rows(result_df)))
    base_rate = np.mean([row[3] != "green" for row in splits["train"]])
    assert ((risks >= 0) & (risks <= 1)).all()
    assert _roc_auc(risks, labels) >= _roc_auc(heap_usage, labels) - 0.03
    assert np.mean((risks - labels) ** 2) < np.mean((base_rate - labels) ** 2)


@pytest.mark.parametrize(("ages", "risk"), [((1,), 0.5), ((1, 30), 0.0)])
def test_risk_without_unhealthy_examples(spark, tmp_path, ages, risk):
    polls = [
        poll(age, "nodes", age, {"ip": "a", "heap.pct": 50, "load": 1}) for age in ages
    ]
    polls += [poll(-age, "health", age, {"status": "green"}) for age in ages]
    result_df = learning.predict_health_risks(
        make_df(spark, "polls", polls), NOW - timedelta(days=1), f"{tmp_path}/m"
    )
    assert_same_rows(result_df.select("poll_id", "risk"), [(-1, risk)])


@pytest.mark.parametrize(
    ("queries", "fit"),
    [
        (lambda n: n * n, (2.0, 0.5, 0.25, 0.0)),
        (lambda n: round(0.3 * n + 1, 1), (None,) * 4),
        (lambda n: 0.1, (None,) * 4),
    ],
    ids=["exact", "collinear", "constant"],
)
def test_load_model_requires_unique_solution(spark, queries, fit):
    nodes = [
        {
            "ip": n,
            "writes.open": n,
            "queries.open": queries(n),
            "load": 2 + n / 2 + queries(n) / 4,
        }
        for n in range(25)
    ]
    polls_df = make_df(
        spark, "polls", [poll(1, "nodes", 5, *nodes), poll(2, "nodes", 0, *nodes[:4])]
    )
    assert_same_rows(statistics.fit_load_models(polls_df, NOW), [("e", 25, 4, *fit)])
