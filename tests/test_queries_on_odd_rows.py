"""Tests for queries with exact results against brute-force references on edge-case tables."""

import re

import pytest

from pollwright.queries.index import all_queries
from tests.brute_force import (
    catalogue,
    documents,
    extraction,
    monitoring,
    polling,
    registry,
)
from tests.brute_force.basics import Tables
from tests.support import public_functions, settings

QUERIES = all_queries()
BRUTE_FORCE = public_functions(
    catalogue, documents, extraction, monitoring, polling, registry
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "Pandas",
)
# Only these queries run Python on executors, where they process distinct document structures.
RECURSIVE_WALK_QUERIES = {"sql_inferred_feed_volume"}

# These queries have no exact expected result; other test modules verify their guarantees.
TESTED_ELSEWHERE = {
    "approx_distinct_answers",
    "approx_latency_quantiles",
    "approx_video_reach",
    "external_store_connectors",
    "health_risk_model",
    "live_endpoint_test",
    "live_http_fetch",
    "node_profiles",
    "sql_saved_jobs",
}


@pytest.fixture(scope="module")
def tables(odd_dir):
    return Tables(odd_dir)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("heap_alerts", "StringEndsWith(url,/stats/nodes)", "logged_at"),
        ("approx_latency_quantiles", "EqualTo(status,200)", "body"),
        ("sql_changed_videos", "GreaterThanOrEqual(updated_at", "attrs"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, capsys, name, pushed, unread
):
    QUERIES[name](spark, odd_dir).explain("formatted")
    scans = re.findall(
        "^(?:PushedFilters|ReadSchema):.*", capsys.readouterr().out, re.MULTILINE
    )
    assert pushed in " ".join(scans)
    assert unread not in " ".join(scans)
