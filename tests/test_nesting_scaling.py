"""Tests that nested fetch cost scales with each level's input, not with all pending endpoints."""

import re

import pytest

from pollwright.operators import nesting
from pollwright.sources import transports
from tests.support import assert_same_rows, make_df, written_plans

DEPTH = 6


@pytest.fixture
def chain(spark):
    """Return synthetic endpoints (one chain and many orphans) and a replay transport for them."""
    links = [
        {"id": f"e{n}", "metaref": f"e{n - 1}" if n else "-"} for n in range(DEPTH)
    ]
    # The root ID reappears at the end of the chain, after its child has already been fetched.
    links += [{"id": "e0", "metaref": f"e{DEPTH - 1}"}]
    links += [{"id": f"orphan{n}", "metaref": "gone"} for n in range(200)]
    rows = [
        {**row, "doc_id": n, "url": f"http://a.test/{n}", "metrics": "key_n:$.n"}
        for n, row in enumerate(links)
    ]
    responses = [
        {
            "response_id": n,
            "method": "GET",
            "url": row["url"],
            "status": 200,
            "body": '{"n":1}',
        }
        for n, row in enumerate(rows)
    ]
    transport = transports.ReplayTransport(make_df(spark, "responses", responses))
    return make_df(spark, "endpoints", rows), transport


def test_large_fetch_joins_only_current_level_children_and_responses(
    chain, monkeypatch
):
    original_child_requests = nesting._child_requests
    original_with_answers = transports._with_answers
    join_input_counts = []

    def spy_child_requests(pending_df, *args, **kwargs):
        join_input_counts.append(pending_df.count())
        return original_child_requests(pending_df, *args, **kwargs)

    def spy_with_answers(df, responses_df, keys):
        join_input_counts.append(responses_df.count())
        return original_with_answers(df, responses_df, keys)

    monkeypatch.setattr(nesting, "is_small", lambda df: False, raising=False)
    monkeypatch.setattr(nesting, "_child_requests", spy_child_requests)
    monkeypatch.setattr(transports, "_with_answers", spy_with_answers)
    fetch = nesting.fetch_nested(*chain, levels=None)
    assert_same_rows(
        fetch.records().select("doc_id", "level"), [(n, n) for n in range(DEPTH + 1)]
    )
    assert fetch.waiting.count() == 200
    assert max(join_input_counts) == 1


def test_spec_shared_by_endpoints_is_parsed_once(chain):
    with written_plans() as plans:
        fetch = nesting.fetch_nested(*chain, levels=1)
    assert_same_rows(fetch.records().select("metrics.value"), [(["1"],)] * 2)
    (parsing_plan,) = (plan for plan in plans if "no_colon" in plan)
    assert re.search(r"Keys \[1\]: \[spec_text#", parsing_plan)
