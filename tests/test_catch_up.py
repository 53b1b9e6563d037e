"""Tests for large backfills and catch-up across multiple passes and runs."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pollwright.operators.catch_up import CatchUp
from pollwright.operators.cursors import explode_cursor_plans, with_cursor_plan
from pollwright.sources.transports import ReplayTransport
from tests.odd_tables import NOW
from tests.support import assert_same_rows, crash_after_writes, make_df


def make_paged_transport(spark, last_page: int) -> ReplayTransport:
    pages_df = spark.range(1, last_page + 1).selectExpr(
        "id AS response_id", "0 AS recorded_at"
    )
    return ReplayTransport(
        pages_df.selectExpr(
            "*", "'GET' method", "'p' || response_id url", "200 status", "'é' body"
        )
    )


def test_million_step_backfill_is_fully_planned(spark):
    start = NOW - timedelta(minutes=1_000_000)
    row = {
        "url": "{syncValue::DATE::60000::yyyyMMddHHmm}",
        "sync_value": f"{start:%Y%m%d%H%M}",
    }
    plan_df = explode_cursor_plans(
        with_cursor_plan(make_df(spark, "url string, sync_value string", [row]), NOW)
    )
    summary_df = plan_df.agg(
        F.count_distinct("url"), F.min("url"), F.max_by("url", "step_no")
    )
    first_url = f"{start + timedelta(minutes=1):%Y%m%d%H%M}"
    assert_same_rows(summary_df, [(1_000_000, first_url, "202402010000")])


def test_catch_up_resumes_from_persisted_cursors(spark, tmp_path):
    endpoints_df = make_df(
        spark, "endpoints", [{"doc_id": 1, "id": "e", "url": "p{syncValue::N::1::0}"}]
    )
    state_df = make_df(spark, "poll_state", [])

    def run_catch_up(last_page: int):
        catch_up = CatchUp(spark, str(tmp_path), lookahead=4)
        return catch_up.run(
            endpoints_df, state_df, make_paged_transport(spark, last_page), NOW
        )

    with crash_after_writes(1), pytest.raises(OSError):
        run_catch_up(last_page=30)
    assert_same_rows(run_catch_up(last_page=30), [(1, "e", 30, 60, "30", "failed")])
    assert_same_rows(run_catch_up(last_page=32), [(1, "e", 32, 64, "32", "failed")])
    pages_df = CatchUp(spark, str(tmp_path)).pages().select("page_no", "url")
    assert_same_rows(pages_df, [(n, f"p{n}") for n in range(1, 33)])
