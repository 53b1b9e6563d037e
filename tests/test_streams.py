"""Streaming jobs produce the same tables regardless of batch boundaries, restarts or crashes."""

from datetime import timedelta
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pollwright.queries import jobs, streams
from pollwright.sources.versioned import PeriodPartitionedTable
from pollwright.streaming.deliveries import DedupStateStore, DedupKey
from pollwright.streaming.failures import OutageSessions
from pollwright.streaming.nodes import CounterTotals
from tests.brute_force import catalogue, extraction, monitoring
from tests.brute_force.basics import BROKEN, NOW, Tables, get_member_text, parse
from tests.support import (
    append_table_file,
    assert_same_rows,
    crash_after_writes,
    make_df,
    public_functions,
)

STREAMS = public_functions(streams) | {"json_sql_sink_job": jobs.json_sql_sink_job}
BRUTE_FORCE = public_functions(catalogue, extraction, monitoring)


def _malformed_polls(tables):
    return [
        (p.poll_id,)
        for p in tables.polls
        if p.status == 200 and parse(p.body) is BROKEN
    ]


def _late_polls(tables):
    return [
        (p.poll_id,)
        for p in tables.polls
        if p.logged_at - p.polled_at > timedelta(minutes=10)
    ]


def _invalid_feed_lines(tables):
    play_line_ids = {play[0] for play in catalogue.json_sql_sink_job(tables)}
    for row in tables.feed_lines:
        targets_plays = get_member_text(parse(row.line), "output") == "plays"
        if not isinstance(parse(row.line), dict) or (
            targets_plays and row.line_id not in play_line_ids
        ):
            yield (row.line_id,)


SIDE_OUTPUTS = {
    "stream_node_readings": ("quarantine", "poll_id", _malformed_polls),
    "stream_failure_windows": ("late_polls", "poll_id", _late_polls),
    "json_sql_sink_job": (
        "json_sql_sink_job/quarantine",
        "line_id",
        _invalid_feed_lines,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_crash_match_single_pass(
    spark, odd_tables, tmp_path, name
):
    data_dir = tmp_path / "data"
    output = str(tmp_path / "output")
    append_table_file(data_dir, "endpoints", odd_tables["endpoints"])
    for batch_index in range(3):
        for table in ("polls", "feed_lines"):
            append_table_file(data_dir, table, odd_tables[table][batch_index::3])
        if batch_index == 1:
            with crash_after_writes(1), pytest.raises(StreamingQueryException):
                STREAMS[name](spark, str(data_dir), output=output)
        result_df = STREAMS[name](spark, str(data_dir), output=output)

    tables = Tables(data_dir)
    assert_same_rows(result_df, BRUTE_FORCE[name](tables))
    if name in SIDE_OUTPUTS:
        subdir, key_col, get_expected = SIDE_OUTPUTS[name]
        assert_same_rows(
            spark.read.parquet(f"{output}/{subdir}").select(key_col),
            get_expected(tables),
        )


@pytest.mark.parametrize("name", public_functions(streams))
def test_stream_with_no_batches_returns_empty_result(spark, tmp_path, name):
    assert STREAMS[name](spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("timestamp", ["at", None])
def test_dedup_emits_each_key_once_except_on_batch_replay(spark, tmp_path, timestamp):
    dedup_store = DedupStateStore(str(tmp_path), DedupKey(["key"], timestamp))
    event_times = {"a": NOW - timedelta(days=400), "b": NOW, "c": NOW, None: None}
    batches = [
        (0, ["a", "a", None], ["a", None]),
        (1, ["a", "b", None], ["b"]),
        (2, [], []),
    ]
    for batch_id, keys, expected in [*batches, batches[1], (3, ["c", "b", "a"], ["c"])]:
        batch_df = make_df(
            spark,
            "key string, at timestamp",
            [{"key": k, "at": event_times[k]} for k in keys],
        )
        unseen_df = dedup_store.unseen(batch_df, batch_id)
        dedup_store.note(unseen_df, batch_id)
        assert_same_rows(unseen_df.select("key"), [(key,) for key in expected])


def _make_poll(poll_id: int, seconds: float, **fields) -> dict:
    polled_at = NOW + timedelta(seconds=seconds)
    poll = {"poll_id": poll_id, "endpoint_id": "e", "appname": "app", "url": "http://h"}
    return poll | {"polled_at": polled_at, "logged_at": polled_at} | fields


def test_late_failure_merges_two_outage_sessions(spark, tmp_path):
    output = str(tmp_path / "output")
    append_table_file(
        tmp_path, "polls", [_make_poll(n, 60 * n) for n in (0, 1, 2, 122, 123, 124)]
    )
    outages_df = streams.stream_outage_sessions(spark, str(tmp_path), output)
    assert_same_rows(outages_df.select("failures"), [(3,), (3,)])

    append_table_file(tmp_path, "polls", [_make_poll(62, 60 * 62)])
    outages_df = streams.stream_outage_sessions(spark, str(tmp_path), output)
    assert_same_rows(outages_df, [("app", NOW, NOW + timedelta(minutes=124), 7, 7, 1)])


def test_late_nodes_poll_joins_health_poll_across_midnight(spark, tmp_path):
    def make_nodes_poll(poll_id: int, seconds: float, heap_pct: int) -> dict:
        body = f'[{{"ip":"{poll_id}","heap.pct":{heap_pct}}}]'
        return _make_poll(
            poll_id, seconds, url="http://h/stats/nodes", status=200, body=body
        )

    output = str(tmp_path / "output")
    red_poll = _make_poll(
        1, -10, url="http://h/stats/health", status=200, body='[{"status":"red"}]'
    )
    for polls in (
        [red_poll, make_nodes_poll(2, -40, 80)],
        [make_nodes_poll(3, 20, 90)],
        [make_nodes_poll(4, -100, 99)],
    ):
        append_table_file(tmp_path, "polls", polls)
        matches_df = streams.stream_unhealthy_nodes(spark, str(tmp_path), output)
    assert_same_rows(matches_df, [(1, "app", "red", 2, 90.0, "3")])


@pytest.mark.parametrize("kind", [CounterTotals, OutageSessions])
def test_batch_reads_and_retained_versions_stay_bounded(
    spark, tmp_path, monkeypatch, kind
):
    original_read = PeriodPartitionedTable.read
    rows_read = []

    def read_and_count_rows(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        files = (file.removeprefix("file:") for file in df.inputFiles())
        rows_read[-1] += sum(pq.read_metadata(file).num_rows for file in files)
        return df

    monkeypatch.setattr(PeriodPartitionedTable, "read", read_and_count_rows)
    job = kind(spark, str(tmp_path))
    hours = range(0, 4 * 24, 2)
    for batch_id, batch_hours in enumerate(batched(hours, 3)):
        rows_read.append(0)
        success_fields = {"url": "http://h/stats/pools", "status": 200}
        polls = [
            _make_poll(3 * hour + n, 3600 * hour + n)
            for hour in batch_hours
            for n in range(3)
        ]
        for hour in batch_hours:
            polls.append(
                _make_poll(
                    -1 - hour,
                    3600 * hour,
                    body=f'[{{"ip":"a","bulk.refused":{hour}}}]',
                    **success_fields,
                )
            )
        job.store(job.prepare(make_df(spark, "polls", polls)), batch_id)
    # Each additional day adds one summary row, which is read twice per batch.
    assert max(rows_read[-4:]) <= max(rows_read[4:8]) + 2 * 2
    assert (
        max(
            len(list(partition_dir.iterdir()))
            for partition_dir in tmp_path.glob("*/period=*")
        )
        <= 3
    )
    assert job.result().count() == (1 if kind is CounterTotals else len(hours))
