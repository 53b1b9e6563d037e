"""Tests for schemaless documents, live store edits and archive compaction."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pollwright.queries.documents import edited_store_poll_job, open_document_poll_job
from pollwright.registry.live import EditStream, LiveStore
from pollwright.sources.compaction import PollArchive
from pollwright.sources.stores import FolderStore
from pollwright.sources.tables import stream
from tests.brute_force import documents
from tests.brute_force.basics import Tables
from tests.odd_tables import NOW, NOW_MS
from tests.stand_ins import install_fake_connectors
from tests.support import (
    append_table_file,
    assert_same_rows,
    crash_after_writes,
    make_df,
)


def test_state_is_merged_into_documents_preserving_other_fields(spark, tmp_path):
    paged_doc = {
        "url": "http://h/{syncValue::N::5::0}",
        "note": {"a": [1, None]},
        "ExecuteTime": None,
    }
    docs = [
        json.dumps(paged_doc),
        '{"url":"{syncValue::N::1::x}"}',
        '{ "metastat":"invalid" }',
        "[1]",
    ]
    append_table_file(
        tmp_path,
        "endpoint_docs",
        [{"doc_id": n, "id": f"e{n}", "doc": d} for n, d in enumerate(docs)],
    )
    append_table_file(tmp_path, "responses", [])
    for seconds in (0, 10, 10):
        open_document_poll_job(
            spark, str(tmp_path), NOW + timedelta(seconds=seconds), f"{tmp_path}/out"
        )
    snapshot_df = spark.read.parquet(
        f"{tmp_path}/out/endpoint_docs/batch_id={NOW_MS + 10_000}"
    )
    time_field = {"executeTime": NOW_MS + 10_000}
    expected = [
        json.dumps(paged_doc | time_field | {"syncValue": "10"}),
        json.dumps(json.loads(docs[1]) | time_field),
    ]
    assert_same_rows(
        snapshot_df.select("doc_id", "doc"), enumerate([*expected, *docs[2:]])
    )
    unreadable_df = spark.read.parquet(
        f"{tmp_path}/out/unreadable_documents/batch_id={NOW_MS}"
    )
    assert_same_rows(unreadable_df.select("id"), [("e3",)])


def test_upserts_and_deletes_are_applied_to_document_store(
    spark, odd_dir, tmp_path, monkeypatch
):
    install_fake_connectors(spark, monkeypatch)
    store_config = {"address": "es://h:9200", "table": str(tmp_path)}
    expected = list(documents.edited_store_poll_job(Tables(odd_dir)))
    assert_same_rows(
        edited_store_poll_job(spark, odd_dir, store=store_config), expected
    )
    assert len(list(tmp_path.iterdir())) == len(expected)


def test_edited_store_job_resumes_after_crashes(spark, odd_dir, tmp_path):
    for write_count in (2, 5, 6):
        with crash_after_writes(write_count), pytest.raises(
            (OSError, StreamingQueryException)
        ):
            edited_store_poll_job(spark, odd_dir, output=str(tmp_path))
    result_df = edited_store_poll_job(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(result_df, documents.edited_store_poll_job(Tables(odd_dir)))


def test_late_arriving_edits_do_not_override_newer_edits(spark, tmp_path):
    live_store = LiveStore(address=str(tmp_path), table="store")
    for edit_batch in (
        [(4, "delete", "a"), (3, "save", "b")],
        [(2, "save", "a"), (1, "delete", "b")],
    ):
        edits = [
            {
                "edit_id": n,
                "edited_at": NOW,
                "op": op,
                "id": id_,
                "doc": f'{{"url":"{n}"}}',
            }
            for n, op, id_ in edit_batch
        ]
        append_table_file(tmp_path, "endpoint_edits", edits)
        EditStream(spark, f"{tmp_path}/job", live_store).catch_up(
            stream(spark, str(tmp_path), "endpoint_edits")
        )
    assert_same_rows(live_store.endpoints(spark).select("id", "url"), [("b", "3")])


def test_compaction_deduplicates_and_expires_polls_across_crashes_and_reruns(
    spark, tmp_path
):
    batch_store = FolderStore(tmp_path, "pieces")
    retention = timedelta(hours=36)
    archive = PollArchive(spark, batch_store, str(tmp_path))

    def append_polls(batch_id: int, *hours_ago: int) -> None:
        polls = [
            {"poll_id": age, "polled_at": NOW - timedelta(hours=age)}
            for age in hours_ago
        ]
        batch_store.append(make_df(spark, "polls", polls), batch_id)

    def assert_archived_polls(*hours_ago: int) -> None:
        expected = [(age, (NOW - timedelta(hours=age)).date()) for age in hours_ago]
        assert_same_rows(archive.read().select("poll_id", "poll_day"), expected)

    assert archive.compact(NOW, retention)[:4] == (0, 0, 0, 0)
    append_polls(0, 1, 36, 37)
    append_polls(1, 1, 2, 37)
    assert_archived_polls(1, 36, 37, 1, 2, 37)
    assert archive.compact(NOW, retention)[:4] == (6, 2, 1, 3)
    append_polls(2, 2, 30)
    assert_archived_polls(1, 2, 36, 2, 30)
    with crash_after_writes(1), pytest.raises(OSError):
        archive.compact(NOW, retention)
    assert_archived_polls(1, 2, 30, 36)
    assert archive.compact(NOW + timedelta(hours=1), retention)[:4] == (4, 0, 1, 3)
    assert len(archive.read().inputFiles()) == 2
