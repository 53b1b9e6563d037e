"""Queries that poll from stores whose documents embed their state and can change between ticks."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import run_concurrently
from pollwright.functions.clock import TICK_INTERVAL, to_millis
from pollwright.operators.archive import HAS_SPEC_ENTRIES, extract_poll_metrics
from pollwright.operators.calendars import Calendar
from pollwright.operators.cursors import CURSOR_TYPE, with_next_cursor
from pollwright.operators.extraction import with_spec
from pollwright.operators.keyed import bloom_semi_join
from pollwright.operators.nesting import with_plain_metrics
from pollwright.operators.tick import Poller
from pollwright.queries.common import AS_OF, load_recorded_transport
from pollwright.registry.live import EditStream, LiveStore
from pollwright.registry.open_documents import OpenDocuments, parse_endpoint_documents
from pollwright.sources.tables import load, stream
from pollwright.sources.versioned import SnapshotTable, write_snapshot
from pollwright.workspace import (
    mark_complete,
    list_completed_folders,
    materialize,
    new_folder_path,
)

# Chosen so the date differs across time zones and truncating to any unit changes the value.
NIGHT_TICK = datetime(2024, 2, 1, 2, 45, 30, 750_000, tzinfo=UTC)


def open_document_poll_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Poll from schemaless JSON documents, preserving all fields and writing state back to them."""
    output = output or new_folder_path(spark, "jobs")
    documents = OpenDocuments(load(spark, data_dir, "endpoint_docs"), output)
    poll_result, malformed_docs = documents.poll(
        Poller(load_recorded_transport(spark, data_dir)), now
    )
    records = with_plain_metrics(poll_result.fetch.results()).selectExpr(
        "id", "url", "level", "request_done", "metrics AS fields"
    )
    return run_concurrently(
        spark,
        lambda: write_snapshot(records, output, "records", now),
        lambda: write_snapshot(poll_result.failures(), output, "failures", now),
        lambda: write_snapshot(malformed_docs, output, "unreadable_documents", now),
    )[0]


def edited_store_poll_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    output: str | None = None,
    store: dict | None = None,
) -> DataFrame:
    """Poll before and after streaming edits into the store, and report the changes per ID.

    ``store`` is the address and table of a document store or directory. Rerunning with the same
    ``output`` resumes the job where it stopped.
    """
    output = output or new_folder_path(spark, "jobs")
    live_store = LiveStore(**(store or {"address": output, "table": "store"}))
    endpoints = load(spark, data_dir, "endpoints")
    if not list_completed_folders(spark, f"{output}/loaded"):
        live_store.load(endpoints, load(spark, data_dir, "poll_state"))
        mark_complete(spark, f"{output}/loaded")
    records = SnapshotTable(spark, output, "records", "id string")

    def poll_and_count_records(tick_time: datetime, count_column: str) -> DataFrame:
        if to_millis(tick_time) not in records.versions():
            poll_result = Poller(load_recorded_transport(spark, data_dir)).run(
                live_store.endpoints(spark), live_store, tick_time
            )
            records.write(poll_result.fetch.records(), to_millis(tick_time))
        return (
            records.read([to_millis(tick_time)])
            .groupBy("id")
            .agg(F.count("*").alias(count_column))
        )

    counts_before = poll_and_count_records(now, "records_before")
    edits = stream(spark, data_dir, "endpoint_edits")
    applied_edits = EditStream(spark, f"{output}/edits", live_store).catch_up(edits)
    counts_after = poll_and_count_records(now + TICK_INTERVAL, "records_after")
    original_ids = endpoints.selectExpr("id", "true AS listed").distinct()
    join_inputs = (
        live_store.read(spark),
        applied_edits,
        original_ids,
        counts_before,
        counts_after,
    )
    return reduce(lambda acc, df: acc.join(df, "id", "left"), join_inputs).selectExpr(
        "id",
        "CASE WHEN op IS NULL THEN 'kept' WHEN listed THEN 'replaced' ELSE 'created' END AS origin",
        "url",
        "schedule",
        "execute_time",
        "sync_value",
        "coalesce(records_before, 0) AS records_before",
        "coalesce(records_after, 0) AS records_after",
    )


def service_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's metrics from its service's archived reports using extended paths."""
    reports = load(spark, data_dir, "service_polls")
    service_ids = reports.selectExpr("endpoint_id AS id")
    documents = parse_endpoint_documents(
        bloom_semi_join(load(spark, data_dir, "endpoint_docs"), service_ids)
    )
    specs = (
        with_spec(documents)
        .selectExpr("id AS endpoint_id", "spec")
        .where(HAS_SPEC_ENTRIES)
    )
    metrics = extract_poll_metrics(reports, specs, extended=True)
    return metrics.selectExpr("poll_id", "inline(metrics)")


def zoned_date_cursors(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NIGHT_TICK,
    zones: Sequence[str] = ("America/New_York", "Asia/Kolkata"),
) -> DataFrame:
    """Advance each document's date cursor in every given time zone, using its own date format."""
    documents = parse_endpoint_documents(load(spark, data_dir, "endpoint_docs"))
    date_cursors = materialize(documents.select("id", "url", "sync_value")).where(
        f"{CURSOR_TYPE} = 'DATE'"
    )
    cursors_per_zone = (
        with_next_cursor(
            date_cursors.withColumn("zone", F.lit(zone)),
            now,
            Calendar(zone, any_pattern=True),
        )
        for zone in zones
    )
    return reduce(DataFrame.union, cursors_per_zone).select(
        "zone", "id", "next_cursor", "url"
    )
