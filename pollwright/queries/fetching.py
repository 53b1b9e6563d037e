"""Queries that run flat and nested requests against recorded responses or live HTTP endpoints."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.endpoint_fields import ENABLED, IS_ROOT
from pollwright.functions.specs import entries, parse_spec_entries
from pollwright.operators.extraction import (
    extract_flat_metrics,
    diagnose_paths,
    with_spec,
)
from pollwright.operators.nesting import plan_child_requests
from pollwright.operators.requests import SUCCEEDED, with_method, with_request_parts
from pollwright.operators.tick import Poller, PollTick
from pollwright.queries.common import AS_OF, load_recorded_transport, transport
from pollwright.registry.dry_run import dry_run
from pollwright.sources.tables import load
from pollwright.sources.transports import HttpTransport
from pollwright.sources.versioned import write_snapshot
from pollwright.workspace import new_folder_path


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each enabled endpoint's HTTP request, with form data for POST and headers for GET."""
    endpoints = load(spark, data_dir, "endpoints").where(
        f"{ENABLED} AND url IS NOT NULL"
    )
    return with_request_parts(with_method(endpoints)).selectExpr(
        "doc_id", "method", "url", "header_list AS headers", "form", "malformed"
    )


def fetch_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate URLs across endpoints, fetch each once and return the raw responses."""
    urls = (
        load(spark, data_dir, "endpoints")
        .where("url IS NOT NULL")
        .groupBy("url")
        .agg(F.expr("count(*) AS endpoints"), F.expr("min(id) AS first_id"))
    )
    responses = load_recorded_transport(spark, data_dir).answer(
        with_method(urls, "GET")
    )
    return responses.selectExpr(
        *urls.columns, "status", f"if({SUCCEEDED}, body, NULL) AS result"
    )


def live_http_fetch(spark: SparkSession, data_dir: str, **http: Any) -> DataFrame:
    """Fetch the enabled root endpoints over HTTP using the given ``HttpTransport`` settings."""
    roots = with_method(
        load(spark, data_dir, "endpoints").where(f"{ENABLED} AND {IS_ROOT}")
    )
    responses = HttpTransport(**http).answer(roots)
    return responses.select("doc_id", "id", "method", "url", "status", "body")


def fetch_extract_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the enabled root endpoints and return one row per metric."""
    endpoints = repartition_small_input(load(spark, data_dir, "endpoints"))
    roots = with_method(endpoints.where(f"{ENABLED} AND {IS_ROOT}"))
    responses = load_recorded_transport(spark, data_dir).answer(roots).where(SUCCEEDED)
    responses_with_spec = with_spec(
        responses, entries(parse_spec_entries(roots.columns))
    )
    return extract_flat_metrics(
        responses_with_spec, ("position", "name", "json_type", "value")
    ).selectExpr(
        "doc_id", "id", "position", "name", "value", "json_type = 'array' AS is_list"
    )


def validate_paths(
    spark: SparkSession, data_dir: str, extended: bool = False, http: dict | None = None
) -> DataFrame:
    """Validate each configured path against its endpoint's response and diagnose missing values."""
    endpoints = repartition_small_input(load(spark, data_dir, "endpoints"))
    responses = transport(spark, data_dir, http).answer(with_method(endpoints, "GET"))
    return diagnose_paths(
        with_spec(responses, parse_spec_entries(endpoints.columns)), extended
    ).select("doc_id", "position", "name", "path", "verdict", "value")


def child_request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the enabled root endpoints and expand their metrics into child requests."""
    endpoints = load(spark, data_dir, "endpoints").where(ENABLED)
    return plan_child_requests(endpoints, load_recorded_transport(spark, data_dir))


def _preview_tick(spark: SparkSession, data_dir: str, now: datetime) -> PollTick:
    endpoints = load(spark, data_dir, "endpoints")
    state = load(spark, data_dir, "poll_state")
    return Poller(load_recorded_transport(spark, data_dir)).preview(
        endpoints, state, now
    )


def fetch_failures(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Write and return a scheduled tick's failed requests with their failure reasons."""
    failures = _preview_tick(spark, data_dir, now).failures()
    return write_snapshot(
        failures, output or new_folder_path(spark, "tick"), "failures", now
    )


def unresolved_children(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report why due child endpoints were not requested during a scheduled tick."""
    return _preview_tick(spark, data_dir, now).unresolved(
        load(spark, data_dir, "endpoints")
    )


def nested_fetch_full_depth(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fetch all enabled endpoints with no depth limit and report request fan-out per endpoint."""
    endpoints = load(spark, data_dir, "endpoints")
    state = load(spark, data_dir, "poll_state")
    poller = Poller(load_recorded_transport(spark, data_dir), levels=None, all_due=True)
    return poller.preview(endpoints, state, now).fetch.fan_out()


def host_request_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count a scheduled tick's requests per host to help plan for rate limits."""
    return _preview_tick(spark, data_dir, now).fetch.host_load()


def endpoint_dry_run(
    spark: SparkSession, data_dir: str, target_id: str | None = None
) -> DataFrame:
    """Dry-run one or all endpoints, including their ancestors, without modifying state."""
    return dry_run(
        load(spark, data_dir, "endpoints"),
        load_recorded_transport(spark, data_dir),
        target_id,
    )


def live_endpoint_test(
    spark: SparkSession, data_dir: str, target_id: str, **http: Any
) -> DataFrame:
    """Fetch one stored endpoint and its ancestors over HTTP without modifying state."""
    return dry_run(load(spark, data_dir, "endpoints"), HttpTransport(**http), target_id)
