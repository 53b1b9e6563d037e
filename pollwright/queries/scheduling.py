"""Queries for scheduling, cursor advancement and poll state."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import ENABLED, IS_ROOT
from pollwright.operators.catch_up import CatchUp
from pollwright.operators.cursors import (
    CURSOR_TYPE,
    compute_date_cursor_lag,
    explode_cursor_plans,
    with_cursor_plan,
    with_next_cursor,
)
from pollwright.operators.keyed import get_current_endpoints
from pollwright.operators.requests import SUCCEEDED, with_method
from pollwright.operators.scheduling import (
    advance_on_success,
    advance_state,
    select_due,
    with_decision,
    with_state,
)
from pollwright.queries.common import AS_OF, load_recorded_transport, transport
from pollwright.registry.edits import classify_state_rows
from pollwright.sources.state import FolderState
from pollwright.sources.stores import FolderStore
from pollwright.sources.tables import load
from pollwright.workspace import new_folder_path

# A mid-morning tick, chosen so that every date pattern truncates the timestamp.
MORNING_TICK = datetime(2024, 2, 1, 7, 45, 30, tzinfo=UTC)


def _load_endpoints_with_state(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    endpoints = load(spark, data_dir, "endpoints").where(condition)
    return with_state(endpoints, load(spark, data_dir, "poll_state"))


def _create_state_copy(
    spark: SparkSession, data_dir: str, output: str | None
) -> FolderState:
    output_store = FolderStore(output or new_folder_path(spark, "poller"), "state")
    return FolderState(
        output_store, initial=FolderStore(data_dir, "poll_state.parquet")
    )


def due_endpoints(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Join endpoints to their stored state and determine which are due at a tick."""
    endpoints = load(spark, data_dir, "endpoints")
    state = load(spark, data_dir, "poll_state")
    return with_decision(endpoints, state, now).select(
        "doc_id", "id", "execute_time", "sync_value", "decision"
    )


def sync_url_date(
    spark: SparkSession, data_dir: str, now: datetime = MORNING_TICK
) -> DataFrame:
    """Advance date cursors by the largest step that fits and substitute them into their URLs."""
    date_endpoints = _load_endpoints_with_state(
        spark, data_dir, f"{CURSOR_TYPE} = 'DATE'"
    )
    return with_next_cursor(date_endpoints, now).select(
        "doc_id", "id", "next_cursor", "url"
    )


def sync_url_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance numeric cursors by their step and substitute them into their URLs."""
    numeric_endpoints = _load_endpoints_with_state(
        spark, data_dir, f"{CURSOR_TYPE} <> 'DATE'"
    )
    return with_next_cursor(numeric_endpoints, AS_OF).select(
        "doc_id", "id", "next_cursor", "url"
    )


def date_backfill_plan(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List the requests needed to backfill each date cursor, largest steps first."""
    date_endpoints = _load_endpoints_with_state(
        spark, data_dir, f"{ENABLED} AND {CURSOR_TYPE} = 'DATE'"
    )
    return explode_cursor_plans(with_cursor_plan(date_endpoints, now)).selectExpr(
        "doc_id", "int(step_no) AS step_no", "next_cursor", "url"
    )


def cursor_lag(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Report the lag of each enabled date cursor and flag those that can never catch up."""
    return compute_date_cursor_lag(
        _load_endpoints_with_state(spark, data_dir, ENABLED), now
    )


def advance_poll_state(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Upsert the execution time and cursor of each due endpoint into a new copy of the state."""
    state_store = _create_state_copy(spark, data_dir, output)
    previous_state = state_store.before(spark, now)
    due_df = select_due(load(spark, data_dir, "endpoints"), previous_state, now)
    state_store.save(advance_state(previous_state, due_df, now), now)
    return state_store.newest(spark, "advanced boolean")


def advance_state_on_success(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Advance a root's state only if its request succeeds, so failed pages are retried."""
    state_store = _create_state_copy(spark, data_dir, output)
    previous_state = state_store.before(spark, now)
    due_df = select_due(
        load(spark, data_dir, "endpoints").where(IS_ROOT), previous_state, now
    )
    current_endpoints = get_current_endpoints(due_df, "method", "url", "next_cursor")
    responses = load_recorded_transport(spark, data_dir).answer(
        with_method(current_endpoints)
    )
    attempts = responses.withColumn("succeeded", F.expr(SUCCEEDED))
    state_store.save(advance_on_success(previous_state, attempts, now), now)
    return state_store.newest(spark, "outcome string")


def cursor_catch_up(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    output: str | None = None,
    http: dict | None = None,
) -> DataFrame:
    """Fetch pages for each root endpoint until its cursor is caught up or a request fails."""
    endpoints = load(spark, data_dir, "endpoints")
    state = load(spark, data_dir, "poll_state")
    catch_up = CatchUp(spark, output or new_folder_path(spark, "catch-up"))
    return catch_up.run(endpoints, state, transport(spark, data_dir, http), now)


def poll_state_cleanup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Classify state rows and save all except those of deleted, replaced or missing endpoints."""
    state_store = _create_state_copy(spark, data_dir, output)
    endpoints = load(spark, data_dir, "endpoints")
    edits = load(spark, data_dir, "endpoint_edits")
    classified_df = classify_state_rows(
        state_store.before(spark, now), endpoints, edits
    )
    state_store.save(classified_df.where("fate = 'kept'").drop("fate"), now)
    return classified_df
