"""Select the endpoints that are due at a tick and update the poll state."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.clock import to_millis
from pollwright.functions.endpoint_fields import ENABLED
from pollwright.operators.calendars import Calendar
from pollwright.operators.cursors import with_next_cursor
from pollwright.operators.keyed import get_current_endpoints, skew_join


def with_state(endpoints_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add the ``execute_time`` and ``sync_value`` stored for each row's id, if any."""
    return skew_join(
        endpoints_df,
        state_df.select("id", "execute_time", "sync_value"),
        ["id"],
        "left",
    )


def with_decision(
    endpoints_df: DataFrame, state_df: DataFrame, now: datetime
) -> DataFrame:
    """Add the stored state and a scheduling ``decision``: disabled, never, due or waiting.

    A schedule of 0 is always due, -1 is due once the id has run before, and a positive value is
    the number of milliseconds that must have elapsed since the last run.
    """
    decision_expr = f"""
        CASE WHEN NOT ({ENABLED}) THEN 'disabled'
             WHEN schedule < -1 THEN 'never'
             WHEN coalesce(schedule, 0) = 0
               OR schedule = -1 AND execute_time IS NOT NULL
               OR schedule > 0 AND coalesce(execute_time, 0) < {to_millis(now)}L - schedule THEN 'due'
             ELSE 'waiting' END"""
    return with_state(endpoints_df, state_df).withColumn(
        "decision", F.expr(decision_expr)
    )


def select_due(
    endpoints_df: DataFrame,
    state_df: DataFrame,
    now: datetime,
    all_due: bool = False,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return the due endpoints (all enabled ones if ``all_due``) with ``next_cursor`` added."""
    decisions_df = with_decision(endpoints_df.where(ENABLED), state_df, now)
    due_df = decisions_df if all_due else decisions_df.where("decision = 'due'")
    return with_next_cursor(due_df.drop("decision"), now, calendar)


def advance_state(
    state_df: DataFrame, selected_df: DataFrame, now: datetime
) -> DataFrame:
    """Upsert the tick time and next cursors into ``state_df``, marking those ids ``advanced``.

    For duplicate ids, the last selected row wins. An invalid cursor keeps its stored value.
    """
    updates_df = get_current_endpoints(selected_df, "next_cursor")
    return state_df.join(updates_df, "id", "full").selectExpr(
        "id",
        f"if(doc_id IS NULL, execute_time, {to_millis(now)}L) AS execute_time",
        "coalesce(next_cursor, sync_value) AS sync_value",
        "doc_id IS NOT NULL AS advanced",
    )


def advance_on_success(
    state_df: DataFrame, attempts_df: DataFrame, now: datetime
) -> DataFrame:
    """Like ``advance_state``, but update only the ids whose last attempt ``succeeded``.

    ``outcome`` is "retry" for the other attempted ids and "untouched" for ids with no attempt.
    """
    latest_attempts_df = get_current_endpoints(attempts_df, "next_cursor", "succeeded")
    return state_df.join(latest_attempts_df, "id", "full").selectExpr(
        "id",
        f"if(succeeded, {to_millis(now)}L, execute_time) AS execute_time",
        "if(succeeded, next_cursor, sync_value) AS sync_value",
        "succeeded IS TRUE AS advanced",
        """CASE WHEN succeeded THEN 'advanced'
                WHEN doc_id IS NULL THEN 'untouched'
                ELSE 'retry' END AS outcome""",
    )
