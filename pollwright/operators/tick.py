"""Run one tick of the scheduled poller: select due endpoints, advance the state, and fetch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.clock import to_utc
from pollwright.functions.endpoint_fields import ENABLED
from pollwright.operators.calendars import Calendar
from pollwright.operators.cursors import find_invalid_cursors
from pollwright.operators.keyed import skew_join
from pollwright.operators.nesting import DEFAULT_LEVELS, NestedFetchResult, fetch_nested
from pollwright.operators.requests import SUCCEEDED
from pollwright.operators.scheduling import (
    advance_on_success,
    advance_state,
    select_due,
)
from pollwright.sources.state import PollState
from pollwright.sources.transports import Transport
from pollwright.workspace import materialize


@dataclass(frozen=True)
class PollTick:
    """The endpoints selected at a tick and their fetch results."""

    now: datetime
    selected: DataFrame
    fetch: NestedFetchResult

    def failures(self) -> DataFrame:
        """Return the failed requests and the endpoints skipped because of an invalid cursor."""
        skipped_df = find_invalid_cursors(self.selected).withColumn(
            "requests", F.lit(0)
        )
        return self.fetch.failures().unionByName(skipped_df, allowMissingColumns=True)

    def summary(self) -> DataFrame:
        """Return the next cursor and record count for each selected row."""
        counts_df = self.fetch.fan_out().select("doc_id", "records")
        return self.selected.join(counts_df, "doc_id", "left").select(
            F.lit(to_utc(self.now)).alias("tick_at"),
            "doc_id",
            "id",
            "next_cursor",
            F.expr("coalesce(records, 0) AS records"),
        )

    def unresolved(self, endpoints_df: DataFrame) -> DataFrame:
        """Report why each child is unresolved, from the furthest stage any parent row reached."""
        stages = {
            "disabled": endpoints_df,
            "not_due": endpoints_df.where(ENABLED),
            "failed": self.selected,
            "waiting": self.fetch.waiting,
            # The parent must be at the last level: an earlier record would have resolved the child.
            "too_deep": self.fetch.requests.where(SUCCEEDED),
        }
        stage_dfs = [
            df.selectExpr("id AS metaref", f"{stage} AS stage")
            for stage, df in enumerate(stages.values())
        ]
        max_stage_df = (
            reduce(DataFrame.union, stage_dfs).groupBy("metaref").max("stage")
        )
        reason = F.coalesce(F.get(F.lit(list(stages)), "max(stage)"), F.lit("missing"))
        children_df = self.fetch.waiting.select("doc_id", "id", "metaref")
        return skew_join(children_df, max_stage_df, ["metaref"], "left").select(
            "doc_id", "id", "metaref", reason.alias("reason")
        )


@dataclass(frozen=True)
class Poller:
    """Runs polling ticks over a transport.

    ``levels``, ``keep``, ``extended`` and ``own_fields`` are passed to ``fetch_nested``. With
    ``all_due``, every enabled row is selected regardless of its schedule. ``calendar`` controls
    how date cursors are formatted.
    """

    transport: Transport
    levels: int | None = DEFAULT_LEVELS
    keep: Sequence[str] = ()
    extended: bool = False
    all_due: bool = False
    calendar: Calendar = Calendar()
    own_fields: str | None = None

    def preview(
        self, endpoints_df: DataFrame, state_df: DataFrame, now: datetime
    ) -> PollTick:
        """Run a tick from ``state_df`` without saving the new state."""
        return self._tick(
            endpoints_df, state_df, now, before_fetching=lambda selected_df: None
        )

    def run(
        self,
        endpoints_df: DataFrame,
        state: PollState,
        now: datetime,
        retry_failed: bool = False,
    ) -> PollTick:
        """Run a tick and save the updated state.

        Due rows are selected once and reused for the state update and the requests. By default
        the state is saved before fetching, so a failed page is skipped. With ``retry_failed`` it
        is saved after fetching, and only ids that returned a record advance.
        """
        previous_state_df = state.before(endpoints_df.sparkSession, now)
        if not retry_failed:
            return self._tick(
                endpoints_df,
                previous_state_df,
                now,
                lambda due_df: state.save(
                    advance_state(previous_state_df, due_df, now), now
                ),
            )
        tick = self.preview(endpoints_df, previous_state_df, now)
        attempts_df = tick.summary().withColumn("succeeded", F.col("records") > 0)
        state.save(advance_on_success(previous_state_df, attempts_df, now), now)
        return tick

    def _tick(
        self,
        endpoints_df: DataFrame,
        state_df: DataFrame,
        now: datetime,
        before_fetching: Callable[[DataFrame], None],
    ) -> PollTick:
        due_df = select_due(
            repartition_small_input(endpoints_df),
            state_df,
            now,
            self.all_due,
            self.calendar,
        )
        selected_df = materialize(due_df)
        before_fetching(selected_df)
        valid_df = selected_df.where("next_cursor IS NOT NULL")
        fetch_result = fetch_nested(
            valid_df,
            self.transport,
            self.levels,
            self.keep,
            self.extended,
            self.own_fields,
        )
        return PollTick(now, selected_df, fetch_result)
