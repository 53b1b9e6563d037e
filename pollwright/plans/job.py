"""Run a job's ordered steps, either once as a batch or on every tick of a stream."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pollwright.functions.clock import TICK_INTERVAL, to_millis
from pollwright.plans.steps import ReadStream, Sink, Step, Tick
from pollwright.sources.stores import Store
from pollwright.streaming.runner import (
    start_batch_stream,
    start_tick_stream,
    get_stream_id,
)
from pollwright.workspace import materialize

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A step, the optional SQL view name for its result, and whether to materialize that result."""

    step: Step
    view: str | None = None
    materialized: bool = False


class TickReport(NamedTuple):
    """The number of rows read from a job's first source at a tick."""

    job: str
    now: datetime
    input_rows: int


@dataclass(frozen=True)
class Job:
    """A validated sequence of steps starting with a source, and the settings for their SQL."""

    name: str
    stages: Sequence[Stage]
    settings: Mapping[str, Any]

    @property
    def target(self) -> Store | None:
        """The store that the last sink writes to."""
        sinks = [
            stage.step.store for stage in self.stages if isinstance(stage.step, Sink)
        ]
        return sinks[-1] if sinks else None

    def evaluate(self, spark: SparkSession, now: datetime) -> DataFrame:
        """Run the steps once as a batch and return the last step's output.

        Appends are idempotent: rerunning the same job for the same time writes no duplicates.
        """
        batch_label = f"{to_millis(now)}-{uuid5(NAMESPACE_URL, self.name)}"
        return self._through_steps(Tick(spark, now, batch_label, self.settings))

    def start(
        self,
        spark: SparkSession,
        checkpoint: str,
        interval: timedelta = TICK_INTERVAL,
        first_tick: datetime | None = None,
    ) -> StreamingQuery:
        """Start or resume a streaming query that runs a tick every ``interval`` until stopped."""
        return self._stream(
            spark, checkpoint, interval, first_tick, _log_tick, keep_running=True
        )

    def run(
        self,
        spark: SparkSession,
        checkpoint: str,
        tick_count: int = 1,
        interval: timedelta = TICK_INTERVAL,
        first_tick: datetime | None = None,
    ) -> list[TickReport]:
        """Resume from ``checkpoint``, run ``tick_count`` ticks, then stop.

        A failed tick is retried first, with its original timestamp. If ``first_tick`` is set, ticks
        run back to back; otherwise they use wall-clock time and wait ``interval`` between runs.
        """
        reports: list[TickReport] = []

        def record_report(report: TickReport) -> None:
            _log_tick(report)
            reports.append(report)

        for tick_index in range(tick_count):
            if tick_index and first_tick is None:
                time.sleep(interval.total_seconds())
            self._stream(
                spark, checkpoint, interval, first_tick, record_report
            ).awaitTermination()
        return reports

    def _stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        interval: timedelta,
        first_tick: datetime | None,
        report: Callable[[TickReport], None],
        keep_running: bool = False,
    ) -> StreamingQuery:
        def on_tick(now: datetime) -> None:
            batch_label = f"{to_millis(now)}-{get_stream_id(spark)}"
            self._through_steps(Tick(spark, now, batch_label, self.settings), report)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_label = f"{batch_id}-{get_stream_id(spark)}"
            tick = Tick(
                batch_df.sparkSession,
                datetime.now(UTC),
                batch_label,
                self.settings,
                batch_df,
            )
            self._through_steps(tick, report)

        source = self.stages[0].step
        if isinstance(source, ReadStream):
            stream_df = source.stream(spark)
            trigger_interval = interval if keep_running else None
            return start_batch_stream(
                stream_df, checkpoint, on_batch, trigger_interval, source.identity
            )
        return start_tick_stream(
            spark, checkpoint, on_tick, interval, first_tick, keep_running
        )

    def _through_steps(
        self, tick: Tick, report: Callable[[TickReport], None] | None = None
    ) -> DataFrame:
        df = None
        for index, (step, view, materialized) in enumerate(self.stages):
            df = step(tick, df)
            if materialized:
                df = materialize(df)
            if report and index == 0:
                df, input_rows = step.store.counted(df)
                report(TickReport(self.name, tick.now, input_rows))
            if view:
                tick.views[view] = df
        return df


def _log_tick(report: TickReport) -> None:
    log.info("job %s at %s: %d input rows", *report)
