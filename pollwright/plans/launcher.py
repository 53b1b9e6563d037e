"""Launch multiple jobs from one configuration concurrently."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from pollwright.functions.clock import TICK_INTERVAL
from pollwright.plans.configuration import Configuration, JobDefinitionError
from pollwright.plans.job import Job, TickReport

log = logging.getLogger(__name__)


class LaunchResult(NamedTuple):
    """A job's outcome: "done", "refused" (invalid) or "failed", with any error in ``problem``."""

    name: str
    outcome: str
    job: Job | None = None
    ticks: Sequence[TickReport] = ()
    problem: str | None = None


def launch(
    spark: SparkSession,
    configuration: Configuration,
    job_names: Sequence[str],
    checkpoint_root: str,
    interval: timedelta = TICK_INTERVAL,
    tick_count: int | None = None,
    first_tick: datetime | None = None,
) -> list[LaunchResult]:
    """Run the named jobs for ``tick_count`` ticks, or until their streams are stopped.

    Each job is a separate streaming query with its own directory under ``checkpoint_root``, so an
    invalid or failed job does not affect the others.
    """

    def run_job(name: str) -> LaunchResult:
        checkpoint = f"{checkpoint_root}/{name}"
        try:
            job = configuration.job(name)
            if tick_count is None:
                job.start(spark, checkpoint, interval, first_tick).awaitTermination()
                return LaunchResult(name, "done", job)
            reports = job.run(spark, checkpoint, tick_count, interval, first_tick)
            return LaunchResult(name, "done", job, reports)
        except JobDefinitionError as exc:
            log.warning("refused %s", exc)
            return LaunchResult(name, "refused", problem=str(exc))
        except StreamingQueryException as exc:
            log.exception("job '%s' failed", name)
            return LaunchResult(name, "failed", problem=str(exc))

    distinct_names = list(dict.fromkeys(job_names))
    with ThreadPoolExecutor(max(len(distinct_names), 1)) as pool:
        return list(pool.map(run_job, distinct_names))
