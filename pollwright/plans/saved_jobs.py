"""Run user-defined SQL jobs saved in a table, isolating failures per job."""

from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

from pollwright.errors import ConfigurationError
from pollwright.functions.clock import to_millis
from pollwright.operators.keyed import latest
from pollwright.plans.steps import Sql, Tick
from pollwright.sources.versioned import write_snapshot

SAVED_RUN_SCHEMA = (
    "job string, save_id bigint, outcome string, output_rows bigint, problem string"
)


class SavedRun(NamedTuple):
    """A saved job's outcome: "done" with a row count, or "failed" with the error in ``problem``."""

    job: str
    save_id: int
    outcome: str
    output_rows: int | None = None
    problem: str | None = None


def run_saved_jobs(
    saved_jobs_df: DataFrame,
    views: Mapping[str, DataFrame],
    output_dir: str,
    now: datetime,
) -> Iterator[SavedRun]:
    """Run each job's latest version against ``views`` and write its snapshot to ``output_dir``.

    Snapshots are named after the job. A step's result view is visible only to later steps of the
    same job.
    """
    latest_jobs_df = latest(saved_jobs_df, ["job"], ["save_id"]).selectExpr(
        "*", "url_encode(job) AS safe_name"
    )
    for saved_job in latest_jobs_df.toLocalIterator():
        tick = Tick(
            saved_jobs_df.sparkSession, now, str(to_millis(now)), {}, views=dict(views)
        )
        try:
            snapshot_df = write_snapshot(
                _evaluate_saved_job(saved_job, tick),
                output_dir,
                f"job-{saved_job.safe_name}",
                now,
            )
            yield SavedRun(
                saved_job.job, saved_job.save_id, "done", snapshot_df.count()
            )
        except (ConfigurationError, PySparkException) as exc:
            yield SavedRun(
                saved_job.job,
                saved_job.save_id,
                "failed",
                problem=str(exc).strip().split("\n")[0],
            )


def _evaluate_saved_job(saved_job: Row, tick: Tick) -> DataFrame:
    args = {
        param.name: param.value
        for param in saved_job.params or ()
        if param and param.name
    }
    df = None
    for step in saved_job.steps or [None]:
        sql_parts = [part for part in (step and step.sql) or () if part is not None]
        df = Sql(sql_parts, args)(tick, df)
        if step.result_name:
            tick.views[step.result_name] = df
    return df
