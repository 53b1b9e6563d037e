"""Queries that run jobs end to end from their JSON definitions and return the output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.operators.nesting import DEFAULT_LEVELS
from pollwright.plans.configuration import Configuration
from pollwright.plans.launcher import LaunchResult, launch
from pollwright.queries.common import (
    AS_OF,
    FEED_JOBS,
    SCHEDULED_JOBS,
    SNAPSHOT_JOBS,
    JobRun,
    create_summary_df,
)
from pollwright.sources.stores import FolderStore
from pollwright.sources.tables import load
from pollwright.workspace import new_folder_path

_METRICS = "metrics array<struct<name: string, value: string>>"


def flat_poll_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Poll every endpoint and publish one JSON message per response containing all its metrics."""
    run = JobRun(spark, SNAPSHOT_JOBS, "flat_poll_job", data_dir, output).tick(now)
    schema = f"doc_id bigint, id string, appname string, url string, {_METRICS}"
    messages = run.read_target("value string").select(
        F.from_json("value", schema).alias("message")
    )
    return messages.select("message.*")


def poll_log_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Poll every endpoint and write each response as a line in the log collector's format."""
    return JobRun(spark, SNAPSHOT_JOBS, "poll_log_job", data_dir, output).job.evaluate(
        spark, now
    )


def poll_archive_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Poll the enabled root endpoints and archive raw responses to ``polls`` for monitoring."""
    run = JobRun(spark, SNAPSHOT_JOBS, "poll_archive_job", data_dir, output).tick(now)
    return load(spark, run.folder, "polls")


def nested_poll_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    levels: int = DEFAULT_LEVELS,
    output: str | None = None,
) -> DataFrame:
    """Run a scheduled tick: advance cursors, fetch due root endpoints, then their children."""
    run = JobRun(
        spark, SCHEDULED_JOBS, "nested_poll_job", data_dir, output, levels=levels
    )
    return run.tick(now).read_target(
        f"doc_id bigint, id string, url string, level int, request_done boolean, {_METRICS}"
    )


def record_harvest_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Ingest a scheduled tick's data records and write them partitioned by dataset and day."""
    run = JobRun(spark, SCHEDULED_JOBS, "record_harvest_job", data_dir, output)
    return run.tick(now).read_target(
        "doc_id bigint, url string, position int, output string, pday string, "
        "fields array<struct<name: string, value: string>>"
    )


def rest_to_sql_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Ingest play records, join them to the catalog in SQL and write totals by day and category."""
    run = JobRun(spark, SCHEDULED_JOBS, "rest_to_sql_job", data_dir, output)
    return run.tick(now).read_target(
        "pday string, category string, records bigint, plays bigint, videos bigint"
    )


def scheduled_poll_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Poll for two ticks, resume from the checkpoint for a third, and summarize each due row."""
    output = output or new_folder_path(spark, "jobs")
    for tick_count in (2, 1):
        run = JobRun(spark, SCHEDULED_JOBS, "scheduled_poll_stream", data_dir, output)
        run.tick(now, tick_count)
    return FolderStore(run.folder, "summary").read(
        spark,
        "tick_at timestamp, doc_id bigint, id string, next_cursor string, records bigint",
    )


def video_dict_sync_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run two ticks, fully refreshing the dimension table of online videos on each."""
    run = JobRun(spark, SNAPSHOT_JOBS, "video_dict_sync_job", data_dir, output)
    return run.tick(now, count=2).read_target()


def album_dict_sync_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Build the album dimension table with per-album video aggregates using chained SQL steps."""
    run = JobRun(spark, SNAPSHOT_JOBS, "album_dict_sync_job", data_dir, output)
    return run.tick(now).read_target()


def json_sql_sink_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed through a SQL step and append its typed play records to a table."""
    run = JobRun(spark, FEED_JOBS, "json_sql_sink_job", data_dir, output)
    return run.tick(AS_OF).read_target(
        "line_id bigint, received_at timestamp, video_id string, pday date, platform string, "
        "plays bigint, seconds bigint, ads_shown bigint"
    )


def configured_job_launch(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    jobs: Sequence[str] = (
        "flat_poll_job",
        "video_dict_sync_job",
        "album_dict_sync_job",
        "no_target",
    ),
    output: str | None = None,
) -> DataFrame:
    """Run several jobs from one configuration for a tick and report input and output row counts."""
    output = output or new_folder_path(spark, "jobs")
    configuration = Configuration.load(SNAPSHOT_JOBS, data=data_dir, output=output)
    results = launch(
        spark,
        configuration,
        jobs,
        f"{output}/checkpoints",
        tick_count=1,
        first_tick=now,
    )

    def build_summary_row(result: LaunchResult) -> tuple:
        if result.outcome != "done":
            return result.name, result.outcome, None, None
        output_count = result.job.target.read(spark).count()
        return result.name, result.outcome, result.ticks[-1].input_rows, output_count

    schema = "job string, outcome string, input_rows bigint, output_rows bigint"
    return create_summary_df(
        spark, [build_summary_row(result) for result in results], schema
    )
