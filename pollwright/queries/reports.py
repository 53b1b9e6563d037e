"""Config-driven SQL reports. The statements are defined in ``plans/definitions/sql``."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pollwright.operators.reach import (
    DAILY_SKETCHES_SCHEMA,
    build_daily_sketches,
    estimate_weekly_reach,
)
from pollwright.plans.configuration import Configuration
from pollwright.plans.saved_jobs import SAVED_RUN_SCHEMA, run_saved_jobs
from pollwright.queries.common import AS_OF, FEED_JOBS, create_summary_df
from pollwright.sources.stores import FolderStore
from pollwright.sources.tables import load
from pollwright.workspace import materialize, new_folder_path

PLAYS_BY_AREA = """
    SELECT area, platform, sum(plays) AS plays, count(*) AS videos
    FROM (SELECT video_id, platform, sum(plays) AS plays FROM play_records GROUP BY ALL)
    JOIN videos USING (video_id)
    JOIN albums USING (album_id)
    GROUP BY area, platform"""
_PLAY_BATCH = """
    SELECT DISTINCT line_id, received_at, video_id, pday, platform, plays, seconds, ads_shown
    FROM typed_lines WHERE is_play"""


def _report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    now: datetime = AS_OF,
    **settings: Any,
) -> DataFrame:
    return (
        Configuration.load(FEED_JOBS, data=data_dir, **settings)
        .job(name)
        .evaluate(spark, now)
    )


def sql_user_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str | Sequence[str] = PLAYS_BY_AREA,
    now: datetime = AS_OF,
    **parameters: Any,
) -> DataFrame:
    """Run ad hoc SQL against the feed, typed_lines, play_records, videos and albums views."""
    step = {"name": "sql", "params": {"sql": statement}}
    configuration = Configuration.load(FEED_JOBS, data=data_dir, **parameters)
    return configuration.job("catalogue", step).evaluate(spark, now)


def sql_saved_jobs(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Run users' saved jobs against the batch, videos and albums views and summarize each run."""
    views = {name: load(spark, data_dir, name) for name in ("videos", "albums")}
    views["batch"] = materialize(sql_user_statement(spark, data_dir, _PLAY_BATCH, now))
    jobs_df = load(spark, data_dir, "sql_jobs")
    output_dir = output or new_folder_path(spark, "saved-jobs")
    return create_summary_df(
        spark, list(run_saved_jobs(jobs_df, views, output_dir, now)), SAVED_RUN_SCHEMA
    )


def sql_inferred_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed lines and videos per dataset, using a schema inferred from the lines."""
    return _report(spark, data_dir, "feed_volume")


def sql_changed_videos(
    spark: SparkSession, data_dir: str, **settings: Any
) -> DataFrame:
    """Return videos updated in a time range. Settings: ``since``, ``until`` and ``hidden``."""
    return _report(spark, data_dir, "changed_videos", **settings)


def sql_category_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play records by day and catalogue category."""
    return _report(spark, data_dir, "category_daily_plays")


def sql_catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile plays with the dimension tables: unplayed, unknown, or played but not online."""
    return _report(spark, data_dir, "catalogue_gaps")


def sql_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an endpoint's polls and failures in the six hours before and after each edit."""
    return _report(spark, data_dir, "edit_impact")


def sql_plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays into a cube by day and platform, with all subtotals."""
    return _report(spark, data_dir, "plays_cube")


def sql_trailing_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's daily plays with a rolling seven-day sum, running total and delta."""
    return _report(spark, data_dir, "trailing_plays")


def sql_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played videos of each day."""
    return _report(spark, data_dir, "top_videos")


def sql_weekly_turnover(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare the last two weeks to find retained, new and dropped videos per platform."""
    return _report(spark, data_dir, "weekly_turnover", now)


def sql_video_labels(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Derive display fields for the video dimension table from titles, dates and durations."""
    return _report(spark, data_dir, "video_labels", now)


def sql_tag_renditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the available video renditions by tag and quality."""
    return _report(spark, data_dir, "tag_renditions")


def sql_chained_album_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each album's share of plays within its category using chained SQL steps."""
    return _report(spark, data_dir, "album_share")


def approx_video_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches of distinct videos and estimate daily and weekly reach from them."""
    output = output or new_folder_path(spark, "reach")
    sketch_store = FolderStore(
        output, "sketches", partition_by=["pday"], rebalance=False
    )
    sketch_store.replace_partitions(
        build_daily_sketches(_report(spark, data_dir, "play_records"))
    )
    return estimate_weekly_reach(sketch_store.read(spark, DAILY_SKETCHES_SCHEMA))
