"""Streaming jobs that process all available data in their source table and then stop.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from pollwright.sources.tables import load, stream
from pollwright.streaming.failures import FailureWindows, OutageSessions
from pollwright.streaming.feed import RecordRouter, ScoreTable
from pollwright.streaming.metrics import LatestMetrics, NodeReadings
from pollwright.streaming.nodes import CounterTotals, UnhealthyNodes
from pollwright.workspace import new_folder_path


def stream_node_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw responses into a typed node metrics table with exactly-once semantics."""
    job = NodeReadings(spark, output or new_folder_path(spark, "node-readings"))
    return job.catch_up(stream(spark, data_dir, "polls"))


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each configured metric's latest value from the response stream."""
    output_dir = output or new_folder_path(spark, "latest-metrics")
    job = LatestMetrics(spark, output_dir, lambda: load(spark, data_dir, "endpoints"))
    return job.catch_up(stream(spark, data_dir, "polls"))


def stream_failure_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each application's failure rate in sliding windows, counting late polls separately."""
    job = FailureWindows(spark, output or new_folder_path(spark, "failure-windows"))
    return job.catch_up(stream(spark, data_dir, "polls"))


def stream_counter_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain refused bulk request totals per node, handling counter resets and late polls."""
    job = CounterTotals(spark, output or new_folder_path(spark, "counter-totals"))
    return job.catch_up(stream(spark, data_dir, "polls"))


def stream_outage_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each application's stream of failed polls into outages."""
    job = OutageSessions(spark, output or new_folder_path(spark, "outages"))
    return job.catch_up(stream(spark, data_dir, "polls"))


def stream_unhealthy_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify the node with the highest heap usage whenever a cluster reports yellow or red."""
    job = UnhealthyNodes(spark, output or new_folder_path(spark, "unhealthy-nodes"))
    return job.catch_up(stream(spark, data_dir, "polls"))


def stream_route_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route mixed JSON records into partitions by dataset and day, quarantining invalid ones."""
    job = RecordRouter(spark, output or new_folder_path(spark, "routes"))
    return job.catch_up(stream(spark, data_dir, "feed_lines"))


def stream_score_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed score snapshots into a table that holds the latest one per video."""
    job = ScoreTable(spark, output or new_folder_path(spark, "scores"))
    return job.catch_up(stream(spark, data_dir, "feed_lines"))
