"""Monitoring queries over the poll archive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pollwright.functions.clock import DAY, to_utc_date
from pollwright.monitoring import (
    availability,
    counters,
    health,
    learning,
    nodes,
    statistics,
)
from pollwright.queries.common import AS_OF
from pollwright.sources.stores import FolderStore
from pollwright.sources.tables import load
from pollwright.workspace import new_folder_path


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas of each node's refused-request counters between consecutive polls."""
    return counters.counter_deltas(load(spark, data_dir, "polls"))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's ingest rate in documents per second from consecutive counts."""
    return counters.ingest_rates(load(spark, data_dir, "polls"))


def health_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive health polls into green, yellow and red intervals."""
    return health.health_spans(load(spark, data_dir, "polls"))


def daily_health_time(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the time spent in each health status per cluster and day."""
    return health.daily_health_time(load(spark, data_dir, "polls"), now)


def health_with_node_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each health poll to its cluster's latest memory and load metrics."""
    return health.health_with_node_load(load(spark, data_dir, "polls"))


def node_metric_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write six-hour node metric rollups by day; a rerun overwrites the affected partitions."""
    rollup_df = nodes.metric_rollup(load(spark, data_dir, "polls"))
    store = FolderStore(
        output or new_folder_path(spark, "rollup"), "summaries", partition_by=["day"]
    )
    store.replace_partitions(rollup_df.withColumn("day", to_utc_date("period_start")))
    return store.read(spark, rollup_df.schema)


def node_status_board(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest heap usage, load, disk usage and refused-request count per node."""
    return nodes.status_board(load(spark, data_dir, "polls"), now)


def heap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear heap alerts per node, using separate thresholds to prevent flapping."""
    return nodes.heap_alerts(load(spark, data_dir, "polls"))


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly shards and disk usage are distributed across each cluster's nodes."""
    return nodes.shard_balance(load(spark, data_dir, "polls"))


def node_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect nodes that leave or join a cluster between polls."""
    return nodes.membership_changes(load(spark, data_dir, "polls"))


def metric_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample heap readings to 30-minute intervals, forward-filling short gaps."""
    return nodes.resample_heap(load(spark, data_dir, "polls"))


def host_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report availability per host and day, with failed polls broken down by cause."""
    return availability.host_availability(load(spark, data_dir, "polls"))


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an endpoint was polled less often than scheduled."""
    polls = load(spark, data_dir, "polls")
    endpoints = load(spark, data_dir, "endpoints")
    return availability.find_missed_polls(polls, endpoints)


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each endpoint's response last changed, to detect stale sources."""
    return availability.response_staleness(load(spark, data_dir, "polls"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry outcomes by failure type to show which failures are worth retrying."""
    return availability.retry_outcomes(load(spark, data_dir, "responses"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per application."""
    return availability.latency_quantiles(load(spark, data_dir, "polls"))


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct response count per endpoint, to find those polled too often."""
    return availability.count_distinct_responses(load(spark, data_dir, "polls"))


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load readings that are outliers relative to their node's median."""
    return statistics.detect_load_anomalies(load(spark, data_dir, "polls"))


def disk_full_forecast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fit a linear trend to each node's disk usage and forecast when it reaches 90 percent."""
    return statistics.forecast_disk_usage(load(spark, data_dir, "polls"), now)


def node_load_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Regress load on open writes and queries per cluster; evaluate on the last 12 hours."""
    return statistics.fit_load_models(
        load(spark, data_dir, "polls"), now - timedelta(hours=12)
    )


def node_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all nodes into four workload profiles by memory usage and activity."""
    return learning.node_profiles(load(spark, data_dir, "polls"))


def health_risk_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Train and save a yellow/red health classifier on memory and load; score the last day."""
    model_path = f"{output or new_folder_path(spark, 'risk')}/risk_model"
    predictions = learning.predict_health_risks(
        load(spark, data_dir, "polls"), now - DAY, model_path
    )
    return predictions.select("poll_id", "mean_heap", "unhealthy", "risk")
