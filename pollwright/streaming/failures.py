"""Streaming jobs that track failed polls per application."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwright.concurrency import run_concurrently
from pollwright.functions.clock import DAY, to_micros, period_index
from pollwright.operators.keyed import skew_join
from pollwright.operators.requests import FAILED
from pollwright.sources.stores import FolderStore
from pollwright.sources.versioned import PeriodPartitionedTable, RunningAggregateTable
from pollwright.streaming.deliveries import POLL_DEDUP_KEY
from pollwright.streaming.runner import StreamJob
from pollwright.workspace import materialize_with_metrics


class FailureWindows(StreamJob):
    """Tracks each application's failure rate in one-hour windows that slide every 30 minutes.

    A poll logged more than ``late_threshold`` after its request is counted only as late and is
    copied to ``late_polls``. Lateness depends on the row alone, not on a watermark, so the result
    is independent of micro-batch boundaries.
    """

    SCHEMA = "appname string, window_start timestamp, polls bigint, failed bigint, late bigint"
    KEYS = ["appname", "window_start"]
    identity = POLL_DEDUP_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_threshold: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.is_late = f"unix_micros(logged_at) - unix_micros(polled_at) > {to_micros(late_threshold)}"
        aggregations = dict.fromkeys(["polls", "failed", "late"], F.sum)
        self.table = RunningAggregateTable(
            spark, f"{folder}/windows", self.SCHEMA, self.KEYS, aggregations
        )
        self.late_polls = FolderStore(folder, "late_polls")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Only late polls are stored in full, so null out other bodies to avoid shuffling them.
        return stream_df.withColumn("body", F.expr(f"if({self.is_late}, body, NULL)"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_counts = (
            batch_df.withColumn("is_late", F.expr(self.is_late))
            .groupBy("appname", F.window("polled_at", "1 hour", "30 minutes"))
            .agg(
                F.expr("count_if(NOT is_late) AS polls"),
                F.expr(f"count_if(NOT is_late AND {FAILED}) AS failed"),
                F.expr("count_if(is_late) AS late"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.table.upsert(window_counts, batch_id),
            lambda: self.late_polls.append(batch_df.where(self.is_late), batch_id),
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "*", "try_divide(failed, polls) AS failure_rate"
        )


class OutageSessions(StreamJob):
    """Sessionizes failed polls into outages: ``min_failures`` or more, at most ``gap`` apart.

    The table stores every session, however short, with one row per endpoint, partitioned by end
    day. A new failure can only extend or merge sessions that end at most one gap before it, so a
    batch reads and overwrites only the partitions from that day onward.
    """

    SESSIONS = (
        "appname string, started_at timestamp, ended_at timestamp, endpoint_id string, "
        "failures bigint, network_errors bigint"
    )
    identity = POLL_DEDUP_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=60),
        min_failures: int = 3,
    ):
        super().__init__(spark, folder)
        self.gap, self.min_failures = gap, min_failures
        self.table = PeriodPartitionedTable(spark, folder, "outages", self.SESSIONS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failed_polls = stream_df.where(f"{FAILED} AND appname IS NOT NULL")
        return failed_polls.select(
            "poll_id", "appname", "endpoint_id", "polled_at", "status"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # All failures within one gap-sized time bucket belong to the same session.
        time_bucket = period_index("polled_at", self.gap).alias("stretch")
        failure_counts = batch_df.groupBy("appname", time_bucket, "endpoint_id").agg(
            F.expr("min(polled_at) AS started_at"),
            F.expr("max(polled_at) AS ended_at"),
            F.expr("count(*) AS failures"),
            F.expr("count_if(status IS NULL) AS network_errors"),
        )
        new_sessions, metrics = materialize_with_metrics(
            failure_counts, earliest="min(unix_micros(started_at))"
        )
        if metrics["earliest"] is None:
            return
        first_day = (metrics["earliest"] - to_micros(self.gap)) // to_micros(DAY)
        affected_days = {day for day in self.table.periods() if day >= first_day}
        existing_sessions = self.table.read(affected_days, before=batch_id).drop(
            "period"
        )
        partial_sessions = existing_sessions.withColumn(
            "stretch", period_index("started_at", self.gap)
        ).unionByName(new_sessions)
        sessions = self._merged(partial_sessions).withColumn(
            "period", period_index("ended_at", DAY)
        )
        sessions, metrics = materialize_with_metrics(
            sessions, days="collect_set(period)"
        )
        self.table.replace(
            sessions, sorted(affected_days.union(metrics["days"])), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("appname", "started_at", "ended_at")
            .agg(*_failure_count_aggregates(), F.expr("count(*) AS endpoints"))
            .where(F.col("failures") >= self.min_failures)
        )

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions, bucketed by start time, that are at most one gap apart."""
        app_window = Window.partitionBy("appname").orderBy("stretch")
        max_previous_end = F.max("ended_at").over(
            app_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("started_at") - F.unix_micros(max_previous_end)
        session_window = Window.partitionBy("appname", "session")
        session_bounds = (
            partial_sessions.groupBy("appname", "stretch")
            .agg(
                F.expr("min(started_at) AS started_at"),
                F.expr("max(ended_at) AS ended_at"),
            )
            .withColumn("opens", gap_micros > to_micros(self.gap))
            .withColumn("session", F.count_if("opens").over(app_window))
            .select(
                "appname",
                "stretch",
                F.min("started_at").over(session_window).alias("started_at"),
                F.max("ended_at").over(session_window).alias("ended_at"),
            )
        )
        return (
            skew_join(
                partial_sessions.drop("started_at", "ended_at"),
                session_bounds,
                ["appname", "stretch"],
                "inner",
            )
            .groupBy("appname", "started_at", "ended_at", "endpoint_id")
            .agg(*_failure_count_aggregates())
        )


def _failure_count_aggregates() -> list[Column]:
    return [
        F.expr("sum(failures) AS failures"),
        F.expr("sum(network_errors) AS network_errors"),
    ]
