"""Node-level streaming jobs whose results must account for late-arriving polls.

Both jobs append the few values they need from each poll to a log partitioned by day. Each batch
then recomputes only the affected time ranges, from the corresponding part of the log.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwright.functions.clock import (
    HOUR,
    from_millis,
    to_millis,
    period_index,
    to_utc_date,
)
from pollwright.functions.json_text import whole_number
from pollwright.monitoring.readings import (
    NODE_KEYS,
    filter_polls,
    extract_health_polls,
    extract_node_series,
    extract_node_readings,
    successful_poll_condition,
)
from pollwright.operators.keyed import skew_join
from pollwright.operators.series import Series, aggregate_in_time_range
from pollwright.schemas import POLL_ORDER
from pollwright.sources.stores import FolderStore
from pollwright.sources.versioned import KeyedTable, PeriodPartitionedTable
from pollwright.streaming.runner import StreamJob
from pollwright.workspace import materialize, materialize_with_metrics


class _HourPartitionedLog:
    """An append-only log whose rows can be read back by the hour of their ``polled_at``."""

    def __init__(self, folder: str, table: str):
        self._store = FolderStore(
            folder, table, partition_by=["poll_day"], rebalance=False
        )

    def extend(
        self, batch_df: DataFrame, batch_id: int, margin: int = 0
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch; return it and all stored rows within ``margin`` hours of its hours."""
        bucketed_rows = batch_df.withColumns(
            {
                "hour": period_index("polled_at", HOUR),
                "poll_day": to_utc_date("polled_at"),
            }
        )
        new_rows, metrics = materialize_with_metrics(
            bucketed_rows, hours="collect_set(hour)"
        )
        self._store.append(new_rows, batch_id)
        hours = {
            hour + offset
            for hour in metrics["hours"]
            for offset in range(-margin, margin + 1)
        }
        days = {from_millis(hour * to_millis(HOUR)).date() for hour in hours}
        stored_rows = self._store.read_partitions(
            batch_df.sparkSession, new_rows.schema, days
        )
        return new_rows, stored_rows.where(F.col("hour").isin(hours))


class CounterTotals(StreamJob):
    """Totals each node's refused bulk requests across restarts, allowing out-of-order polls.

    Points are aggregated per node and hour. Hours roll up into days, days into 32-day spans and
    spans into the totals, so a batch reads only a few summaries at each granularity.
    """

    TOTALS = "points bigint, refused bigint, restarts bigint, latest_value bigint, latest_at timestamp"
    # Maps each rollup granularity to its number of slots per period of the next level.
    SIZES = {"hours": 24, "days": 32, "spans": 2**40}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        node_key_schema = "endpoint_id string, ip string"
        summary_schema = (
            f"{node_key_schema}, slot bigint, first_value bigint, {self.TOTALS}"
        )
        self.points = _HourPartitionedLog(folder, "points")
        self.summaries = {
            granularity: PeriodPartitionedTable(
                spark, folder, granularity, summary_schema
            )
            for granularity in self.SIZES
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pool_polls = stream_df.where(successful_poll_condition("pools"))
        return pool_polls.select(*POLL_ORDER, "endpoint_id", "url", "status", "body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        points = extract_node_series(
            batch_df, "pools", {"value": "bulk.refused"}, whole_number
        )
        new_points, stored_points = self.points.extend(
            points.where("value IS NOT NULL"), batch_id
        )
        keys = [*NODE_KEYS, "hour"]
        affected_points = skew_join(
            stored_points, new_points.select(keys).distinct(), keys, "left_semi"
        ).distinct()
        points_with_previous = (
            Series(keys, POLL_ORDER)
            .with_previous(affected_points, "value")
            .selectExpr("*", "previous.value AS value_before")
        )
        hourly_summaries = points_with_previous.groupBy(keys).agg(
            F.expr("min_by(value, struct(polled_at, poll_id)) AS first_value"),
            F.expr("count(*) AS points"),
            F.expr(f"sum({_counter_increase_sql('value')}) AS refused"),
            F.expr("count_if(value < value_before) AS restarts"),
            F.expr("max_by(value, struct(polled_at, poll_id)) AS latest_value"),
            F.expr("max(polled_at) AS latest_at"),
        )
        updates = hourly_summaries.withColumnRenamed("hour", "slot")
        periods = [row.hour for row in new_points.select("hour").distinct().collect()]
        for granularity, table in self.summaries.items():
            slots_per_period = self.SIZES[granularity]
            periods = sorted({slot // slots_per_period for slot in periods})
            updates = materialize(
                updates.withColumn("period", F.floor(F.col("slot") / slots_per_period))
            )
            unchanged_rows = table.read(periods, before=batch_id).join(
                updates, [*NODE_KEYS, "slot"], "left_anti"
            )
            table.replace(unchanged_rows.unionByName(updates), periods, batch_id)
            updates = _roll_up_summaries(
                table.read(periods), "period"
            ).withColumnRenamed("period", "slot")

    def result(self) -> DataFrame:
        return _roll_up_summaries(self.summaries["spans"].read()).drop("first_value")


def _counter_increase_sql(column: str) -> str:
    """Build SQL for a counter's increase over ``value_before``, or its full value after a reset."""
    return (
        f"coalesce(if({column} < value_before, {column}, {column} - value_before), 0)"
    )


def _roll_up_summaries(summaries: DataFrame, *group_keys: str) -> DataFrame:
    previous_value = F.lag("latest_value").over(
        Window.partitionBy(*NODE_KEYS, *group_keys).orderBy("slot")
    )
    return (
        summaries.withColumn("value_before", previous_value)
        .groupBy(*NODE_KEYS, *group_keys)
        .agg(
            F.expr("min_by(first_value, slot) AS first_value"),
            F.expr("sum(points) AS points"),
            F.expr(f"sum(refused + {_counter_increase_sql('first_value')}) AS refused"),
            F.expr("sum(restarts) + count_if(first_value < value_before) AS restarts"),
            F.expr("max_by(latest_value, slot) AS latest_value"),
            F.expr("max(latest_at) AS latest_at"),
        )
    )


class UnhealthyNodes(StreamJob):
    """Finds the node with the highest heap usage around each yellow or red health poll.

    Readings within ``tolerance`` of the poll are matched, and either side may arrive first. A
    poll's reading count never decreases, so the upsert keeps the result with more readings.
    """

    SCHEMA = (
        "poll_id bigint, appname string, health string, readings bigint, worst_heap double, "
        "worst_ip string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(seconds=30),
    ):
        super().__init__(spark, folder)
        self.reach = tolerance
        self.timeline = _HourPartitionedLog(folder, "timeline")
        self.table = KeyedTable(
            spark, f"{folder}/matches", self.SCHEMA, ["poll_id"], ["readings"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        relevant_polls = stream_df.where(
            f"{successful_poll_condition('health', 'nodes')} AND appname IS NOT NULL"
        )
        return relevant_polls.select(*POLL_ORDER, "appname", "url", "status", "body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A new poll affects health polls within the tolerance, whose matches can be twice as far.
        bucket_width = 2 * self.reach
        new_events, stored_events = self.timeline.extend(
            _build_event_timeline(batch_df), batch_id, margin=-(-bucket_width // HOUR)
        )
        time_bucket = period_index("polled_at", bucket_width)
        affected_buckets = new_events.select(
            "appname",
            F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("block"),
        )
        candidate_events = skew_join(
            stored_events.withColumn("block", time_bucket),
            affected_buckets.distinct(),
            ["appname", "block"],
            "left_semi",
        )
        health_polls = aggregate_in_time_range(
            candidate_events.distinct(),
            ["appname"],
            "polled_at",
            self.reach,
            F.col("health").isNotNull(),
            {"readings": F.sum, "worst": F.min},
        )
        matched_polls = health_polls.where("readings IS NOT NULL")
        self.table.upsert(
            matched_polls.selectExpr(
                "*", "-worst.room AS worst_heap", "worst.ip AS worst_ip"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _build_event_timeline(polls: DataFrame) -> DataFrame:
    """Return a row per non-green health poll, and per nodes poll with its highest heap usage."""
    heap_summaries = (
        extract_node_readings(
            filter_polls(polls, successful_poll_condition("nodes"), "appname"),
            {"heap": "heap.pct"},
        )
        .where("heap IS NOT NULL")
        .groupBy(*POLL_ORDER, "appname")
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("min(struct(-heap AS room, ip)) AS worst"),
        )
    )
    unhealthy_polls = extract_health_polls(polls, "appname").where("health <> 'green'")
    return unhealthy_polls.unionByName(heap_summaries, allowMissingColumns=True)
