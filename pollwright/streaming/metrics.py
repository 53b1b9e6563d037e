"""Streaming jobs that extract and store metrics from incoming polls."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import estimate_parse_tasks
from pollwright.functions.clock import to_utc_date
from pollwright.functions.evaluation import once
from pollwright.functions.json_text import NUMBER, is_json
from pollwright.monitoring.readings import (
    NODE_KINDS,
    successful_poll_condition,
    readings,
)
from pollwright.operators.archive import get_latest_metric_values
from pollwright.operators.requests import SUCCEEDED
from pollwright.schemas import POLL_ORDER
from pollwright.sources.stores import FolderStore
from pollwright.sources.versioned import KeyedTable
from pollwright.streaming.deliveries import POLL_DEDUP_KEY
from pollwright.streaming.runner import StreamJob


class NodeReadings(StreamJob):
    """Appends each numeric field of each reading exactly once to a table partitioned by day.

    Successful polls with a malformed JSON body are written to ``quarantine``.
    """

    SCHEMA = (
        "poll_id bigint, endpoint_id string, polled_at timestamp, ip string, metric string, "
        "value double"
    )
    identity = POLL_DEDUP_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = FolderStore(
            folder, "readings", partition_by=["poll_day"], rebalance=False
        )
        self.quarantine = FolderStore(folder, "quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.where(SUCCEEDED)
            .select(*POLL_ORDER, "endpoint_id", "url", "status", "body")
            .withColumn("is_whole", once(is_json(F.col("body"))))
            .where(f"NOT is_whole OR {successful_poll_condition(*NODE_KINDS)}")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        poll_columns = ["poll_id", "endpoint_id", "polled_at"]
        # Each task sorts all its values by day, so range-partition to limit its polls and days.
        valid_polls = batch_df.where("is_whole").repartitionByRange(
            estimate_parse_tasks(batch_df), *POLL_ORDER
        )
        metric_values = (
            readings(valid_polls, None, has_copies=False)
            .select(*poll_columns, "reading.ip", "reading")
            .selectExpr(*poll_columns, "ip", "explode(reading) AS (metric, value)")
            .where((F.col("metric") != "ip") & F.col("value").rlike(NUMBER))
            .withColumns(
                {
                    "value": F.col("value").cast("double"),
                    "poll_day": to_utc_date("polled_at"),
                }
            )
        )
        self.table.append(metric_values, batch_id)
        self.quarantine.append(
            batch_df.where("NOT is_whole").drop("is_whole"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read_partitions(self.spark, self.SCHEMA)


class LatestMetrics(StreamJob):
    """Upserts each configured metric's latest value; ``read_endpoints`` is called per batch."""

    SCHEMA = "endpoint_id string, name string, value string, poll_id bigint, polled_at timestamp"
    KEYS = ("endpoint_id", "name")

    def __init__(
        self, spark: SparkSession, folder: str, read_endpoints: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.read_endpoints = read_endpoints
        self.table = KeyedTable(
            spark, f"{folder}/latest", self.SCHEMA, self.KEYS, POLL_ORDER
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(SUCCEEDED).select(
            *POLL_ORDER, "endpoint_id", "status", "body"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            get_latest_metric_values(batch_df, self.read_endpoints()), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
