"""Streaming jobs that consume the feed of mixed JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import repartition_small_input
from pollwright.functions.evaluation import once
from pollwright.functions.json_text import parse_compact_date, number, whole_number
from pollwright.functions.json_typed import parse_json, string_struct_ddl
from pollwright.operators.keyed import latest
from pollwright.schemas import FEED_LINES
from pollwright.sources.stores import FolderStore
from pollwright.sources.versioned import KeyedTable
from pollwright.streaming.deliveries import FEED_LINE_DEDUP_KEY
from pollwright.streaming.runner import StreamJob


def _with_parsed_record(lines: DataFrame, *fields: str) -> DataFrame:
    record = once(parse_json("line", string_struct_ddl(["output", "pday", *fields])))
    return lines.withColumn("record", record).withColumn(
        "pday", parse_compact_date(F.col("record.pday"))
    )


class RecordRouter(StreamJob):
    """Deduplicates lines and routes each to its dataset and day partition, or to quarantine."""

    identity = FEED_LINE_DEDUP_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = FolderStore(folder, "records", partition_by=["output", "pday"])
        self.quarantine = FolderStore(folder, "quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_parsed_record(stream_df).selectExpr(
            *stream_df.columns,
            "record.output",
            "pday",
            """CASE WHEN record IS NULL THEN 'not_object'
                    WHEN coalesce(record.output, '') = '' THEN 'no_output'
                    WHEN pday IS NULL THEN 'bad_day' END AS reason""",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(batch_df.where("reason IS NULL").drop("reason"), batch_id)
        self.quarantine.append(
            batch_df.where("reason IS NOT NULL").drop("output", "pday"), batch_id
        )

    def result(self) -> DataFrame:
        """Count the lines written per route, dataset and day."""
        valid_lines = self.records.read_partitions(
            self.spark, f"{FEED_LINES}, output string, pday date"
        )
        quarantined_lines = self.quarantine.read_partitions(
            self.spark, f"{FEED_LINES}, reason string"
        )
        return (
            valid_lines.unionByName(quarantined_lines, allowMissingColumns=True)
            .groupBy(F.expr("coalesce(reason, 'stored') AS route"), "output", "pday")
            .agg(
                F.expr("count(*) AS line_count"),
                F.expr("max(received_at) AS last_received"),
            )
        )


class ScoreTable(StreamJob):
    """Upserts each video's latest score snapshot by day, breaking ties by last arrival."""

    SCHEMA = "video_id string, pday date, line_id bigint, score double, votes bigint"
    ORDER = ("pday", "line_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/scores", self.SCHEMA, ["video_id"], self.ORDER
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshots = (
            _with_parsed_record(
                repartition_small_input(batch_df), "video_id", "score", "votes"
            )
            .where("record.output = 'scores'")
            .select(
                "record.video_id",
                *self.ORDER,
                number(F.col("record.score")).alias("score"),
                whole_number(F.col("record.votes")).alias("votes"),
            )
            .dropna(subset=["video_id", "pday", "score"])
        )
        self.table.upsert(latest(snapshots, ["video_id"], self.ORDER), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
