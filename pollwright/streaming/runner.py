"""Streaming query runners: a periodic tick stream and micro-batch handling shared by all jobs."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pollwright.concurrency import run_concurrently
from pollwright.errors import ConfigurationError
from pollwright.functions.clock import from_millis, to_millis
from pollwright.streaming.deliveries import DedupStateStore, DedupKey
from pollwright.workspace import glob_paths, create_marker_file, temporary_tables


def get_stream_id(spark: SparkSession) -> str:
    """Return the query ID from within a batch. The ID is checkpointed and survives restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def start_tick_stream(
    spark: SparkSession,
    checkpoint_path: str,
    handler: Callable[[datetime], None],
    interval: timedelta,
    first_tick: datetime | None = None,
    keep_running: bool = True,
) -> StreamingQuery:
    """Call ``handler`` with each tick's timestamp, or only once if ``keep_running`` is false.

    Ticks follow the wall clock, or are exactly ``interval`` apart starting at a given
    ``first_tick``. Timestamps are checkpointed, so a failed tick is retried with the same one.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        [(tick_millis,)] = batch_df.collect()
        with temporary_tables(spark):
            handler(from_millis(tick_millis))

    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1,
        numPartitions=1,
        startTimestamp=to_millis(first_tick) if first_tick else 0,
        advanceMillisPerBatch=to_millis(interval),
    )
    timestamp_sql = "timestamp" if first_tick else "current_timestamp()"
    writer = (
        rate_reader.load()
        .selectExpr(f"unix_millis({timestamp_sql})")
        .writeStream.foreachBatch(process_batch)
    )
    # Unlike availableNow, "once" does not emit a new tick after replaying a failed one.
    trigger = _processing_time_trigger(interval) if keep_running else {"once": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def start_batch_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, int], None],
    interval: timedelta | None = None,
    dedup_key: DedupKey | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch of ``stream_df`` and its batch ID.

    With an ``interval`` the query keeps running; without one it processes the available data and
    stops. With a ``dedup_key``, rows are deduplicated within and across batches. A failed batch is
    replayed with the same ID, so ``handler`` must be idempotent.
    """

    def deduplicate_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        dedup_state = DedupStateStore(checkpoint_path, dedup_key)
        new_rows = dedup_state.unseen(batch_df, batch_id)
        run_concurrently(
            batch_df.sparkSession,
            lambda: handler(new_rows, batch_id),
            lambda: dedup_state.note(new_rows, batch_id),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark may disable AQE for a stream, but each batch needs it to split skewed partitions.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        with temporary_tables(batch_df.sparkSession):
            (deduplicate_and_handle if dedup_key else handler)(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if interval is None
        else _processing_time_trigger(interval)
    )
    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def _processing_time_trigger(interval: timedelta) -> dict[str, str]:
    return {"processingTime": f"{to_millis(interval)} milliseconds"}


class StreamJob:
    """Base class for streaming jobs that write their tables and checkpoint under ``folder``.

    Jobs that would double-count duplicate rows set ``identity`` to their deduplication key.
    """

    identity: DedupKey | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's filters and projections, which are pushed down to the scan."""
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Read the job's current output."""
        raise NotImplementedError

    def start(
        self, stream_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job; without an ``interval``, process the available data and stop."""
        prepared_df = self.prepare(stream_df)
        checkpoint_path = f"{self.folder}/checkpoint"
        return start_batch_stream(
            prepared_df, checkpoint_path, self._store_as_owner, interval, self.identity
        )

    def _store_as_owner(self, batch_df: DataFrame, batch_id: int) -> None:
        """Refuse tables of another checkpoint, which would take these batches for replays."""
        marker_name = f"_STREAM-{get_stream_id(self.spark)}"
        owner_markers = glob_paths(self.spark, f"{self.folder}/_STREAM-*")
        if not owner_markers:
            create_marker_file(self.spark, f"{self.folder}/{marker_name}")
        elif not owner_markers[0].endswith(marker_name):
            raise ConfigurationError(
                f"the tables in {self.folder} belong to another checkpoint"
            )
        self.store(batch_df, batch_id)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
