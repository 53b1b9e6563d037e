"""Compact the response archive's many small batches into a table partitioned by day."""

import logging
import uuid
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.functions.clock import to_micros, to_utc_date
from pollwright.schemas import POLLS
from pollwright.sources.stores import BATCH_COLUMN, FolderStore
from pollwright.sources.versioned import SnapshotTable
from pollwright.workspace import list_completed_folders

log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """Row counts from a compaction, and the folders it made obsolete."""

    read: int
    repeated: int
    expired: int
    kept: int
    replaced: list[str]


class PollArchive:
    """Poll batches appended to ``batch_store``, and their compacted table under ``folder``.

    Compaction writes a new table, then commits it by writing a manifest of the batches it covers.
    Even if a job is interrupted, ``read`` finds every poll in either a batch or the table.
    """

    def __init__(self, spark: SparkSession, batch_store: FolderStore, folder: str):
        self._spark = spark
        self._pieces = batch_store
        self._folder = folder
        self._notes = SnapshotTable(
            spark, folder, "compactions", "name string, pieces array<string>"
        )

    def read(self) -> DataFrame:
        """Read the compacted table and any uncompacted batches, with a ``poll_day`` column."""
        return self._rows(*self._parts(self._complete_pieces()))

    def compact(self, now: datetime, retention: timedelta) -> CompactionResult:
        """Rewrite the archive, deduplicating polls and dropping those older than ``retention``.

        No files are deleted. Once this returns, the ``replaced`` folders' owner may delete them.
        """
        batch_paths = self._complete_pieces()
        table_paths, new_batch_paths = self._parts(batch_paths)
        polls = self._rows(table_paths, new_batch_paths)
        is_retained = F.col("polled_at") >= F.timestamp_micros(
            F.lit(to_micros(now - retention))
        )
        table_name = f"polls-{uuid.uuid4().hex}"
        output_store = FolderStore(self._folder, table_name, partition_by=["poll_day"])
        output_store.write(
            polls.where(is_retained).dropDuplicates(["poll_id"]), "ErrorIfExists"
        )

        poll_counts = polls.groupBy("poll_id", is_retained.alias("is_kept")).count()
        totals = poll_counts.selectExpr(
            "nvl(sum(count), 0)", "count(*)", "count_if(is_kept)"
        )
        num_read, num_distinct, num_retained = totals.first()
        manifest = table_name, [path.rpartition("/")[2] for path in batch_paths]
        self._notes.add(
            self._spark.createDataFrame([manifest], self._notes.schema).coalesce(1)
        )
        counts = (
            num_read,
            num_read - num_distinct,
            num_distinct - num_retained,
            num_retained,
        )
        log.info("compaction read %d rows: %d repeated, %d expired, %d kept", *counts)
        return CompactionResult(*counts, replaced=[*table_paths, *new_batch_paths])

    def _complete_pieces(self) -> list[str]:
        return list_completed_folders(
            self._spark, f"{self._pieces.path}/{BATCH_COLUMN}=*"
        )

    def _parts(self, batch_paths: list[str]) -> tuple[list[str], list[str]]:
        manifest = self._notes.read().first()
        if manifest is None:
            return [], batch_paths
        compacted = set(manifest.pieces)
        new_batch_paths = [
            path for path in batch_paths if path.rpartition("/")[2] not in compacted
        ]
        return [f"{self._folder}/{manifest.name}"], new_batch_paths

    def _rows(self, table_paths: list[str], batch_paths: list[str]) -> DataFrame:
        compacted = self._spark.read.schema(f"{POLLS}, poll_day date").parquet(
            *table_paths
        )
        appended = self._spark.read.schema(POLLS).parquet(*batch_paths)
        return compacted.unionByName(
            appended.withColumn("poll_day", to_utc_date("polled_at"))
        )
