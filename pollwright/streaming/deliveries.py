"""Stream deduplication that emits each row once, however often or late it arrives.

Late rows must not be dropped, so Spark's streaming ``dropDuplicates`` would keep every key in
state indefinitely. It also shuffles all duplicates of a row to one task. This module reduces
duplicates before the shuffle and tracks keys in a table, reading only a small part per batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.functions.clock import DAY, period_index
from pollwright.sources.stores import BATCH_COLUMN, FolderStore
from pollwright.workspace import materialize

_DAY_COLUMN = "day_number"


class DedupKey(NamedTuple):
    """The ``keys`` that identify duplicates, and an optional ``timestamp`` they must also share."""

    keys: Sequence[str]
    timestamp: str | None = None


POLL_DEDUP_KEY = DedupKey(["poll_id"], "polled_at")
FEED_LINE_DEDUP_KEY = DedupKey(["line_id"], "received_at")


class DedupStateStore:
    """Tracks the keys a stream has emitted, partitioned by the day of each row's timestamp."""

    def __init__(self, folder: str, dedup_key: DedupKey):
        self._store = FolderStore(folder, "deliveries", partition_by=[_DAY_COLUMN])
        self._keys = list(dedup_key.keys)
        day = (
            period_index(dedup_key.timestamp, DAY)
            if dedup_key.timestamp
            else F.lit(None)
        )
        self._day = F.coalesce(day, F.lit(0))

    def unseen(self, rows: DataFrame, batch: int) -> DataFrame:
        """Deduplicate ``rows``, drop keys recorded before ``batch`` and materialize the result."""
        deduped_df = rows.dropDuplicates(self._keys)
        if batch == 0:
            return materialize(deduped_df)
        seen_df = self._noted_near(rows).where(F.col(BATCH_COLUMN) < batch)
        join_condition = [
            deduped_df[key].eqNullSafe(seen_df[key]) for key in self._keys
        ]
        return materialize(deduped_df.join(seen_df, join_condition, "left_anti"))

    def note(self, rows: DataFrame, batch: int) -> None:
        """Record a batch's keys as seen. This operation is idempotent."""
        self._store.append(
            rows.select(*self._keys, self._day.alias(_DAY_COLUMN)), batch
        )

    def _noted_near(self, rows: DataFrame) -> DataFrame:
        """Read the recorded keys, pruned to the day partitions and key range of ``rows``."""
        key = F.col(self._keys[0])
        low, high, days = rows.agg(
            F.min(key), F.max(key), F.collect_set(self._day)
        ).first()
        schema = f"{rows.select(self._keys).schema.toNullable().toDDL()}, {BATCH_COLUMN} bigint"
        seen_df = self._store.read_partitions(rows.sparkSession, schema, days)
        return seen_df.where(key.between(low, high) | key.isNull())
