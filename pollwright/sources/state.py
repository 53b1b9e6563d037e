"""State backends that persist each endpoint's last run time and cursor between ticks."""

from datetime import datetime
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from pollwright.errors import ConfigurationError
from pollwright.functions.clock import to_millis
from pollwright.schemas import POLL_STATE
from pollwright.sources.stores import DocumentStore, FolderStore, Store, open_store
from pollwright.sources.versioned import KEPT_VERSIONS, SnapshotTable
from pollwright.workspace import FolderRetention


class PollState(Protocol):
    """Storage interface for the ``poll_state`` table."""

    def before(self, spark: SparkSession, tick: datetime) -> DataFrame:
        """Read the state at the start of a tick."""

    def save(self, state: DataFrame, tick: datetime) -> None:
        """Save the state after a tick. The ``advanced`` column flags the rows that changed."""


class FolderState:
    """State stored as one snapshot per tick, seeded from ``initial``.

    A tick reads the latest snapshot before its own timestamp, so a replay selects the same
    endpoints and never advances a cursor twice. A running job retains only its last few snapshots.
    """

    def __init__(self, store: FolderStore, initial: Store | None = None):
        self._store, self._initial = store, initial
        self._written = FolderRetention(KEPT_VERSIONS)

    def before(self, spark: SparkSession, tick: datetime) -> DataFrame:
        """Read the state at the start of a tick."""
        snapshots = self._snapshots(spark, POLL_STATE)
        version = snapshots.newest(before=to_millis(tick))
        if self._initial and not version:
            return self._initial.read(spark, POLL_STATE)
        return snapshots.read(version)

    def save(self, state: DataFrame, tick: datetime) -> None:
        """Write a full state snapshot for a tick, unless one already exists."""
        spark = state.sparkSession
        version = to_millis(tick)
        snapshots = self._snapshots(spark, POLL_STATE)
        if snapshots.newest(before=version + 1) != [version]:
            snapshots.write(state, version)
            self._written.add(spark, snapshots.folder(version))

    def newest(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Read the latest snapshot, including any ``extra_columns`` given as DDL."""
        return self._snapshots(spark, ", ".join([POLL_STATE, *extra_columns])).read()

    def _snapshots(self, spark: SparkSession, schema: str) -> SnapshotTable:
        return SnapshotTable(spark, self._store.address, self._store.table, schema)


class DocumentState:
    """Run time and cursor stored as document fields, optionally on the endpoint documents.

    The store keeps no history, so a tick replayed after a save continues from the saved state.
    """

    def __init__(self, store: DocumentStore):
        self._store = store

    def before(self, spark: SparkSession, tick: datetime) -> DataFrame:
        """Read the state at the start of a tick."""
        return self._store.read(spark, POLL_STATE)

    def save(self, state: DataFrame, tick: datetime) -> None:
        """Upsert the run time and cursor of the rows flagged as ``advanced``."""
        updates_df = state.where("advanced").select("id", "execute_time", "sync_value")
        self._store.write(updates_df, "append")


def open_state(initial: dict | None = None, **location: Any) -> PollState:
    """Return the state backend for a store location."""
    store = open_store(**location)
    if isinstance(store, FolderStore):
        return FolderState(store, open_store(**initial) if initial else None)
    if isinstance(store, DocumentStore) and not initial:
        return DocumentState(DocumentStore(**{**location, "key": "id"}))
    raise ConfigurationError(
        "state lives in a folder, or without 'initial' in a document store"
    )
