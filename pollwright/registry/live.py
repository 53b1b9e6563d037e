"""The endpoint store that a poller reads on each tick, and the edit stream that updates it."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.errors import ConfigurationError
from pollwright.functions.clock import to_millis
from pollwright.operators.keyed import get_current_endpoints, latest
from pollwright.registry.edits import EDIT_ORDER, rejected_edits, valid_edits
from pollwright.schemas import ENDPOINT_FIELDS, ENDPOINTS
from pollwright.sources.stores import DocumentStore, FolderStore, open_store
from pollwright.sources.versioned import FolderDocumentStore, KeyedTable
from pollwright.streaming.deliveries import DedupKey
from pollwright.streaming.runner import StreamJob
from pollwright.workspace import materialize

# Each document stores its current state, the tick that wrote it and the state before that tick.
_DOCUMENT_SCHEMA = f"""{ENDPOINTS}, execute_time bigint, sync_value string,
    last_tick bigint, earlier_time bigint, earlier_value string"""


class LiveStore:
    """Stores one document per id, with its poll state, in a document store or a folder.

    Acts as both the endpoint source and the state store for a poller. A replayed tick reads the
    state from before its first attempt, so it never advances a cursor twice.
    """

    def __init__(self, **store_options: Any):
        store = open_store(**store_options)
        if isinstance(store, DocumentStore):
            self._documents = DocumentStore(**{**store_options, "key": "id"})
        elif isinstance(store, FolderStore):
            self._documents = FolderDocumentStore(store.path, _DOCUMENT_SCHEMA, "id")
        else:
            raise ConfigurationError("endpoints live in a document store or a folder")

    def load(self, endpoints: DataFrame, state: DataFrame) -> None:
        """Write the current row for each id, joined with its poll state."""
        self._documents.replace(
            get_current_endpoints(endpoints).join(state, "id", "left")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents with their state."""
        return self._documents.read(spark, _DOCUMENT_SCHEMA)

    def endpoints(self, spark: SparkSession) -> DataFrame:
        """Read the documents using the ``endpoints`` table schema."""
        return self._documents.read(spark, ENDPOINTS)

    def before(self, spark: SparkSession, tick: datetime) -> DataFrame:
        """Read the poll state as of the start of ``tick``."""
        is_replay = f"last_tick = {to_millis(tick)}"
        return self.read(spark).selectExpr(
            "id",
            f"if({is_replay}, earlier_time, execute_time) AS execute_time",
            f"if({is_replay}, earlier_value, sync_value) AS sync_value",
        )

    def save(self, state: DataFrame, tick: datetime) -> None:
        """Update the documents whose state advanced during ``tick``."""
        previous = self.before(state.sparkSession, tick).toDF(
            "id", "earlier_time", "earlier_value"
        )
        updates = state.where("advanced").selectExpr(
            "id", "execute_time", "sync_value", f"{to_millis(tick)}L AS last_tick"
        )
        self._documents.update(materialize(updates.join(previous, "id")))

    def apply(self, edits: DataFrame) -> None:
        """Apply validated edits (at most one per id). Saving a document resets its poll state."""
        form_exprs = (
            "int(form.schedule) AS schedule" if name == "schedule" else f"form.{name}"
            for name in ENDPOINT_FIELDS
        )
        upserts = edits.where("op = 'save'").selectExpr(
            "xxhash64(id) AS doc_id", "id", *form_exprs
        )
        self._documents.replace(upserts)
        self._documents.delete(edits.where("op = 'delete'").select("id"))


class EditStream(StreamJob):
    """Applies edits to a live store, keeping the latest per id regardless of arrival order."""

    DECIDED = "id string, edited_at timestamp, edit_id bigint, op string"
    identity = DedupKey(["edit_id"], "edited_at")

    def __init__(self, spark: SparkSession, folder: str, target: LiveStore):
        super().__init__(spark, folder)
        self.target = target
        self.decided = KeyedTable(spark, f"{folder}/decided", self.DECIDED, ["id"])
        self.quarantine = FolderStore(folder, "rejected_edits")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(rejected_edits(batch_df), batch_id)
        # Skip a replayed batch: saving a document again would erase poll state written since.
        if self.decided.last_batch() == batch_id:
            return
        applied_edits = self.decided.read(matching=batch_df.select("id"))
        newer_edits = materialize(
            latest(valid_edits(batch_df), ["id"], EDIT_ORDER)
            .join(
                applied_edits.select("id", F.struct(*EDIT_ORDER).alias("known")),
                "id",
                "left",
            )
            .where(F.isnull("known") | (F.struct(*EDIT_ORDER) > F.col("known")))
        )
        self.target.apply(newer_edits)
        self.decided.upsert(newer_edits, batch_id)

    def result(self) -> DataFrame:
        """Return the latest applied edit for each edited id."""
        return self.decided.read()
