"""Paginate through each source's cursor until it is caught up or a page fails."""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.functions.endpoint_fields import ENABLED, IS_ROOT
from pollwright.operators.cursors import (
    CURSOR_TYPE,
    STORED_CURSOR,
    explode_cursor_plans,
    with_cursor_plan,
)
from pollwright.operators.keyed import skew_join
from pollwright.operators.numbering import CHUNK_SIZE
from pollwright.operators.requests import FAILED, with_method
from pollwright.operators.scheduling import with_state
from pollwright.sources.stores import BATCH_COLUMN, FolderStore
from pollwright.sources.transports import Transport
from pollwright.sources.versioned import KeyedTable
from pollwright.workspace import materialize

PAGES_SCHEMA = (
    "doc_id bigint, id string, page_no bigint, cursor string, url string, body string"
)
PROGRESS_SCHEMA = (
    "doc_id bigint, id string, pages bigint, body_bytes bigint, last_cursor string, "
    "stop_reason string"
)


class CatchUp:
    """A resumable backfill that stores fetched pages and cursor checkpoints in ``folder``.

    A cursor's URLs are known in advance, so each batch passes several pages to the transport,
    which stops requesting them after the first failure. The first batch covers ``lookahead`` pages
    and each later one ``growth`` times as many, up to ``CHUNK_SIZE``. Progress is checkpointed
    after every batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lookahead: int = 16, growth: int = 8
    ):
        if min(lookahead, growth) < 1:
            raise ValueError("lookahead and growth must be at least 1")
        self._spark = spark
        self._lookahead = lookahead
        self._growth = growth
        self._pages = FolderStore(folder, "pages")
        self._progress = KeyedTable(
            spark, f"{folder}/cursors", PROGRESS_SCHEMA, ["doc_id"]
        )

    def pages(self) -> DataFrame:
        """Read the pages fetched so far."""
        return self._pages.read(self._spark, PAGES_SCHEMA)

    def run(
        self,
        endpoints: DataFrame,
        state: DataFrame,
        transport: Transport,
        now: datetime,
    ) -> DataFrame:
        """Backfill every enabled root endpoint that has a cursor and return its progress.

        Each row resumes from its checkpoint in this folder, or starts from its cursor in
        ``state`` if it has none.
        """
        roots = endpoints.where(
            f"{ENABLED} AND {IS_ROOT} AND {CURSOR_TYPE} IS NOT NULL"
        )
        paginated = with_state(with_method(roots), state).select(
            "doc_id", "id", *transport.columns, "sync_value"
        )
        active = self._resumed(paginated)
        last_batch_id = self._progress.last_batch()
        lookahead = self._lookahead
        reusable_transport = transport.narrowed(
            with_method(roots), unfilled=True
        ).reusable()
        for batch_id in count(0 if last_batch_id is None else last_batch_id + 1):
            plans = materialize(with_cursor_plan(active, now))
            self._progress.upsert(
                self._follow(plans, reusable_transport, lookahead, batch_id), batch_id
            )
            active = self._resumed(plans.select(paginated.columns)).where(
                "stop_reason IS NULL"
            )
            if active.isEmpty():
                return self._progress.read()
            lookahead = min(lookahead * self._growth, CHUNK_SIZE)

    def _resumed(self, paginated: DataFrame) -> DataFrame:
        """Restore each row's cursor and counters from its checkpoint."""
        return (
            paginated.join(self._progress.read().drop("id"), "doc_id", "left")
            .withColumn("sync_value", F.coalesce("last_cursor", "sync_value"))
            .fillna(0, ["pages", "body_bytes"])
        )

    def _follow(
        self, plans: DataFrame, transport: Transport, lookahead: int, batch_id: int
    ) -> DataFrame:
        """Fetch and store the next pages of ``plans`` and return the updated progress."""
        responses = materialize(
            transport.answer_in_turn(
                explode_cursor_plans(plans, lookahead), "doc_id", "step_no"
            )
            .withColumns(
                {"page_no": F.expr("pages + step_no"), "cursor": F.col("next_cursor")}
            )
            .select("doc_id", "id", "page_no", "cursor", "url", "status", "body")
        )
        failures = (
            responses.where(FAILED)
            .groupBy("doc_id")
            .agg(F.expr("min(page_no) AS failed_at"))
        )
        valid_pages = skew_join(responses, failures, ["doc_id"], "left").where(
            "failed_at IS NULL OR page_no < failed_at"
        )
        # A batch interrupted before its checkpoint is rerun, so overwrite its pages for idempotency.
        batch_store = FolderStore(self._pages.path, f"{BATCH_COLUMN}={batch_id}")
        batch_store.write(valid_pages.drop("status", "failed_at"), "overwrite")
        batch_stats = (
            batch_store.read(self._spark, PAGES_SCHEMA)
            .groupBy("doc_id")
            .agg(
                F.expr("count(*) AS new_pages"),
                F.expr("sum(octet_length(body)) AS new_bytes"),
                F.expr("max_by(cursor, page_no) AS new_cursor"),
            )
        )
        return (
            plans.join(batch_stats, "doc_id", "left")
            .fillna(0, ["new_pages", "new_bytes"])
            .selectExpr(
                "doc_id",
                "id",
                "pages + new_pages AS pages",
                "body_bytes + new_bytes AS body_bytes",
                f"coalesce(new_cursor, {STORED_CURSOR}) AS last_cursor",
                f"""CASE WHEN new_pages = course.moves THEN course.ending
                         WHEN new_pages < {lookahead} THEN 'failed' END AS stop_reason""",
            )
        )
