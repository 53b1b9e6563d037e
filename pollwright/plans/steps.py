"""Pipeline steps available to job definitions.

A step's constructor validates its parameters without reading any data. On each tick, the step
receives the previous step's DataFrame and returns the input for the next step.
Parameters that refer to an additional store, such as ``failures``, are objects with an address
and a table.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwright.concurrency import run_concurrently, repartition_small_input
from pollwright.errors import ConfigurationError, MissingParameter
from pollwright.functions.clock import to_utc
from pollwright.functions.evaluation import once
from pollwright.functions.json_typed import parse_json
from pollwright.functions.specs import (
    SPEC_PREFIX,
    entries,
    deduplicate_by_name,
    parse_spec_entries,
)
from pollwright.operators.archive import to_archive_rows
from pollwright.operators.calendars import Calendar
from pollwright.operators.cursors import find_invalid_cursors
from pollwright.operators.extraction import (
    extract_flat_metrics,
    extract_wide_metrics,
    with_spec,
)
from pollwright.operators.nesting import DEFAULT_LEVELS
from pollwright.operators.records import (
    build_data_records,
    explode_record_candidates,
    find_rejected_records,
)
from pollwright.operators.rendering import to_json_message, log_lines
from pollwright.operators.requests import SUCCEEDED, find_failed_requests, with_method
from pollwright.operators.scheduling import advance_state, select_due
from pollwright.operators.shapes import infer_schema
from pollwright.operators.tick import Poller
from pollwright.registry.documents import read_endpoints
from pollwright.schemas import RESPONSES, TABLES
from pollwright.sources.state import PollState, open_state
from pollwright.sources.stores import Store, open_message_store, open_store, save_mode
from pollwright.sources.transports import HttpTransport, ReplayTransport, Transport
from pollwright.streaming.deliveries import DedupKey
from pollwright.workspace import materialize

log = logging.getLogger(__name__)

_views_lock = Lock()


@dataclass(frozen=True)
class Tick:
    """Context for a single job run. ``arrived`` holds the micro-batch of a streaming source.

    ``batch`` is the batch ID for the run's outputs. It is reused only when this tick is replayed.
    """

    spark: SparkSession
    now: datetime
    batch: str
    settings: Mapping[str, Any]
    arrived: DataFrame | None = None
    views: dict[str, DataFrame] = field(default_factory=dict)


class Step:
    """Base class for an operation that a job runs on each tick."""

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        raise NotImplementedError


class Source(Step):
    """A step that rereads a store on each tick and ignores its input DataFrame."""

    store: Store


class Sink(Step):
    """A step that writes its input to a store and returns it unchanged."""

    store: Store


def _open_optional_store(name: str, location: Mapping[str, Any] | None) -> Store | None:
    try:
        return None if location is None else open_store(**location)
    except MissingParameter as error:
        raise MissingParameter(f"{name}.{error.name}") from None


def _open_poll_state(location: Mapping[str, Any]) -> PollState:
    try:
        return open_state(**location)
    except MissingParameter as error:
        raise MissingParameter(f"state.{error.name}") from None


class ReadTable(Source):
    """Reads a full table. ``schema`` is a DDL string or the name of a built-in table."""

    def __init__(
        self, schema: str | None = None, where: str | None = None, **location: Any
    ):
        self.store = open_store(**location)
        self.schema = TABLES.get(schema, schema)
        self.where = where

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        df = self.store.read(tick.spark, self.schema)
        return df.where(self.where) if self.where else df


class ReadEndpoints(Source):
    """Reads the endpoint snapshot, optionally filtered by ``where``."""

    def __init__(
        self,
        where: str | None = None,
        extra_fields: Sequence[str] = (),
        **location: Any,
    ):
        self.store = open_store(**location)
        self.where = where
        self.extra_fields = extra_fields

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        return read_endpoints(tick.spark, self.store, self.where, self.extra_fields)


class ReadStream(Source):
    """Reads a stream, triggering a tick per micro-batch and deduplicating on ``unique_by``.

    ``timestamp`` names a column whose value is identical across duplicates. If set, the lookup
    for previously seen rows is limited to that day.
    """

    def __init__(
        self,
        schema: str | None = None,
        unique_by: Sequence[str] = (),
        timestamp: str | None = None,
        **location: Any,
    ):
        self.store = open_store(**location)
        self.schema = TABLES.get(schema, schema)
        self.identity = DedupKey(unique_by, timestamp) if unique_by else None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches trigger the job's ticks."""
        return self.store.read_stream(spark, self.schema)

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        if tick.arrived is None:
            raise ConfigurationError(
                "a job that reads a stream must be run as a stream"
            )
        return tick.arrived


class _RequestMixin(Step):
    """Replays recorded ``responses`` if set; otherwise sends requests with ``http`` settings."""

    def __init__(
        self, responses: dict | None, http: dict | None, failures: dict | None
    ):
        self.responses = _open_optional_store("responses", responses)
        self.http = HttpTransport(**(http or {}))
        self.failures = _open_optional_store("failures", failures)

    def transport(self, spark: SparkSession) -> Transport:
        """Return the transport for one tick."""
        if self.responses is None:
            return self.http
        return ReplayTransport(self.responses.read(spark, RESPONSES))

    def report(self, failures: DataFrame, tick: Tick) -> None:
        """Append failures to the failure store, or log their count if none is configured."""
        if self.failures:
            self.failures.append(failures, tick.batch)
        elif failure_count := failures.count():
            log.warning(
                "%d requests failed at %s; set 'failures' to see which",
                failure_count,
                tick.now,
            )


class Fetch(_RequestMixin):
    """Sends a request for each row and returns the successful responses that have a body.

    ``method`` overrides each row's HTTP method, and ``into`` names the response body column.
    ``archive`` receives every request and response in the ``polls`` table schema. If ``state`` is
    set (see ``poll``), cursors are substituted into URLs and advanced, and disabled rows are
    skipped.
    """

    def __init__(
        self,
        method: str | None = None,
        into: str = "body",
        responses: dict | None = None,
        http: dict | None = None,
        failures: dict | None = None,
        archive: dict | None = None,
        state: dict | None = None,
    ):
        if method not in (None, "GET", "POST"):
            raise ConfigurationError(f"method must be GET or POST, not '{method}'")
        super().__init__(responses, http, failures)
        self.method, self.into = method, into
        self.archive = _open_optional_store("archive", archive)
        self.state = None if state is None else _open_poll_state(state)

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        rows = repartition_small_input(rows)
        if self.state:
            previous_state = self.state.before(tick.spark, tick.now)
            rows = materialize(select_due(rows, previous_state, tick.now, all_due=True))
            self.state.save(advance_state(previous_state, rows, tick.now), tick.now)
        requests = with_method(rows.withColumn("_stored", F.col("method")), self.method)
        responses = self.transport(tick.spark).answer(requests)
        responses = materialize(
            responses.withColumn("method", F.col("_stored")).drop("_stored")
        )
        failures = find_failed_requests(responses)
        if self.state:
            failures = find_failed_requests(responses.where("next_cursor IS NOT NULL"))
            failures = failures.unionByName(
                find_invalid_cursors(rows), allowMissingColumns=True
            )
        self.report(failures, tick)
        if self.archive:
            self.archive.append(to_archive_rows(responses, tick.now), tick.batch)
        return responses.where(SUCCEEDED).withColumnRenamed("body", self.into)


class Poll(_RequestMixin):
    """Runs one tick of the scheduled, nested poller and returns its records and pending children.

    ``state`` stores run times and cursors, and can be seeded from an ``initial`` store.
    ``summary`` receives one row per due endpoint row. ``zone`` and ``any_date_pattern`` configure
    the ``Calendar`` used for date cursors.
    """

    def __init__(
        self,
        state: dict,
        levels: int | None = DEFAULT_LEVELS,
        keep: Sequence[str] = ("output",),
        retry_failed: bool = False,
        extended: bool = False,
        responses: dict | None = None,
        http: dict | None = None,
        failures: dict | None = None,
        summary: dict | None = None,
        zone: str = "UTC",
        any_date_pattern: bool = False,
    ):
        if levels is not None and (not isinstance(levels, int) or levels < 0):
            raise ConfigurationError(
                "levels must be a whole number from 0, or null for no limit"
            )
        super().__init__(responses, http, failures)
        self.state = _open_poll_state(state)
        self.calendar = Calendar(zone, any_date_pattern)
        self.levels = levels
        self.keep = keep
        self.extended = extended
        self.retry_failed = retry_failed
        self.summary = _open_optional_store("summary", summary)

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        transport = self.transport(tick.spark)
        poller = Poller(
            transport, self.levels, self.keep, self.extended, calendar=self.calendar
        )
        poll_result = poller.run(rows, self.state, tick.now, self.retry_failed)
        write_tasks = [lambda: self.report(poll_result.failures(), tick)]
        if self.summary:
            write_tasks.append(
                lambda: self.summary.append(poll_result.summary(), tick.batch)
            )
        run_concurrently(tick.spark, *write_tasks)
        return poll_result.fetch.results()


class ExtractMetrics(Step):
    """Extracts metrics from ``column``: one row per metric if ``flat``, else one array per row."""

    def __init__(
        self,
        column: str = "body",
        flat: bool = True,
        spec_prefix: str = SPEC_PREFIX,
        extended: bool = False,
    ):
        self.column, self.flat = column, flat
        self.spec_prefix = spec_prefix
        self.extended = extended

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        responses = _with_body(rows, self.column)
        spec_entries = entries(parse_spec_entries(rows.columns, self.spec_prefix))
        if self.flat:
            fields = ("position", "name", "value")
            return extract_flat_metrics(
                with_spec(responses, spec_entries), fields, self.extended
            )
        return extract_wide_metrics(
            with_spec(responses, deduplicate_by_name(spec_entries)),
            extended=self.extended,
        )


def _with_body(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn("body", F.col(column))


class UnnestRecords(Step):
    """Explodes poll records into data records, routing non-object values to ``rejected``."""

    def __init__(self, rejected: dict | None = None):
        self.rejected = _open_optional_store("rejected", rejected)

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        candidates = explode_record_candidates(
            rows.select("doc_id", "url", "output", "metrics")
        )
        if self.rejected:
            self.rejected.append(find_rejected_records(candidates), tick.batch)
        return build_data_records(candidates)


class LogLines(Step):
    """Formats the responses in ``column`` as log collector lines with the tick's timestamp."""

    def __init__(self, column: str = "body"):
        self.column = column

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        return log_lines(_with_body(rows, self.column), tick.now)


class ParseJson(Step):
    """Parses the JSON objects in ``column`` into a struct using ``schema``.

    If omitted, the schema is inferred on each tick. It covers the fields in ``expect``, whether or
    not the batch contains them, or all fields if ``expect`` is empty. ``column`` is retained so
    SQL can still extract any other field as a string.
    """

    def __init__(
        self,
        column: str,
        schema: str | None = None,
        expect: Sequence[str] = (),
        into: str = "record",
    ):
        self.column = column
        self.expect = expect
        self.into = into
        self.declared = f"struct<{schema}>" if schema else None

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        df = repartition_small_input(rows)
        schema = self.declared or infer_schema(df, self.column, self.expect)
        return df.withColumn(self.into, once(parse_json(self.column, schema)))


class Sql(Step):
    """Runs SQL against the views of earlier steps. ``sql`` is a string or a list joined by spaces.

    Named parameters such as ``:since`` are bound from ``args`` or the job's settings. ``:now`` is
    the tick's timestamp and ``:today`` is its UTC date.
    """

    def __init__(self, sql: str | Sequence[str], args: Mapping[str, Any] | None = None):
        self.text = sql if isinstance(sql, str) else " ".join(sql)
        self.args = args or {}
        if not self.text.strip():
            raise MissingParameter("sql")

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        now = to_utc(tick.now)
        params = {"now": now, "today": now.date(), **tick.settings, **self.args}
        used_params = {
            name: value for name, value in params.items() if f":{name}" in self.text
        }
        view_names = [name for name in tick.views if name.lower() in self.text.lower()]
        # Jobs share the session's temp view namespace. Spark analyzes statements eagerly, so the
        # views only need to exist while the lock is held, which isolates them from other jobs.
        catalog = tick.spark.catalog
        with _views_lock:
            shadowed_views = {
                name: tick.spark.table(name)
                for name in view_names
                if catalog.tableExists(name) and catalog.getTable(name).isTemporary
            }
            try:
                for name in view_names:
                    tick.views[name].createOrReplaceTempView(name)
                return tick.spark.sql(self.text, args=used_params)
            finally:
                for name in view_names:
                    catalog.dropTempView(name)
                for name, original_view in shadowed_views.items():
                    original_view.createOrReplaceTempView(name)


class WriteTable(Sink):
    """Writes rows with the given save ``mode``: Append, Overwrite, Ignore or ErrorIfExists."""

    def __init__(self, mode: str | None = None, **location: Any):
        self.store = open_store(**location)
        self.mode = save_mode(mode)

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        self.store.write(rows, self.mode)
        return rows


class AppendTable(Sink):
    """Selects the SQL expressions in ``columns`` and appends the result as the tick's batch."""

    def __init__(self, columns: Sequence[str] = ("*",), **location: Any):
        self.store = open_store(**location)
        self.columns = columns

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        self.store.append(rows.selectExpr(*self.columns), tick.batch)
        return rows


class Publish(Sink):
    """Publishes each row's ``columns`` (default: all) as a JSON message to a topic or directory."""

    def __init__(self, columns: Sequence[str] = (), **location: Any):
        self.store = open_message_store(**location)
        self.columns = columns

    def __call__(self, tick: Tick, rows: DataFrame) -> DataFrame:
        messages = rows.select(
            to_json_message(self.columns or rows.columns).alias("value")
        )
        self.store.append(messages, tick.batch)
        return rows


STEP_REGISTRY: dict[str, type[Step]] = {
    "read_table": ReadTable,
    "read_endpoints": ReadEndpoints,
    "read_stream": ReadStream,
    "fetch": Fetch,
    "poll": Poll,
    "extract_metrics": ExtractMetrics,
    "unnest_records": UnnestRecords,
    "log_lines": LogLines,
    "parse_json": ParseJson,
    "sql": Sql,
    "write_table": WriteTable,
    "append_table": AppendTable,
    "publish": Publish,
}
