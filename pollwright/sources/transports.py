"""Transports that fetch responses over HTTP or replay them from a table of recorded responses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollwright.errors import ConfigurationError
from pollwright.operators.keyed import latest, bloom_semi_join, skew_join
from pollwright.operators.placeholders import PLACEHOLDER_PREFIX
from pollwright.operators.requests import with_request_parts
from pollwright.sources.http import ANSWER, HttpSender
from pollwright.workspace import materialize

# The static prefix of a URL template, before any cursor or placeholder, without the trailing slash.
_STEM = rf"""regexp_replace(
    substring_index(url, '/:{PLACEHOLDER_PREFIX}', 1), r'(?s)(?:^|/)[^/{{]*+\{{.*', '')"""
# All candidate template prefixes of a resolved URL.
_POSSIBLE_STEMS = (
    "transform(sequence(0, size(split(url, '/'))), n -> substring_index(url, '/', n))"
)


class Transport:
    """Base class for fetching responses to the requests defined by ``columns`` of endpoint rows."""

    columns: ClassVar[tuple[str, ...]]

    def answer(self, rows: DataFrame) -> DataFrame:
        """Add ``status`` and ``body`` to every row; the status is null if there was no response."""
        raise NotImplementedError

    def answer_in_turn(self, rows: DataFrame, series: str, turn: str) -> DataFrame:
        """Fetch each ``series`` in ``turn`` order, sending no more of its requests once one fails.

        Results for the rows after a failure are unspecified.
        """
        return self.answer(rows)

    def narrowed(self, rows: DataFrame, unfilled: bool = False) -> "Transport":
        """Return a transport optimized for, and possibly limited to, the requests in ``rows``.

        With ``unfilled``, the URLs are templates covering any cursor and placeholder values.
        """
        return self

    def reusable(self) -> "Transport":
        """Return an equivalent transport that is cheap to query repeatedly."""
        return self


@dataclass(frozen=True)
class ReplayTransport(Transport):
    """Replays the latest entry in ``responses`` for each request's method and URL."""

    columns: ClassVar[tuple[str, ...]] = ("method", "url")

    responses: DataFrame

    def answer(self, rows: DataFrame) -> DataFrame:
        responses_df = self._latest().select(*self.columns, "status", "body")
        return _with_answers(rows, responses_df, self.columns)

    def narrowed(self, rows: DataFrame, unfilled: bool = False) -> Transport:
        """Filter out unrelated responses at scan time to avoid shuffling their bodies."""
        left_key, right_key = (
            (f"explode({_POSSIBLE_STEMS})", _STEM) if unfilled else ("url", "url")
        )
        responses_df = self.responses.withColumn("_key", F.expr(left_key))
        keys_df = rows.where("url IS NOT NULL").selectExpr(
            "method", f"{right_key} AS _key"
        )
        return ReplayTransport(bloom_semi_join(responses_df, keys_df).drop("_key"))

    def reusable(self) -> Transport:
        return _MaterializedResponses(materialize(self._latest()))

    def _latest(self) -> DataFrame:
        return latest(self.responses, self.columns, ["recorded_at", "response_id"])


class _MaterializedResponses(ReplayTransport):
    """Responses that have already been deduplicated by request and materialized."""

    def reusable(self) -> Transport:
        return self

    def _latest(self) -> DataFrame:
        return self.responses


@dataclass(frozen=True)
class HttpTransport(Transport):
    """Sends each distinct request once, using ``tasks`` tasks with ``threads`` connections each.

    Responses are materialized immediately, so downstream steps and executor loss never repeat a
    call. A task that fails while sending is retried, so a server may still see a request twice.

    A GET that hits a transient error is retried up to ``retries`` times, with exponential backoff
    starting at ``backoff_seconds``. ``host_rate`` limits the average requests per second per host
    and is split evenly across tasks. Responses also include ``elapsed_ms``.
    """

    columns: ClassVar[tuple[str, ...]] = ("method", "url", "headers", "params")

    tasks: int | None = None
    threads: int = 16
    timeout_seconds: float = 30
    retries: int = 0
    backoff_seconds: float = 0.5
    host_rate: float | None = None
    opener: Callable = urlopen

    def __post_init__(self) -> None:
        if self.threads < 1 or self.timeout_seconds <= 0:
            raise ConfigurationError("threads and timeout_seconds must be above 0")
        if (
            min(
                self.tasks or 0, self.retries, self.backoff_seconds, self.host_rate or 0
            )
            < 0
        ):
            raise ConfigurationError("HTTP settings must not be negative")

    def answer(self, rows: DataFrame) -> DataFrame:
        keyed_df = _with_request_columns(rows)
        requests_df = keyed_df.where("url IS NOT NULL").select("request").distinct()
        responses_df = self._send(
            requests_df, HttpSender.answer_all, requests_df.schema
        )
        return _with_answers(keyed_df, responses_df, ["request"]).drop("request")

    def answer_in_turn(self, rows: DataFrame, series: str, turn: str) -> DataFrame:
        """Send each series sequentially from a single task, stopping at its first failure."""
        steps = F.expr(
            f"sort_array(collect_list(struct({turn} AS turn, request))) AS turns"
        )
        queues_df = (
            _with_request_columns(rows)
            .groupBy(F.col(series).alias("series"))
            .agg(steps)
        )
        keys_df = rows.select(series, turn).toDF("series", "turn")
        responses_df = self._send(queues_df, HttpSender.answer_in_turn, keys_df.schema)
        renamed_df = responses_df.withColumnsRenamed({"series": series, "turn": turn})
        return rows.join(renamed_df, [series, turn], "left")

    def _send(
        self, requests_df: DataFrame, answer: Callable, keys: StructType
    ) -> DataFrame:
        num_tasks = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        make_sender = partial(
            HttpSender,
            self.opener,
            self.threads,
            self.timeout_seconds,
            retry_pauses=[self.backoff_seconds * 2**n for n in range(self.retries)],
            host_pause=num_tasks / self.host_rate if self.host_rate else 0,
        )
        responses_df = requests_df.repartition(
            num_tasks, requests_df.columns[0]
        ).mapInArrow(
            lambda batches: answer(make_sender(), batches),
            f"{keys.toNullable().toDDL()}, {ANSWER}",
        )
        return materialize(responses_df)


def _with_request_columns(rows: DataFrame) -> DataFrame:
    request = F.struct("method", "url", F.col("header_list").alias("headers"), "form")
    request_or_null = F.when(F.isnotnull("url"), request).alias("request")
    return with_request_parts(rows).select(*rows.columns, request_or_null)


def _with_answers(
    rows: DataFrame, answers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Many rows may have a null URL; use a skew join so that they do not all land in one task.
    return skew_join(
        rows, answers, keys, "left", "doc_id" if "doc_id" in rows.columns else None
    )
