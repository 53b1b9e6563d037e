"""Executor-side HTTP client that sends the requests of one partition."""

import sys
import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from itertools import islice
from threading import Lock
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER = "status int, body string, elapsed_ms int"

# Retryable status codes; None represents a network error.
_TRANSIENT = (None, 408, 429, 502, 503, 504)
_URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"
_REQUESTS_PER_BATCH = 256


class HttpSender:
    """Sends requests from a thread pool, at least ``host_pause`` seconds apart per host."""

    def __init__(
        self,
        opener: Callable,
        threads: int,
        timeout: float,
        retry_pauses: list[float],
        host_pause: float,
    ):
        self._opener = opener
        self._threads = threads
        self._timeout = timeout
        self._retry_pauses = retry_pauses
        self._host_pause = host_pause
        self._next_turns: dict[str, float] = {}
        self._lock = Lock()

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each row's ``request`` and append the response columns defined in ``ANSWER``."""
        with ThreadPoolExecutor(self._threads) as pool:
            for batch in batches:
                for offset in range(0, len(batch), _REQUESTS_PER_BATCH):
                    chunk = batch.slice(offset, _REQUESTS_PER_BATCH)
                    yield self._answered(pool, chunk, chunk["request"].to_pylist())

    def answer_in_turn(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Process ``series`` concurrently, sending each one's ``turns`` in order until one fails."""
        queues = (
            (series, deque(steps.as_py()))
            for batch in batches
            for series, steps in zip(batch["series"], batch["turns"])
        )
        active = []
        with ThreadPoolExecutor(self._threads) as pool:
            while active := active + list(
                islice(queues, _REQUESTS_PER_BATCH - len(active))
            ):
                due = [steps.popleft() for _, steps in active]
                keys = {
                    "series": [key for key, _ in active],
                    "turn": [step["turn"] for step in due],
                }
                responses = self._answered(
                    pool, pa.record_batch(keys), [s["request"] for s in due]
                )
                yield responses
                outcomes = zip(active, responses["status"].to_pylist())
                active = [
                    queue for queue, status in outcomes if status == 200 and queue[1]
                ]

    def _answered(
        self, pool: ThreadPoolExecutor, rows: pa.RecordBatch, requests: list[dict]
    ) -> pa.RecordBatch:
        statuses, bodies, elapsed_ms = zip(*pool.map(self.answer, requests))
        rows = rows.append_column("status", pa.array(statuses, pa.int32()))
        rows = rows.append_column("body", pa.array(bodies, pa.string()))
        return rows.append_column("elapsed_ms", pa.array(elapsed_ms, pa.int32()))

    def answer(self, fields: dict) -> tuple[int | None, str | None, int | None]:
        """Send a request and return the status, body and duration of its last attempt.

        Only GET requests are retried.
        """
        try:
            request = _build_request(**fields)
        except ValueError:
            return None, None, None
        for delay in [0, *self._retry_pauses]:
            time.sleep(delay)
            self._wait_for_turn(request.host.lower())
            start_time = time.monotonic()
            status, body = self._exchange(request)
            if status not in _TRANSIENT or request.method != "GET":
                break
        return status, body, round(1000 * (time.monotonic() - start_time))

    def _wait_for_turn(self, host: str) -> None:
        if self._host_pause:
            with self._lock:
                now = time.monotonic()
                send_at = max(now, self._next_turns.get(host, now))
                self._next_turns[host] = send_at + self._host_pause
            time.sleep(send_at - now)

    def _exchange(self, request: Request) -> tuple[int | None, str | None]:
        try:
            try:
                response = self._opener(request, timeout=self._timeout)
            except HTTPError as error:
                response = error
            with response:
                charset = response.headers.get_content_charset()
                return response.status, _decode(response.read(), charset)
        except (OSError, HTTPException, ValueError):
            return None, None


def _build_request(
    method: str, url: str, headers: list[dict], form: str | None
) -> Request:
    # URLs come from input data, and the default opener would also read local files.
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP url: {url}")
    header_map = {header["name"]: header["value"] for header in headers}
    if form is not None:
        header_map["Content-Type"] = "application/x-www-form-urlencoded; charset=UTF-8"
    payload = None if form is None else form.encode()
    return Request(
        quote(url, safe=_URL_PUNCTUATION), payload, header_map, method=method
    )


def _decode(content: bytes, charset: str | None) -> str:
    try:
        return content.decode(charset or "utf-8", errors="replace")
    except LookupError:
        return content.decode(errors="replace")
