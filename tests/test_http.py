"""Tests for the HTTP transport, using a fake URL opener that echoes requests."""

import io
import json
import sys
import uuid
from email.message import Message
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

from pyspark import cloudpickle

from pollwright.operators.catch_up import CatchUp
from pollwright.operators.nesting import fetch_nested
from pollwright.queries.fetching import (
    live_endpoint_test,
    live_http_fetch,
    validate_paths,
)
from pollwright.registry.dry_run import preview_spec
from pollwright.sources import http
from pollwright.sources.transports import HttpTransport
from tests.odd_tables import NOW
from tests.support import append_table_file, assert_same_rows, make_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoNetwork:
    """Fake URL opener that simulates server responses and records each call in a separate file."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir / "calls"
        self.folder.mkdir()

    def calls(self) -> list[str]:
        return sorted(file.read_text() for file in self.folder.iterdir())

    def __call__(self, request, timeout):
        url, headers = request.full_url, Message()
        (self.folder / uuid.uuid4().hex).write_text(url)
        if url.endswith("/down"):
            raise URLError("no route")
        if url.endswith("/4"):
            raise HTTPError(url, 503, "busy", headers, io.BytesIO(b"try later"))
        if url.endswith("/latin"):
            headers["Content-Type"] = "text/plain; charset=latin-1"
            return addinfourl(io.BytesIO("été".encode("latin-1")), headers, url, 200)
        form = None if request.data is None else request.data.decode()
        payload = [request.method, request.get_header("X-team"), form]
        return addinfourl(io.BytesIO(json.dumps(payload).encode()), headers, url, 200)


def test_each_distinct_request_is_sent_once(spark, tmp_path):
    fields = {"headers": '{"X-Team":"blue"}', "params": '{"q":"é &","a":1}'}
    requests = [
        {"url": "http://h/a", **fields},
        {"url": "http://h/a", "headers": fields["headers"]},
        {"url": "http://h/a", "method": "POST", **fields},
        {"url": "http://h/é x"},
        {"url": "http://h/latin"},
        {"url": "http://h/4"},
        {"url": "http://h/down"},
        {"url": "file:///etc/hostname"},
        {"url": None},
    ]
    append_table_file(
        tmp_path,
        "endpoints",
        [{"doc_id": n, "id": "e", **row} for n, row in enumerate(requests)],
    )
    network = EchoNetwork(tmp_path)
    responses_df = live_http_fetch(spark, str(tmp_path), opener=network)
    expected = [
        (0, 200, '["GET","blue",null]'),
        (1, 200, '["GET","blue",null]'),
        (2, 200, '["POST",null,"q=%C3%A9+%26&a=1"]'),
        (3, 200, '["GET",null,null]'),
        (4, 200, "été"),
        (5, 503, "try later"),
        *((doc_id, None, None) for doc_id in (6, 7, 8)),
    ]
    for _ in range(2):
        assert_same_rows(responses_df.select("doc_id", "status", "body"), expected)
    expected_paths = ("%C3%A9%20x", 4, "a", "a", "down", "latin")
    assert network.calls() == [f"http://h/{path}" for path in expected_paths]


def test_retries_only_get_requests_with_transient_errors(spark, tmp_path):
    requests = [("GET", "a"), ("GET", "4"), ("GET", "down"), ("POST", "form/4")]
    rows = [
        {"doc_id": 1, "method": method, "url": f"http://h/{path}"}
        for method, path in requests
    ]
    network = EchoNetwork(tmp_path)
    transport = HttpTransport(retries=2, backoff_seconds=0.01, opener=network)
    responses_df = transport.answer(make_df(spark, "endpoints", rows))
    expected = [(200, True), (503, True), (None, True), (503, True)]
    assert_same_rows(responses_df.selectExpr("status", "elapsed_ms >= 0"), expected)
    expected_paths = [*["4"] * 3, "a", *["down"] * 3, "form/4"]
    assert network.calls() == [f"http://h/{path}" for path in expected_paths]


def test_requests_are_rate_limited_per_host(tmp_path, monkeypatch):
    delays = []
    monkeypatch.setattr(
        http, "time", SimpleNamespace(monotonic=lambda: 0, sleep=delays.append)
    )
    sender = http.HttpSender(
        EchoNetwork(tmp_path), 1, timeout=1, retry_pauses=[], host_pause=5
    )
    for host in ("busy", "quiet", "Busy", "busy"):
        sender.answer(
            {"method": "GET", "url": f"http://{host}/", "headers": [], "form": None}
        )
    assert list(filter(None, delays)) == [5, 10]


def test_preview_spec_evaluates_paths_against_url(spark, tmp_path):
    transport = HttpTransport(tasks=1, host_rate=10, opener=EchoNetwork(tmp_path))
    preview_df = preview_spec(
        spark, transport, "http://h/a", "verb:$[0],size:$.length(),lost:$.x"
    )
    assert_same_rows(
        preview_df.drop("path"),
        [("verb", "ok", "GET"), ("size", "ok", "3"), ("lost", "no_match", None)],
    )


def test_unresolved_child_requests_are_not_sent(spark, tmp_path):
    rows = [
        {"doc_id": 1, "id": "root", "url": "http://h/a", "metrics": "key_verb:$[0]"},
        {"doc_id": 2, "id": "child", "metaref": "root", "url": "http://h/:key_verb"},
        {"doc_id": 3, "id": "orphan", "metaref": "gone", "url": "http://h/never"},
    ]
    network = EchoNetwork(tmp_path)
    fetch = fetch_nested(
        make_df(spark, "endpoints", rows), HttpTransport(opener=network)
    )
    assert_same_rows(
        fetch.results().select("url", "request_done"),
        [("http://h/a", True), ("http://h/GET", True), ("http://h/never", False)],
    )
    assert network.calls() == ["http://h/GET", "http://h/a"]


def test_catch_up_stops_requesting_after_failed_page(spark, tmp_path):
    paged_endpoint = {"doc_id": 1, "id": "e", "url": "http://h/{syncValue::PAGE::1::1}"}
    network = EchoNetwork(tmp_path)
    progress_df = CatchUp(spark, f"{tmp_path}/out").run(
        make_df(spark, "endpoints", [paged_endpoint]),
        make_df(spark, "poll_state", []),
        HttpTransport(tasks=1, opener=network),
        NOW,
    )
    assert_same_rows(
        progress_df.select("pages", "last_cursor", "stop_reason"), [(2, "3", "failed")]
    )
    assert network.calls() == ["http://h/2", "http://h/3", "http://h/4"]


def test_live_endpoint_test_fetches_only_endpoint_and_ancestors(spark, tmp_path):
    rows = [
        {"doc_id": 1, "id": "root", "url": "http://h/a", "metrics": "key_verb:$[0]"},
        {"doc_id": 2, "id": "child", "metaref": "root", "url": "http://h/:key_verb"},
        {"doc_id": 3, "id": "sibling", "metaref": "root", "url": "http://h/other"},
    ]
    append_table_file(tmp_path, "endpoints", rows)
    network = EchoNetwork(tmp_path)
    result_df = live_endpoint_test(spark, str(tmp_path), "child", opener=network)
    assert_same_rows(result_df.select("id", "level"), [("root", 0), ("child", 1)])
    assert network.calls() == ["http://h/GET", "http://h/a"]
    validation_df = validate_paths(spark, str(tmp_path), http={"opener": network})
    assert_same_rows(validation_df.select("verdict", "value"), [("ok", "GET")])
