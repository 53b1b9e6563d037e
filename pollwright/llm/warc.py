"""Write web pages as WARC 1.1 archives, and read archives in parallel with many splits per file.

Each record is a separate gzip member, as the standard recommends. Tasks access files through
``pyarrow.fs``, so a folder may be on a shared mount, HDFS or an object store.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollwright.operators.salting import with_group_aggregates
from pollwright.workspace import qualify_path

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
DAMAGED = "damaged"
RECORD_SCHEMA = """path string, offset long, record_type string, url string, payload_bytes long,
    payload_digest string, headers map<string, string>, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_AHEAD_BYTES = 2**20
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 2**23


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> int:
    """Write a record per row of ``pages`` (page_id, url, html) to a new folder; return the count.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the one with the largest ``page_id`` is stored as a response and the others as
    revisits of it. A null html is treated as empty. A null id or url omits its header, and a null
    id sorts first. Rows with the same id and html each get a record of the same type. Whitespace
    in URLs is percent-encoded.

    Each task writes one hidden temporary file and then renames it, so a retried task overwrites
    its own output.
    """
    # Without its scheme, a path on the cluster's file system would be treated as local.
    folder = qualify_path(pages.sparkSession, folder)
    file_system, path = _resolve_filesystem(folder)
    if file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    file_system.create_dir(path)
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).selectExpr(
        "*", "unhex(sha2(payload, 256)) AS content", "xxhash64(page_id, url) AS place"
    )
    records = with_group_aggregates(
        payloads,
        "content",
        "place",
        F.expr("max(struct(page_id, url)) AS original"),
        F.expr(f"count_if(length(payload) >= {min_revisit_bytes}) AS copies"),
        having="copies > 1",
        how="left",
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(original.page_id <=> page_id, NULL, original) AS original",
    )
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_counts = records.mapInArrow(
        partial(_write_partition, folder, stamp), "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, folder: str, split_bytes: int = 2**25) -> DataFrame:
    """Read all ``*.warc.gz`` in ``folder`` as ``RECORD_SCHEMA`` rows, in splits of ``split_bytes``.

    Each task scans its split for the gzip magic bytes and accepts a candidate if it decompresses
    to a WARC record with a valid length and checksum. A task reads every record that starts in its
    split, even if it extends past the end. No index is needed. Corrupt bytes where a record should
    start produce one row of type ``DAMAGED``, and reading resumes at the next record.

    For HTTP records the payload is the body as sent. A revisit has no payload; its size and digest
    come from its headers. A record of an archive nested, uncompressed, inside another record can
    be mistaken for a top-level record if a split begins there.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    splits = files.where("length > 0").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read = partial(_read_splits, split_bytes, to_arrow_schema(schema))
    return splits.repartition(max(1, splits.count())).mapInArrow(read, schema)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, whose special characters are not URL-escaped."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_partition(
    folder: str, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(temp_path, None, _READ_AHEAD_BYTES) as archive:
        for batch in chain([first_batch], batches):
            for page in batch.to_struct_array():
                archive.write(
                    gzip.compress(_serialize_record(stamp, **page.as_py()), 6, mtime=0)
                )
            record_count += len(batch)
    file_system.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def _serialize_record(
    stamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = _digest(payload)
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(stamp, digest, page_id, url),
        "WARC-Date": stamp,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(stamp, digest, **original),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": stamp,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_id(stamp: str, digest: str, page_id: int | None, url: str | None) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{stamp} {digest} {page_id} {url}').urn}>"
    )


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), url)


@dataclass
class _GzipMember:
    """A gzip member containing exactly one record, with its end offset."""

    headers: dict[str, str]
    block: bytes
    end: int


class _ArchiveReader:
    """Reads records from an open archive through a single read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()

    def next_member(self, start: int, stop: int) -> tuple[int, _GzipMember | None]:
        """Find the first record that starts in [start, stop), or return ``(stop, None)``."""
        for offset in range(start, stop, _INFLATE_BYTES):
            window = self._read(
                offset, min(_INFLATE_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(_GZIP_MAGIC, window):
                if member := self.member_at(offset + candidate.start()):
                    return offset + candidate.start(), member
        return stop, None

    def member_at(self, offset: int) -> _GzipMember | None:
        """Decode the record at ``offset``, returning None as soon as it proves invalid."""
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
            offset += len(chunk)
        headers, body = _split_message(bytes(content))
        length = _parse_int(_get_header(headers, "Content-Length"))
        if length is None or len(body) < length or body[length:].strip():
            return None
        return _GzipMember(
            headers, body[:length], offset - len(decompressor.unused_data)
        )

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self.size)
        if not self._start <= offset <= end <= self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                _READ_AHEAD_BYTES, offset
            )
        return self._buffer[offset - self._start : end - self._start]


def _read_splits(
    split_bytes: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_filesystem(split["path"])
        with file_system.open_input_file(path) as file:
            for row in _read_range(
                _ArchiveReader(file), split["start"], split["start"] + split_bytes
            ):
                rows.append({"path": split["path"], **row})
                buffered_bytes += len(row.get("payload") or b"") + _INFLATE_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_range(archive: _ArchiveReader, start: int, stop: int) -> Iterator[dict]:
    """Yield records starting in a range, and a ``DAMAGED`` row for corrupt bytes right after one."""
    stop = min(stop, archive.size)
    offset, member = archive.next_member(start, stop)
    if start == 0 < offset:
        yield {"offset": 0, "record_type": DAMAGED}
    while offset < stop:
        yield {"offset": offset, **_parse_record(member)}
        offset = member.end
        member = archive.member_at(member.end)
        if not member and offset < archive.size:
            yield {"offset": offset, "record_type": DAMAGED}
            offset, member = archive.next_member(offset, stop)


def _parse_record(member: _GzipMember) -> dict:
    headers = member.headers
    http_headers = {}
    payload = member.block
    if (_get_header(headers, "Content-Type") or "").startswith("application/http"):
        http_headers, payload = _split_message(payload)
    row = {
        "record_type": _get_header(headers, "WARC-Type"),
        "url": _get_header(headers, "WARC-Target-URI"),
        "headers": headers,
    }
    if row["record_type"] == "revisit":
        digest = (_get_header(headers, "WARC-Payload-Digest") or "").removeprefix(
            "sha1:"
        ) or None
        size = _parse_int(_get_header(http_headers, "Content-Length"))
        payload = None
    else:
        size, digest = len(payload), _digest(payload)
    return row | {"payload_bytes": size, "payload_digest": digest, "payload": payload}


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name: value.strip() for name, _, value in fields}, body


def _get_header(headers: dict[str, str], name: str) -> str | None:
    if name in headers:
        return headers[name]
    return next(
        (value for key, value in headers.items() if key.lower() == name.lower()), None
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None
