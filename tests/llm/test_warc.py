"""Tests for reading WARC files in arbitrary splits. All pages and corrupt files are synthetic."""

import gzip
import random

import pytest

from pollwright.llm.warc import DAMAGED, PAGE_ID, read_warc, write_warc
from tests.llm.corpus import PAGES_SCHEMA
from tests.support import assert_same_rows, make_df


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(header + block + b"\r\n\r\n", level)


def test_payloads_round_trip_when_records_span_splits(spark, corpus, tmp_path):
    out_dir = str(tmp_path / "with space")
    assert write_warc(make_df(spark, PAGES_SCHEMA, corpus["pages"]), out_dir) == len(
        corpus["pages"]
    )
    records = read_warc(spark, out_dir, split_bytes=9000).collect()
    records_by_id = {record.headers["WARC-Record-ID"]: record for record in records}
    actual = [
        (
            int(record.headers[PAGE_ID]),
            records_by_id.get(record.headers.get("WARC-Refers-To"), record).payload,
        )
        for record in records
    ]
    expected = [
        (page["page_id"], (page["html"] or "").encode()) for page in corpus["pages"]
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("shift", [-1, 0, 1, 2])
def test_each_record_is_read_once_despite_gzip_magic_bytes_in_payload(
    spark, tmp_path, shift
):
    noise = random.Random(0).randbytes(40)
    blocks = [
        b"\x1f\x8b\x08" * 9 + gzip.compress(b"no record") + noise + bytes([n])
        for n in range(6)
    ]
    members = [make_gzip_member(block, level=0) for block in blocks]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records = read_warc(spark, str(tmp_path), split_bytes=len(members[0]) + shift)
    expected = [(len(members[0]) * index, block) for index, block in enumerate(blocks)]
    assert_same_rows(records.select("offset", "payload"), expected)


@pytest.mark.parametrize("split_bytes", [45, 10_000])
def test_corruption_is_reported_once_and_reading_resumes(spark, tmp_path, split_bytes):
    parts = [
        b"junk",
        make_gzip_member(b"one"),
        make_gzip_member(b"two")[:-8] + bytes(8),
        make_gzip_member(b"3"),
        make_gzip_member(b"4")[:30],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(parts))
    records = read_warc(spark, str(tmp_path), split_bytes).orderBy("offset").collect()
    actual = [record.payload or record.record_type for record in records]
    assert actual == [DAMAGED, b"one", DAMAGED, b"3", DAMAGED]


def test_edge_case_rows_and_small_payloads(spark, tmp_path):
    pages = [
        *[
            {
                "page_id": 2,
                "url": "http://a.example/\r\nWARC-Type: x",
                "html": "<p>long</p>",
            }
        ]
        * 2,
        {"html": "<p>long</p>"},
        {"page_id": 3},
        {"page_id": 4, "html": ""},
    ]
    write_warc(make_df(spark, PAGES_SCHEMA, pages), str(tmp_path), min_revisit_bytes=1)
    assert_same_rows(
        read_warc(spark, str(tmp_path)).selectExpr(
            f"headers['{PAGE_ID}']", "record_type", "url"
        ),
        [
            *[("2", "response", "http://a.example/%0D%0AWARC-Type:%20x")] * 2,
            (None, "revisit", None),
            ("3", "response", None),
            ("4", "response", None),
        ],
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES_SCHEMA, pages), str(tmp_path))
