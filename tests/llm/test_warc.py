"""Tests for WARC reading and writing: lossless round trips and payloads that contain embedded records."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib

import pytest

from barsignals.llm import queries, warc
from tests.llm.corpora import (
    sort_rows,
    make_documents_df,
    generate_prose,
    read_table_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)


def record(block: bytes, length: int | None = None) -> bytes:
    """Build a synthetic WARC record, optionally overriding its Content-Length with ``length``."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:  {len(block) if length is None else length}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compute_expected_pages(rows, min_bytes=0):
    payloads = [(html or "").encode() for *_, html in rows]
    for (page_id, *_), payload in zip(rows, payloads):
        matching_ids = [
            row[0]
            for row, other_payload in zip(rows, payloads)
            if other_payload == payload and row[0] is not None
        ]
        canonical_id = (
            min(matching_ids) if matching_ids and len(payload) >= min_bytes else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )


@pytest.fixture
def splitting_spark(spark):
    """Return a session that reads files in splits of only a few records each."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    return session


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip_preserves_pages(scaled_spark, tmp_path, min_bytes):
    embedded_records = "\r\n\r\n" + (record(b"inner") * 3).decode()
    htmls = [
        None,
        "",
        "<p>é漢🙂</p>",
        "<p>é漢🙂</p>",
        embedded_records,
        embedded_records[:-4],
        "WARC/1.",
        "ab",
        "ab",
        generate_prose(1, 60_000),
    ]
    rows = [(20 - n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (30, None, "x"),
        (30, None, "x"),
        (31, "http://a/\r\nContent-Length: 1", "y"),
        (None, "WARC/1.1", "z"),
    ]
    rows += [(40 + n, "http://example.org/", "the same page") for n in range(40)]
    warc.write_pages(
        make_documents_df(scaled_spark, rows, PAGE_SCHEMA),
        str(tmp_path / "out"),
        CAPTURE_TIME,
        min_bytes,
    )

    records_df = warc.read_records(scaled_spark, str(tmp_path / "out"))
    assert sort_rows(warc.resolve_revisits(records_df)) == sort_rows(
        compute_expected_pages(rows, min_bytes)
    )
    expected_payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for row in records_df.collect():
        assert row.payload == (
            expected_payloads[row.page_id] if row.record_type == "response" else b""
        )
        assert "WARC-Date: 2024-05-01T00:00:00Z" in row.header


def test_ignores_records_embedded_in_payloads(splitting_spark, tmp_path):
    blocks = [b"\xff\xfe not UTF-8 %d" % n for n in range(60)]
    blocks[3] = record(b"quoted") * 40
    # This embedded record ends at the same offset as its enclosing record, so it points to a real record.
    blocks[20] = record(b"joins the chain")[:-4]
    blocks[21] = record(b"", length=10**14) + b"WARC/1.1\r\n"
    blocks[59] = record(b"reaches the end of the file")[:-4]
    archive = b"".join(map(record, blocks))
    (tmp_path / "plain.warc").write_bytes(archive)
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block)) for block in blocks)
    )

    results = (
        warc.read_records(splitting_spark, str(tmp_path))
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.payload for row in results] == blocks * 2
    assert all(archive[row.offset :].startswith(record(row.payload)) for row in results)


def test_corrupt_record_raises_in_strict_mode_and_stops_reading_otherwise(
    spark, tmp_path
):
    # Intentionally corrupt: the second record's Content-Length is too small.
    (tmp_path / "broken.warc").write_bytes(
        record(b"first") + record(b"second", length=3) + record(b"third")
    )
    with pytest.raises(warc.CorruptArchiveError, match="broken.warc"):
        warc.read_records(spark, str(tmp_path))
    assert [
        row.payload
        for row in warc.read_records(spark, str(tmp_path), strict=False).collect()
    ] == [b"first"]


def test_empty_table_produces_empty_archive(spark, tmp_path):
    warc.write_pages(
        make_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path / "out"), CAPTURE_TIME
    )
    assert (
        warc.resolve_revisits(warc.read_records(spark, str(tmp_path / "out"))).collect()
        == []
    )


def test_archived_pages_query_matches_reference(spark, data_dir):
    rows = read_table_rows(data_dir, "pages", "page_id", "url", "html")
    assert sort_rows(queries.archived_pages(spark, data_dir)) == sort_rows(
        compute_expected_pages(rows)
    )
