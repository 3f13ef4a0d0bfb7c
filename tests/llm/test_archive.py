"""Tests for WARC archiving. All pages and records, including the corrupt ones, are synthetic."""

import base64
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5

from stockroom.llm import archive, queries, warc
from tests.llm.support import PAGE_TYPES, read_rows, add_placeholder_columns
from tests.support import assert_same_rows, create_df, to_sorted_tuples


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(block, content_type=b"application/http; msgtype=response", extra=b""):
    header = b"WARC/1.0\r\ncontent-type:  %s\r\n%sContent-Length: %d\r\n\r\n" % (
        content_type,
        extra,
        len(block),
    )
    return header + block + b"\r\n\r\n"


BODY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n"
RECORDS = [
    record(b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n" + BODY),
    record(b"HTTP/1.0 404 Gone\r\n\r\n" + BODY, extra=b"X-Note: \xff\xfe\r\n"),
    record(BODY, b"image/png"),
    record(BODY, b"image/png"),
    record(b"HTTP/1.1 204 No Content\r\n\r\n"),
    record(b"HTTP/1.1 200 cut off\r\n"),
    record(b""),
    record(b"", b"text/plain"),
]


def create_records_df(spark, records):
    return spark.createDataFrame(
        pa.table({"n": range(len(records)), "record": pa.array(records, pa.binary())})
    )


def describe_archived_pages(spark, tmp_path, pages, **options):
    pages_df = create_df(
        spark, PAGE_TYPES, [dict(zip(PAGE_TYPES, page)) for page in pages]
    )
    archive.archive_pages(
        add_placeholder_columns(pages_df, ["payload", "address", "page", "head"]),
        str(tmp_path),
        **options,
    )
    return archive.parse_page_records(archive.restore_records(spark, str(tmp_path)))


def test_archived_pages_round_trip(spark, corpus):
    first_id_by_html, expected = {}, []
    for page in sorted(read_rows(corpus, "pages"), key=lambda page: page["page_id"]):
        page_id = page["page_id"]
        html = page["html"] or ""
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html), *type_and_reference)
        )
    assert_same_rows(queries.archived_pages(spark, corpus), expected)


def test_records_round_trip_with_deduplicated_payloads(spark, tmp_path):
    archive.archive_records(create_records_df(spark, [*RECORDS, None]), str(tmp_path))
    assert to_sorted_tuples(archive.restore_records(spark, str(tmp_path))) == list(
        enumerate([*RECORDS, None])
    )
    assert pq.read_table(tmp_path / "payloads").to_pylist() == [
        {"payload": BODY, "address": hashlib.sha256(BODY).digest()}
    ]


def test_handles_null_ids_duplicate_rows_and_small_payloads(spark, tmp_path):
    pages = [
        (None, "u", "long"),
        (5, None, "long"),
        (5, None, "long"),
        (1, "u", "ab"),
        (2, "u", "ab"),
    ]
    assert to_sorted_tuples(
        describe_archived_pages(spark, tmp_path, pages, min_revisit_bytes=3),
        "page_id",
        "record_type",
        "refers_to",
    ) == [
        (None, "revisit", 5),
        (1, "response", None),
        (2, "response", None),
        (5, "response", None),
        (5, "response", None),
    ]


def test_records_are_valid_and_urls_cannot_inject_headers(spark, tmp_path):
    html = "é" * 3_000_000
    pages = [
        (1, "http://example.org/\r\nContent-Length: 1\r\n\r\n", html),
        (2, "http://example.org/", html),
    ]
    archived_df = describe_archived_pages(
        spark, tmp_path, pages, captured_at=datetime(2026, 3, 1, 12, tzinfo=UTC)
    )
    assert to_sorted_tuples(archived_df, "record_type", "payload_bytes") == [
        ("response", 6_000_000),
        ("revisit", 6_000_000),
    ]
    restored_df = archive.restore_records(spark, str(tmp_path))
    warc.write_warc_files(restored_df, str(tmp_path / "files"))
    reloaded_df = warc.read_warc_files(spark, str(tmp_path / "files"))
    assert to_sorted_tuples(reloaded_df.select(md5("record"))) == to_sorted_tuples(
        restored_df.select(md5("record"))
    )
    assert set(
        to_sorted_tuples(
            reloaded_df.select(warc.header_field(col("record"), "warc-date"))
        )
    ) == {("2026-03-01T12:00:00Z",)}


@pytest.mark.parametrize("compress", [False, True])
def test_files_round_trip(spark, tmp_path, compress):
    warc.write_warc_files(
        create_records_df(spark, RECORDS).coalesce(1), str(tmp_path / "files"), compress
    )
    assert to_sorted_tuples(
        warc.read_warc_files(spark, str(tmp_path / "files")), "place", "record"
    ) == list(enumerate(RECORDS))


@pytest.mark.parametrize(
    "content", [RECORDS[0][:-9], RECORDS[0] + b"junk", b"WARC/1.0\r\n\r\n\r\n\r\n"]
)
def test_read_raises_on_corrupt_file(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    with pytest.raises(Exception, match="crawl.warc has a damaged WARC record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_restore_raises_on_corrupt_payload(spark, tmp_path):
    archive.archive_records(create_records_df(spark, RECORDS), str(tmp_path / "good"))
    headers_df, payloads_df = (
        spark.read.parquet(str(tmp_path / "good" / table))
        for table in ("heads", "payloads")
    )
    headers_df.write.parquet(str(tmp_path / "bad" / "heads"))
    payloads_df.withColumn("payload", lit(BODY[::-1])).write.parquet(
        str(tmp_path / "bad" / "payloads")
    )
    with pytest.raises(Exception, match="no intact payload"):
        archive.restore_records(spark, str(tmp_path / "bad")).collect()


def test_hash_collision_aborts_write(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda payload: lit(b"same"))
    with pytest.raises(ValueError, match="same digest"):
        describe_archived_pages(spark, tmp_path, [(1, "u", "one"), (2, "u", "two")])
    assert not (tmp_path / "heads").exists()
