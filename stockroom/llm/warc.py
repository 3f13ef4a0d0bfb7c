"""Build, parse, read and write WARC 1.1 records.

A record consists of a *head*, a payload and a fixed trailer. The head is the WARC header,
followed by the HTTP header if the record contains an HTTP message.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    expr,
    get,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

LINE_END = "\r\n"
# Terminates each header and each record.
BLANK_LINE = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORDS_PER_BATCH = 256


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest of ``payload`` in uppercase Base32, as used in WARC headers."""
    digest = sha1(payload)
    chunks = (
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def record_id(*key_columns: str) -> Column:
    """Build a deterministic record id from ``key_columns``, so that a retried task writes the same id."""
    digest = sha2(to_json(struct(*key_columns)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*$", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def build_page_head(page: Column, original: Column, captured_at: datetime) -> Column:
    """Build the head of a page's response record, or of its revisit record if ``original`` is not null.

    ``page`` and ``original`` are structs with ``record_id`` and ``url``; ``page`` also has
    ``page_id``, ``bytes`` and ``sha1``.
    """
    is_revisit = original.isNotNull()
    warc_date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": page["bytes"],
    }
    http_header = _header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": concat(lit("sha1:"), page["sha1"]),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(original["url"])),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(page["bytes"]),
    }
    return concat(_header("WARC/1.1", warc_fields), http_header).cast("binary")


def header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a record or head, or return null if the field is absent."""
    pattern = f"(?i)\\r\\n\\Q{name}\\E:[ \\t]*([^\\r]*)"
    return get(regexp_extract_all(_prefix_to_blank_line(record, 1), lit(pattern), 1), 0)


def split_record(record: Column) -> tuple[Column, Column]:
    """Split a record into head and payload, regardless of encoding. ``join_record`` is the byte-exact inverse."""
    is_http = lower(header_field(record, "Content-Type")).startswith("application/http")
    headers = when(is_http, _prefix_to_blank_line(record, 2)).otherwise(
        _prefix_to_blank_line(record, 1)
    )
    has_trailer = substring(record, -len(BLANK_LINE), len(BLANK_LINE)) == lit(
        BLANK_LINE.encode()
    )
    end = when(~has_trailer, raise_error("A WARC record lacks its trailer")).otherwise(
        octet_length(record)
    )
    head_end = least(octet_length(headers) + len(BLANK_LINE), end - len(BLANK_LINE))
    return substring(record, lit(1), head_end), substring(
        record, head_end + 1, end - len(BLANK_LINE) - head_end
    )


def join_record(head: Column, payload: Column) -> Column:
    """Concatenate the head, payload and trailer into a complete binary record."""
    return concat(head, payload, lit(BLANK_LINE.encode()))


def write_warc_files(
    records: DataFrame, output_dir: str, compress: bool = False
) -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition. Null records are skipped."""
    without_trailer = expr(
        f"CAST(substring(record, 1, octet_length(record) - {len(BLANK_LINE)}) AS STRING)"
    )
    writer = records.where("record IS NOT NULL").select(without_trailer).write
    writer.text(
        output_dir, compression="gzip" if compress else "none", lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, ``place`` (index in the file) and ``record``.

    Each file must be under 2 GB. Records are delimited by their Content-Length, so payloads may
    contain arbitrary bytes. A corrupt file fails the read.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                stream = (
                    gzip.open(stream)
                    if stream.peek(2).startswith(b"\x1f\x8b")
                    else stream
                )
                for chunk in batched(
                    enumerate(_iter_records(stream, file_path)), _RECORDS_PER_BATCH
                ):
                    indices, records = zip(*chunk)
                    yield pa.record_batch(
                        {
                            "file": [file_path] * len(chunk),
                            "place": indices,
                            "record": records,
                        }
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "file string, place long, record binary")


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[bytes]:
    while header := stream.readline():
        length = None
        while not header.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
            if line.lower().startswith(b"content-length:"):
                length = int(line.partition(b":")[2]) + len(BLANK_LINE)
        block = stream.read(length or 0)
        if not (
            header.startswith(b"WARC/")
            and len(block) == length
            and block.endswith(BLANK_LINE.encode())
        ):
            raise ValueError(
                f"{file_path} has a damaged WARC record that ends at byte {stream.tell()}"
            )
        yield header + block


def _header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLANK_LINE))


def _target_uri(url: Column) -> Column:
    """Percent-encode line breaks in a URL to prevent header injection."""
    return coalesce(
        regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A"),
        lit("about:blank"),
    )


def _prefix_to_blank_line(record: Column, n: int) -> Column:
    """Return everything before the nth blank line. The cast and the search both preserve invalid UTF-8 bytes."""
    return substring_index(record.cast("string"), BLANK_LINE, n)
