"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores each distinct payload once, keyed
by its SHA-256 digest in ``address``. ``heads`` stores every record's exact header bytes and the address
of its payload. Joining the two reconstructs the original records.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    octet_length,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from stockroom.llm import warc
from stockroom.llm.sieve import deduplicate_rows
from stockroom.operators.frames import lookup_join, summarize
from stockroom.session import checkpoint


def archive_records(records: DataFrame, folder: str) -> None:
    """Write the WARC records in the ``record`` column to a new archive. Other columns are stored in ``heads``.

    Duplicate rows and null records are preserved on restore. Input columns named
    ``head``, ``payload`` or ``address`` are dropped.
    """
    head, payload = warc.split_record(col("record"))
    split_df = records.withColumns({"head": head, "payload": payload}).withColumn(
        "address", _address("payload")
    )
    heads_df = checkpoint(split_df.drop("record", "payload"))
    _write(heads_df, _deduplicate_payloads(split_df, heads_df), folder)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if it is null. When pages share a payload of at least
    ``min_revisit_bytes``, the one with the smallest id gets a response record and the others get
    revisit records that refer to it. A null id sorts last and is omitted from the header; a null URL
    becomes ``about:blank``. Duplicate rows produce duplicate records, pages are never split across
    records, and empty input produces an empty archive. ``captured_at`` defaults to the current time.
    """
    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    pages = pages.withColumn("address", _address("payload"))
    page = struct(
        isnull("page_id").alias("lacks_id"),
        "page_id",
        warc.record_id("page_id", "url", "address").alias("record_id"),
        "url",
        octet_length("payload").alias("bytes"),
        warc.base32_sha1(col("payload")).alias("sha1"),
    )
    metadata_df = checkpoint(pages.select("address", page.alias("page")))
    originals_df = summarize(
        metadata_df.where(f"page.bytes >= {min_revisit_bytes}"),
        ["address"],
        original="min(page)",
    )
    revisit_target = expr(
        "CASE WHEN original.record_id != page.record_id THEN original END"
    )
    heads_df = lookup_join(metadata_df, originals_df, ["address"]).select(
        warc.build_page_head(
            col("page"), revisit_target, captured_at or datetime.now(UTC)
        ).alias("head"),
        when(revisit_target.isNull(), col("address")).alias("address"),
    )
    _write(heads_df, _deduplicate_payloads(pages, metadata_df), folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Restore each archived ``record`` byte for byte. A missing or corrupt payload fails the read."""
    heads_df, payloads_df = (
        spark.read.parquet(f"{folder}/{table}") for table in ("heads", "payloads")
    )
    verified_df = payloads_df.where(_address("payload") == col("address"))
    missing_error = raise_error(
        concat(lit("The archive has no intact payload for "), F.hex("address"))
    )
    payload = when(isnull("address"), lit(b"")).otherwise(
        coalesce("payload", missing_error)
    )
    records = lookup_join(heads_df, verified_df, ["address"]).withColumn(
        "record", warc.join_record(col("head"), payload)
    )
    return records.drop("head", "address", "payload")


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse records written by ``archive_pages``, resolving each revisit to the response that holds its payload.

    Returns ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest`` (SHA-1, computed from
    the bytes), ``record_type``, and ``refers_to`` (the original page's id, for revisits).
    """
    head, payload = warc.split_record(col("record"))
    fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "referred_id": "WARC-Refers-To",
    }
    parsed_df = checkpoint(
        records.select(head.alias("head"), payload.alias("payload")).select(
            warc.header_field(col("head"), warc.PAGE_ID_FIELD)
            .cast("long")
            .alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            warc.base32_sha1(col("payload")).alias("payload_digest"),
            *(
                warc.header_field(col("head"), field).alias(name)
                for name, field in fields.items()
            ),
        )
    )
    responses_df = parsed_df.where("record_type = 'response'")
    lookup_df = responses_df.selectExpr(
        "record_id AS referred_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits_df = parsed_df.where("record_type = 'revisit'").select(
        "page_id", "record_type", "referred_id"
    )
    resolved_df = responses_df.unionByName(
        lookup_join(revisits_df, lookup_df.distinct(), ["referred_id"]),
        allowMissingColumns=True,
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _address(payload: str) -> Column:
    """Return the payload's SHA-256 content address, or null for an empty payload, which is not stored."""
    return when(octet_length(payload) > 0, unhex(sha2(payload, 256)))


def _deduplicate_payloads(payloads_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Deduplicate non-empty payloads by content, given a narrow DataFrame with each row's address."""
    non_empty_df = payloads_df.where("octet_length(payload) > 0").select(
        "address", "payload"
    )
    return deduplicate_rows(non_empty_df, addresses_df.select("address"))


def _write(heads_df: DataFrame, payloads_df: DataFrame, folder: str) -> None:
    """Write both tables, ``heads`` last so that a readable archive is always complete. Raises on a hash collision."""
    payloads_df.write.parquet(f"{folder}/payloads", compression="zstd")
    address_counts_df = (
        heads_df.sparkSession.read.parquet(f"{folder}/payloads")
        .groupBy("address")
        .count()
    )
    if not address_counts_df.where("count > 1").isEmpty():
        raise ValueError("Two different payloads have the same digest")
    heads_df.write.parquet(f"{folder}/heads", compression="zstd")
