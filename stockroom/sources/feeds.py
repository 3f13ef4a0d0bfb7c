"""Input sources for loads: an append-only CSV export, or any DataFrame with its own ``id`` column."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from stockroom.functions.cells import as_bigint
from stockroom.functions.text import text_literal
from stockroom.layout import MAIN_SOURCE
from stockroom.operators.cleaning import conform_columns
from stockroom.operators.frames import derive, summarize
from stockroom.schema import FEED_TYPES, RECORD_COLUMNS, empty_table_sql
from stockroom.sources import csv_files
from stockroom.sources.csv_tails import COMPRESSED, GrowingFile

logger = logging.getLogger(__name__)


class SourceRewrittenError(ValueError):
    """Previously read data changed in a source with positional ids, which invalidates its watermark."""


class Batch(NamedTuple):
    """New untyped records, and the bookmark to pass to the next read once they are loaded.

    ``unfinished`` counts the partially written records that are deferred to the next read.
    ``redone`` counts the records at the watermark that are re-read because they were loaded while incomplete.
    ``ids`` is the ``id`` column of ``cells``, if the source can compute it more cheaply.
    """

    cells: DataFrame
    bookmark: dict | None = None
    unfinished: int = 0
    redone: int = 0
    ids: DataFrame | None = None


class Source(Protocol):
    """What a load needs of a source. ``name`` is its key in the control table and the run log."""

    name: str

    def read(
        self,
        spark: SparkSession,
        after: int | None = None,
        bookmark: dict | None = None,
    ) -> Batch:
        """Read ``id`` and the 24 record columns for ids greater than ``after``, or for all records if it is None.

        Rows with a null id are always included so that id validation can detect them. A ``bookmark``
        must come from a batch whose ids are all at or below ``after``.
        """


@dataclass(frozen=True)
class TableSource:
    """A DataFrame source with its own ``id`` column. The watermark filter is pushed down to the scan."""

    rows: DataFrame
    name: str = MAIN_SOURCE

    def read(
        self,
        spark: SparkSession,
        after: int | None = None,
        bookmark: dict | None = None,
    ) -> Batch:
        """See ``Source``. Non-integer ids become null."""
        id_type = dict(self.rows.dtypes).get("id")
        df = conform_columns(self.rows, keep=["id"] if id_type else [])
        if id_type not in (None, "bigint"):
            df = derive(df, id=as_bigint("CAST(id AS STRING)"))
        return Batch(_filter_after_id(df, after))


class _Bookmark(NamedTuple):
    """The position where a read of ``path`` ended: byte ``offset`` in ``file``, with a total count of ``records``.

    ``files_before`` is a hash of the earlier files' names and sizes. ``digest`` is a hash of the last bytes read.
    """

    path: str = ""
    file: str = ""
    offset: int = 0
    records: int = 0
    header: str = ""
    files_before: int = 0
    digest: str = ""


@dataclass(frozen=True)
class CsvSource:
    """An append-only CSV source: a single file, or a directory of files with the same header, read in path order.

    Records get positional ids 1..n unless ``has_ids`` indicates an existing ``id`` column. Files of
    any size are read in splits, even with multiline fields. The header must contain the ``required``
    columns. Other absent columns are read as missing values.

    With a bookmark, a read skips the files and splits that are already loaded. If earlier files or
    the bytes before the bookmark have changed, a source with its own ids is re-read in full, and one
    with positional ids raises ``SourceRewrittenError`` until its watermark is reset. An edit further
    back that preserves the file size is not detected.
    """

    path: str
    name: str = MAIN_SOURCE
    has_ids: bool = False
    required: Sequence[str] = RECORD_COLUMNS

    def read(
        self,
        spark: SparkSession,
        after: int | None = None,
        bookmark: dict | None = None,
    ) -> Batch:
        """See ``Source``. Raises on a missing column, a malformed record or a header mismatch.

        If ``after`` is given, a last record with too few fields and no line terminator is deferred to the
        next read. One truncated in its last field looks complete; with positional ids, it is re-read once it grows.
        """
        start = (
            _Bookmark(**bookmark)
            if bookmark and bookmark.get("path") == self.path
            else _Bookmark()
        )
        file_stats = self._list_files(spark, start.file)
        if start.file and not _is_bookmark_valid(spark, start, file_stats):
            if not self.has_ids:
                raise SourceRewrittenError(
                    f"{self.path} has changed before its end. Reset its watermark to reload it."
                )
            start = _Bookmark()
        reread_count = 0
        if start.offset and not GrowingFile(spark, start.file).ends_line_at(
            start.offset
        ):
            reread_count = int(after == start.records and not self.has_ids)
            start, after = _Bookmark(), after - reread_count
        if start.file == file_stats.last and not GrowingFile(
            spark, start.file
        ).has_more_after(start.offset):
            return Batch(spark.sql(empty_table_sql(FEED_TYPES)), bookmark)

        parsed, end_offset, is_terminated = self._parse_from(spark, start, file_stats)
        incomplete_count = 0
        if after is not None and parsed.records.count and not is_terminated:
            file, field_count, record_length = parsed.last_record()
            if file == file_stats.last and field_count < len(parsed.fields):
                logger.warning(
                    "The last record of %s is unfinished, and left for the next run",
                    file,
                )
                parsed = parsed.without_last()
                end_offset = end_offset - record_length - 1
                incomplete_count = 1
        df = parsed.cells(self.required, self.has_ids, start.records)
        total = start.records + parsed.records.count
        if after and total < after and not self.has_ids:
            logger.warning(
                "%s ends at id %d, below its watermark %d. Was it rewritten?",
                self.path,
                total,
                after,
            )
        digest = GrowingFile(spark, file_stats.last).digest_before(end_offset)
        end = _Bookmark(
            self.path,
            file_stats.last,
            end_offset,
            total,
            parsed.header,
            file_stats.before_last,
            digest,
        )
        # An empty batch is never written, so a header mismatch only surfaces if id validation scans the full records.
        is_empty = total <= max(after or 0, start.records)
        ids_df = (
            None
            if self.has_ids or is_empty
            else _filter_after_id(parsed.ids(start.records), after)
        )
        return Batch(
            _filter_after_id(df, after),
            end._asdict(),
            incomplete_count,
            reread_count,
            ids_df,
        )

    def _list_files(self, spark: SparkSession, start_file: str) -> Row:
        files_df = spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        (file_stats,) = summarize(
            files_df.selectExpr(
                "_metadata.file_path AS file",
                "length",
                "xxhash64(path, length) AS fingerprint",
            ),
            [],
            last="max(file)",
            last_length="max_by(length, file)",
            start_length=f"max(length) FILTER (WHERE file = {text_literal(start_file)})",
            before_last="bit_xor(fingerprint) ^ max_by(fingerprint, file)",
            before_start=f"bit_xor(if(file < {text_literal(start_file)}, fingerprint, 0))",
        ).collect()
        return file_stats

    def _parse_from(
        self, spark: SparkSession, start: _Bookmark, file_stats: Row
    ) -> tuple[csv_files.ParsedCsv, int, bool]:
        """Return the CSV parsed from ``start``, its end offset in the last file, and whether a newline follows."""
        file_col = col("_metadata.file_path")
        last_file_sql = text_literal(file_stats.last or "")
        ends_after_offset = expr(
            f"_metadata.file_block_start + _metadata.file_block_length > {start.offset:d}"
        )
        text_df = csv_files.scan_text(spark, self.path).where(
            file_col.between(start.file, file_stats.last or "")
        )
        lines, metrics = csv_files.store_lines(
            text_df.where((file_col != start.file) | ends_after_offset),
            resumed_split=f"min(if(_file = {text_literal(start.file)}, _split, NULL))",
            last_file_split=f"min(if(_file = {last_file_sql}, _split, NULL))",
            last_file_bytes=f"sum(if(_file = {last_file_sql}, octet_length(value) + 1, 0))",
            last_file_texts=f"count_if(_file = {last_file_sql} AND NOT is_blank)",
        )
        if start.file:
            lines = GrowingFile(spark, start.file).resumed(
                lines, metrics["resumed_split"], start.offset, start.header
            )
        parsed = csv_files.parse(lines)
        if not metrics["last_file_texts"]:
            return parsed, start.offset if start.file == file_stats.last else 0, True
        if file_stats.last.endswith(COMPRESSED):
            return parsed, file_stats.last_length, True
        last_file = GrowingFile(spark, file_stats.last)
        read_offset = (
            last_file.first_line_of(metrics["last_file_split"])
            + metrics["last_file_bytes"]
            - 1
        )
        return parsed, *last_file.last_line_end(read_offset)


def _is_bookmark_valid(
    spark: SparkSession, bookmark: _Bookmark, file_stats: Row
) -> bool:
    """Return whether the data before the bookmark appears unchanged."""
    if (
        file_stats.before_start != bookmark.files_before
        or (file_stats.start_length or -1) < bookmark.offset
    ):
        return False
    return (
        GrowingFile(spark, bookmark.file).digest_before(bookmark.offset)
        == bookmark.digest
    )


def _filter_after_id(df: DataFrame, after: int | None) -> DataFrame:
    return (
        df.where(f"id > {after:d} OR id IS NULL")
        if after is not None and "id" in df.columns
        else df
    )
