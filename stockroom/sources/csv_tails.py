"""Resume reading a growing CSV file from the byte offset where the previous read ended."""

import hashlib
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from stockroom.operators.frames import derive
from stockroom.sources.csv_files import CheckpointedLines
from stockroom.sources.storage import Storage

# File extensions that Spark decompresses on read. These files cannot be resumed from a byte offset.
COMPRESSED = (".gz", ".gzip", ".bz2", ".zst", ".zstd", ".lz4", ".snappy", ".deflate")

_BYTE_ORDER_MARK = "\ufeff".encode()
_WINDOW_BYTES = 1 << 16


class GrowingFile:
    """Inspects small byte ranges around a file's read boundaries. Spark reads the actual content."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri, self._path = uri, unquote(uri)
        self._storage = Storage(spark, self._path)

    def digest_before(self, offset: int) -> str:
        """Hash the bytes just before ``offset`` to detect any edit that shifts them."""
        start = max(offset - _WINDOW_BYTES, 0)
        return hashlib.sha256(self._read(start, offset - start)).hexdigest()

    def ends_line_at(self, offset: int) -> bool:
        """Return whether a line still ends at ``offset``, i.e. a line terminator or EOF follows."""
        next_bytes = self._read(offset, 2)
        return next_bytes.startswith((b"\n", b"\r\n")) or next_bytes in (b"", b"\r")

    def has_more_after(self, offset: int) -> bool:
        """Return whether anything other than a single line terminator follows ``offset``."""
        return self._read(offset, 3) not in (b"", b"\n", b"\r\n")

    def last_line_end(self, offset: int) -> tuple[int, bool]:
        """Return the end offset of the text up to ``offset``, and whether a line feed follows it.

        A trailing partial line that contains only whitespace is excluded.
        """
        if self._read(offset, 1) == b"\n":
            return offset, True
        start = max(offset - _WINDOW_BYTES, 0)
        head, line_feed, partial_line = self._read(start, offset - start).rpartition(
            b"\n"
        )
        return (
            (start + len(head), True)
            if line_feed and not partial_line.strip()
            else (offset, False)
        )

    def first_line_of(self, split_offset: int) -> int:
        """Return the byte offset of the first line a text scan reads from the split at ``split_offset``."""
        if not split_offset:
            return len(_BYTE_ORDER_MARK) * (
                self._read(0, len(_BYTE_ORDER_MARK)) == _BYTE_ORDER_MARK
            )
        while (chunk := self._read(split_offset, _WINDOW_BYTES)) and b"\n" not in chunk:
            split_offset += len(chunk)
        return split_offset + chunk.find(b"\n") + 1

    def resumed(
        self,
        lines: CheckpointedLines,
        split_offset: int | None,
        offset: int,
        header: str,
    ) -> CheckpointedLines:
        """Return ``lines`` with everything before ``offset`` replaced by a single ``header`` line.

        ``split_offset`` is the start of this file's first split in ``lines``, or None if it has none.
        """
        new_lines_df = lines.rows
        if offset and split_offset is not None:
            in_split = (col("_file") == self.uri) & (col("_split") == split_offset)
            sizes_df = new_lines_df.where(in_split).selectExpr(
                "_split", "line_no", "octet_length(value) + 1 AS size"
            )
            preceding_bytes = (
                "sum(size) OVER (PARTITION BY _split ORDER BY line_no) - size"
            )
            offsets_df = derive(
                sizes_df,
                start=f"{self.first_line_of(split_offset)} + {preceding_bytes}",
            )
            (first_new_line_no,) = offsets_df.selectExpr(
                f"min(line_no) + count_if(start <= {offset:d})"
            ).first()
            new_lines_df = new_lines_df.where(
                ~in_split | (col("line_no") >= first_new_line_no)
            )
        header_df = new_lines_df.sparkSession.sql(
            """SELECT ? AS _file, -1L AS _split, 0L AS line_no, ? AS value,
                      false AS opens, false AS closes, false AS is_blank""",
            [self.uri if offset else "", header],
        )
        return replace(
            lines, rows=new_lines_df.unionByName(header_df), first_text=header
        )

    def _read(self, start: int, length: int) -> bytes:
        return self._storage.read_range(self._path, start, length)
