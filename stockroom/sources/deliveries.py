"""Read, validate and parse delivered CSV files.

Each file is one row, with its text in ``content``, and is parsed using its own header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, octet_length

from stockroom.functions import csv_text
from stockroom.operators.frames import derive, lookup_join, summarize
from stockroom.operators.ordering import group_ordered, sum_before
from stockroom.schema import RECORD_COLUMNS, SOURCE_HEADERS
from stockroom.session import checkpoint

STRUCTURE_COLUMNS = ("verdict", "missing_columns", "extra_columns", "record_count")

# Records from files above this size are repartitioned across tasks in chunks of _RECORDS_PER_CHUNK.
LARGE_FILE_BYTES = 4 * 1024**2
_RECORDS_PER_CHUNK = 5000

_RECORD_LINES = "slice(_lines, 2, size(_lines))"
_NAMES = f"array{RECORD_COLUMNS}"
_HEADERS = f"array{tuple(SOURCE_HEADERS.values())}"


def read_landing_folder(
    spark: SparkSession, path: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read the UTF-8 files under ``path`` as deliveries. An overwritten file counts as a new delivery.

    Each file is loaded as a single value, so it must be under 2 GB. ``CsvSource`` reads files of any size.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # Filters on the metadata column prune files from the listing before their content is read.
    modified_micros = "unix_micros(_metadata.file_modification_time)"
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        f"TIMESTAMP_NTZ '1970-01-01' + {modified_micros} * INTERVAL 1 MICROSECOND AS arrived_at",
        "make_valid_utf8(CAST(content AS STRING)) AS content",
    )


def check_files(files: DataFrame) -> DataFrame:
    """Validate each file's structure, replacing ``content`` with the validation results.

    ``verdict`` is ``empty`` (no header), ``malformed`` (an unclosed quote, or a record with more fields
    than the header), ``missing_columns`` or ``ok``. ``missing_columns``, ``extra_columns`` and
    ``record_count`` are null for empty and malformed files.
    """
    return _parse_file_structure(files).drop("_lines", "_header", "_places")


def drop_incomplete_records(files: DataFrame) -> DataFrame:
    """Drop a partially written last record (too few fields and no line terminator) from each file's ``content``."""
    lines_df = derive(
        files,
        _lines=f"if(endswith(content, '\\n'), NULL, {csv_text.split_lines('content')})",
    )
    boundary_lines_df = derive(
        lines_df,
        _header="get(_lines, 0)",
        _last="if(size(_lines) > 1, element_at(_lines, -1), NULL)",
    )
    is_incomplete = f"""endswith(content, _last) AND NOT {csv_text.has_unclosed_quote("_last")}
        AND size({csv_text.split_fields("_last")}) < size({csv_text.split_fields("_header")})"""
    truncated_df = derive(
        boundary_lines_df,
        content=f"if({is_incomplete}, left(content, length(content) - length(_last)), content)",
    )
    return truncated_df.drop("_lines", "_header", "_last")


def find_unknown_headers(files: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return unrecognized header fields with their file count and latest arrival time.

    ``probable_column`` is the closest match by edit distance among the same file's missing columns,
    ignoring case, padding and underscores. It is null if none is within ``max_edits``.
    """
    unknown_fields_df = _parse_file_structure(files).selectExpr(
        "arrived_at",
        "missing_columns",
        f"explode(if(missing_columns IS NULL, NULL, array_except(_header, {_NAMES} || {_HEADERS}))) AS field",
    )
    distance = (
        "levenshtein(lower(trim(replace(field, '_', ' '))), replace(name, '_', ' '))"
    )
    candidates = f"transform(split(nullif(missing_columns, ''), ','), name -> struct({distance} AS edits, name AS name))"
    return summarize(
        derive(unknown_fields_df, closest=f"array_min({candidates})"),
        [
            "field",
            f"CASE WHEN closest.edits <= {max_edits:d} THEN closest.name END AS probable_column",
        ],
        files="count(*)",
        last_arrived_at="max(arrived_at)",
    )


def parse_records(
    files: DataFrame, keep: Sequence[str] = ("file_id",), mark_empty: bool = False
) -> DataFrame:
    """Parse files with an ``ok`` verdict into the ``keep`` columns, ``record_no`` and the 24 record columns as strings.

    If ``mark_empty`` is set, a header-only file produces one row with a null ``record_no``.
    """
    # Filter inside the generator so predicate pushdown does not make Spark repeat the whole parse.
    lines = f"""CASE
        WHEN verdict != 'ok' THEN array()
        WHEN {mark_empty} AND record_count = 0 THEN array(NULL)
        ELSE {_RECORD_LINES}
    END"""
    (max_file_bytes,) = files.selectExpr("max(octet_length(content))").first()
    return _extract_records(files, keep, lines, max_file_bytes)


def parse_validated_records(files: DataFrame, largest: int | None) -> DataFrame:
    """Parse files known to be ``ok`` and at most ``largest`` bytes, like ``parse_records`` but in a single pass."""
    return _extract_records(files, ["file_id"], _RECORD_LINES, largest)


def parse_records_with_ids(
    files: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Run ``parse_records`` and assign a sequential ``row_id`` (1..n) across files in arrival order.

    Only per-file record counts are sorted. Each id is the ``record_no`` plus the number of records in earlier files.
    """
    file_columns = ("file_id", "arrived_at", "record_count")
    records_df = checkpoint(
        parse_records(files, file_columns).select(*file_columns, "record_no", *columns)
    )
    record_counts = group_ordered(
        records_df.where("record_no = 1").select(*file_columns),
        [],
        ["arrived_at", "file_id"],
    )
    offsets_df = record_counts.add(
        records_before=sum_before("record_count")
    ).rows.select("file_id", "records_before")
    return lookup_join(records_df, offsets_df, ["file_id"]).selectExpr(
        "records_before + record_no AS row_id", "file_id", "record_no", *columns
    )


def _extract_records(
    files: DataFrame, keep: Sequence[str], lines: str, largest: int | None
) -> DataFrame:
    def explode_lines(df: DataFrame) -> DataFrame:
        return _parse_file_structure(df).selectExpr(
            *keep, "_places", f"posexplode({lines}) AS (_index, _line)"
        )

    if largest and largest > LARGE_FILE_BYTES:
        is_large = octet_length("content") > LARGE_FILE_BYTES
        chunks_df = explode_lines(files.where(is_large)).repartition(
            *keep, expr(f"_index DIV {_RECORDS_PER_CHUNK}")
        )
        lines_df = explode_lines(files.where(~is_large)).union(chunks_df)
    else:
        lines_df = explode_lines(files)
    cells_df = derive(
        lines_df,
        record_no="if(_line IS NULL, NULL, _index + 1L)",
        _cells=csv_text.split_fields("_line"),
    )
    return cells_df.selectExpr(
        *keep,
        "record_no",
        *(
            f"get(_cells, _places[{index}]) AS {name}"
            for index, name in enumerate(RECORD_COLUMNS)
        ),
    )


def _parse_file_structure(files: DataFrame) -> DataFrame:
    """Derive ``STRUCTURE_COLUMNS``, ``_lines``, ``_header`` and ``_places`` (each record column's field index)."""
    lines_df = derive(files, _lines=csv_text.split_lines("content")).drop("content")
    with_header_df = derive(lines_df, _header=csv_text.split_fields("get(_lines, 0)"))

    def index_sql(field: str) -> str:
        return f"if(array_contains(_header, {field}), CAST(array_position(_header, {field}) AS INT) - 1, NULL)"

    column_indices = f"zip_with({_NAMES}, {_HEADERS}, (name, header) -> least({index_sql('name')}, {index_sql('header')}))"
    indexed_df = derive(
        with_header_df,
        _places=f"if(_header = {_HEADERS}, sequence(0, {len(RECORD_COLUMNS) - 1}), {column_indices})",
        _readable=f"""size(_lines) > 0
            AND NOT {csv_text.has_unclosed_quote("try_element_at(_lines, -1)")}
            AND NOT exists(_lines, line -> {csv_text.exceeds_field_count("line", "size(_header)")})""",
    )
    return derive(
        indexed_df,
        verdict=f"""CASE
            WHEN size(_lines) = 0 THEN 'empty'
            WHEN NOT _readable THEN 'malformed'
            WHEN size(array_compact(_places)) < {len(RECORD_COLUMNS)} THEN 'missing_columns'
            ELSE 'ok'
        END""",
        missing_columns=f"if(_readable, array_join(filter({_NAMES}, (name, n) -> _places[n] IS NULL), ','), NULL)",
        extra_columns="if(_readable, size(_header) - size(array_compact(_places)), NULL)",
        record_count="if(_readable, size(_lines) - 1L, NULL)",
    ).drop("_readable")
