"""Read and write CSV files that share a header.

Files of all sizes use the same parser: a splittable text scan is checkpointed once, then parsed
with the rules in ``csv_text``, which also apply to delivered files.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from stockroom.functions import csv_text
from stockroom.functions.cells import as_bigint
from stockroom.functions.text import text_literal
from stockroom.operators.frames import derive
from stockroom.schema import RECORD_COLUMNS, SOURCE_HEADERS, locate_columns
from stockroom.session import checkpoint_and_measure
from stockroom.sources.csv_lines import CsvRecords, annotate_lines, build_records

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CheckpointedLines:
    """Checkpointed ``annotate_lines`` output, so later passes see a consistent snapshot even if the files grow.

    ``first_text`` is the first non-blank line. ``irregular`` counts lines that are blank or leave a quote open.
    """

    rows: DataFrame
    first_text: str | None
    irregular: int


@dataclass(frozen=True)
class ParsedCsv:
    """Numbered ``records``, with the first file's raw ``header`` and its parsed ``fields``."""

    records: CsvRecords
    header: str
    fields: list[str]

    def cells(
        self,
        required: Sequence[str] = RECORD_COLUMNS,
        has_ids: bool = False,
        id_offset: int = 0,
    ) -> DataFrame:
        """Return ``id`` and the 24 record columns as strings.

        Ids start at ``id_offset + 1``, or are read from the files if ``has_ids`` is set.

        Raises immediately if the header is missing a ``required`` column. A record with more fields than
        the header, or a file with a different header, fails only when the result is evaluated.
        """
        column_indices = locate_columns(self.fields, required)
        header_matches = f"cells = array({', '.join(map(text_literal, self.fields))})"
        # Use a generator so Spark does not re-split the record for every downstream reference to its cells.
        validated_df = _with_cells(self.records.rows).selectExpr(
            f"number + {id_offset:d} AS id",
            f"""explode(CASE
                WHEN number IS NULL THEN if({header_matches}, NULL, raise_error('Other header in ' || _file))
                WHEN size(cells) <= {len(self.fields)} THEN array(cells)
                ELSE raise_error(format_string('Malformed CSV record in %s: %.200s', _file, value))
            END) AS cells""",
        )
        source_id = (
            [f"{as_bigint(f'get(cells, {self.fields.index('id')})')} AS id"]
            if "id" in self.fields
            else []
        )
        cell_exprs = {
            name: f"nullif(get(cells, {index}), '')"
            for name, index in column_indices.items()
        }
        columns = (
            f"{cell_exprs.get(name, 'CAST(NULL AS STRING)')} AS {name}"
            for name in RECORD_COLUMNS
        )
        return validated_df.selectExpr(*(source_id if has_ids else ["id"]), *columns)

    def ids(self, id_offset: int = 0) -> DataFrame:
        """Return the ids that ``cells`` generates for ``id_offset``, without splitting or validating records."""
        return self.records.numbers.selectExpr(f"number + {id_offset:d} AS id")

    def last_record(self) -> tuple[str, int, int]:
        """Return the last record's file path, field count and size in bytes."""
        last_df = derive(
            self.records.rows.where(f"number = {self.records.count:d}"),
            bytes="octet_length(value)",
        )
        return tuple(
            _with_cells(last_df)
            .selectExpr("_file", "size(cells)", "bytes")
            .collect()[0]
        )

    def without_last(self) -> "ParsedCsv":
        """Return a copy without the last record."""
        df, count, numbers_df = self.records
        is_not_last = f"NOT number <=> {count:d}"
        return replace(
            self,
            records=CsvRecords(
                df.where(is_not_last), count - 1, numbers_df.where(is_not_last)
            ),
        )


def scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the files under ``paths`` as lines, splitting only on line feeds so carriage returns are preserved."""
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)


def store_lines(text: DataFrame, /, **measures: str) -> tuple[CheckpointedLines, dict]:
    """Apply ``annotate_lines`` to a ``scan_text`` result and checkpoint it, also computing the given SQL aggregates."""
    lines_df, metrics = checkpoint_and_measure(
        annotate_lines(text),
        first_text="min(if(is_blank, NULL, struct(_file, _split, line_no, value))).value",
        irregular="count_if(opens OR is_blank)",
        **measures,
    )
    return (
        CheckpointedLines(
            lines_df, metrics.pop("first_text"), metrics.pop("irregular")
        ),
        metrics,
    )


def parse(lines: CheckpointedLines) -> ParsedCsv:
    """Parse lines into records and a header. Raises ``ValueError`` on an unclosed quote in any column."""
    records = build_records(lines.rows, one_per_line=not lines.irregular)
    header = lines.first_text
    if header is None:
        return ParsedCsv(records, "", [])
    if lines.irregular and '"' in header:
        (header,) = (
            records.rows.where("number IS NULL").agg(min_by("value", "_file")).first()
        )
    (fields,) = (
        _with_cells(lines.rows.sparkSession.sql("SELECT ? AS value", [header]))
        .select("cells")
        .first()
    )
    return ParsedCsv(records, header, fields)


def export_csv(records: DataFrame, path: str, with_ids: bool = False) -> None:
    """Write records as CSV to the new directory ``path``, using the source header names.

    If ids are omitted, the output is globally sorted by id, since position is then a record's only identifier.
    """
    aliases = [f"{name} AS `{header}`" for name, header in SOURCE_HEADERS.items()]
    output_df = (
        records.selectExpr("id", *aliases)
        if with_ids
        else records.orderBy("id").selectExpr(*aliases)
    )
    output_df.write.options(**DIALECT).csv(path)


def _with_cells(records: DataFrame) -> DataFrame:
    stripped_df = derive(
        records,
        value=r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
    )
    return derive(stripped_df, cells=csv_text.split_fields("value"))
