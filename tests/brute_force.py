"""Pure Python reference implementations of cell casting and CSV parsing, written for clarity rather than speed."""

import math
import re
from fractions import Fraction
from typing import NamedTuple

from stockroom.functions.cells import NULL_TOKENS
from stockroom.schema import RECORD_COLUMNS, RECORD_TYPES, SOURCE_HEADERS

_FINITE = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
_INFINITE = re.compile(r"[+-]?(inf|infinity)", re.ASCII | re.IGNORECASE)


def cast_cell(cell: str | None, data_type: str):
    if cell is None or cell in NULL_TOKENS:
        return None
    if data_type == "string":
        return cell
    if not (_FINITE.fullmatch(cell) or _INFINITE.fullmatch(cell)):
        return None
    if data_type == "double":
        return float(cell)
    if not float(cell) or math.isinf(float(cell)):
        return (
            0
            if re.fullmatch(r"[^1-9i]*([eE].*)?", cell, re.IGNORECASE | re.DOTALL)
            else None
        )
    value = Fraction(cell.strip())
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


class ParsedFile(NamedTuple):
    verdict: str
    missing_columns: str | None = None
    extra_columns: int | None = None
    record_count: int | None = None
    records: tuple[tuple, ...] = ()


def split_csv(text: str) -> list[list[str]] | None:
    """Split ``text`` into rows of cells, one character at a time. Return None on an unterminated quote."""
    text = text.removeprefix("\ufeff")
    rows = []
    cells = []
    cell = ""
    line_start = 0
    field_start = 0
    pos = 0
    while pos <= len(text):
        if pos == len(text) or text[pos] == "\n" or text.startswith("\r\n", pos):
            if text[line_start:pos].strip(" \t\r\f\v"):
                rows.append([*cells, cell])
            pos += 2 if text.startswith("\r\n", pos) else 1
            cells = []
            cell = ""
            line_start = pos
            field_start = pos
        elif text[pos] == ",":
            pos += 1
            cells, cell, field_start = [*cells, cell], "", pos
        elif text[pos] == '"' and pos == field_start:
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                cell += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            cell += text[pos]
            pos += 1
    return rows


def parse_file(text: str) -> ParsedFile:
    rows = split_csv(text)
    if rows == []:
        return ParsedFile("empty")
    if rows is None or any(len(row) > len(rows[0]) for row in rows):
        return ParsedFile("malformed")
    header, *data_rows = rows
    column_indexes = {
        name: next(
            (
                n
                for n, field in enumerate(header)
                if field in (name, SOURCE_HEADERS[name])
            ),
            None,
        )
        for name in RECORD_COLUMNS
    }
    missing = [name for name, index in column_indexes.items() if index is None]
    file_stats = (
        ",".join(missing),
        len(header) - len(column_indexes) + len(missing),
        len(data_rows),
    )
    if missing:
        return ParsedFile("missing_columns", *file_stats)
    padded_rows = [row + [None] * len(header) for row in data_rows]
    records = [
        tuple(
            cast_cell(row[column_indexes[name]], data_type)
            for name, data_type in RECORD_TYPES.items()
        )
        for row in padded_rows
    ]
    return ParsedFile("ok", *file_stats, tuple(records))
