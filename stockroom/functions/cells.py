"""Parse source cells and classify them as missing, numeric or invalid.

Every function takes a SQL expression for a string column and returns a SQL expression. The
expressions never raise on any cell value, with or without ANSI mode.
"""

from collections.abc import Mapping

# Strings that represent a missing value, matched exactly.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)

# Spark's cast is too lenient for numeric validation: it parses '7d' as 7 and 'NAN' as NaN.
_FINITE_PATTERN = r"\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*"
_INFINITY_PATTERN = r"[+-]?(?i:inf|infinity)"
# Fast-path formats that cover nearly all cells.
_PLAIN_NUMBER_PATTERNS = {"bigint": r"-?\d{1,18}+", "double": r"-?\d++\.?\d*+"}


def is_missing(cell: str) -> str:
    """True for a null cell or a null token."""
    return f"({cell} IS NULL OR {cell} IN ({_NULL_TOKENS_SQL}))"


def is_number(cell: str) -> str:
    """True for decimal or scientific notation with optional surrounding whitespace, or an infinity literal."""
    return rf"({cell} RLIKE r'^(?:{_FINITE_PATTERN}|{_INFINITY_PATTERN})\z')"


def are_plain_numbers(column_types: Mapping[str, str]) -> str:
    """True if every column matches the plain numeric format for its type. Uses a single regex match per row."""
    cells = " || ';' || ".join(column_types)
    pattern = ";".join(_PLAIN_NUMBER_PATTERNS[dtype] for dtype in column_types.values())
    return rf"coalesce(({cells}) RLIKE r'^{pattern}\z', false)"


def as_text(cell: str) -> str:
    """Return the cell unchanged, or null if it is missing."""
    return f"CASE WHEN {cell} NOT IN ({_NULL_TOKENS_SQL}) THEN {cell} END"


def as_double(cell: str) -> str:
    """Cast the cell to double, or return null if it is not numeric. Never returns NaN."""
    return f"CASE WHEN {is_number(cell)} THEN CAST({cell} AS DOUBLE) END"


def as_bigint(cell: str) -> str:
    """Cast the cell to bigint, or return null if it is not an integer that fits in 64 bits.

    Plain digits are cast directly. Other formats are rare and are parsed in a lambda, which keeps the
    generated code of a 24-column projection small enough for the JIT compiler.
    """
    return (
        rf"CASE WHEN {cell} RLIKE r'^{_PLAIN_NUMBER_PATTERNS['bigint']}\z' THEN CAST({cell} AS BIGINT) "
        f"ELSE transform(array({cell}), text -> {_parse_bigint('text')})[0] END"
    )


def _parse_bigint(text: str) -> str:
    """Parse a bigint, checking the digits for a fraction because a double cannot distinguish 2**53 from 2**53 + 0.5."""
    exponent = (
        rf"coalesce(try_cast(regexp_substr({text}, r'(?<=[eE])[+-]?\d+') AS INT), 0)"
    )
    decimal_places = rf"length(regexp_extract({text}, r'\.(\d*[1-9])'))"
    trailing_zeros = rf"length(regexp_extract({text}, r'^[^.eE]*[1-9](0*+)\.?0*[eE]'))"
    return rf"""CASE
        WHEN {text} IS NULL OR NOT {text} RLIKE r'^{_FINITE_PATTERN}\z' THEN NULL
        WHEN NOT {text} RLIKE '^[^eE]*[1-9]' THEN 0L
        WHEN abs(CAST({text} AS DOUBLE)) BETWEEN 1 AND 1e19 AND {exponent} + {trailing_zeros} >= {decimal_places}
        THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def cast_cell(cell: str, dtype: str) -> str:
    """Cast the cell to ``string``, ``double`` or ``bigint``, returning null if it is missing or invalid."""
    return {"string": as_text, "double": as_double, "bigint": as_bigint}[dtype](cell)
