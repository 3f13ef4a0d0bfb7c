"""SQL expressions for parsing CSV text stored in a string column.

Spark's CSV reader applies one header to a whole directory and silently accepts unclosed quotes.
Incoming files each have their own header and must be rejected when malformed, so these expressions
split them into records and fields instead. No pattern backtracks: matching takes linear time and
constant stack space regardless of field length.
"""

_QUOTED_CONTENT_PATTERN = '(?>[^"]*)(?:""(?>[^"]*))*+'
# Only a quote at the start of a field begins quoting; an unclosed quote extends to the end of the text.
_QUOTED_FIELD_PATTERN = rf'"(?<![^,\n]"){_QUOTED_CONTENT_PATTERN}"?+'
_LINE_PATTERN = (
    rf'(?<![^\n])(?=[^\S\n]*+\S)(?:(?>[^"\r\n]+)|{_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
)
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?>[^,]*)'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?>[^,]*)'


def split_lines(text: str) -> str:
    """The header and records of a file, without byte order mark, line ends and blank lines."""
    body = rf"CASE WHEN startswith({text}, '\ufeff') THEN substring({text}, 2) ELSE {text} END"
    return f"regexp_extract_all({body}, r'{_LINE_PATTERN}', 0)"


def has_unclosed_quote(line: str) -> str:
    """True if the line ends inside a quoted field."""
    return rf"""(contains({line}, '"') AND NOT {line} RLIKE r'^{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z')"""


def exceeds_field_count(line: str, max_fields: str | int) -> str:
    """True if the line has more than ``max_fields`` fields."""
    has_enough_commas = f"substring_index({line}, ',', {max_fields}) != {line}"
    without_quoted = f"regexp_replace({line}, r'{_QUOTED_FIELD_PATTERN}', '')"
    return (
        f"({has_enough_commas} AND size(split({without_quoted}, ',')) > {max_fields})"
    )


def split_fields(line: str) -> str:
    """Split the line into an array of unquoted fields."""
    fields = f"regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})', 1)"
    quoted_pattern = f"""r'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'"""
    unquoted = f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"') || regexp_extract(field, {quoted_pattern}, 2)"""
    return f"""CASE
        WHEN contains({line}, '"')
        THEN transform({fields}, field -> CASE WHEN startswith(field, '"') THEN {unquoted} ELSE field END)
        ELSE split({line}, ',')
    END"""
