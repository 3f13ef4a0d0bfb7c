"""DuckDB SQL fragments shared across queries."""

from stockroom.functions.cells import NULL_TOKENS
from stockroom.schema import NUMERIC_COLUMNS, RECORD_COLUMNS, RECORD_TYPES, TEXT_COLUMNS

RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
FEED_WATERMARK = "(SELECT coalesce(max(last_processed_id), 0) FROM load_watermarks WHERE table_name = 'supply_feed')"
EXTRACTS_WITH_WATERMARKS = """(
    SELECT e.*, coalesce(w.last_processed_id, 0) AS watermark
    FROM source_extracts e LEFT JOIN load_watermarks w USING (table_name)
)"""


def is_missing(column: str) -> str:
    """Return a predicate that is true when ``column`` is null or holds a null token."""
    return f"({column} IS NULL OR {column} IN {NULL_TOKENS})"


def number(column: str) -> str:
    """Return a predicate that is true when ``column`` holds a numeric string."""
    pattern = (
        r"[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[[:space:]]*|[+-]?inf(inity)?"
    )
    return f"regexp_full_match({column}, '(?i){pattern}')"


def cast_column(name: str) -> str:
    """Return an expression that casts a record column from string to its declared type."""
    stripped = f"regexp_replace({name}, '[[:space:]]', '', 'g')"
    decimal = f"TRY_CAST({stripped} AS DECIMAL(38, 18))"
    return {
        "string": f"CASE WHEN NOT {is_missing(name)} THEN {name} END",
        "double": f"CASE WHEN {number(name)} THEN TRY_CAST({stripped} AS DOUBLE) END",
        "bigint": f"CASE WHEN {number(name)} AND {decimal} = trunc({decimal}) THEN TRY_CAST({decimal} AS BIGINT) END",
    }[RECORD_TYPES[name]]


def filled(relation: str) -> str:
    """Return a subquery that fills nulls in typed records with default values."""
    defaults = {
        **dict.fromkeys(NUMERIC_COLUMNS, "0"),
        **dict.fromkeys(TEXT_COLUMNS, "'UNKNOWN'"),
    }
    columns = ", ".join(
        f"coalesce({name}, {defaults[name]}) AS {name}" for name in RECORD_COLUMNS
    )
    return f"(SELECT id, {columns} FROM {relation})"


def latest_per_sku(relation: str) -> str:
    """Return a subquery that keeps the row with the highest id for each sku."""
    return f"(SELECT * FROM {relation} QUALIFY id = max(id) OVER (PARTITION BY sku))"


def curated(relation: str) -> str:
    """Return a subquery that curates typed records by filling nulls and deduplicating on sku."""
    return latest_per_sku(filled(relation))


def seconds(start: str, end: str) -> str:
    """Return an expression for the signed number of seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


TYPED_FEED = f"(SELECT id, {', '.join(f'{cast_column(name)} AS {name}' for name in RECORD_COLUMNS)} FROM supply_feed)"
