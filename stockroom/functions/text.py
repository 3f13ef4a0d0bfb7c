"""Escaping for SQL string literals."""


def text_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal. Dollar signs are also escaped to prevent Spark's ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
