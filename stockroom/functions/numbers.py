"""Validation and cleaning rules for numeric columns."""

INFINITY = "CAST('inf' AS DOUBLE)"


def null_if_negative(value: str) -> str:
    """Replace negative values with null, keeping zero. Used for prices and costs in staging."""
    return f"CASE WHEN {value} >= 0 THEN {value} END"


def is_finite(value: str) -> str:
    """True for a number that is neither infinite nor NaN."""
    return f"(abs(CAST({value} AS DOUBLE)) < {INFINITY})"


def is_amount(value: str) -> str:
    """True for a finite, non-negative number."""
    return f"({value} >= 0 AND {value} < {INFINITY})"
