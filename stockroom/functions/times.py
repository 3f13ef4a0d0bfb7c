"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone and give incorrect results
around daylight saving transitions. These expressions avoid that conversion.
"""

from datetime import UTC, datetime


def seconds_between(start: str, end: str) -> str:
    """Return the signed number of seconds from ``start`` to ``end``, with microsecond precision."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE)"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's calendar month."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used for load timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a ``TIMESTAMP_NTZ`` SQL literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
