"""Date-based data skipping, so that a batch reads only the stored rows for the days it covers.

Parquet predicate pushdown works on dates but not on ``TIMESTAMP_NTZ``. Tables that every batch
reads therefore have a ``day`` column, and their files are sorted by it.
"""

from pyspark.sql import DataFrame

from stockroom.operators.frames import derive
from stockroom.session import checkpoint_and_measure


def with_day_partition(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Derive ``day`` from ``timestamp_col`` and sort each partition by it, so that output files are sorted."""
    return derive(df, day=f"CAST({timestamp_col} AS DATE)").sortWithinPartitions("day")


def checkpoint_with_day_filter(
    batch: DataFrame, timestamp_col: str, margin_seconds: int = 0
) -> tuple[DataFrame, str]:
    """Return the checkpointed batch and a ``day`` predicate for its timestamps plus and minus ``margin_seconds``."""

    def distinct_days_sql(offset_seconds: int) -> str:
        return f"collect_set(unix_date(CAST({timestamp_col} + INTERVAL {offset_seconds:d} SECONDS AS DATE)))"

    checkpointed_df, metrics = checkpoint_and_measure(
        batch,
        days=f"array_union({distinct_days_sql(-margin_seconds)}, {distinct_days_sql(margin_seconds)})",
        untimed=f"count_if({timestamp_col} IS NULL)",
    )
    predicates = ["day IS NULL"] if metrics["untimed"] else []
    if metrics["days"]:
        predicates.append(
            f"day IN ({', '.join(f'date_from_unix_date({day})' for day in metrics['days'])})"
        )
    return checkpointed_df, " OR ".join(predicates) or "false"
