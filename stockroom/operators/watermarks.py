"""The control table: one row per source with its watermark, the highest id already loaded.

A source without a row, or with a null there, has watermark 0. No load reads the status.
"""

from pyspark.sql import DataFrame

from stockroom.functions.id_words import (
    bitmap_bit_mask,
    bitmap_to_ids,
    bitmap_word_index,
)
from stockroom.functions.times import time_literal, utc_now
from stockroom.operators.frames import derive, lookup_join, scalar_aggregate, summarize
from stockroom.operators.ordering import (
    first_after,
    group_ordered,
    last_before,
    number_rows,
    rank_values,
)
from stockroom.schema import WATERMARK_TYPES

# Valid control table statuses. The first is the default for new sources.
STATUSES = ("active", "paused", "archived")
IS_VALID_CHANGE = f"(status IS NULL OR status IN {STATUSES})"


def get_watermark(control: DataFrame, source: str) -> int:
    """Return the watermark for ``source``, or 0 if it has none."""
    source_rows = (
        control.where(control.table_name == source)
        .select("last_processed_id")
        .collect()
    )
    return (source_rows and source_rows[0].last_processed_id) or 0


def with_watermarks(df: DataFrame, control: DataFrame) -> DataFrame:
    """Add a ``watermark`` column by joining to the control table on ``table_name``."""
    watermarks = control.selectExpr("table_name", "last_processed_id AS watermark")
    return derive(
        lookup_join(df, watermarks, ["table_name"]), watermark="coalesce(watermark, 0)"
    )


def filter_above_watermark(df: DataFrame, watermark: int) -> DataFrame:
    """Return rows with an ID above ``watermark``, adding the next watermark as ``max_id``."""
    new_rows = df.where(f"id > {watermark:d}")
    return new_rows.withColumn("max_id", scalar_aggregate(new_rows, "max(id)"))


def compute_batch_watermarks(
    df: DataFrame, batch_size: int, max_batches: int
) -> list[int]:
    """Return the ending watermarks of the next ``max_batches`` batches of ``batch_size`` IDs, up to the maximum ID.

    IDs are packed into bitmaps before ranking, and only one value per batch is collected.
    """
    bitmaps = summarize(
        df.where("id IS NOT NULL"),
        [f"{bitmap_word_index('id')} AS word"],
        bits=f"bit_or({bitmap_bit_mask('id')})",
    )
    ranked = rank_values(derive(bitmaps, frequency="bit_count(bits)"), [], ["word"])
    is_batch_end = (
        f"(below + n + 1) % {batch_size:d} = 0 OR (above = 0 AND n + 1 = frequency)"
    )
    batch_end_ids = ranked.where(
        f"below % {batch_size:d} + frequency >= {batch_size:d} OR above = 0"
    ).selectExpr(
        f"explode(filter({bitmap_to_ids('word', 'bits')}, (id, n) -> {is_batch_end})) AS id"
    )
    return [id_ for (id_,) in batch_end_ids.orderBy("id").limit(max_batches).collect()]


def summarize_backlog(extracts: DataFrame, control: DataFrame) -> DataFrame:
    """Return the pending row count, oldest pending extraction time and next watermark for each source."""
    return summarize(
        with_watermarks(extracts, control),
        ["table_name", "watermark"],
        delta_rows="count_if(id > watermark)",
        max_id="greatest(max(id), watermark)",
        oldest_waiting="min(extracted_at) FILTER (WHERE id > watermark)",
    )


def get_source_states(control: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the watermark and state of every source in the control table or in ``sources``."""
    all_sources = control.join(
        sources.select("table_name").distinct(), "table_name", "full"
    )
    return all_sources.selectExpr(
        "table_name",
        "watermark_id IS NOT NULL AS tracked",
        "coalesce(last_processed_id, 0) AS watermark",
        "status",
        "last_processed_timestamp",
    )


def untracked(control: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the distinct ``table_name`` values in ``sources`` that have no control row."""
    return (
        sources.select("table_name").distinct().join(control, "table_name", "left_anti")
    )


def build_new_control_rows(control: DataFrame, new_sources: DataFrame) -> DataFrame:
    """Build an initial control row with an unused ``watermark_id`` for each source returned by ``untracked``."""
    numbered = number_rows(new_sources, ["table_name"], "number")
    return derive(
        numbered.withColumn(
            "taken", scalar_aggregate(control, "coalesce(max(watermark_id), 0)")
        ),
        watermark_id="taken + number",
        last_processed_id="0L",
        last_processed_timestamp="CAST(NULL AS TIMESTAMP_NTZ)",
        updated_at=time_literal(utc_now()),
        status=f"'{STATUSES[0]}'",
    ).select(*WATERMARK_TYPES)


def get_pending_changes(control: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the deduplicated changes that are newer than their source's last update."""
    with_updated_at = lookup_join(
        changes, control.select("table_name", "updated_at"), ["table_name"]
    )
    return (
        with_updated_at.where("updated_at IS NULL OR changed_at > updated_at")
        .drop("updated_at")
        .distinct()
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse each source's changes into one row with the latest non-null value of each field."""

    def latest_value_sql(column: str, non_null_column: str) -> str:
        return f"max_by({column}, struct(changed_at, change_id)) FILTER (WHERE {non_null_column} IS NOT NULL)"

    return summarize(
        changes,
        ["table_name"],
        new_id=latest_value_sql(
            "last_processed_id", non_null_column="last_processed_id"
        ),
        moved_at=latest_value_sql("changed_at", non_null_column="last_processed_id"),
        new_status=latest_value_sql("status", non_null_column="status"),
        changed_at="max(changed_at)",
        applied_changes="count(*)",
    )


def apply_net_changes(control: DataFrame, net_changes: DataFrame) -> DataFrame:
    """The control table after ``net_changes``, whose sources must all be tracked."""
    return derive(
        control.join(net_changes, "table_name", "left"),
        last_processed_id="coalesce(new_id, last_processed_id)",
        last_processed_timestamp="coalesce(moved_at, last_processed_timestamp)",
        updated_at="coalesce(changed_at, updated_at)",
        status="coalesce(new_status, status)",
    ).select(*WATERMARK_TYPES)


def build_audit_trail(changes: DataFrame) -> DataFrame:
    """Return every valid watermark update with its previous value and change type."""
    updates = changes.where(f"last_processed_id IS NOT NULL AND {IS_VALID_CHANGE}")
    deduplicated = updates.select(
        "change_id", "table_name", "changed_at", "last_processed_id"
    ).distinct()
    audit_trail = group_ordered(
        deduplicated, ["table_name"], ["changed_at", "change_id"]
    ).add(
        previous_id=last_before("last_processed_id"),
        superseded_at=first_after("changed_at"),
    )
    return derive(
        audit_trail.rows,
        kind="""CASE
            WHEN previous_id IS NULL THEN 'first'
            WHEN last_processed_id = previous_id THEN 'same'
            WHEN last_processed_id > previous_id THEN 'advance'
            WHEN last_processed_id = 0 THEN 'reset'
            ELSE 'rewind'
        END""",
    )
