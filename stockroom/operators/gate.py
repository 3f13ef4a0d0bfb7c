"""Fail-fast quality gate for incremental loads: every row must have a unique, non-null ID."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockroom.functions.id_words import bitmap_bit_mask, bitmap_word_index
from stockroom.operators.frames import derive, summarize

# Error messages for validation failures that abort a load.
MISSING_ID_MESSAGE = "Required column 'id' missing"
NULL_ID_MESSAGE = "Null values found in 'id' column"
DUPLICATE_ID_MESSAGE = "Found %s duplicate IDs"
# Prefixes that identify quality gate failures in a run log, including those written by other loaders.
ERROR_MESSAGE_PREFIXES = (
    MISSING_ID_MESSAGE,
    NULL_ID_MESSAGE,
    DUPLICATE_ID_MESSAGE.partition("%")[0],
    "gate:",
)


class QualityGateError(ValueError):
    """Raised when a batch fails validation, before any data is written."""


class ValidatedBatch(NamedTuple):
    """Row count and new watermark of a validated batch. ``max_id`` is None for an empty batch."""

    row_count: int
    max_id: int | None


def ensure_id_column(df: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` if a non-empty input lacks an ``id`` column; add the column to an empty input."""
    if "id" in df.columns:
        return df
    if not df.isEmpty():
        raise QualityGateError(MISSING_ID_MESSAGE)
    return derive(df, id="CAST(NULL AS BIGINT)")


def check_ids(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ID validation results per group, or a single row if ``group_cols`` is empty.

    The result has ``row_count``, ``null_ids``, ``duplicate_ids`` (rows beyond the first per ID), ``max_id``,
    ``passed`` and ``message``. Raises ``QualityGateError`` if the input is non-empty and has no
    ``id`` column.
    """
    bitmap_words_df = summarize(
        ensure_id_column(df),
        [*group_cols, bitmap_word_index("id")],
        all_rows="count(*)",
        with_id="count(id)",
        distinct_ids=f"bit_count(bit_or({bitmap_bit_mask('id')}))",
        highest="max(id)",
    )
    counts_df = summarize(
        bitmap_words_df,
        group_cols,
        row_count="coalesce(sum(all_rows), 0)",
        null_ids="coalesce(sum(all_rows - with_id), 0)",
        duplicate_ids="coalesce(sum(with_id - distinct_ids), 0)",
        max_id="max(highest)",
    )
    return derive(
        counts_df,
        passed="null_ids = 0 AND duplicate_ids = 0",
        message=f"""CASE
            WHEN null_ids > 0 THEN "{NULL_ID_MESSAGE}"
            WHEN duplicate_ids > 0 THEN format_string('{DUPLICATE_ID_MESSAGE}', duplicate_ids)
        END""",
    )


def enforce_ids(df: DataFrame) -> ValidatedBatch:
    """Raise ``QualityGateError`` for missing, null or duplicate IDs; otherwise return the row count and max ID."""
    (result,) = check_ids(df).collect()
    if not result.passed:
        raise QualityGateError(result.message)
    return ValidatedBatch(result.row_count, result.max_id)


def find_duplicate_ids(
    df: DataFrame, group_cols: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the IDs that the quality gate counts as duplicates, each with its ``row_count``.

    ``kind`` is ``copy`` if an ID's rows match on all ``compare_cols``, so they can be deduplicated
    without data loss. Otherwise it is ``conflict``, and ``differing_columns`` lists the mismatched columns.
    """

    def build_mismatch_expr(name: str) -> str:
        return f"CASE WHEN min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)) THEN '{name}' END"

    per_id_df = summarize(
        df.where("id IS NOT NULL"),
        [*group_cols, "id"],
        row_count="count(*)",
        differing_columns=f"concat_ws(',', {', '.join(map(build_mismatch_expr, compare_cols))})",
    )
    return derive(
        per_id_df.where("row_count > 1"),
        kind="if(differing_columns = '', 'copy', 'conflict')",
    )
