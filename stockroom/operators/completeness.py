"""Audits for rows that watermark-based loading has lost or will never pick up."""

from pyspark.sql import DataFrame

from stockroom.functions.id_words import (
    bitmap_bit_mask,
    bits_above,
    bitmap_to_ids,
    bitmap_word_index,
)
from stockroom.functions.times import seconds_between
from stockroom.operators.frames import derive, lookup_join, summarize
from stockroom.operators.ordering import first_after, group_ordered
from stockroom.operators.watermarks import with_watermarks


def pack_ids(extracts: DataFrame) -> DataFrame:
    """Pack each source's ids into bitmap rows of ``table_name``, ``word`` and ``bits``. Null ids give a null word."""
    return summarize(
        extracts,
        ["table_name", f"{bitmap_word_index('id')} AS word"],
        bits=f"bit_or({bitmap_bit_mask('id')})",
    )


def audit_data_loss(
    extracts: DataFrame, control: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconcile each source's distinct id count up to its watermark with the row count that runs report as loaded."""
    expected_bits = f"{bits_above('word', 'bits', '0L')} & ~{bits_above('word', 'bits', 'watermark')}"
    expected_counts = summarize(
        with_watermarks(pack_ids(extracts), control),
        ["table_name"],
        expected_rows=f"sum(bit_count({expected_bits}))",
    )
    reported_counts = summarize(
        runs.where("load_mode = 'incremental' AND status = 'SUCCESS'"),
        ["job_name AS table_name"],
        reported="sum(rows_processed)",
    )
    return expected_counts.join(reported_counts, "table_name", "left").selectExpr(
        "table_name",
        "expected_rows",
        "coalesce(reported, 0) AS processed_rows",
        "greatest(expected_rows - processed_rows, 0) AS lost_rows",
        "try_divide(lost_rows, expected_rows) AS loss_share",
        """CASE
            WHEN lost_rows > 0 THEN 'critical'
            WHEN processed_rows > expected_rows THEN 'surplus'
            ELSE 'ok'
        END AS verdict""",
    )


def find_late_arriving_ids(extracts: DataFrame, control: DataFrame) -> DataFrame:
    """Find ids that were first extracted after their source's watermark had advanced past them."""
    first_seen = summarize(
        extracts.where("id IS NOT NULL"),
        ["table_name", "id"],
        first_extracted_at="min(extracted_at)",
    )
    watermarks = control.selectExpr(
        "table_name",
        "last_processed_id AS watermark",
        "last_processed_timestamp AS moved_at",
    )
    late_ids = lookup_join(first_seen, watermarks, ["table_name"], "inner").where(
        "id <= watermark AND first_extracted_at > moved_at"
    )
    return late_ids.selectExpr(
        "table_name",
        "id",
        "watermark",
        "first_extracted_at",
        f"{seconds_between('moved_at', 'first_extracted_at')} AS seconds_late",
    )


def find_id_gaps(extracts: DataFrame, control: DataFrame) -> DataFrame:
    """Find missing id ranges between each source's minimum and maximum id, and flag those its watermark skipped.

    Only bitmap words are sorted. Gaps within a word are derived from its bits, and the gap after
    a word ends at the next word's first id.
    """
    bitmaps = derive(
        pack_ids(extracts.where("id IS NOT NULL")),
        streak_starts=bitmap_to_ids("word", "bits & ~shiftleft(bits, 1)"),
        streak_ends=bitmap_to_ids("word", "bits & ~shiftrightunsigned(bits, 1)"),
    )
    with_next_word = (
        group_ordered(bitmaps.drop("bits"), ["table_name"], ["word"])
        .add(next_word=first_after("streak_starts[0]"))
        .rows
    )
    id_ranges = with_next_word.selectExpr(
        "*", "posexplode(streak_ends) AS (streak, last_id)"
    )
    with_next_id = derive(
        id_ranges, next_id="coalesce(get(streak_starts, streak + 1), next_word)"
    )
    gaps = with_next_id.where("next_id - 1 > last_id").selectExpr(
        "table_name",
        "last_id + 1 AS gap_start",
        "next_id - 1 AS gap_end",
        "gap_end - last_id AS missing_ids",
    )
    return derive(
        with_watermarks(gaps, control), skipped="gap_start <= watermark"
    ).drop("watermark")


def get_last_contiguous_id(bitmaps: DataFrame) -> DataFrame:
    """Return each source's ``last_id``, the end of the contiguous range starting at its minimum id in ``bitmaps``.

    This is the lowest id whose successor is missing, so a min aggregation finds it without a sort.
    """
    word_bits = bitmaps.selectExpr("table_name", "word", "bits", "0L AS followed")
    carry_bits = bitmaps.selectExpr(
        "table_name", "word - 1", "0L", "shiftleft(bits, 63)"
    )
    range_ends = summarize(
        word_bits.union(carry_bits),
        ["table_name", "word"],
        ends="bit_or(bits) & ~(shiftrightunsigned(bit_or(bits), 1) | bit_or(followed))",
    )
    first_ends = summarize(
        range_ends.where("ends != 0"),
        ["table_name"],
        word="min(word)",
        ends="min_by(ends, word)",
    )
    return first_ends.selectExpr(
        "table_name", f"{bitmap_to_ids('word', 'ends')}[0] AS last_id"
    )
