"""Change detection between successive versions of CSV sources without ids.

A version is a row of ``version_id``, ``source_name``, ``seen_at`` and the whole file as ``content``.
Records are compared by their typed values, so quoting, line endings and column order are ignored.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from stockroom.operators.cleaning import coerce_types
from stockroom.operators.frames import (
    broadcast_if_small,
    derive,
    lookup_join,
    summarize,
)
from stockroom.operators.ordering import group_ordered, last_before
from stockroom.schema import RECORD_TYPES
from stockroom.session import checkpoint, checkpoint_and_measure
from stockroom.sources import deliveries

# Two typed records share a digest if and only if all 24 values are equal. Adding 0 normalizes -0.0 to 0.0.
_VALUES = ", ".join(
    f"{name} + 0D AS {name}" if dtype == "double" else name
    for name, dtype in RECORD_TYPES.items()
)
RECORD_DIGEST = f"unhex(left(sha2(to_json(struct({_VALUES})), 256), 32))"


class ParsedVersions(NamedTuple):
    """The ``check_files`` result for each version, and the typed records of the versions that are ``ok``."""

    checked: DataFrame
    records: DataFrame
    count: int


def read_versions(versions_df: DataFrame) -> ParsedVersions:
    """Parse each version using its own header, dropping an incomplete last record. ``file_id`` is the version id."""
    files_df = deliveries.drop_incomplete_records(
        versions_df.withColumnRenamed("version_id", "file_id")
    )
    checked_df, metrics = checkpoint_and_measure(
        deliveries.check_files(derive(files_df, size="octet_length(content)")),
        files="count(*)",
        largest="max(size)",
    )
    valid_ids_df = broadcast_if_small(
        checked_df.where("verdict = 'ok'").select("file_id"), metrics["files"]
    )
    df = deliveries.parse_validated_records(
        files_df.join(valid_ids_df, "file_id", "left_semi"), metrics["largest"]
    )
    return ParsedVersions(checked_df, coerce_types(df), metrics["files"])


def detect_rewrites(versions_df: DataFrame) -> DataFrame:
    """Compare each version with its source's previous loadable version, whose record count is the ``watermark``.

    ``verdict`` is ``unloadable``, ``first``, ``rewritten``, ``appended`` or ``unchanged``.
    ``first_changed_id`` is the first modified or deleted record at or below the watermark. An incremental
    load from that watermark would miss ``skipped_records`` and duplicate ``repeated_records``.
    Only digests are shuffled, keyed by record rather than by source, so a large source doesn't cause skew.
    """
    checked_df, records_df, _ = read_versions(versions_df)
    digests_df = checkpoint(
        records_df.selectExpr("file_id", "record_no", f"{RECORD_DIGEST} AS digest")
    )
    loadable_version_sql = "if(verdict = 'ok', struct(file_id, record_count), NULL)"
    ordered = group_ordered(
        checked_df, ["source_name"], ["seen_at", "file_id"], rescan=True
    )
    with_previous_df = checkpoint(
        ordered.add(before=last_before(loadable_version_sql)).rows
    )
    pairs_df = with_previous_df.where("verdict = 'ok' AND before IS NOT NULL")

    def get_digests(id_col: str, is_old: bool) -> DataFrame:
        lookup_df = pairs_df.selectExpr(
            "file_id AS version_id",
            f"{id_col} AS file_id",
            "before.record_count AS watermark",
        )
        return derive(
            lookup_join(digests_df, lookup_df, ["file_id"], "inner"), is_old=str(is_old)
        )

    combined_df = get_digests("before.file_id", True).union(
        get_digests("file_id", False)
    )
    position_diffs_df = summarize(
        combined_df.where("record_no <= watermark"),
        ["version_id", "record_no"],
        differs="count(*) = 1 OR min(digest) != max(digest)",
    )
    counts_df = summarize(
        combined_df,
        ["version_id", "digest"],
        lost="count_if(is_old) - count_if(NOT is_old AND record_no <= watermark)",
        above="count_if(record_no > watermark)",
    )
    first_changes_df = summarize(
        position_diffs_df.where("differs"),
        ["version_id"],
        first_changed_id="min(record_no)",
    )
    impact_df = summarize(
        counts_df,
        ["version_id"],
        skipped="sum(greatest(-lost, 0))",
        repeated="sum(least(above, greatest(lost, 0)))",
    )
    base_df = with_previous_df.withColumnRenamed("file_id", "version_id")
    return (
        base_df.join(first_changes_df, "version_id", "left")
        .join(impact_df, "version_id", "left")
        .selectExpr(
            "version_id",
            "source_name",
            """CASE
            WHEN verdict != 'ok' THEN 'unloadable'
            WHEN before IS NULL THEN 'first'
            WHEN first_changed_id IS NOT NULL THEN 'rewritten'
            WHEN record_count > before.record_count THEN 'appended'
            ELSE 'unchanged'
        END AS verdict""",
            "if(verdict = 'ok', record_count, NULL) AS record_count",
            "if(verdict = 'ok', coalesce(before.record_count, 0), NULL) AS watermark",
            "first_changed_id",
            "if(verdict = 'ok', coalesce(skipped, 0), NULL) AS skipped_records",
            "if(verdict = 'ok', coalesce(repeated, 0), NULL) AS repeated_records",
        )
    )
