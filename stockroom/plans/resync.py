"""Keep the raw table in sync with CSV sources whose historical records can be updated, inserted or deleted.

Each raw row has its source in ``table_name``, its record number in ``id``, and the version that wrote it in ``file_id``.
"""

from pyspark.sql import DataFrame

from stockroom.functions.times import time_literal, utc_now
from stockroom.operators.frames import broadcast_if_small, derive, summarize
from stockroom.operators.ordering import group_ordered, sum_before
from stockroom.plans.control import write_changes
from stockroom.plans.loads import (
    ORDER_ACROSS_SOURCES,
    STORED_RAW_TYPES,
    to_raw_schema,
    read_raw_table,
    update_curated,
)
from stockroom.session import checkpoint, checkpoint_and_measure
from stockroom.sources.versions import RECORD_DIGEST, read_versions
from stockroom.sources.warehouse import Change, Warehouse

REJECTED_VERSIONS = "control.refused_versions"


def resync(warehouse: Warehouse, versions: DataFrame) -> None:
    """Atomically load one version per source, for any number of sources.

    A source's stored rows are kept up to the first mismatch with its new records. The rest are replaced,
    and its watermark is set to its record count, even if that is lower. A version that can't be loaded
    is written to ``REJECTED_VERSIONS`` with the reason, and has no other effect.
    """
    checked, records, count = read_versions(versions)
    sources = checked.where("verdict = 'ok'").selectExpr(
        "source_name AS table_name",
        "file_id",
        "seen_at AS extracted_at",
        "record_count",
    )
    records = checkpoint(
        derive(
            records.join(broadcast_if_small(sources, count), "file_id"), id="record_no"
        )
    )

    def sync_sources(change: Change) -> None:
        now = time_literal(utc_now())
        prefix_lengths = broadcast_if_small(
            checkpoint(
                _count_matching_prefix_rows(
                    read_raw_table(change), records, sources, count
                )
            ),
            count,
        )
        has_deletes = _delete_after_matching_prefix(change, prefix_lengths)
        new_df = records.join(prefix_lengths, "table_name", "left").where(
            "id > coalesce(agreed, 0)"
        )
        stored_df = change.append(
            change.layout.raw, to_raw_schema(derive(new_df, inserted_at=now))
        )
        update_curated(
            change, stored_df, ORDER_ACROSS_SOURCES, in_order=False, rebuild=has_deletes
        )
        reason = "concat_ws(': ', verdict, nullif(missing_columns, '')) AS reason"
        rejected_df = checked.where("verdict != 'ok'").selectExpr(
            "file_id AS version_id", "source_name", "seen_at", reason
        )
        change.append(REJECTED_VERSIONS, rejected_df)
        null_columns = dict.fromkeys(["change_id", "run_id", "status"], "NULL")
        write_changes(
            change,
            derive(
                sources,
                last_processed_id="record_count",
                changed_at=now,
                **null_columns,
            ),
        )

    warehouse.apply(sync_sources)


def replay_versions(warehouse: Warehouse, versions: DataFrame) -> None:
    """Replay a backlog in rounds: one ``resync`` for every source's oldest version, one for the next, and so on."""
    keys_df = versions.select("version_id", "source_name", "seen_at")
    ranked_df = (
        group_ordered(keys_df, ["source_name"], ["seen_at", "version_id"], rescan=True)
        .add(turn=sum_before("1"))
        .rows
    )
    ranked_df, counts = checkpoint_and_measure(
        ranked_df, versions="count(*)", turns="coalesce(max(turn) + 1, 0)"
    )
    for round_index in range(counts["turns"]):
        batch_ids = broadcast_if_small(
            ranked_df.where(f"turn = {round_index}").select("version_id"),
            counts["versions"],
        )
        resync(warehouse, versions.join(batch_ids, "version_id", "left_semi"))


def _count_matching_prefix_rows(
    raw_df: DataFrame, records: DataFrame, sources: DataFrame, count: int
) -> DataFrame:
    """For each source with stored rows, count the leading rows that match its new records."""
    stored_df = raw_df.join(
        broadcast_if_small(sources.select("table_name"), count),
        "table_name",
        "left_semi",
    )
    joined = derive(stored_df, old=RECORD_DIGEST).join(
        derive(records, new=RECORD_DIGEST), ["table_name", "id"], "left"
    )
    return summarize(
        joined,
        ["table_name"],
        agreed="coalesce(min(id - 1) FILTER (WHERE NOT old <=> new), max(id))",
    )


def _delete_after_matching_prefix(change: Change, prefix_lengths: DataFrame) -> bool:
    """Delete the raw rows after each source's matching prefix, and return whether there were any.

    Only the parts that contain such rows are rewritten.
    """
    table = change.layout.raw
    if not change.parts(table):
        return False
    row_folders = change.read(table).selectExpr(
        "table_name", "id", "split_part(_metadata.file_path, '/', -2) AS folder"
    )
    stale_df = (
        row_folders.join(prefix_lengths, "table_name")
        .where("id > agreed")
        .select("folder")
        .distinct()
    )
    stale_folders = {folder for (folder,) in stale_df.collect()}
    if affected_parts := [
        part for part in change.parts(table) if part["folder"] in stale_folders
    ]:
        affected_df = change.read_parts(table, affected_parts).join(
            prefix_lengths, "table_name", "left"
        )
        change.withdraw(table, affected_parts)
        change.append(
            table,
            affected_df.where("agreed IS NULL OR id <= agreed").select(
                *STORED_RAW_TYPES
            ),
        )
    return bool(affected_parts)
