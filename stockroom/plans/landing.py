"""Ingestion of delivered CSV files, with a ledger that records each file's outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.times import time_literal, utc_now
from stockroom.operators.cleaning import coerce_types
from stockroom.operators.frames import (
    broadcast_if_small,
    derive,
    lookup_join,
    collect_distinct_months,
    summarize,
)
from stockroom.operators.ordering import group_ordered, sum_before
from stockroom.plans.loads import to_raw_schema, read_raw_table, update_curated
from stockroom.schema import RECORD_COLUMNS
from stockroom.session import checkpoint_and_measure
from stockroom.sources.deliveries import check_files, parse_validated_records
from stockroom.sources.warehouse import Change, Warehouse

FILE_LEDGER = "control.file_ledger"
LEDGER_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "digest": "string",
    "first_file_id": "bigint",
    "outcome": "string",
    "reason": "string",
    "rows_loaded": "bigint",
}


def read_delivered_records(store: Warehouse | Change) -> DataFrame:
    """Read the raw rows that were ingested from delivered files."""
    return (
        read_raw_table(store)
        .where("file_id IS NOT NULL")
        .select("file_id", "record_no", *RECORD_COLUMNS, "inserted_at")
    )


def file_ledger(store: Warehouse | Change) -> DataFrame:
    """Read each processed file's outcome: ``loaded``, ``refused`` with a ``reason``, or a ``repeat`` of ``first_file_id``."""
    return store.read(FILE_LEDGER, if_absent=LEDGER_TYPES)


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    skip_repeats: bool = True,
    with_curated: bool = True,
) -> int:
    """Load files not yet in the ledger into the raw and curated tables, and return the number of new files.

    Records get sequential IDs in arrival order, starting after the raw table's maximum ID. If
    ``with_curated`` is False and the curated table doesn't exist, its creation is deferred to a later load.

    A file that can't be parsed or is missing a column is rejected entirely without blocking other files.
    A duplicate (same name and content as an earlier file) is loaded only if ``skip_repeats`` is False.
    File selection and deduplication use IDs and digests, so file contents are never shuffled.
    """

    def load(txn: Change) -> int:
        ledger = file_ledger(txn)
        new_files, arrival_metrics = checkpoint_and_measure(
            files.select("file_id", "arrived_at").join(ledger, "file_id", "left_anti"),
            files="count(*)",
            since="CAST(min(arrived_at) AS STRING)",
        )
        if not arrival_metrics["files"]:
            return 0

        def filter_files_by_id(selected: DataFrame) -> DataFrame:
            recent_files = files.where(
                f"arrived_at >= TIMESTAMP_NTZ '{arrival_metrics['since']}'"
            )
            return recent_files.join(
                broadcast_if_small(
                    selected.select("file_id"), arrival_metrics["files"]
                ),
                "file_id",
                "left_semi",
            )

        classified_files, size_metrics = checkpoint_and_measure(
            _classify_new_files(filter_files_by_id(new_files), ledger, skip_repeats),
            largest="max(size)",
            records="sum(rows_loaded)",
        )
        if size_metrics["records"]:
            accepted_files = classified_files.where("outcome = 'loaded'")
            id_offsets = broadcast_if_small(
                _compute_id_offsets(txn, accepted_files), arrival_metrics["files"]
            )
            records = coerce_types(
                parse_validated_records(
                    filter_files_by_id(accepted_files), size_metrics["largest"]
                )
            ).join(id_offsets, "file_id")
            raw_rows = to_raw_schema(
                derive(
                    records,
                    id="id_before + record_no",
                    inserted_at=time_literal(utc_now()),
                )
            )
            appended_rows = txn.append(txn.layout.raw, raw_rows, max_id=F.max("id"))
            if with_curated or txn.parts(txn.layout.curated):
                update_curated(txn, appended_rows)
        txn.append(FILE_LEDGER, classified_files.select(*LEDGER_TYPES))
        return arrival_metrics["files"]

    return warehouse.apply(load)


def backfill_by_month(warehouse: Warehouse, files: DataFrame) -> None:
    """Backfill files in one run per calendar month of arrival, committing each run separately."""
    for month in collect_distinct_months(files, "arrived_at"):
        load_files(
            warehouse,
            files.where(f"arrived_at < TIMESTAMP_NTZ '{month}' + INTERVAL 1 MONTH"),
        )


def _compute_id_offsets(txn: Change, accepted_files: DataFrame) -> DataFrame:
    """Compute each file's record ID offset, ``id_before``. Only raw parts without a ``max_id`` statistic are scanned."""
    parts = txn.parts(txn.layout.raw)
    max_ids = [part["max_id"] for part in parts if "max_id" in part]
    if parts_without_stats := [part for part in parts if "max_id" not in part]:
        max_ids += (
            txn.read_parts(txn.layout.raw, parts_without_stats)
            .selectExpr("coalesce(max(id), 0)")
            .first()
        )
    with_offsets = group_ordered(
        accepted_files, [], ["arrived_at", "file_id"], rescan=True
    ).add(before=sum_before("rows_loaded"))
    return with_offsets.rows.selectExpr(
        "file_id", f"{max(max_ids, default=0):d} + before AS id_before"
    )


def _classify_new_files(
    new_files: DataFrame, ledger: DataFrame, skip_repeats: bool
) -> DataFrame:
    dedup_keys = ("file_name", "digest")
    checked_files = check_files(
        derive(new_files, digest="sha2(content, 256)", size="octet_length(content)")
    )
    arrivals = ledger.selectExpr(
        *dedup_keys, "false AS is_new", "arrived_at", "first_file_id AS file_id"
    ).union(checked_files.selectExpr(*dedup_keys, "true", "arrived_at", "file_id"))
    first_file_ids = summarize(
        arrivals,
        dedup_keys,
        first_file_id="min_by(file_id, struct(is_new, arrived_at, file_id))",
    )
    return lookup_join(checked_files, first_file_ids, dedup_keys).selectExpr(
        "file_id",
        *dedup_keys,
        "arrived_at",
        "size",
        "first_file_id",
        f"""CASE
            WHEN {skip_repeats} AND first_file_id != file_id THEN 'repeat'
            WHEN verdict = 'ok' THEN 'loaded'
            ELSE 'refused'
        END AS outcome""",
        "CASE WHEN outcome = 'refused' THEN concat_ws(': ', verdict, nullif(missing_columns, '')) END AS reason",
        "if(outcome = 'loaded', record_count, 0) AS rows_loaded",
    )
