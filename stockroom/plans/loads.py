"""Snapshot and incremental loads of one source into the raw and curated tables.

A load writes the raw rows, the curated table and its watermark, then commits them atomically with
its run log entry. An interrupted load is therefore safe to rerun, and when two loads run
concurrently, the later one retries from the state that the earlier one committed.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, map_from_arrays

from stockroom.functions.times import time_literal
from stockroom.operators.cleaning import coerce_types, curate
from stockroom.operators.frames import derive, scalar_aggregate
from stockroom.operators.gate import QualityGateError, enforce_ids, ensure_id_column
from stockroom.operators.quality import build_quality_count_exprs, quality_report
from stockroom.operators.watermarks import compute_batch_watermarks
from stockroom.plans.control import advance_watermark, read_watermark
from stockroom.plans.run_log import Run, logged_run
from stockroom.schema import RAW_TYPES, RECORD_TYPES
from stockroom.session import checkpoint
from stockroom.sources.feeds import Source, TableSource
from stockroom.sources.warehouse import Change, Warehouse

logger = logging.getLogger(__name__)

# Lineage columns on raw rows, populated when the load knows them: the run id and starting watermark, the
# source file and record number, or, for multi-source loads, the source name and extraction time.
LINEAGE_TYPES = {
    "run_id": "bigint",
    "batch_start": "bigint",
    "file_id": "bigint",
    "record_no": "bigint",
    "table_name": "string",
    "extracted_at": "timestamp_ntz",
}
STORED_RAW_TYPES = {**RAW_TYPES, **LINEAGE_TYPES}
# Sort order that determines the latest row when ids come from multiple sources.
ORDER_ACROSS_SOURCES = ("extracted_at", "table_name", "id")
CURATED_TYPES = {"id": "bigint", **RECORD_TYPES}

# Lowercase values of the mode flag that select an incremental load.
INCREMENTAL_FLAGS = ("true", "1", "yes", "on")
# Maximum number of loads a backfill plans at once before re-ranking the remaining backlog.
PLANNED_LOADS = 10_000


@dataclass(frozen=True)
class LoadResult:
    """Result of a completed load. Incremental loads set the watermarks; snapshots set the quality report.

    ``rows_unfinished`` counts the records that were still being written, which the next run will load.
    """

    run_id: int
    load_mode: str
    rows_processed: int
    watermark_before: int | None = None
    watermark_after: int | None = None
    quality: dict | None = None
    rows_unfinished: int = 0

    @property
    def result(self) -> str:
        """A short status message for the load."""
        return (
            "SUCCESS: No new data"
            if self.load_mode == "incremental" and not self.rows_processed
            else "SUCCESS"
        )


def read_raw_table(state: Warehouse | Change) -> DataFrame:
    """Read the raw table, which is empty before the first load."""
    return state.read(state.layout.raw, if_absent=STORED_RAW_TYPES)


def read_curated_table(state: Warehouse | Change) -> DataFrame:
    """Read the curated table, which is empty before the first load."""
    return state.read(state.layout.curated, if_absent=CURATED_TYPES)


def to_raw_schema(
    records: DataFrame, run_id: int | None = None, batch_start: int | None = None
) -> DataFrame:
    """Conform typed records to the raw table's schema, filling missing columns with null."""
    provided = {"run_id": run_id, "batch_start": batch_start} | {
        name: name for name in records.columns
    }
    exprs = {
        name: "NULL" if provided.get(name) is None else provided[name]
        for name in STORED_RAW_TYPES
    }
    return records.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in STORED_RAW_TYPES.items()
        )
    )


def get_curated_types(order: Sequence[str]) -> dict[str, str]:
    """Return the column types of a curated table that was deduplicated using the ``order`` columns."""
    return CURATED_TYPES | {name: STORED_RAW_TYPES[name] for name in order}


def update_curated(
    change: Change,
    new_raw_df: DataFrame,
    order: Sequence[str] = ("id",),
    in_order: bool = True,
    rebuild: bool = False,
    withdrawn_above: int | None = None,
) -> DataFrame | None:
    """Upsert newly added raw rows into the curated table, keeping the latest row per sku by ``order``.

    ``in_order`` means the new rows are later than all stored rows; otherwise the two are compared.
    The table is rebuilt from all raw rows only if ``rebuild`` is set, if it wasn't written by a load, or if a
    sku's row was deleted (its id exceeds ``withdrawn_above``) and no new row replaces it.
    Returns the stored table after a rebuild, and None after an upsert.
    """
    table = change.layout.curated
    columns = list(get_curated_types(order))
    if (
        not rebuild
        and change.parts(table)
        and read_curated_table(change).columns == columns
    ):
        latest = curate(new_raw_df.select(*columns), order)
        if not in_order:
            sort_key = f"struct({', '.join(order)})"
            joined = latest.join(
                read_curated_table(change).selectExpr("sku", f"{sort_key} AS stored"),
                "sku",
                "left",
            )
            latest = joined.where(f"stored IS NULL OR {sort_key} > stored").select(
                *columns
            )
        # Checkpoint to avoid rescanning and re-sorting the batch on each use; the upsert alone reads it twice.
        latest = checkpoint(latest)
        if withdrawn_above is None or not _loses_curated_rows(
            change, latest, withdrawn_above
        ):
            change.upsert(table, latest, ["sku"])
            return None
    return change.replace(table, curate(read_raw_table(change).select(*columns), order))


def run_load(
    warehouse: Warehouse,
    source: Source,
    incremental: bool | str | None = None,
    strict: bool = False,
) -> LoadResult:
    """Run an incremental load if ``incremental`` is one of ``INCREMENTAL_FLAGS``, otherwise a snapshot load."""
    if str(incremental).lower() in INCREMENTAL_FLAGS:
        return incremental_load(warehouse, source)
    return snapshot_load(warehouse, source, strict)


def snapshot_load(
    warehouse: Warehouse, source: Source, strict: bool = False
) -> LoadResult:
    """Overwrite the raw and curated tables with the full source, leaving the watermark unchanged.

    Rows above the watermark go in a separate part, so the next incremental load replaces only those.
    The quality report is logged and returned. A failing report aborts the load only if ``strict`` is set.
    """

    def load_snapshot(change: Change) -> LoadResult:
        raw_df = to_raw_schema(
            _prepare_typed_records(source.read(change.spark).cells, run), run.id
        )
        stored_df, counts = _replace_raw(
            change, raw_df, source.name, read_watermark(warehouse, source.name)
        )
        # The report is cheaper once the curated table is written, but strict mode should fail before that write.
        report = _log_quality_report(run, stored_df, counts) if strict else None
        if report and report["issues"]:
            raise QualityGateError(
                f"Quality report failed: {', '.join(report['issues'])}"
            )
        curated_df = update_curated(change, stored_df, rebuild=True)
        report = report or _log_quality_report(run, stored_df, counts, curated_df)
        run.record(change, "SUCCESS", report["row_count"])
        return LoadResult(run.id, run.load_mode, report["row_count"], quality=report)

    with logged_run(warehouse, source.name, "snapshot") as run:
        return warehouse.apply(load_snapshot)


def incremental_load(warehouse: Warehouse, source: Source) -> LoadResult:
    """Validate and append the source's records above its watermark, then advance it to the highest loaded id.

    Raw rows above the watermark, left by a snapshot or a watermark reset, are replaced by the
    new batch, so the raw table never contains duplicate ids.
    """
    if not (warehouse.layout.watermarks and warehouse.layout.change_log):
        raise ValueError("Incremental loads need a control table and its change log")
    bookmark_key = f"bookmark of {source.name}"

    def load_batch(change: Change) -> LoadResult:
        watermark = read_watermark(change, source.name)
        last_load = change.note(bookmark_key) or {}
        was_rewound = watermark < last_load.get("max_id", 0)
        batch = source.read(
            change.spark, watermark, None if was_rewound else last_load.get("bookmark")
        )
        row_count, max_id = enforce_ids(batch.cells if batch.ids is None else batch.ids)
        if row_count:
            cutoff = watermark - batch.redone
            is_reload = _delete_above_watermark(change, source.name, cutoff)
            raw_df = to_raw_schema(
                _prepare_typed_records(batch.cells, run), run.id, batch_start=watermark
            )
            stored_df = change.append(
                change.layout.raw,
                raw_df,
                source=source.name,
                min_id=cutoff + 1,
                max_id=max_id,
            )
            update_curated(
                change, stored_df, withdrawn_above=cutoff if is_reload else None
            )
            advance_watermark(
                change, source.name, start=watermark, to=max_id, run_id=run.id
            )
            change.set_note(
                bookmark_key, {"max_id": max_id, "bookmark": batch.bookmark}
            )
        run.record(change, "SUCCESS", row_count)
        new_watermark = max_id if row_count else watermark
        return LoadResult(
            run.id,
            run.load_mode,
            row_count,
            watermark,
            new_watermark,
            rows_unfinished=batch.unfinished,
        )

    with logged_run(warehouse, source.name, "incremental") as run:
        return warehouse.apply(load_batch)


def backfill(
    warehouse: Warehouse, source: Source, batch_rows: int
) -> Iterator[LoadResult]:
    """Process a backlog in incremental loads of ``batch_rows`` rows, yielding each result once it is committed.

    The backlog's ids are ranked to find the batch boundaries, so every load reads only its own
    range. An interrupted backfill resumes from the stored watermark.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be at least 1")
    while True:
        backlog_df = source.read(
            warehouse.spark, read_watermark(warehouse, source.name)
        ).cells
        if backlog_df.isEmpty():
            return
        for batch_df in _split_by_id_range(backlog_df, batch_rows):
            yield incremental_load(warehouse, TableSource(batch_df, source.name))


def bootstrap_from_raw(
    warehouse: Warehouse, raw: DataFrame, with_curated: bool = True
) -> None:
    """Initialize the raw and curated tables from typed rows that were loaded elsewhere.

    Ids are shifted so that the highest is 0, which preserves their order and keeps them below all future ids.
    If ``with_curated`` is false and the curated table doesn't exist yet, it is left for the first load to build.
    """
    shifted_df = to_raw_schema(
        raw.withColumn("id", raw.id - scalar_aggregate(raw, "max(id)"))
    )

    def write_tables(change: Change) -> None:
        stored_df = change.replace(change.layout.raw, shifted_df, max_id=0)
        if with_curated or change.parts(change.layout.curated):
            update_curated(change, stored_df, rebuild=True)

    warehouse.apply(write_tables)


def _prepare_typed_records(cells: DataFrame, run: Run) -> DataFrame:
    return derive(
        coerce_types(ensure_id_column(cells)), inserted_at=time_literal(run.start_time)
    )


def _replace_raw(
    change: Change, rows: DataFrame, source: str, watermark: int
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite the raw table, and return the stored rows and the quality counts collected during the write."""
    table = change.layout.raw
    count_exprs = build_quality_count_exprs(rows)
    metadata = {
        "source": source,
        "min_id": expr("coalesce(min(id), 0)"),
        "max_id": expr("coalesce(max(id), 0)"),
        "counts": map_from_arrays(
            lit(list(count_exprs)), array(*map(expr, count_exprs.values()))
        ),
    }
    if watermark:
        below_df = change.replace(table, rows.where(f"id <= {watermark:d}"), **metadata)
        stored_df = below_df.union(
            change.append(
                table, rows.where(f"id > {watermark:d} OR id IS NULL"), **metadata
            )
        )
    else:
        stored_df = change.replace(table, rows, **metadata)
    return stored_df, {
        name: sum(part["counts"][name] for part in change.parts(table))
        for name in count_exprs
    }


def _log_quality_report(
    run: Run, raw: DataFrame, counts: dict[str, int], curated: DataFrame | None = None
) -> dict:
    (report,) = (row.asDict() for row in quality_report(raw, counts, curated).collect())
    logger.info("run_id=%d quality=%s", run.id, report)
    return report


def _delete_above_watermark(change: Change, source: str, watermark: int) -> bool:
    """Delete the source's raw rows above the watermark. Return False if no part could contain any.

    Only parts with rows on both sides of the watermark are rewritten.
    """
    table = change.layout.raw
    source_parts = [
        part for part in change.parts(table) if part.get("source") == source
    ]
    affected_parts = [
        part for part in source_parts if part.get("max_id", math.inf) > watermark
    ]
    if affected_parts:
        change.withdraw(table, affected_parts)
    if parts_to_rewrite := [
        part for part in affected_parts if part.get("min_id", -math.inf) <= watermark
    ]:
        retained_df = change.read_parts(table, parts_to_rewrite).where(
            f"id <= {watermark:d}"
        )
        change.append(table, retained_df, source=source, max_id=watermark)
    return bool(affected_parts)


def _loses_curated_rows(change: Change, latest: DataFrame, watermark: int) -> bool:
    """Return whether any sku's curated row was deleted from the raw table and has no replacement in ``latest``."""
    return (
        not read_curated_table(change)
        .where(f"id > {watermark:d}")
        .join(latest, "sku", "left_anti")
        .isEmpty()
    )


def _split_by_id_range(backlog_df: DataFrame, batch_rows: int) -> Iterator[DataFrame]:
    """Yield the backlog's next consecutive id ranges. Rows without an id go in the first and fail the quality gate."""
    upper_bounds = (
        compute_batch_watermarks(backlog_df, batch_rows, PLANNED_LOADS)
        if "id" in backlog_df.columns
        else []
    )
    if not upper_bounds:
        yield backlog_df
    for upper_bound in upper_bounds:
        yield backlog_df.where(f"id <= {upper_bound:d} OR id IS NULL")
