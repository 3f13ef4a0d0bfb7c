"""Writes to the stored control table. Every new watermark or status is also appended to the change log."""

from pyspark.sql import DataFrame

from stockroom.functions.times import utc_now
from stockroom.operators import watermarks
from stockroom.operators.frames import derive, create_single_row_df
from stockroom.schema import CHANGE_TYPES, WATERMARK_TYPES
from stockroom.session import checkpoint, checkpoint_and_measure
from stockroom.sources.warehouse import Change, ConcurrentChangeError, Warehouse

REJECTED_CHANGES = "control.refused_changes"


def load_control_table(store: Warehouse | Change) -> DataFrame:
    """The control table; empty if it doesn't exist yet."""
    return store.read(store.layout.watermarks, if_absent=WATERMARK_TYPES)


def read_watermark(store: Warehouse | Change, source: str) -> int:
    """Return the source's stored watermark, or 0 before its first load."""
    return watermarks.get_watermark(load_control_table(store), source)


def upsert_control_row(
    txn: Change,
    source: str,
    watermark: int | None = None,
    status: str | None = None,
    run_id: int | None = None,
) -> None:
    """Upsert the source's control row with the given values and update its timestamps."""
    if status is not None and status not in watermarks.STATUSES:
        raise ValueError(
            f"Status must be one of {', '.join(watermarks.STATUSES)}, not {status!r}"
        )
    now = utc_now()
    row = _get_control_row(txn, source)
    row.update(updated_at=now, status=status or row["status"])
    if watermark is not None:
        row.update(last_processed_id=watermark, last_processed_timestamp=now)
    txn.upsert(
        txn.layout.watermarks,
        create_single_row_df(txn.spark, WATERMARK_TYPES, row),
        ["table_name"],
    )
    if watermark is not None or status is not None:
        log_entry = {
            "table_name": source,
            "run_id": run_id,
            "last_processed_id": watermark,
            "status": status,
        }
        _append_to_change_log(
            txn,
            create_single_row_df(
                txn.spark,
                CHANGE_TYPES,
                log_entry | {"change_id": None, "changed_at": now},
            ),
        )


def advance_watermark(
    txn: Change, source: str, start: int, to: int, run_id: int
) -> None:
    """Advance the source's watermark from ``start`` to ``to`` as the final write of a load.

    Concurrent updates to other sources' rows are not conflicts and don't require a retry.
    """
    if txn.refresh(txn.layout.watermarks) and read_watermark(txn, source) != start:
        raise ConcurrentChangeError(f"Another job moved the watermark of {source}")
    upsert_control_row(txn, source, watermark=to, run_id=run_id)


def reset_watermark(warehouse: Warehouse, source: str, to: int = 0) -> None:
    """Reset the source's watermark so that the next incremental load reprocesses all IDs above ``to``."""
    warehouse.apply(lambda txn: upsert_control_row(txn, source, watermark=to))


def set_status(warehouse: Warehouse, source: str, status: str) -> None:
    """Set a source's status to ``active``, ``paused`` or ``archived``. It is informational only; loads ignore it."""
    warehouse.apply(lambda txn: upsert_control_row(txn, source, status=status))


def register_sources(warehouse: Warehouse, sources: DataFrame) -> int:
    """Insert a control row for each untracked ``table_name`` in ``sources`` and return the number inserted."""

    def insert_missing(txn: Change) -> int:
        new_sources, metrics = checkpoint_and_measure(
            watermarks.untracked(load_control_table(txn), sources), rows="count(*)"
        )
        if metrics["rows"]:
            txn.append(
                txn.layout.watermarks,
                watermarks.build_new_control_rows(load_control_table(txn), new_sources),
            )
        return metrics["rows"]

    return warehouse.apply(insert_missing)


def write_changes(txn: Change, changes: DataFrame) -> DataFrame:
    """Log and apply valid changes for any number of sources. Return ``applied_changes`` per ``table_name``."""
    control = load_control_table(txn)
    net_changes = watermarks.compute_net_changes(_append_to_change_log(txn, changes))
    tracked = control.unionByName(
        watermarks.build_new_control_rows(
            control, watermarks.untracked(control, net_changes)
        )
    )
    txn.replace(
        txn.layout.watermarks, watermarks.apply_net_changes(tracked, net_changes)
    )
    return net_changes.select("table_name", "applied_changes")


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply pending watermark advances, resets and status changes for all sources in one transaction.

    Changes with an invalid status are quarantined in ``REJECTED_CHANGES``.
    Return ``applied_changes`` for each updated ``table_name``.
    """

    def apply_pending(txn: Change) -> DataFrame:
        pending = checkpoint(
            watermarks.get_pending_changes(load_control_table(txn), changes)
        )
        quarantined = txn.read(REJECTED_CHANGES, if_absent=CHANGE_TYPES)
        newly_rejected = pending.where(f"NOT {watermarks.IS_VALID_CHANGE}").join(
            quarantined, "change_id", "left_anti"
        )
        txn.append(REJECTED_CHANGES, newly_rejected.select(*CHANGE_TYPES))
        return write_changes(txn, pending.where(watermarks.IS_VALID_CHANGE))

    return warehouse.apply(apply_pending)


def _get_control_row(txn: Change, source: str) -> dict:
    """Return the source's control row, or a default row if the source is untracked."""
    max_watermark_id = 0
    if txn.parts(txn.layout.watermarks):
        control = load_control_table(txn)
        if existing_rows := control.where(control.table_name == source).collect():
            return existing_rows[0].asDict()
        (max_watermark_id,) = control.selectExpr(
            "coalesce(max(watermark_id), 0)"
        ).first()
    defaults = {
        "watermark_id": max_watermark_id + 1,
        "table_name": source,
        "last_processed_id": 0,
    }
    return (
        dict.fromkeys(WATERMARK_TYPES) | defaults | {"status": watermarks.STATUSES[0]}
    )


def _append_to_change_log(txn: Change, changes: DataFrame) -> DataFrame:
    """Append changes to the change log, generating any missing IDs, and return the written rows."""
    with_ids = derive(
        changes, change_id="coalesce(change_id, xxhash64(table_name, changed_at))"
    )
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in CHANGE_TYPES.items()
    )
    return txn.append(txn.layout.change_log, with_ids.selectExpr(*cast_exprs))
