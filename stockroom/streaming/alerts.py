"""Alerts for failed runs, slow runs and runs whose watermark write is missing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.times import seconds_between, time_literal
from stockroom.operators.days import with_day_partition, checkpoint_with_day_filter
from stockroom.operators.frames import lookup_join, summarize
from stockroom.operators.run_health import (
    ALERT_SECONDS,
    ALERT_SYNC_SECONDS,
    HAS_LOADED_ROWS,
    RUN_DURATION_SQL,
    load_mode_threshold_sql,
)
from stockroom.sources.warehouse import Change, Warehouse
from stockroom.streaming.plumbing import start_batch_writer

RAISED_ALERTS = "control.raised_alerts"
WITHDRAWN_ALERTS = "control.withdrawn_alerts"
WATERMARK_WRITES = "control.watermark_writes"

_ALERT_TYPES = {
    "run_id": "bigint",
    "alert": "string",
    "job_name": "string",
    "end_time": "timestamp_ntz",
}
_STORED_TYPES = {**_ALERT_TYPES, "day": "date"}
_ALERT_KEY = ("run_id", "alert")

# The condition that raises each alert. An "unsynced" alert stays active until an on-time watermark write arrives.
_ALERT_CONDITIONS = {
    "failed": "status = 'FAILED'",
    "slow": f"{RUN_DURATION_SQL} > {load_mode_threshold_sql(ALERT_SECONDS)}",
    "unsynced": HAS_LOADED_ROWS,
}


def watch_runs(
    runs: DataFrame, changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the alert tables from the streams of runs and control table changes.

    Either stream may lag the other indefinitely, so a watermarked stream-stream join would raise
    false alerts. Instead, watermark writes are persisted, and an ``unsynced`` alert is withdrawn
    whenever its matching write arrives. Each alert is stored once. A micro-batch only appends, and
    reads only the stored rows for the days it covers. For ``every``, see ``start_batch_writer``.
    """
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{alert}' END"
        for alert, condition in _ALERT_CONDITIONS.items()
    )
    alerts_df = runs.where("end_time IS NOT NULL").selectExpr(
        "id AS run_id",
        f"explode(array_compact(array({cases}))) AS alert",
        "job_name",
        "end_time",
    )
    writes_df = changes.where("run_id IS NOT NULL").select("run_id", "changed_at")
    events = alerts_df.unionByName(writes_df, allowMissingColumns=True)
    return start_batch_writer(
        events, warehouse, RAISED_ALERTS, _evaluate_alerts, every=every
    )


def get_active_alerts(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the active alerts. If ``now`` is given, exclude ``unsynced`` alerts still within their grace period."""
    alerts_df = _read_active_alerts(warehouse.begin()).drop("day")
    if now is None:
        return alerts_df
    cutoff = time_literal(now - timedelta(seconds=ALERT_SYNC_SECONDS))
    return alerts_df.where(f"alert != 'unsynced' OR end_time < {cutoff}")


def _evaluate_alerts(change: Change, events: DataFrame) -> None:
    events, day_filter = checkpoint_with_day_filter(
        events, "coalesce(end_time, changed_at)", ALERT_SYNC_SECONDS
    )
    existing_df = change.read(RAISED_ALERTS, if_absent=_STORED_TYPES).where(day_filter)
    active_df = _read_active_alerts(change, day_filter)

    incoming_writes_df = events.where("alert IS NULL").select("run_id", "changed_at")
    new_writes_df = change.append(
        WATERMARK_WRITES, with_day_partition(incoming_writes_df, "changed_at")
    )
    change.append(
        WITHDRAWN_ALERTS, _match_writes(active_df, new_writes_df, "left_semi")
    )

    new_alerts_df = lookup_join(
        events.where("alert IS NOT NULL").select(*_ALERT_TYPES).distinct(),
        existing_df,
        _ALERT_KEY,
        "left_anti",
    )
    unresolved_df = _match_writes(
        new_alerts_df, change.read(WATERMARK_WRITES).where(day_filter), "left_anti"
    )
    change.append(RAISED_ALERTS, with_day_partition(unresolved_df, "end_time"))


def _read_active_alerts(snapshot: Change, condition: str = "true") -> DataFrame:
    raised_df, withdrawn_df = (
        snapshot.read(table, if_absent=_STORED_TYPES)
        for table in (RAISED_ALERTS, WITHDRAWN_ALERTS)
    )
    return lookup_join(
        raised_df.where(condition),
        withdrawn_df.where(condition),
        _ALERT_KEY,
        "left_anti",
    )


def _match_writes(alerts_df: DataFrame, writes_df: DataFrame, how: str) -> DataFrame:
    """Return the alerts resolved by an on-time watermark write (``left_semi``), or the rest (``left_anti``).

    The allowed window is longer than a minute, so if it contains any write from a given minute, it
    contains that minute's first or last. Keeping only those bounds the join size for runs with many writes.
    """
    writes_by_minute_df = summarize(
        writes_df,
        [
            "run_id AS writer",
            "CAST(changed_at AS DATE)",
            "hour(changed_at)",
            "minute(changed_at)",
        ],
        first_write="min(changed_at)",
        last_write="max(changed_at)",
    )
    delays = ", ".join(
        f"abs({seconds_between('end_time', column)})"
        for column in ("first_write", "last_write")
    )
    join_condition = f"alert = 'unsynced' AND run_id = writer AND least({delays}) <= {ALERT_SYNC_SECONDS}"
    return alerts_df.join(writes_by_minute_df, expr(join_condition), how)
