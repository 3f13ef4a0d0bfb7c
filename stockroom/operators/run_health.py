"""SLA metrics and failure incidents derived from the run log."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, expr, lit

from stockroom.functions.times import seconds_between, time_literal
from stockroom.operators.frames import derive, scalar_aggregate, summarize
from stockroom.operators.ordering import (
    first_after,
    group_ordered,
    percentile_sql,
    rank_values,
)

# Each SLA has a target and an alert threshold.
TARGET_SECONDS = {"incremental": 45, "snapshot": 120}
ALERT_SECONDS = {"incremental": 120, "snapshot": 180}
TARGET_SYNC_SECONDS = 5
ALERT_SYNC_SECONDS = 60
TARGET_PASS_PERCENT = 99
ALERT_PASS_PERCENT = 95
# A source is stale when the time since its last load exceeds this multiple of its average load interval.
STALE_INTERVALS = 3

RUN_DURATION_SQL = seconds_between("start_time", "end_time")
# Matches runs that must be followed by a watermark write.
HAS_LOADED_ROWS = "load_mode = 'incremental' AND status = 'SUCCESS' AND rows_processed > 0 AND end_time IS NOT NULL"
HAS_OUTCOME = "status IN ('SUCCESS', 'FAILED') AND start_time IS NOT NULL"


def load_mode_threshold_sql(thresholds: Mapping[str, int]) -> str:
    """Build a SQL expression that maps a run's ``load_mode`` to its threshold, or null for unlisted modes."""
    return f"CASE load_mode {' '.join(f'WHEN {mode!r} THEN {limit}' for mode, limit in thresholds.items())} END"


def compute_duration_sla(runs: DataFrame) -> DataFrame:
    """Compute rows processed, mean and exact p95 duration, and on-target and alert counts per day and load mode."""
    successful_runs = runs.where(
        f"status = 'SUCCESS' AND load_mode IN {tuple(TARGET_SECONDS)} AND end_time >= start_time"
    )
    durations = summarize(
        successful_runs,
        [
            "CAST(start_time AS DATE) AS run_date",
            "load_mode",
            f"{RUN_DURATION_SQL} AS seconds",
        ],
        frequency="count(*)",
        loaded="sum(rows_processed)",
    )
    return summarize(
        rank_values(durations, ["run_date", "load_mode"], ["seconds"]),
        ["run_date", "load_mode"],
        runs="sum(frequency)",
        rows_processed="coalesce(sum(loaded), 0)",
        avg_seconds="sum(seconds * frequency) / sum(frequency)",
        p95_seconds=percentile_sql("seconds", 95),
        on_target=f"sum(CASE WHEN seconds < {load_mode_threshold_sql(TARGET_SECONDS)} THEN frequency ELSE 0 END)",
        alerts=f"sum(CASE WHEN seconds > {load_mode_threshold_sql(ALERT_SECONDS)} THEN frequency ELSE 0 END)",
    )


def compute_gate_pass_rate(
    runs: DataFrame, gate_error_prefixes: Sequence[str] = ("gate:",)
) -> DataFrame:
    """Compute the daily and rolling 7-day quality gate pass rates for incremental runs.

    A failed run counts as a gate failure if its error message starts with one of ``gate_error_prefixes``.
    """
    is_gate_error = exists(
        lit(list(gate_error_prefixes)),
        lambda prefix: col("error_message").startswith(prefix),
    )
    daily_counts = summarize(
        runs.where(f"load_mode = 'incremental' AND {HAS_OUTCOME}").withColumn(
            "refused", is_gate_error
        ),
        ["CAST(start_time AS DATE) AS day"],
        day_runs="count(*)",
        day_failures="count_if(status = 'FAILED' AND refused)",
    )
    rolling_stats = summarize(
        derive(daily_counts, age="explode(sequence(0, 6))"),
        ["date_add(day, age) AS run_date"],
        runs="sum(day_runs) FILTER (WHERE age = 0)",
        gate_failures="sum(day_failures) FILTER (WHERE age = 0)",
        week_pass_rate="sum(day_runs - day_failures) / sum(day_runs)",
    )
    return rolling_stats.where("runs > 0").selectExpr(
        "run_date",
        "runs",
        "gate_failures",
        "(runs - gate_failures) / runs AS pass_rate",
        "week_pass_rate",
        f"""CASE
            WHEN 100 * (runs - gate_failures) > {TARGET_PASS_PERCENT} * runs THEN 'ok'
            WHEN 100 * (runs - gate_failures) < {ALERT_PASS_PERCENT} * runs THEN 'alert'
            ELSE 'warn'
        END AS verdict""",
    )


def compute_sync_delays(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the delay between the end of each run that loaded rows and its first watermark write."""
    first_writes = summarize(
        changes.where("run_id IS NOT NULL"), ["run_id"], written_at="min(changed_at)"
    )
    load_runs = runs.where(HAS_LOADED_ROWS).withColumnRenamed("id", "run_id")
    return load_runs.join(first_writes, "run_id", "left").selectExpr(
        "run_id",
        "job_name",
        f"{seconds_between('end_time', 'written_at')} AS delay_seconds",
        f"""CASE
            WHEN delay_seconds IS NULL THEN 'missing'
            WHEN abs(delay_seconds) <= {TARGET_SYNC_SECONDS} THEN 'ok'
            WHEN abs(delay_seconds) > {ALERT_SYNC_SECONDS} THEN 'alert'
            ELSE 'warn'
        END AS verdict""",
    )


def find_failure_incidents(runs: DataFrame) -> DataFrame:
    """Return one row per sequence of a job's consecutive failures, grouping failures by the next successful run."""
    outcomes = runs.where(f"job_name IS NOT NULL AND {HAS_OUTCOME}").selectExpr(
        "job_name",
        "start_time",
        "id",
        "error_message",
        "CASE WHEN status = 'SUCCESS' THEN struct(id AS recovery_run_id, end_time AS recovered_at) END AS success",
    )
    by_job = group_ordered(outcomes, ["job_name"], ["start_time", "id"], rescan=True)
    incidents = summarize(
        by_job.add(recovery=first_after("success")).rows.where("success IS NULL"),
        ["job_name", "recovery"],
        opening="min(struct(start_time, id, error_message))",
        failed_runs="count(*)",
    )
    return incidents.selectExpr(
        "job_name",
        "opening.id AS first_run_id",
        "opening.start_time AS started_at",
        "opening.error_message AS first_error",
        "failed_runs",
        "recovery.*",
    )


def compute_source_freshness(
    control: DataFrame, runs: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute the time since each tracked source's last successful run, relative to ``as_of`` (UTC).

    Pass the current time for a live log. The default, the latest ``end_time``, suits a historical export.

    Unlike the other checks, which evaluate recorded runs, this one detects missed runs. ``verdict`` is
    ``not_expected`` (paused or archived), ``never_loaded``, ``too_new`` (no interval known yet),
    ``stale`` or ``fresh``.
    """
    success_stats = summarize(
        runs.where("status = 'SUCCESS' AND end_time IS NOT NULL"),
        ["job_name AS table_name"],
        last_success="max(end_time)",
        usual_seconds=f"try_divide({seconds_between('min(end_time)', 'max(end_time)')}, count(*) - 1)",
    )
    reference_time = (
        expr(time_literal(as_of)) if as_of else scalar_aggregate(runs, "max(end_time)")
    )
    sources = control.join(success_stats, "table_name", "left").withColumn(
        "now", reference_time
    )
    return sources.selectExpr(
        "table_name",
        "last_success",
        "usual_seconds",
        f"{seconds_between('last_success', 'now')} AS idle_seconds",
        f"""CASE
            WHEN status IN ('paused', 'archived') THEN 'not_expected'
            WHEN last_success IS NULL THEN 'never_loaded'
            WHEN usual_seconds IS NULL THEN 'too_new'
            WHEN idle_seconds > {STALE_INTERVALS} * usual_seconds THEN 'stale'
            ELSE 'fresh'
        END AS verdict""",
    )
