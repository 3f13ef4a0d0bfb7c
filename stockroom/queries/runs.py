"""Load monitoring queries over the ``load_runs`` run log."""

from pyspark.sql import DataFrame, SparkSession

from stockroom.functions.times import utc_now
from stockroom.operators import gate, overlaps, run_health
from stockroom.queries import shared_sql as sql
from stockroom.sources.tables import Tables, read_control_table, read_table
from stockroom.sources.warehouse import Warehouse


def run_duration_sla(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report daily run durations and row counts per load mode, against the duration targets and alert thresholds."""
    return run_health.compute_duration_sla(read_table(spark, tables, "load_runs"))


RUN_DURATION_SLA_SQL = f"""
SELECT start_time::DATE AS run_date, load_mode, count(*) AS runs,
       coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed, avg(took) AS avg_seconds,
       list(took ORDER BY took)[(95 * count(*) + 99) // 100] AS p95_seconds,
       count(*) FILTER (took < if(load_mode = 'snapshot', 120, 45)) AS on_target,
       count(*) FILTER (took > if(load_mode = 'snapshot', 180, 120)) AS alerts
FROM (SELECT *, {sql.seconds("start_time", "end_time")} AS took FROM load_runs)
WHERE status = 'SUCCESS' AND load_mode IN ('incremental', 'snapshot') AND took >= 0
GROUP BY 1, 2
"""


def gate_pass_rate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the quality gate's daily and rolling 7-day pass rates, against its target and alert threshold.

    A gate failure is identified by an error message that starts with ``gate:`` or, in a warehouse's own run log,
    with one of the gate's error message prefixes.
    """
    error_prefixes = (
        gate.ERROR_MESSAGE_PREFIXES if isinstance(tables, Warehouse) else ("gate:",)
    )
    return run_health.compute_gate_pass_rate(
        read_table(spark, tables, "load_runs"), error_prefixes
    )


GATE_PASS_RATE_SQL = """
WITH daily AS (
    SELECT start_time::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (status = 'FAILED' AND error_message LIKE 'gate:%') AS gate_failures
    FROM load_runs WHERE load_mode = 'incremental' AND status IN ('SUCCESS', 'FAILED') AND start_time IS NOT NULL
    GROUP BY 1
)
SELECT *, (runs - gate_failures) / runs AS pass_rate,
       1 - sum(gate_failures) OVER seven_days / sum(runs) OVER seven_days AS week_pass_rate,
       CASE WHEN 100 * gate_failures < runs THEN 'ok' WHEN 20 * gate_failures > runs THEN 'alert'
            ELSE 'warn' END AS verdict
FROM daily WINDOW seven_days AS (ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def watermark_sync_delay(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check the delay between run end and watermark update against the SLA, for each run that loaded rows."""
    runs = read_table(spark, tables, "load_runs")
    changes = read_table(spark, tables, "watermark_changes")
    return run_health.compute_sync_delays(runs, changes)


WATERMARK_SYNC_DELAY_SQL = f"""
SELECT r.id AS run_id, job_name, min({sql.seconds("end_time", "changed_at")}) AS delay_seconds,
       CASE WHEN abs(delay_seconds) <= 5 THEN 'ok' WHEN abs(delay_seconds) <= 60 THEN 'warn'
            WHEN abs(delay_seconds) > 60 THEN 'alert' ELSE 'missing' END AS verdict
FROM load_runs r LEFT JOIN watermark_changes c ON c.run_id = r.id
WHERE load_mode = 'incremental' AND r.status = 'SUCCESS' AND rows_processed > 0 AND end_time IS NOT NULL
GROUP BY r.id, job_name
"""


def failure_incidents(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group each job's consecutive failed runs into incidents, and report when the job recovered."""
    return run_health.find_failure_incidents(read_table(spark, tables, "load_runs"))


FAILURE_INCIDENTS_SQL = """
SELECT job_name, first(id ORDER BY start_time, id) AS first_run_id, min(start_time) AS started_at,
       first(error_message ORDER BY start_time, id) AS first_error, count(*) FILTER (status = 'FAILED') AS failed_runs,
       max(id) FILTER (status = 'SUCCESS') AS recovery_run_id, max(end_time) FILTER (status = 'SUCCESS') AS recovered_at
FROM (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (PARTITION BY job_name ORDER BY start_time DESC, id DESC) AS n
    FROM load_runs WHERE job_name IS NOT NULL AND start_time IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
)
GROUP BY job_name, n HAVING failed_runs > 0
"""


def overlapping_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find overlapping runs of the same job, which race to update the same watermark."""
    return overlaps.find_overlapping_runs(read_table(spark, tables, "load_runs"))


OVERLAPPING_RUNS_SQL = """
WITH timed AS (FROM load_runs WHERE end_time > start_time)
SELECT a.id AS run_id, a.job_name, count(*) AS other_runs, min(b.id) AS lowest_other_id
FROM timed a JOIN timed b
  ON a.job_name = b.job_name AND a.id != b.id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""


def source_freshness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check each tracked source's freshness against its mean load interval, to detect silently stalled loads.

    A warehouse is evaluated as of the current time, and a directory of exported tables as of its last run.
    """
    control = read_control_table(spark, tables)
    runs = read_table(spark, tables, "load_runs")
    return run_health.compute_source_freshness(
        control, runs, utc_now() if isinstance(tables, Warehouse) else None
    )


SOURCE_FRESHNESS_SQL = f"""
SELECT table_name, max(end_time) AS last_success,
       {sql.seconds("min(end_time)", "last_success")} / nullif(count(end_time) - 1, 0) AS usual_seconds,
       {sql.seconds("last_success", "now")} AS idle_seconds,
       CASE WHEN w.status IN ('paused', 'archived') THEN 'not_expected' WHEN count(end_time) = 0 THEN 'never_loaded'
            WHEN count(end_time) = 1 THEN 'too_new' WHEN idle_seconds > 3 * usual_seconds THEN 'stale'
            ELSE 'fresh' END AS verdict
FROM (SELECT *, (SELECT max(end_time) FROM load_runs) AS now FROM load_watermarks) w
LEFT JOIN load_runs r ON job_name = table_name AND r.status = 'SUCCESS'
GROUP BY table_name, w.status, now
"""
