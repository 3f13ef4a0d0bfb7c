"""Detect runs that deviate from their source's baseline, even when they stay within the fixed thresholds."""

from pyspark.sql import DataFrame

from stockroom.operators.frames import derive, lookup_join, summarize
from stockroom.operators.ordering import group_ordered, last_before, sum_before
from stockroom.operators.run_health import (
    ALERT_SECONDS,
    RUN_DURATION_SQL,
    load_mode_threshold_sql,
)
from stockroom.session import checkpoint_and_measure

# Weight of the global prior, in runs. Shrinking toward it stabilizes the baselines of jobs with short histories.
PRIOR_RUNS = 10
# Minimum standard deviation on the log scale, so that a very stable job isn't flagged for a change of a few percent.
MIN_SPREAD = 0.1
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_JOB_KEYS = ("job_name", "load_mode")
_MEASURES = ("duration", "volume")


def score_anomalies(runs: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score every run against the successful runs of the same job and load mode, in standard deviations.

    ``duration_score`` and ``volume_score`` are robust z-scores around the job's median, on a log
    scale. ``failure_score`` measures how unlikely the run's failure streak is at the job's baseline
    failure rate. ``anomaly_score`` is the largest absolute score, and ``reason`` identifies it if it
    exceeds ``threshold``. ``over_fixed_limit`` flags runs that exceed the fixed duration thresholds.
    """
    run_metrics = _with_failure_streaks(runs)
    baselines, priors = checkpoint_and_measure(
        _compute_baselines(run_metrics),
        failure_rate="(coalesce(sum(failures), 0) + 1) / (coalesce(sum(outcomes), 0) + 2)",
        **{
            name: f"coalesce(try_divide(sum({name}_runs * {name}_spread), sum({name}_runs)), 0)"
            for name in _MEASURES
        },
    )

    def z_score_sql(name: str) -> str:
        pooled_spread = f"({name}_runs * {name}_spread + {PRIOR_RUNS * priors[name]}D) / ({name}_runs + {PRIOR_RUNS})"
        return f"({name} - {name}_median) / greatest({pooled_spread}, {MIN_SPREAD}D)"

    # Exclude the current streak from the baseline failure rate it is scored against.
    base_rate = f"(failures - streak + {PRIOR_RUNS * priors['failure_rate']}D) / (outcomes - streak + {PRIOR_RUNS})"
    return lookup_join(run_metrics, baselines, _JOB_KEYS).selectExpr(
        "id AS run_id",
        *_JOB_KEYS,
        "seconds",
        "rows_processed",
        f"{z_score_sql('duration')} AS duration_score",
        f"{z_score_sql('volume')} AS volume_score",
        f"sqrt(2 * streak * abs(ln({base_rate}))) AS failure_score",
        "greatest(abs(duration_score), abs(volume_score), failure_score) AS anomaly_score",
        f"anomaly_score > {threshold}D AS is_anomaly",
        """CASE
            WHEN NOT is_anomaly THEN NULL
            WHEN anomaly_score = failure_score THEN 'failures'
            WHEN anomaly_score = abs(duration_score) THEN if(duration_score > 0, 'slow', 'fast')
            ELSE if(volume_score > 0, 'many_rows', 'few_rows')
        END AS reason""",
        f"coalesce(seconds > {load_mode_threshold_sql(ALERT_SECONDS)}, false) AS over_fixed_limit",
    )


def _with_failure_streaks(runs: DataFrame) -> DataFrame:
    """Compute each run's metrics and ``streak``, the number of consecutive failures ending at that run."""
    run_metrics = runs.selectExpr(
        "id",
        *_JOB_KEYS,
        "start_time",
        "rows_processed",
        "status <=> 'SUCCESS' AS succeeded",
        "status <=> 'FAILED' AS failed",
        f"CASE WHEN end_time >= start_time THEN {RUN_DURATION_SQL} END AS seconds",
        "log1p(seconds) AS duration",
        "CASE WHEN succeeded AND rows_processed >= 0 THEN log1p(rows_processed) END AS volume",
    )
    failure_counts = (
        group_ordered(run_metrics, _JOB_KEYS, ["start_time", "id"], rescan=True)
        .add(failed_before=sum_before("CAST(failed AS INT)"))
        .add(
            failed_by_last_success=last_before(
                "CASE WHEN succeeded THEN failed_before END"
            )
        )
    )
    return derive(
        failure_counts.rows,
        streak="if(failed, failed_before - coalesce(failed_by_last_success, 0) + 1, 0)",
    )


def _compute_baselines(run_metrics: DataFrame) -> DataFrame:
    aggregations = {
        "outcomes": "count_if(succeeded OR failed)",
        "failures": "count_if(failed)",
    }
    for name in _MEASURES:
        quartiles = f"percentile_approx(if(succeeded, {name}, NULL), array(0.25, 0.5, 0.75), 1000)"
        aggregations[f"{name}_runs"] = f"count_if(succeeded AND {name} IS NOT NULL)"
        aggregations[f"{name}_median"] = f"{quartiles}[1]"
        aggregations[f"{name}_spread"] = (
            f"({quartiles}[2] - {quartiles}[0]) / {_IQR_PER_STDDEV}D"
        )
    return summarize(run_metrics, _JOB_KEYS, **aggregations)
