"""Exact statistics for the raw layer's numeric columns."""

from functools import reduce

from pyspark.sql import DataFrame

from stockroom.functions.numbers import is_finite
from stockroom.operators.frames import derive, lookup_join, summarize, pad_with_labels
from stockroom.operators.ordering import median_of, rank_values
from stockroom.schema import NUMERIC_COLUMNS, RECORD_TYPES
from stockroom.session import checkpoint, checkpoint_and_measure

# Values exactly on the outlier threshold are kept; this tolerance stops floating-point error from excluding them.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


def profile_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Compute counts, range, mean and exact median for each numeric column from a single histogram."""
    # Integers are also kept as bigint, since distinct values can round to the same double.
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS DOUBLE), {name if RECORD_TYPES[name] == 'bigint' else '0L'}"
        for name in NUMERIC_COLUMNS
    )
    values_df = raw_df.selectExpr(
        f"stack({len(NUMERIC_COLUMNS)}, {stack_args}) AS (column_name, value, whole)"
    )
    histogram_df = summarize(
        values_df.where("value IS NOT NULL"),
        ["column_name", "value", "whole"],
        frequency="count(*)",
    )
    ranked_df = rank_values(histogram_df, ["column_name"], ["value", "whole"])
    return summarize(
        pad_with_labels(ranked_df, "column_name", NUMERIC_COLUMNS),
        ["column_name"],
        value_count="coalesce(sum(frequency), 0)",
        distinct_count="count(value)",
        negative_count="coalesce(sum(frequency) FILTER (WHERE value < 0), 0)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="sum(value * frequency) / sum(frequency)",
        median_value=median_of("value"),
    )


def clip_outliers(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float = 5
) -> DataFrame:
    """Sigma-clip each group until no value is more than ``num_stddevs`` standard deviations from the mean.

    Returns ``passes`` (iterations that removed values), ``kept_rows``, ``outlier_rows``, and the
    ``mean`` and ``highest`` of the retained values. Iterations read a histogram, not the input rows. Retained
    values always form a range, so each iteration only narrows two bounds and skips converged groups.
    """
    values_df = df.where(is_finite(value_col)).selectExpr(
        group_col, f"CAST({value_col} AS DOUBLE) AS value"
    )
    histogram_df = checkpoint(
        summarize(values_df, [group_col, "value"], frequency="count(*)")
    )
    active_df = summarize(
        values_df,
        [group_col],
        all_rows="count(*)",
        centre="percentile_approx(value, 0.5, 100)",
        low="min(value)",
        high="max(value)",
    )
    converged_dfs = []
    while True:
        stats_df, metrics = checkpoint_and_measure(
            _clip_once(histogram_df, active_df, group_col, num_stddevs),
            groups="count_if(has_outliers)",
        )
        converged_dfs.append(
            derive(stats_df.where("NOT has_outliers"), passes=str(len(converged_dfs)))
        )
        if not metrics["groups"]:
            break
        active_df = stats_df.where("has_outliers").select(*active_df.columns)
    return reduce(DataFrame.union, converged_dfs).selectExpr(
        group_col,
        "passes",
        "kept_rows",
        "all_rows - kept_rows AS outlier_rows",
        "mean",
        "highest",
    )


def _clip_once(
    histogram_df: DataFrame, active_df: DataFrame, group_col: str, num_stddevs: float
) -> DataFrame:
    # Subtracting the median keeps the variance numerically stable; scaling by `unit` prevents overflow when squaring.
    scaled_df = derive(
        active_df, unit="greatest(abs(low) / 1e100, abs(high) / 1e100, 1)"
    )
    inliers_df = lookup_join(histogram_df, scaled_df, [group_col], "inner").where(
        "value BETWEEN low AND high"
    )
    moments_df = summarize(
        derive(inliers_df, distance="value / unit - centre / unit"),
        scaled_df.columns,
        kept_rows="sum(frequency)",
        shift="sum(distance * frequency) / sum(frequency)",
        square="sum(distance * distance * frequency) / sum(frequency)",
        lowest="min(value)",
        highest="max(value)",
    )
    stats_df = derive(
        moments_df,
        mean="centre + shift * unit",
        reach=f"{num_stddevs * _BOUND_TOLERANCE_FACTOR}D * sqrt(greatest(square - shift * shift, 0)) * unit",
    )
    bounds_df = derive(
        stats_df,
        low="greatest(lowest, mean - reach)",
        high="least(highest, mean + reach)",
    )
    return derive(
        bounds_df, has_outliers="reach > 0 AND (lowest < low OR highest > high)"
    )


def summarize_defect_rate_outliers(raw_df: DataFrame) -> DataFrame:
    """Compute the mean defect rate per product type, excluding extreme outliers caused by unit errors."""
    return clip_outliers(raw_df, "product_type", "defect_rates").withColumnsRenamed(
        {"passes": "rounds", "mean": "avg_defect_rate", "highest": "max_defect_rate"}
    )
