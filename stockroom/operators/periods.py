"""Determine the date range of a table's history, ignoring outlier dates."""

from datetime import date

from pyspark.sql import DataFrame

from stockroom.operators.frames import derive, summarize

# At each end of the range, one row in this many (at least one) is an outlier candidate.
ROWS_PER_OUTLIER = 1000
# A candidate is an outlier if it lies more than this many days beyond the remaining rows.
OUTLIER_GAP_DAYS = 45


def get_history_date_range(
    df: DataFrame, time_col: str, as_of: date | None = None
) -> tuple[date | None, date | None]:
    """Return the first and last date in ``time_col``, excluding outliers; both are None if it has no values.

    If given, ``as_of`` is used as the end date. The window functions process only one row per calendar day.
    """
    daily_df = summarize(
        df.where(f"{time_col} IS NOT NULL"),
        [f"CAST({time_col} AS DATE) AS day"],
        rows="count(*)",
    )
    cumulative_df = derive(
        daily_df, through="sum(rows) OVER (ORDER BY day)", total="sum(rows) OVER ()"
    )
    trim_count = f"least(greatest(total DIV {ROWS_PER_OUTLIER}, 1), (total - 1) DIV 2)"
    inlier_day = f"if(through > {trim_count} AND through - rows < total - {trim_count}, day, NULL)"
    bounds_df = derive(
        cumulative_df,
        low=f"min({inlier_day}) OVER ()",
        high=f"max({inlier_day}) OVER ()",
    )
    valid_df = bounds_df.where(
        f"datediff(low, day) <= {OUTLIER_GAP_DAYS} AND datediff(day, high) <= {OUTLIER_GAP_DAYS}"
    )
    start_date, end_date = valid_df.selectExpr("min(day)", "max(day)").first()
    return (min(start_date or as_of, as_of), as_of) if as_of else (start_date, end_date)
