"""Forecast next month's demand per SKU and flag the SKUs at risk of a stockout."""

import calendar
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from stockroom.functions.times import month_start
from stockroom.operators.frames import summarize
from stockroom.operators.periods import get_history_date_range
from stockroom.session import checkpoint


class ExponentialSmoothing(NamedTuple):
    """An exponentially weighted mean of monthly units, including months without sales.

    Each month has ``decay`` times the weight of the next. ``since_first_sale`` excludes the months
    before a SKU's first sale, which suits new products but overestimates demand for slow movers.
    """

    decay: float
    since_first_sale: bool

    def rate(self, min_age: int, max_age: int, latest_coverage: float = 1.0) -> str:
        """Build SQL for the smoothed units per month over ``sales`` in the given age range, in months.

        ``latest_coverage`` is the fraction of the most recent month that the data covers.
        """
        max_age_sql = (
            "coalesce(array_max(sales.age), 0)"
            if self.since_first_sale
            else str(max_age)
        )
        months = f"greatest({max_age_sql} - {min_age} + 1, 1)"
        total_weight = (
            months
            if self.decay == 1
            else f"(1 - pow({self.decay}D, {months})) / {1 - self.decay}D"
        )
        weighted_units = f"if(month.age < {min_age}, 0, month.units * pow({self.decay}D, month.age - {min_age}))"
        return f"aggregate(sales, 0D, (total, month) -> total + {weighted_units}) / ({total_weight} - {1 - latest_coverage}D)"


SMOOTHING_CANDIDATES = tuple(
    ExponentialSmoothing(decay, since)
    for since in (False, True)
    for decay in (1.0, 0.8, 0.6, 0.4, 0.1)
)


def demand_forecast(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Forecast each SKU's units for the month after ``as_of``, and compare them with its last known stock.

    The smoothing candidate is selected by backtesting on the latest month. Returns ``sku``,
    ``forecast_month``, ``months_with_sales``, ``forecast_units``, ``stock_levels``, ``shortfall_units``
    and ``at_risk``. Units and stock are ignored if they are negative or their row falls outside
    the range from ``get_history_date_range``. ``as_of`` defaults to the end of that range.
    """
    df = raw.where("sku IS NOT NULL")
    first_day, last_day = get_history_date_range(df, "inserted_at", as_of)
    in_range = isnull("inserted_at") | col("inserted_at").cast("date").between(
        first_day, last_day
    )
    df = df.withColumns(
        {
            name: when(in_range, df[name])
            for name in ("number_of_products_sold", "stock_levels")
        }
    )
    latest_month = (
        f"DATE '{last_day.replace(day=1)}'" if last_day else "CAST(NULL AS DATE)"
    )
    max_age, coverage = (
        _get_history_coverage(first_day, last_day) if last_day else (0, 1.0)
    )
    monthly = summarize(
        df,
        [
            "sku",
            f"CAST(months_between({latest_month}, {month_start('inserted_at')}) AS INT) AS age",
        ],
        units="sum(CAST(number_of_products_sold AS DOUBLE)) FILTER (WHERE number_of_products_sold > 0)",
        reading_id="max(id) FILTER (WHERE stock_levels >= 0)",
        reading="max_by(stock_levels, id) FILTER (WHERE stock_levels >= 0)",
    )
    # The collected list is bounded: each SKU has at most one entry per calendar month.
    sku_history = checkpoint(
        summarize(
            monthly,
            ["sku"],
            sales="array_sort(collect_list(struct(age, units)) FILTER (WHERE age IS NOT NULL AND units > 0))",
            stock_levels="coalesce(max_by(reading, reading_id), 0)",
        )
    )
    smoothing = (
        _select_best_smoothing(sku_history, max_age, coverage)
        if max_age
        else SMOOTHING_CANDIDATES[0]
    )
    return sku_history.selectExpr(
        "sku",
        f"add_months({latest_month}, 1) AS forecast_month",
        "size(sales) AS months_with_sales",
        f"{smoothing.rate(0, max_age, coverage)} AS forecast_units",
        "stock_levels",
        "greatest(forecast_units - stock_levels, 0) AS shortfall_units",
        "shortfall_units > 0 AS at_risk",
    )


def _get_history_coverage(first_day: date, last_day: date) -> tuple[int, float]:
    """Return how many months the history goes back, and the fraction of its latest month that it covers."""
    months = 12 * (last_day.year - first_day.year) + last_day.month - first_day.month
    return months, last_day.day / calendar.monthrange(last_day.year, last_day.month)[1]


def _select_best_smoothing(
    sku_history: DataFrame, max_age: int, coverage: float
) -> ExponentialSmoothing:
    actual = "coalesce(get(filter(sales, month -> month.age = 0), 0).units, 0)"
    errors = sku_history.selectExpr(
        *(
            f"sum(abs({actual} - {coverage}D * {candidate.rate(1, max_age)}))"
            for candidate in SMOOTHING_CANDIDATES
        )
    ).first()
    # Treat errors within floating-point tolerance as ties, and prefer the earlier, simpler candidate.
    return next(
        candidate
        for candidate, error in zip(SMOOTHING_CANDIDATES, errors)
        if error <= min(errors) * (1 + 1e-9) + 1e-9
    )
