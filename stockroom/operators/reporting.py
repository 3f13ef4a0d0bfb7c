"""Sales and stock reports over the raw layer."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, expr, lit

from stockroom.functions.times import month_start
from stockroom.operators import marts
from stockroom.operators.frames import (
    derive,
    top_n_per_group,
    scalar_aggregate,
    summarize,
)
from stockroom.operators.ordering import group_ordered, sum_before
from stockroom.operators.periods import get_history_date_range
from stockroom.schema import UNKNOWN

_CUBE_COLUMNS = ("product_type", "location", "transportation_modes")


def compute_revenue_rollup(raw: DataFrame) -> DataFrame:
    """Aggregate staged sales over a cube of product type, location and transport mode.

    ``rollup_level`` is the grouping ID: it adds 4, 2 and 1 respectively when those columns are rolled
    up. Rows are pre-aggregated by SKU and cube dimensions before the cube expands them eightfold.
    """
    pre_aggregated = summarize(
        marts.STAGING.of(raw),
        [*_CUBE_COLUMNS, "sku"],
        orders="count(*)",
        sold="sum(number_products_sold)",
        revenue="sum(revenue_generated)",
        price_sum="sum(price)",
        prices="count(price)",
    )
    measures = {
        "total_orders": "sum(orders)",
        "total_products_sold": "sum(sold)",
        "total_revenue": "sum(revenue)",
        "avg_price": "try_divide(sum(price_sum), sum(prices))",
        "skus": "count(DISTINCT sku)",
    }
    cube = pre_aggregated.cube(*_CUBE_COLUMNS).agg(
        expr("CAST(grouping_id() AS INT) AS rollup_level"),
        *(expr(f"{sql} AS {name}") for name, sql in measures.items()),
    )
    return cube.select("rollup_level", *_CUBE_COLUMNS, *measures)


def assign_abc_classes(
    raw: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs by units sold and assign each an ABC class from the cumulative share of higher-ranked SKUs."""
    sales = raw.where("sku IS NOT NULL AND number_of_products_sold > 0")
    per_sku = derive(
        summarize(sales, ["sku"], units="sum(number_of_products_sold)"),
        most_first="-units",
    )
    ordered = group_ordered(per_sku, [], ["most_first", "sku"])
    ranked = ordered.add(
        skus_before=sum_before("1"),
        units_before=sum_before("CAST(units AS DECIMAL(20))"),
    ).rows
    return ranked.withColumn(
        "total", scalar_aggregate(ordered.rows, "sum(CAST(units AS DECIMAL(20)))")
    ).selectExpr(
        "sku",
        "units",
        "skus_before + 1 AS sales_rank",
        "CAST(units_before + units AS DOUBLE) / total AS cumulative_share",
        f"""CASE
            WHEN 100 * units_before < {a_percent} * total THEN 'A'
            WHEN 100 * units_before < {b_percent} * total THEN 'B'
            ELSE 'C'
        END AS abc_class""",
    )


def get_top_skus_by_type(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the best-selling SKUs per product type, resolving type and stock as the curated layer does."""
    per_sku = summarize(
        raw.where("sku IS NOT NULL"),
        ["sku"],
        product_type=f"coalesce(max_by(product_type, id), '{UNKNOWN}')",
        stock_levels="coalesce(max_by(stock_levels, id), 0)",
        units="coalesce(sum(number_of_products_sold), 0)",
        revenue="coalesce(sum(revenue_generated), 0)",
    )
    top_skus = top_n_per_group(per_sku, ["product_type"], [desc("units"), "sku"], top_n)
    return top_skus.select(
        "product_type", "place", "sku", "units", "revenue", "stock_levels"
    )


def compute_month_end_stock(raw: DataFrame) -> DataFrame:
    """Compute month-end inventory per location, forward-filling each SKU's last known stock.

    To avoid expanding every SKU into every later month, each reading is converted to a delta from
    the previous one, and the deltas are accumulated per location. Each window has one row per month.
    """
    readings = raw.where(
        "sku IS NOT NULL AND location IS NOT NULL AND inserted_at IS NOT NULL AND stock_levels >= 0"
    )
    monthly_stock = summarize(
        readings,
        ["location", "sku", f"{month_start('inserted_at')} AS month"],
        stock="max_by(stock_levels, struct(inserted_at, id))",
    )
    deltas = summarize(
        derive(
            monthly_stock,
            earlier="lag(stock) OVER (PARTITION BY location, sku ORDER BY month)",
        ),
        ["location", "month"],
        skus="count_if(earlier IS NULL)",
        units_in_stock="sum(stock - coalesce(earlier, 0))",
        skus_out_of_stock="count_if(stock = 0) - count_if(earlier = 0)",
    )
    metric_columns = ("skus", "units_in_stock", "skus_out_of_stock")
    window_sql = "OVER (PARTITION BY location ORDER BY month)"
    running_totals = derive(
        deltas.withColumn(
            "last_month", scalar_aggregate(readings, month_start("max(inserted_at)"))
        ),
        holds_until=f"coalesce(add_months(lead(month) {window_sql}, -1), last_month)",
        **{name: f"sum({name}) {window_sql}" for name in metric_columns},
    )
    months_sql = "transform(sequence(0, CAST(months_between(holds_until, month) AS INT)), n -> add_months(month, n))"
    return running_totals.selectExpr(
        "location", f"explode({months_sql}) AS month_start", *metric_columns
    )


def reorder_points(
    raw: DataFrame, service_level: float = 0.95, as_of: date | None = None
) -> DataFrame:
    """Compute each SKU's reorder point, which covers lead-time demand with probability ``service_level``.

    Daily demand is measured from the SKU's first load to ``as_of``, including days without sales. Rows
    outside the range from ``get_history_date_range`` are ignored. Safety stock accounts for variance
    in both demand and lead time. Negative units, lead times and stock are ignored, and a SKU without
    a known lead time has a null reorder point.
    """
    records = derive(raw.where("sku IS NOT NULL"), day="CAST(inserted_at AS DATE)")
    start_date, end_date = get_history_date_range(records, "inserted_at", as_of)
    records = records.where(col("day").between(start_date, end_date))
    daily_stats = summarize(
        derive(
            records,
            wait="CAST(CASE WHEN lead_times >= 0 THEN lead_times END AS DOUBLE)",
        ),
        ["sku", "day"],
        units="sum(CAST(greatest(number_of_products_sold, 0) AS DOUBLE))",
        waits="count(wait)",
        wait_sum="sum(wait)",
        wait_squares="sum(wait * wait)",
        reading_id="max(id) FILTER (WHERE stock_levels >= 0)",
        reading="max_by(stock_levels, id) FILTER (WHERE stock_levels >= 0)",
    )
    sku_stats = summarize(
        daily_stats,
        ["sku"],
        first_day="min(day)",
        unit_sum="sum(units)",
        unit_squares="sum(units * units)",
        lead_days="try_divide(sum(wait_sum), sum(waits))",
        lead_square="try_divide(sum(wait_squares), sum(waits))",
        stock_levels="max_by(reading, reading_id)",
    )
    with_day_count = sku_stats.withColumn(
        "days", datediff(lit(end_date), "first_day") + 1
    )
    demand_variance = "unit_squares / days - pow(daily_units, 2)"
    lead_variance = "lead_square - pow(lead_days, 2)"
    variance = (
        f"lead_days * ({demand_variance}) + pow(daily_units, 2) * ({lead_variance})"
    )
    return with_day_count.selectExpr(
        "sku",
        "unit_sum / days AS daily_units",
        "lead_days",
        f"{NormalDist().inv_cdf(service_level)}D * sqrt(abs({variance})) AS safety_stock",
        "daily_units * lead_days + safety_stock AS reorder_point",
        "stock_levels",
        "stock_levels < reorder_point AS reorder_now",
    )
