"""Sales, stock, price and supplier reports over ``supply_raw``."""

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import history, reporting, suppliers
from stockroom.sources.tables import Tables, read_table


def revenue_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate sales over a cube of product type, location and transport mode."""
    return reporting.compute_revenue_rollup(read_table(spark, tables, "supply_raw"))


REVENUE_ROLLUP_SQL = """
SELECT grouping(product_type, location, transportation_modes)::INT AS rollup_level,
       product_type, location, transportation_modes, count(*) AS total_orders,
       sum(number_of_products_sold)::BIGINT AS total_products_sold, sum(revenue_generated) AS total_revenue,
       avg(price) FILTER (price >= 0) AS avg_price, count(DISTINCT sku) AS skus
FROM supply_raw GROUP BY CUBE (product_type, location, transportation_modes) HAVING count(*) > 0
"""


def sku_abc_classes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank skus by units sold and classify them as A, B or C by cumulative share."""
    return reporting.assign_abc_classes(read_table(spark, tables, "supply_raw"))


SKU_ABC_CLASSES_SQL = """
WITH sales AS (
    SELECT sku, sum(number_of_products_sold)::BIGINT AS units
    FROM supply_raw WHERE sku IS NOT NULL AND number_of_products_sold > 0 GROUP BY sku
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(units) OVER best AS so_far, sum(units) OVER () AS total
    FROM sales WINDOW best AS (ORDER BY units DESC, sku)
)
SELECT sku, units, sales_rank, so_far / total AS cumulative_share,
       CASE WHEN 5 * (so_far - units) < 4 * total THEN 'A' WHEN 20 * (so_far - units) < 19 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""


def top_skus_by_type(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ten best-selling skus of each product type, with their current stock."""
    return reporting.get_top_skus_by_type(read_table(spark, tables, "supply_raw"))


TOP_SKUS_BY_TYPE_SQL = """
SELECT product_type, (row_number() OVER (PARTITION BY product_type ORDER BY units DESC, sku))::INT AS place,
       sku, units, revenue, stock_levels
FROM (
    SELECT sku, last(coalesce(product_type, 'UNKNOWN') ORDER BY id) AS product_type,
           last(coalesce(stock_levels, 0) ORDER BY id) AS stock_levels,
           sum(coalesce(number_of_products_sold, 0))::BIGINT AS units, sum(coalesce(revenue_generated, 0)) AS revenue
    FROM supply_raw WHERE sku IS NOT NULL GROUP BY sku
)
QUALIFY place <= 10
"""


def month_end_stock(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute month-end inventory per location, forward-filling each sku's last known stock level."""
    return reporting.compute_month_end_stock(read_table(spark, tables, "supply_raw"))


MONTH_END_STOCK_SQL = """
WITH readings AS (
    SELECT *, date_trunc('month', max(inserted_at) OVER ()) AS last_month FROM supply_raw
    WHERE sku IS NOT NULL AND location IS NOT NULL AND inserted_at IS NOT NULL AND stock_levels >= 0
), carried AS (
    SELECT *, unnest(generate_series(date_trunc('month', inserted_at), last_month, INTERVAL 1 MONTH)) AS month_start
    FROM readings
), latest AS (
    SELECT location, month_start::DATE AS month_start, last(stock_levels ORDER BY inserted_at, id) AS stock
    FROM carried GROUP BY 1, 2, sku
)
SELECT location, month_start, count(*) AS skus, sum(stock)::BIGINT AS units_in_stock,
       count(*) FILTER (stock = 0) AS skus_out_of_stock
FROM latest GROUP BY ALL
"""


def reorder_points(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each sku's safety stock and reorder point at a 95% service level, and flag stock below that point."""
    return reporting.reorder_points(read_table(spark, tables, "supply_raw"))


REORDER_POINTS_SQL = """
WITH timed AS (
    SELECT *, inserted_at::DATE AS day FROM supply_raw WHERE sku IS NOT NULL AND inserted_at IS NOT NULL
), bulk AS (
    SELECT list(day ORDER BY day) AS days, least(greatest(count(*) // 1000, 1), (count(*) - 1) // 2) AS spare FROM timed
), dated AS (
    SELECT timed.* FROM timed, (SELECT days[1 + spare] AS first, days[-1 - spare] AS last FROM bulk)
    WHERE day BETWEEN first - 45 AND last + 45
), calendar AS (
    SELECT sku, unnest(generate_series(min(day), (SELECT max(day) FROM dated), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY sku
), daily AS (
    SELECT sku, sum(greatest(number_of_products_sold, 0)) AS units
    FROM calendar LEFT JOIN dated USING (sku, day) GROUP BY sku, day
), demand AS (
    SELECT sku, avg(units) AS daily_units, var_pop(units) AS demand_variance FROM daily GROUP BY sku
), supply AS (
    SELECT sku, avg(lead_times) FILTER (lead_times >= 0) AS lead_days,
           var_pop(lead_times) FILTER (lead_times >= 0) AS lead_variance,
           arg_max(stock_levels, id) FILTER (stock_levels >= 0) AS stock_levels
    FROM dated GROUP BY sku
)
SELECT sku, daily_units, lead_days,
       1.6448536269514722 * sqrt(lead_days * demand_variance + daily_units ** 2 * lead_variance) AS safety_stock,
       daily_units * lead_days + safety_stock AS reorder_point, stock_levels,
       stock_levels < reorder_point AS reorder_now
FROM demand JOIN supply USING (sku)
"""


def sku_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the SCD Type 2 history of each sku's product type and price."""
    return history.sku_history(read_table(spark, tables, "supply_raw"))


def history_sql(tracked_columns: str) -> str:
    """Return DuckDB SQL for the SCD Type 2 history of the comma-separated ``tracked_columns``."""
    return f"""
    WITH observed AS (
        FROM supply_raw WHERE sku IS NOT NULL AND inserted_at IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY sku, inserted_at)
    ), starts AS (
        FROM observed
        QUALIFY struct_pack({tracked_columns})
            IS DISTINCT FROM lag(struct_pack({tracked_columns})) OVER (PARTITION BY sku ORDER BY inserted_at)
    )
    SELECT sku, row_number() OVER in_time AS version, {tracked_columns}, inserted_at AS valid_from,
           lead(inserted_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW in_time AS (PARTITION BY sku ORDER BY inserted_at)
    """


SKU_HISTORY_SQL = history_sql("product_type, price")


def price_as_of(spark: SparkSession, tables: Tables) -> DataFrame:
    """As-of join each extract row to its sku's latest known warehouse price at extraction time."""
    extracts = read_table(spark, tables, "source_extracts").select(
        "table_name", "id", "sku", "extracted_at", "price"
    )
    return history.price_as_of(
        extracts, read_table(spark, tables, "supply_raw"), time="extracted_at"
    )


PRICE_AS_OF_SQL = """
SELECT table_name, id, e.sku, extracted_at, price, known_price, known_at
FROM source_extracts e ASOF LEFT JOIN (
    SELECT sku, inserted_at AS known_at, arg_max(price, id) AS known_price
    FROM supply_raw WHERE price >= 0 AND inserted_at IS NOT NULL GROUP BY ALL
) p ON e.sku = p.sku AND extracted_at >= known_at
"""


def supplier_scorecard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare suppliers by inspection rejection rate, volume-weighted defect rate and lead time."""
    return suppliers.build_scorecard(read_table(spark, tables, "supply_raw"))


SUPPLIER_SCORECARD_SQL = """
SELECT *, CASE WHEN rejection_rate IS NOT NULL THEN rank() OVER (ORDER BY rejection_rate) END AS quality_rank
FROM (
    SELECT supplier_name, count(DISTINCT sku) AS skus,
           count(*) FILTER (inspection_results IN ('accepted', 'rejected')) AS inspected,
           count(*) FILTER (inspection_results = 'rejected') / nullif(inspected, 0) AS rejection_rate,
           weighted_avg(defect_rates, if(production_volumes > 0, production_volumes, NULL)) AS weighted_defect_rate,
           median(lead_time::DOUBLE) AS median_lead_time
    FROM supply_raw WHERE supplier_name IS NOT NULL GROUP BY supplier_name
)
"""


def supplier_name_variants(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each spelling variant of a supplier name to a canonical name."""
    return suppliers.map_name_variants(read_table(spark, tables, "supply_raw"))


SUPPLIER_NAME_VARIANTS_SQL = """
SELECT *, count(*) OVER spellings AS variants,
       first_value(supplier_name) OVER (spellings ORDER BY row_count DESC, supplier_name) AS preferred_name
FROM (SELECT supplier_name, count(*) AS row_count FROM supply_raw WHERE supplier_name IS NOT NULL GROUP BY ALL)
WINDOW spellings AS (PARTITION BY lower(nfc_normalize(trim(supplier_name, ' '))))
"""


def supplier_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group suppliers into connected components by shared skus, to identify potential substitutes."""
    return suppliers.group_connected_suppliers(read_table(spark, tables, "supply_raw"))


SUPPLIER_GROUPS_SQL = """
WITH RECURSIVE carried AS (
    SELECT supplier_name, sku FROM supply_raw WHERE supplier_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
), links AS (
    SELECT DISTINCT a.supplier_name AS one, b.supplier_name AS other FROM carried a JOIN carried b USING (sku)
), reach(supplier_name, reached) AS (
    SELECT DISTINCT supplier_name, supplier_name FROM supply_raw WHERE supplier_name IS NOT NULL
    UNION
    SELECT supplier_name, other FROM reach JOIN links ON reached = one
)
SELECT supplier_name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
"""
