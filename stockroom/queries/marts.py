"""Staging, fact, dimension and metric views over ``supply_raw``."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import marts
from stockroom.operators.frames import derive
from stockroom.plans import loads, publish
from stockroom.queries import shared_sql
from stockroom.sources.feeds import TableSource
from stockroom.sources.storage import Storage
from stockroom.sources.tables import Tables, read_table
from stockroom.sources.warehouse import Warehouse


def staging_clean(spark: SparkSession, tables: Tables) -> DataFrame:
    """Select the analysis columns from the raw layer, replacing negative prices and costs with null."""
    return marts.STAGING.of(read_table(spark, tables, "supply_raw"))


STAGING_CLEAN_SQL = """
SELECT sku, product_type, supplier_name, location, transportation_modes, routes,
       if(price < 0, NULL, price) AS price,
       if(shipping_costs < 0, NULL, shipping_costs) AS shipping_costs,
       if(manufacturing_costs < 0, NULL, manufacturing_costs) AS manufacturing_costs,
       number_of_products_sold AS number_products_sold, revenue_generated, defect_rates, stock_levels
FROM supply_raw
"""


def staging_null_prices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the staging rows with a null price, for inspection."""
    return marts.staged_without_price(read_table(spark, tables, "supply_raw"))


STAGING_NULL_PRICES_SQL = f"SELECT * FROM ({STAGING_CLEAN_SQL}) WHERE price IS NULL"


def fact_supply_chain(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the fact view, with five natural keys and seven staged measures per record."""
    return marts.FACT.of(read_table(spark, tables, "supply_raw"))


_FACT_COLUMNS = ", ".join([*marts.FACT.keys, *marts.FACT.measures])
FACT_SUPPLY_CHAIN_SQL = f"SELECT {_FACT_COLUMNS} FROM ({STAGING_CLEAN_SQL})"


def fact_uncleaned(spark: SparkSession, tables: Tables) -> DataFrame:
    """Select the fact view's columns directly from the raw layer, keeping negative prices and costs."""
    return marts.UNCLEANED_FACT.of(read_table(spark, tables, "supply_raw"))


FACT_UNCLEANED_SQL = f"""
SELECT {_FACT_COLUMNS} FROM (SELECT *, number_of_products_sold AS number_products_sold FROM supply_raw)
"""


def product_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute order count, units sold, revenue, mean price and mean defect rate per product type."""
    return marts.PRODUCT_METRICS.of(read_table(spark, tables, "supply_raw"))


PRODUCT_METRICS_SQL = """
SELECT product_type, count(*) AS total_orders, sum(number_of_products_sold)::BIGINT AS total_products_sold,
       sum(revenue_generated) AS total_revenue, avg(price) AS avg_price, avg(defect_rates) AS avg_defect_rate
FROM supply_raw GROUP BY ALL
"""


def supplier_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute order count, revenue, mean shipping cost and mean defect rate per supplier and location."""
    return marts.SUPPLIER_METRICS.of(read_table(spark, tables, "supply_raw"))


SUPPLIER_METRICS_SQL = """
SELECT supplier_name, location, count(*) AS total_orders, sum(revenue_generated) AS total_revenue,
       avg(shipping_costs) AS avg_shipping_cost, avg(defect_rates) AS avg_defect_rate
FROM supply_raw GROUP BY ALL
"""


def logistics_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute mean shipping time and cost per transport mode and route."""
    return marts.LOGISTICS_METRICS.of(read_table(spark, tables, "supply_raw"))


LOGISTICS_METRICS_SQL = """
SELECT transportation_modes, routes, avg(shipping_times) AS avg_shipping_time, avg(shipping_costs) AS avg_shipping_cost
FROM supply_raw GROUP BY ALL
"""


def dim_product(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distinct sku and product type pairs."""
    return marts.DIM_PRODUCT.of(read_table(spark, tables, "supply_raw"))


DIM_PRODUCT_SQL = "SELECT DISTINCT sku, product_type FROM supply_raw"


def dim_supplier(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distinct supplier and location pairs."""
    return marts.DIM_SUPPLIER.of(read_table(spark, tables, "supply_raw"))


DIM_SUPPLIER_SQL = "SELECT DISTINCT supplier_name, location FROM supply_raw"


def dim_location(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distinct locations."""
    return marts.DIM_LOCATION.of(read_table(spark, tables, "supply_raw"))


DIM_LOCATION_SQL = "SELECT DISTINCT location FROM supply_raw"


def mart_publish(spark: SparkSession, tables: Tables) -> DataFrame:
    """Set up a new warehouse, bootstrap its raw layer, rerun setup, and report each view's size via the catalog.

    The views stay published, in databases whose names start with ``mart_`` and a random suffix.
    """
    warehouse = Warehouse.scratch(spark)
    prefix = f"mart_{uuid.uuid4().hex}_"
    publish.set_up(warehouse, prefix)
    loads.bootstrap_from_raw(
        warehouse, read_table(spark, tables, "supply_raw"), with_curated=False
    )
    publish.set_up(warehouse, prefix)
    return publish.describe_views(spark, prefix)


_PUBLISHED = [
    ("staging", "supply_chain_clean", 13, STAGING_CLEAN_SQL),
    ("analytics", "fact_supply_chain", 12, FACT_SUPPLY_CHAIN_SQL),
    ("analytics", "dim_product", 2, DIM_PRODUCT_SQL),
    ("analytics", "dim_supplier", 2, DIM_SUPPLIER_SQL),
    ("analytics", "dim_location", 1, DIM_LOCATION_SQL),
    ("analytics", "product_metrics", 6, PRODUCT_METRICS_SQL),
    ("analytics", "supplier_metrics", 6, SUPPLIER_METRICS_SQL),
    ("analytics", "logistics_metrics", 4, LOGISTICS_METRICS_SQL),
]
MART_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS view_name, count(*) AS row_count, {num_cols} AS column_count FROM ({sql})"
    for layer, name, num_cols, sql in _PUBLISHED
)


def warehouse_attach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Attach a new session to a warehouse by path alone; report view statistics before and after a snapshot load."""
    warehouse = Warehouse.scratch(spark)
    publish.set_up(warehouse, f"mart_{uuid.uuid4().hex}_")
    loads.bootstrap_from_raw(
        warehouse, read_table(spark, tables, "supply_raw"), with_curated=False
    )
    initial_stats = _measure_views_in_new_session(spark, warehouse.root, "first")
    loads.snapshot_load(
        Warehouse(spark, warehouse.root),
        TableSource(read_table(spark, tables, "supply_feed")),
    )
    return initial_stats.union(
        _measure_views_in_new_session(spark, warehouse.root, "reloaded")
    )


WAREHOUSE_ATTACH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS view_name, count(*) AS row_count,
           coalesce(sum({num_cols} - list_count(cells)), 0)::BIGINT AS null_cells, 0::BIGINT AS files_changed
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM ({sql.replace("supply_raw", raw)})))
    """
    for stage, raw in [("first", "supply_raw"), ("reloaded", shared_sql.TYPED_FEED)]
    for _, name, num_cols, sql in _PUBLISHED
)


def _measure_views_in_new_session(
    spark: SparkSession, root: str, stage: str
) -> DataFrame:
    """Count each view's rows and nulls in a new session, and the warehouse files that changed in the process."""
    new_session = spark.newSession()
    storage = Storage(spark, root)
    files_before = storage.stamps(root)
    publish.attach(Warehouse(new_session, root))

    def compute_view_stats(name: str) -> DataFrame:
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column in new_session.table(name).columns
        )
        labels = f"'{stage}' AS stage, '{name}' AS view_name"
        return new_session.sql(
            f"SELECT {labels}, count(*) AS row_count, {null_count_sql} AS null_cells FROM {name}"
        )

    view_stats = reduce(
        DataFrame.union, (compute_view_stats(view.name) for view in marts.VIEWS)
    ).toArrow()
    changed_paths = {path for path, *_ in files_before ^ storage.stamps(root)}
    return derive(
        spark.createDataFrame(view_stats), files_changed=f"{len(changed_paths)}L"
    )
