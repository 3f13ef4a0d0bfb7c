"""Type coercion for ``supply_feed``, and curation of ``supply_feed`` and ``supply_raw``."""

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import cleaning
from stockroom.plans.curated import replace_curated, upsert_curated
from stockroom.plans.quarantine import quarantine_invalid_cells
from stockroom.queries import shared_sql as sql
from stockroom.schema import NUMERIC_COLUMNS, RECORD_COLUMNS
from stockroom.sources.tables import Tables, read_table
from stockroom.sources.warehouse import Warehouse

CATALOGUE_COLUMNS = ("product_type", "sku", "price", "supplier_name", "location")


def coerce_types(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cast the feed to its declared types, converting null tokens and unparseable numbers to null."""
    return cleaning.coerce_types(read_table(spark, tables, "supply_feed"))


COERCE_TYPES_SQL = f"SELECT * FROM {sql.TYPED_FEED}"


def invalid_cell_quarantine(spark: SparkSession, tables: Tables) -> DataFrame:
    """Quarantine the original text of every numeric cell in the feed that type coercion would discard."""
    return quarantine_invalid_cells(
        Warehouse.scratch(spark), read_table(spark, tables, "supply_feed")
    )


INVALID_CELL_QUARANTINE_SQL = " UNION ALL ".join(f"""
    SELECT id, '{name}' AS column_name, {name} AS cell, if({sql.number(name)}, 'not_a_bigint', 'not_a_number') AS reason
    FROM supply_feed WHERE NOT {sql.is_missing(name)} AND {sql.cast_column(name)} IS NULL
    """ for name in NUMERIC_COLUMNS)


def fill_defaults(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fill nulls in the raw records with the curated layer's defaults."""
    return cleaning.fill_defaults(
        read_table(spark, tables, "supply_raw").drop("inserted_at")
    )


FILL_DEFAULTS_SQL = f"SELECT * FROM {sql.filled('supply_raw')}"


def dedupe_keep_last(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the most recently loaded raw row for each sku, unchanged."""
    return cleaning.deduplicate_keep_last(read_table(spark, tables, "supply_raw"))


DEDUPE_KEEP_LAST_SQL = f"SELECT * FROM {sql.latest_per_sku('supply_raw')}"


def curated_schema_replace(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the full curated table, then overwrite it with a five-column product catalogue."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_table(spark, tables, "supply_raw")
    replace_curated(warehouse, raw_df.select("id", *RECORD_COLUMNS))
    replace_curated(warehouse, raw_df.select("id", *CATALOGUE_COLUMNS))
    return warehouse.read(warehouse.layout.curated)


CURATED_SCHEMA_REPLACE_SQL = (
    f"SELECT {', '.join(CATALOGUE_COLUMNS)} FROM {sql.curated('supply_raw')}"
)


def curated_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the curated table from the raw layer, then upsert the feed into it by sku."""
    warehouse = Warehouse.scratch(spark)
    replace_curated(
        warehouse, read_table(spark, tables, "supply_raw").drop("inserted_at")
    )
    return upsert_curated(warehouse, read_table(spark, tables, "supply_feed"))


CURATED_UPSERT_SQL = f"""
WITH stored AS {sql.curated("supply_raw")}, delivery AS {sql.curated(sql.TYPED_FEED)}
SELECT {sql.RECORD_COLUMNS_SQL}, if(sku IN (SELECT sku FROM stored), 'updated', 'inserted') AS action FROM delivery
UNION ALL
SELECT {sql.RECORD_COLUMNS_SQL}, 'kept' FROM stored ANTI JOIN delivery USING (sku)
"""


def snapshot_diff(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the skus that a snapshot load of the feed would add, remove or change in the raw layer."""
    return cleaning.snapshot_diff(
        read_table(spark, tables, "supply_raw"), coerce_types(spark, tables)
    )


SNAPSHOT_DIFF_SQL = f"""
SELECT coalesce(o.sku, n.sku) AS sku,
       CASE WHEN o.sku IS NULL THEN 'added' WHEN n.sku IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN o.sku = n.sku THEN concat_ws(',',
           if(o.product_type IS DISTINCT FROM n.product_type, 'product_type', NULL),
           if(o.price IS DISTINCT FROM n.price, 'price', NULL),
           if(o.supplier_name IS DISTINCT FROM n.supplier_name, 'supplier_name', NULL),
           if(o.location IS DISTINCT FROM n.location, 'location', NULL)
       ) END AS changed_columns,
       o.price AS old_price, n.price AS new_price
FROM (FROM {sql.latest_per_sku("supply_raw")} WHERE sku IS NOT NULL) o
FULL JOIN (FROM {sql.latest_per_sku(sql.TYPED_FEED)} WHERE sku IS NOT NULL) n ON o.sku = n.sku
WHERE changed_columns IS DISTINCT FROM ''
"""
