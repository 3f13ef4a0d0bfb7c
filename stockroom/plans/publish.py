"""Set up the layered warehouse and publish its views in the catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockroom.layout import MAIN_SOURCE
from stockroom.operators import marts
from stockroom.operators.frames import summarize
from stockroom.plans.control import load_control_table, upsert_control_row
from stockroom.plans.loads import STORED_RAW_TYPES, read_curated_table
from stockroom.schema import RUN_TYPES, UNKNOWN, WATERMARK_TYPES
from stockroom.sources import catalog
from stockroom.sources.warehouse import Change, Warehouse

LAYERS = ("raw", "staging", "analytics", "control")


def get_catalog_name(view: marts.View, prefix: str = "") -> str:
    """Return the qualified name under which ``set_up`` publishes a view."""
    return f"{prefix}{view.layer}.{view.name}"


def set_up(warehouse: Warehouse, prefix: str = "", source: str = MAIN_SOURCE) -> None:
    """Create the layers, tables and the source's control row if they are missing, and define every view.

    Safe to rerun at any time without data loss. Views are not materialized, so they show a
    load's rows as soon as it commits. ``prefix`` is prepended to each layer's name in the catalog,
    which lets several warehouses share one catalog.
    """
    spark, layout = warehouse.spark, warehouse.layout

    def initialize_tables(change: Change) -> None:
        change.create(layout.raw, STORED_RAW_TYPES)
        change.create(layout.run_log, RUN_TYPES)
        change.create(layout.watermarks, WATERMARK_TYPES)
        control_df = load_control_table(change)
        if control_df.where(control_df.table_name == source).isEmpty():
            upsert_control_row(change, source)

    def build_sql(view: marts.View) -> str:
        return view.sql(
            get_catalog_name(view.source, prefix)
            if view.source
            else prefix + layout.raw
        )

    for layer in LAYERS:
        warehouse.create_layer(layer, prefix)
    warehouse.apply(initialize_tables)
    warehouse.expose(prefix)
    # The fact view reads from raw until staging exists. Rerunning setup must not restore that initial definition.
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {get_catalog_name(marts.FACT, prefix)} AS {build_sql(marts.UNCLEANED_FACT)}"
    )
    for view in marts.VIEWS:
        catalog.define_view(spark, get_catalog_name(view, prefix), build_sql(view))


def attach(warehouse: Warehouse) -> None:
    """Register a warehouse's tables and views as temporary views in this session, without writing anything.

    Views keep their names, and tables are named ``layer_table``. They all show a point-in-time
    snapshot of the warehouse; attach again to see later loads. Raises ``LookupError`` if the
    location has no raw table.
    """
    state = warehouse.begin()
    raw_df = state.read(state.layout.raw)
    for table in state.tables():
        state.read(table).createOrReplaceTempView(table.replace(".", "_"))
    for view in marts.VIEWS:
        view.of(raw_df).createOrReplaceTempView(view.name)


def read_curated_with_fact_counts(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Read the curated table, adding each sku's row count in the published fact view as ``fact_rows``."""
    facts_df = warehouse.spark.table(get_catalog_name(marts.FACT, prefix))
    counts_df = summarize(
        facts_df, [f"coalesce(sku, '{UNKNOWN}') AS sku"], fact_rows="count(*)"
    )
    return read_curated_table(warehouse).join(counts_df, "sku", "left")


def describe_views(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the row and column counts of each published view, as read through the catalog."""

    def describe_view(view: marts.View) -> DataFrame:
        view_df = spark.table(get_catalog_name(view, prefix))
        return view_df.selectExpr(
            f"'{view.layer}' AS layer",
            f"'{view.name}' AS view_name",
            "count(*) AS row_count",
            f"{len(view_df.columns)} AS column_count",
        )

    return reduce(DataFrame.union, map(describe_view, marts.VIEWS))
