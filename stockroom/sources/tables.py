"""Readers for the input tables of the built-in queries."""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockroom import schema
from stockroom.sources.deliveries import read_landing_folder
from stockroom.sources.feeds import CsvSource
from stockroom.sources.warehouse import Change, Warehouse

# A directory with one ``<name>.parquet`` file or subdirectory per table, a warehouse, or a CSV source.
Tables = str | Warehouse | CsvSource

TABLE_TYPES = {
    "supply_feed": schema.FEED_TYPES,
    "supply_raw": schema.RAW_TYPES,
    "supply_files": schema.DELIVERY_TYPES,
    "source_versions": schema.VERSION_TYPES,
    "source_extracts": schema.EXTRACT_TYPES,
    "load_watermarks": schema.WATERMARK_TYPES,
    "load_runs": schema.RUN_TYPES,
    "watermark_changes": schema.CHANGE_TYPES,
}


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if isinstance(tables, Warehouse):
        return _read_warehouse_table(tables, name)
    if isinstance(tables, CsvSource):
        return _read_csv(spark, tables, name)
    return spark.read.schema(schema.to_ddl(TABLE_TYPES[name])).parquet(
        f"{tables}/{name}.parquet"
    )


def read_control_table(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read ``load_watermarks``, or return an empty DataFrame if it doesn't exist yet. Other errors propagate."""
    try:
        return read_table(spark, tables, "load_watermarks")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.sql(schema.empty_table_sql(schema.WATERMARK_TYPES))


def read_runs(snapshot: Change) -> DataFrame:
    """Read the warehouse's run log, adding a ``RUNNING`` row for each load that is in progress or was killed."""
    finished_df = snapshot.read(snapshot.layout.run_log, if_absent=schema.RUN_TYPES)
    markers = snapshot.notes(get_running_marker_name(snapshot))
    if not markers:
        return finished_df
    ddl = f"array<struct<{schema.to_ddl(schema.RUN_TYPES)}>>"
    return finished_df.unionByName(
        snapshot.spark.sql("SELECT inline(from_json(?, ?))", [json.dumps(markers), ddl])
    )


def get_running_marker_name(snapshot: Change, run_id: int | str = "") -> str:
    """Return the name of the note that marks a run as in progress until it is written to the run log."""
    return f"running in {snapshot.layout.run_log}: {run_id}"


def _read_csv(spark: SparkSession, source: CsvSource, name: str) -> DataFrame:
    if name == "supply_feed":
        return source.read(spark).cells
    if name == "supply_files":
        return read_landing_folder(spark, source.path)
    raise LookupError(
        f"CSV files can stand for supply_feed or supply_files, but not for {name}"
    )


def _read_warehouse_table(warehouse: Warehouse, name: str) -> DataFrame:
    if name == "load_runs":
        return read_runs(warehouse.begin())
    tables = {
        "supply_raw": warehouse.layout.raw,
        "load_watermarks": warehouse.layout.watermarks,
        "watermark_changes": warehouse.layout.change_log,
    }
    if name not in tables:
        raise LookupError(
            f"{name} is a source, which a warehouse doesn't hold. It has load_runs, {', '.join(tables)}."
        )
    return warehouse.read(tables[name], if_absent=TABLE_TYPES[name]).selectExpr(
        *TABLE_TYPES[name]
    )
