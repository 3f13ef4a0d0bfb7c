"""Publish views in the Spark catalog so warehouse tables can be queried by name."""

import uuid

from pyspark.sql import SparkSession

from stockroom.functions.text import text_literal


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {text_literal(location)}"
        )


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update the view ``name`` from ``query``.

    An existing view is altered in place so it stays available to readers. A table with the same name
    is renamed to ``<name>_replaced_<suffix>`` rather than dropped, since we don't own its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        spark.sql(
            f"ALTER TABLE {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:8]}"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
