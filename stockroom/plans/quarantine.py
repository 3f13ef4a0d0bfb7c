"""Quarantine cells that type coercion would silently set to null, so the data provider can correct them."""

from pyspark.sql import DataFrame

from stockroom.operators.cleaning import find_invalid_numbers
from stockroom.sources.warehouse import Warehouse

INVALID_CELLS = "quarantine.invalid_cells"


def quarantine_invalid_cells(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the invalid numeric cells of ``feed_df``, and return the stored table."""
    return warehouse.replace(
        INVALID_CELLS, find_invalid_numbers(feed_df).where("reason != 'missing'")
    )
