"""Jobs that write only to the curated table, which has one row per SKU and no nulls."""

from pyspark.sql import DataFrame

from stockroom.operators.cleaning import curate, curate_untyped, merge_delivery
from stockroom.sources.warehouse import Change, Warehouse


def replace_curated(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the curated table and its schema from typed ``records``. ``id`` is used only for ordering."""
    return warehouse.replace(warehouse.layout.curated, curate(records).drop("id"))


def upsert_curated(warehouse: Warehouse, untyped_records: DataFrame) -> DataFrame:
    """Cast a delivery and upsert it by SKU. Matched rows are fully replaced; ``action`` records each SKU's outcome."""
    table = warehouse.layout.curated
    delivery = curate_untyped(untyped_records).drop("id")

    def merge(txn: Change) -> DataFrame:
        return txn.replace(
            table,
            merge_delivery(txn.read(table, if_absent=dict(delivery.dtypes)), delivery),
        )

    return warehouse.apply(merge)
