"""Schemas for supply records and their supporting tables."""

from collections.abc import Iterable, Mapping

# The 24 columns of a supply record, in source order, with their target data types.
RECORD_TYPES = {
    "product_type": "string",
    "sku": "string",
    "price": "double",
    "availability": "bigint",
    "number_of_products_sold": "bigint",
    "revenue_generated": "double",
    "customer_demographics": "string",
    "stock_levels": "bigint",
    "lead_times": "bigint",
    "order_quantities": "bigint",
    "shipping_times": "bigint",
    "shipping_carriers": "string",
    "shipping_costs": "double",
    "supplier_name": "string",
    "location": "string",
    "lead_time": "bigint",
    "production_volumes": "bigint",
    "manufacturing_lead_time": "bigint",
    "manufacturing_costs": "double",
    "inspection_results": "string",
    "defect_rates": "double",
    "transportation_modes": "string",
    "routes": "string",
    "costs": "double",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in RECORD_TYPES.items() if dtype == "string")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in RECORD_TYPES.items() if dtype != "string"
)

# Source CSV header for each column, e.g. "Product type" for product_type and "SKU" for sku.
SOURCE_HEADERS = {
    name: "SKU" if name == "sku" else name.replace("_", " ").capitalize()
    for name in RECORD_COLUMNS
}

# Placeholder for null strings in the curated layer.
UNKNOWN = "UNKNOWN"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for readers and ``createDataFrame``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def empty_table_sql(column_types: Mapping[str, str]) -> str:
    """Build a query that returns an empty table with the given schema."""
    return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{name}`' for name, dtype in column_types.items())} WHERE false"


FEED_TYPES = {"id": "bigint", **dict.fromkeys(RECORD_COLUMNS, "string")}
RAW_TYPES = {"id": "bigint", **RECORD_TYPES, "inserted_at": "timestamp_ntz"}
DELIVERY_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "content": "string",
}
VERSION_TYPES = {
    "version_id": "bigint",
    "source_name": "string",
    "seen_at": "timestamp_ntz",
    "content": "string",
}
EXTRACT_TYPES = {
    "id": "bigint",
    "table_name": "string",
    "product_type": "string",
    "sku": "string",
    "price": "double",
    "supplier_name": "string",
    "location": "string",
    "extracted_at": "timestamp_ntz",
}
WATERMARK_TYPES = {
    "watermark_id": "bigint",
    "table_name": "string",
    "last_processed_id": "bigint",
    "last_processed_timestamp": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "status": "string",
}
RUN_TYPES = {
    "id": "bigint",
    "job_name": "string",
    "load_mode": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "status": "string",
    "rows_processed": "bigint",
    "error_message": "string",
}
CHANGE_TYPES = {
    "change_id": "bigint",
    "table_name": "string",
    "run_id": "bigint",
    "last_processed_id": "bigint",
    "status": "string",
    "changed_at": "timestamp_ntz",
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns, all of which are listed in ``columns``."""

    def __init__(self, columns: Iterable[str]):
        self.columns = tuple(columns)
        super().__init__(f"Missing required columns: {', '.join(self.columns)}")


def locate_columns(
    header: Iterable[str], required: Iterable[str] = RECORD_COLUMNS
) -> dict[str, int]:
    """Map each record column found in ``header`` to its index.

    A field must match the column's source header or name exactly. If several match, the first is
    used. Raises ``MissingColumnsError`` if any ``required`` column is missing.
    """
    header_to_column = {
        source_header: name for name, source_header in SOURCE_HEADERS.items()
    }
    column_indices: dict[str, int] = {}
    for index, field in enumerate(header):
        column_indices.setdefault(header_to_column.get(field, field), index)
    missing = [name for name in required if name not in column_indices]
    if missing:
        raise MissingColumnsError(missing)
    return {
        name: column_indices[name] for name in RECORD_COLUMNS if name in column_indices
    }
