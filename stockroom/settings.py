"""Configuration for scheduled loads, read from environment variables."""

from collections.abc import Mapping
from dataclasses import dataclass

from stockroom.layout import TableLayout

# Environment variables for each table's schema name and table name.
_TABLE_VARIABLES = {
    "raw": ("RAW_SCHEMA", "RAW_TABLE"),
    "curated": ("ANALYTICS_SCHEMA", "ANALYTICS_TABLE"),
    "watermarks": ("CONTROL_SCHEMA", "WATERMARK_TABLE"),
    "run_log": ("ANALYTICS_SCHEMA", "RUN_LOG_TABLE"),
    "change_log": ("CONTROL_SCHEMA", "CHANGE_LOG_TABLE"),
}


@dataclass(frozen=True)
class Settings:
    """Defaults for command-line options. An option is None if its environment variable is unset."""

    warehouse_path: str | None
    csv_path: str | None
    incremental: str | None
    layout: TableLayout

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "Settings":
        """Build settings from environment variables.

        Unset schema and table names use their defaults. An empty name leaves that table without a location.
        """

        def resolve_table_name(field: str) -> str:
            defaults = getattr(TableLayout(), field).split(".")
            parts = [
                environment.get(name, default)
                for name, default in zip(_TABLE_VARIABLES[field], defaults)
            ]
            return ".".join(parts) if all(parts) else ""

        return cls(
            warehouse_path=environment.get("WAREHOUSE_PATH"),
            csv_path=environment.get("CSV_PATH"),
            incremental=environment.get("WATERMARK_ENABLED"),
            layout=TableLayout(
                **{field: resolve_table_name(field) for field in _TABLE_VARIABLES}
            ),
        )
