"""Qualified names (``layer.table``) of the tables used by every load."""

from dataclasses import dataclass

# Default source name in the control table, used unless a load specifies another.
MAIN_SOURCE = "supply_feed"


@dataclass(frozen=True)
class TableLayout:
    """Target tables for a load. Sources with independent id spaces each need their own raw and curated tables."""

    raw: str = "raw.supply_chain_data"
    curated: str = "analytics.curated"
    watermarks: str = "control.watermarks"
    run_log: str = "analytics.load_runs"
    change_log: str = "control.watermark_changes"
