"""Summary tables that are updated incrementally from each new batch."""

from pyspark.sql import DataFrame

from stockroom.operators import marts, sketches
from stockroom.operators.frames import summarize
from stockroom.plans.batches import claim_batch
from stockroom.sources.warehouse import Change, Warehouse

SUPPLIER_TOTALS = "analytics.supplier_totals"
SKU_SUMMARIES = "analytics.sku_summaries"

# Averages aren't additive, so store their sums and counts instead.
_SUPPLIER_AGGREGATES = {
    "total_orders": "count(*)",
    "total_revenue": "sum(revenue_generated)",
    "shipping_cost_sum": "sum(shipping_costs)",
    "shipping_cost_count": "count(shipping_costs)",
    "defect_rate_sum": "sum(defect_rates)",
    "defect_rate_count": "count(defect_rates)",
    "batches": "1L",
}


def refresh_supplier_metrics(
    warehouse: Warehouse, raw_df: DataFrame, batch: str
) -> None:
    """Merge a batch of raw rows into the supplier metrics. A batch whose name has already been loaded is skipped."""
    group_keys = marts.SUPPLIER_METRICS.keys

    def merge_batch(change: Change) -> None:
        if claim_batch(change, SUPPLIER_TOTALS, batch):
            batch_totals_df = summarize(raw_df, group_keys, **_SUPPLIER_AGGREGATES)
            combined_df = change.read(
                SUPPLIER_TOTALS, if_absent=dict(batch_totals_df.dtypes)
            ).union(batch_totals_df)
            change.replace(
                SUPPLIER_TOTALS,
                summarize(
                    combined_df,
                    group_keys,
                    **{name: f"sum({name})" for name in _SUPPLIER_AGGREGATES},
                ),
            )

    warehouse.apply(merge_batch)


def read_supplier_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the cumulative supplier metrics, with the number of ``batches`` in which each site appeared."""
    return warehouse.read(SUPPLIER_TOTALS).selectExpr(
        *marts.SUPPLIER_METRICS.keys,
        "total_orders",
        "total_revenue",
        "try_divide(shipping_cost_sum, shipping_cost_count) AS avg_shipping_cost",
        "try_divide(defect_rate_sum, defect_rate_count) AS avg_defect_rate",
        "batches",
    )


def add_sku_summaries(warehouse: Warehouse, raw_df: DataFrame, batch: str) -> None:
    """Append a batch's sku summaries. A batch whose name has already been loaded is skipped."""

    def append_batch(change: Change) -> None:
        if claim_batch(change, SKU_SUMMARIES, batch):
            change.append(SKU_SUMMARIES, sketches.sku_summaries(raw_df))

    warehouse.apply(append_batch)


def read_sku_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct sku counts by product type and month, with totals, without scanning the raw table."""
    return sketches.estimate_sku_counts(warehouse.read(SKU_SUMMARIES))
