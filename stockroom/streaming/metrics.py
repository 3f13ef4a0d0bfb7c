"""Streaming aggregations, kept in Spark's state store and written to warehouse tables.

There is no event-time watermark, so late data is never dropped. The state has one row per
lane (transport mode and route) or day. For ``every``, see ``start_batch_writer``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockroom.operators import marts
from stockroom.operators.cleaning import coerce_types
from stockroom.operators.frames import summarize
from stockroom.schema import RECORD_COLUMNS
from stockroom.sources.warehouse import Warehouse
from stockroom.streaming.plumbing import start_batch_writer

LIVE_LOGISTICS = "analytics.live_logistics_metrics"
DAILY_QUALITY = "analytics.daily_quality"


def maintain_logistics_metrics(
    feed_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the order count, mean shipping time and mean shipping cost per transport mode and route."""
    view = marts.LOGISTICS_METRICS
    metrics_df = summarize(
        coerce_types(feed_df), view.keys, total_orders="count(*)", **view.measures
    )
    return _write_complete_output(metrics_df, warehouse, LIVE_LOGISTICS, every)


def maintain_daily_quality(
    raw_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the row count, counts of rows with nulls and with negative amounts, and maximum id per load date."""
    metrics_df = summarize(
        raw_df.where("inserted_at IS NOT NULL"),
        ["CAST(inserted_at AS DATE) AS load_date"],
        row_count="count(*)",
        rows_with_nulls=f"count_if({' OR '.join(f'{name} IS NULL' for name in RECORD_COLUMNS)})",
        rows_with_negatives=f"count_if(least({', '.join(marts.NON_NEGATIVE_COLUMNS)}) < 0)",
        max_id="max(id)",
    )
    return _write_complete_output(metrics_df, warehouse, DAILY_QUALITY, every)


def _write_complete_output(
    metrics_df: DataFrame, warehouse: Warehouse, table: str, every: str | None
) -> StreamingQuery:
    return start_batch_writer(
        metrics_df,
        warehouse,
        table,
        lambda change, df: change.replace(table, df),
        "complete",
        every,
    )
