"""Incremental loads from the input tables into a new warehouse."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators.frames import scalar_aggregate, summarize
from stockroom.operators.watermarks import with_watermarks
from stockroom.plans import loads, multi_source
from stockroom.plans.control import load_control_table
from stockroom.queries import shared_sql as sql
from stockroom.schema import EXTRACT_TYPES, empty_table_sql
from stockroom.sources.feeds import TableSource
from stockroom.sources.tables import Tables, read_control_table, read_table
from stockroom.sources.warehouse import Warehouse

BACKFILL_LOADS = 6
_PROGRESS_TYPES = {
    "round_no": "int",
    **dict.fromkeys(
        [
            "watermark_before",
            "watermark_after",
            "rows_loaded",
            "raw_rows",
            "curated_rows",
        ],
        "bigint",
    ),
}


def multi_source_incremental_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load all extract sources in one run, and report the outcome, loaded row count and watermarks per source."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(warehouse.layout.watermarks, read_control_table(spark, tables))
    outcomes = multi_source.load_sources(
        warehouse, read_table(spark, tables, "source_extracts")
    )
    row_counts = summarize(
        warehouse.read(multi_source.RAW_EXTRACTS, EXTRACT_TYPES),
        ["table_name"],
        stored="count(*)",
    )
    return with_watermarks(
        outcomes.join(row_counts, "table_name", "left"), load_control_table(warehouse)
    ).selectExpr(
        "table_name",
        "outcome",
        "coalesce(stored, 0) AS rows_loaded",
        "old_watermark",
        "watermark AS new_watermark",
    )


MULTI_SOURCE_INCREMENTAL_LOAD_SQL = f"""
WITH batches AS (
    SELECT table_name, watermark, count(*) - count(id) AS null_ids, count(*) FILTER (id > watermark) AS new_rows,
           count(DISTINCT id) FILTER (id > watermark) AS new_ids, max(id) AS max_id
    FROM {sql.EXTRACTS_WITH_WATERMARKS} GROUP BY table_name, watermark
)
SELECT table_name,
       CASE WHEN null_ids > 0 THEN 'null_id' WHEN new_rows = 0 THEN 'no_new_data'
            WHEN new_ids < new_rows THEN 'duplicate_id' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', new_rows, 0) AS rows_loaded, watermark AS old_watermark,
       if(outcome = 'loaded', max_id, watermark) AS new_watermark
FROM batches
"""


def backfill_in_rounds(spark: SparkSession, tables: Tables) -> DataFrame:
    """Backfill the feed in six equal batches, and report the watermarks and table row counts after each."""
    warehouse = Warehouse.scratch(spark)
    feed = read_table(spark, tables, "supply_feed")
    batch_size = max(math.ceil(feed.count() / BACKFILL_LOADS), 1)
    progress = [spark.sql(empty_table_sql(_PROGRESS_TYPES))]
    for round_no, result in enumerate(
        loads.backfill(warehouse, TableSource(feed), batch_size), start=1
    ):
        metrics = (
            round_no,
            result.watermark_before,
            result.watermark_after,
            result.rows_processed,
        )
        raw = loads.read_raw_table(warehouse).selectExpr(*map(str, metrics), "count(*)")
        progress.append(
            raw.withColumn(
                "curated_rows",
                scalar_aggregate(loads.read_curated_table(warehouse), "count(*)"),
            )
        )
    return reduce(DataFrame.union, progress)


BACKFILL_IN_ROUNDS_SQL = f"""
WITH placed AS (
    SELECT id, ((row_number() OVER (ORDER BY id) - 1) // ((count(*) OVER () + 5) // 6) + 1)::INT AS round_no,
           id = min(id) OVER (PARTITION BY sku) AS is_new_sku
    FROM {sql.filled(sql.TYPED_FEED)}
)
SELECT round_no, lag(max(id), 1, 0) OVER so_far AS watermark_before, max(id) AS watermark_after,
       count(*) AS rows_loaded, (sum(count(*)) OVER so_far)::BIGINT AS raw_rows,
       (sum(count(*) FILTER (is_new_sku)) OVER so_far)::BIGINT AS curated_rows
FROM placed GROUP BY round_no WINDOW so_far AS (ORDER BY round_no)
"""
