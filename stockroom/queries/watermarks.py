"""Queries that read, update and audit per-source watermarks."""

from pyspark.sql import DataFrame, SparkSession

from stockroom.layout import MAIN_SOURCE
from stockroom.operators import completeness, watermarks
from stockroom.operators.frames import pad_with_labels
from stockroom.plans import control
from stockroom.queries import shared_sql as sql
from stockroom.sources.tables import Tables, read_control_table, read_table
from stockroom.sources.warehouse import Warehouse

_IS_VALID_STATUS = "coalesce(status, 'active') IN ('active', 'paused', 'archived')"


def incremental_delta(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the untyped feed rows above the stored watermark, along with the next watermark value."""
    watermark = watermarks.get_watermark(read_control_table(spark, tables), MAIN_SOURCE)
    return watermarks.filter_above_watermark(
        read_table(spark, tables, "supply_feed"), watermark
    )


INCREMENTAL_DELTA_SQL = f"SELECT *, max(id) OVER () AS max_id FROM supply_feed WHERE id > {sql.FEED_WATERMARK}"


def delta_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize each source's backlog above its watermark."""
    return watermarks.summarize_backlog(
        read_table(spark, tables, "source_extracts"), read_control_table(spark, tables)
    )


DELTA_SUMMARY_SQL = f"""
SELECT table_name, watermark, count(*) FILTER (id > watermark) AS delta_rows,
       coalesce(max(id) FILTER (id > watermark), watermark) AS max_id,
       min(extracted_at) FILTER (id > watermark) AS oldest_waiting
FROM {sql.EXTRACTS_WITH_WATERMARKS} GROUP BY table_name, watermark
"""


def watermark_lookup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the current watermark and state of every known source. The watermark is 0 if it was never loaded."""
    return watermarks.get_source_states(
        read_control_table(spark, tables), read_table(spark, tables, "source_extracts")
    )


WATERMARK_LOOKUP_SQL = """
SELECT table_name, watermark_id IS NOT NULL AS tracked, coalesce(last_processed_id, 0) AS watermark,
       status, last_processed_timestamp
FROM (SELECT table_name FROM load_watermarks UNION SELECT table_name FROM source_extracts)
LEFT JOIN load_watermarks USING (table_name)
"""


def watermark_init(spark: SparkSession, tables: Tables) -> DataFrame:
    """Register the feed and every extract source in a stored copy of the control table; a second time adds nothing."""
    warehouse = Warehouse.scratch(spark)
    initial_df = read_control_table(spark, tables)
    warehouse.replace(warehouse.layout.watermarks, initial_df)
    sources_df = pad_with_labels(
        read_table(spark, tables, "source_extracts"), "table_name", [MAIN_SOURCE]
    )
    control.register_sources(warehouse, sources_df)
    control.register_sources(warehouse, sources_df)
    updated_df = control.load_control_table(warehouse).join(
        initial_df.selectExpr("table_name", "true AS old"), "table_name", "left"
    )
    return updated_df.selectExpr(
        "table_name",
        "watermark_id",
        "last_processed_id",
        "last_processed_timestamp",
        "status",
        "old IS NULL AS is_new",
    )


WATERMARK_INIT_SQL = """
SELECT table_name, watermark_id, last_processed_id, last_processed_timestamp, status, false AS is_new
FROM load_watermarks
UNION ALL
SELECT table_name,
       (SELECT coalesce(max(watermark_id), 0) FROM load_watermarks) + row_number() OVER (ORDER BY table_name),
       0, NULL, 'active', true
FROM (SELECT table_name FROM source_extracts UNION SELECT 'supply_feed' EXCEPT SELECT table_name FROM load_watermarks)
"""


def watermark_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Apply the pending changes to a stored copy of the control table, counting those applied to each source."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(warehouse.layout.watermarks, read_control_table(spark, tables))
    applied_counts_df = control.apply_changes(
        warehouse, read_table(spark, tables, "watermark_changes")
    )
    updated_df = control.load_control_table(warehouse).drop("watermark_id")
    return updated_df.join(applied_counts_df, "table_name", "left").fillna(
        0, ["applied_changes"]
    )


WATERMARK_UPSERT_SQL = f"""
WITH applied AS (
    SELECT table_name, count(*) AS changes, max(changed_at) AS written_at,
           last(last_processed_id ORDER BY changed_at, change_id) FILTER (last_processed_id IS NOT NULL) AS new_id,
           max(changed_at) FILTER (last_processed_id IS NOT NULL) AS moved_at,
           last(status ORDER BY changed_at, change_id) FILTER (status IS NOT NULL) AS new_status
    FROM (SELECT DISTINCT * FROM watermark_changes)
    LEFT JOIN (SELECT table_name, updated_at FROM load_watermarks) USING (table_name)
    WHERE coalesce(changed_at > updated_at, true) AND {_IS_VALID_STATUS}
    GROUP BY table_name
)
SELECT table_name, coalesce(new_id, if(watermark_id IS NULL, 0, last_processed_id)) AS last_processed_id,
       coalesce(moved_at, last_processed_timestamp) AS last_processed_timestamp,
       coalesce(written_at, updated_at) AS updated_at,
       coalesce(new_status, if(watermark_id IS NULL, 'active', status)) AS status,
       coalesce(changes, 0) AS applied_changes
FROM load_watermarks FULL JOIN applied USING (table_name)
"""


def watermark_audit_trail(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the history of requested watermark changes for each source, including resets and rewinds."""
    return watermarks.build_audit_trail(read_table(spark, tables, "watermark_changes"))


WATERMARK_AUDIT_TRAIL_SQL = f"""
SELECT change_id, table_name, changed_at, last_processed_id,
       lag(last_processed_id) OVER trail AS previous_id, lead(changed_at) OVER trail AS superseded_at,
       CASE WHEN previous_id IS NULL THEN 'first' WHEN last_processed_id = previous_id THEN 'same'
            WHEN last_processed_id > previous_id THEN 'advance' WHEN last_processed_id = 0 THEN 'reset'
            ELSE 'rewind' END AS kind
FROM (SELECT DISTINCT * FROM watermark_changes WHERE last_processed_id IS NOT NULL AND {_IS_VALID_STATUS})
WINDOW trail AS (PARTITION BY table_name ORDER BY changed_at, change_id)
"""


def data_loss_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile the source row count up to each watermark with the row count reported by load runs."""
    return completeness.audit_data_loss(
        read_table(spark, tables, "source_extracts"),
        read_control_table(spark, tables),
        read_table(spark, tables, "load_runs"),
    )


DATA_LOSS_AUDIT_SQL = f"""
WITH expected AS (
    SELECT table_name, count(DISTINCT id) FILTER (id BETWEEN 1 AND watermark) AS expected_rows
    FROM {sql.EXTRACTS_WITH_WATERMARKS} GROUP BY table_name
), reported AS (
    SELECT job_name AS table_name, sum(rows_processed)::BIGINT AS total
    FROM load_runs WHERE load_mode = 'incremental' AND status = 'SUCCESS' GROUP BY job_name
)
SELECT table_name, expected_rows, coalesce(total, 0) AS processed_rows,
       greatest(expected_rows - processed_rows, 0) AS lost_rows, lost_rows / nullif(expected_rows, 0) AS loss_share,
       ['surplus', 'ok', 'critical'][sign(expected_rows - processed_rows) + 2] AS verdict
FROM expected LEFT JOIN reported USING (table_name)
"""


def rows_behind_watermark(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return late-arriving ids, first extracted after the watermark had passed them."""
    extracts_df = read_table(spark, tables, "source_extracts")
    return completeness.find_late_arriving_ids(
        extracts_df, read_control_table(spark, tables)
    )


ROWS_BEHIND_WATERMARK_SQL = f"""
SELECT table_name, id, last_processed_id AS watermark, first_extracted_at,
       {sql.seconds("last_processed_timestamp", "first_extracted_at")} AS seconds_late
FROM (SELECT table_name, id, min(extracted_at) AS first_extracted_at FROM source_extracts GROUP BY ALL)
JOIN load_watermarks USING (table_name)
WHERE id <= last_processed_id AND first_extracted_at > last_processed_timestamp
"""


def source_id_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the missing id ranges for each source."""
    return completeness.find_id_gaps(
        read_table(spark, tables, "source_extracts"), read_control_table(spark, tables)
    )


SOURCE_ID_GAPS_SQL = f"""
SELECT table_name, id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - 1 - id AS missing_ids,
       id < watermark AS skipped
FROM (SELECT *, lead(id) OVER (PARTITION BY table_name ORDER BY id) AS next_id FROM {sql.EXTRACTS_WITH_WATERMARKS})
WHERE next_id::HUGEINT - id > 1
"""
