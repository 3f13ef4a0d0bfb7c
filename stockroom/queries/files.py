"""Validation and ingestion queries for the CSV files in ``supply_files`` and ``source_versions``."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockroom.functions.times import month_start
from stockroom.operators.cleaning import coerce_types
from stockroom.operators.frames import scalar_aggregate
from stockroom.operators.quality import compute_quality_by_group, quality_report
from stockroom.plans import landing, loads, publish, resync
from stockroom.schema import RECORD_COLUMNS
from stockroom.session import checkpoint
from stockroom.sources import deliveries, versions
from stockroom.sources.tables import Tables, read_table
from stockroom.sources.warehouse import Warehouse


def csv_file_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Validate each file's structure and list any missing required columns."""
    checked = deliveries.check_files(read_table(spark, tables, "supply_files"))
    return checked.select("file_id", *deliveries.STRUCTURE_COLUMNS)


def csv_unknown_headers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find unrecognized header fields and suggest the most likely missing column for each."""
    return deliveries.find_unknown_headers(read_table(spark, tables, "supply_files"))


def csv_row_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign sequential ids to the records of all loadable files in arrival order, and return them with their skus."""
    return coerce_types(
        deliveries.parse_records_with_ids(
            read_table(spark, tables, "supply_files"), ["sku"]
        )
    )


def quality_by_file(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build a quality report per loadable file, to trace data quality issues to their source files."""
    records = coerce_types(
        deliveries.parse_records(
            read_table(spark, tables, "supply_files"), mark_empty=True
        )
    )
    return compute_quality_by_group(
        records, ["file_id"], is_record="record_no IS NOT NULL"
    ).select(
        "file_id",
        "quality_status",
        "row_count",
        "null_count",
        "duplicate_count",
        "invalid_numeric_count",
    )


def csv_preflight(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the combined quality of all loadable files without loading them, with one null count row per column."""
    files = read_table(spark, tables, "supply_files")
    report = quality_report(checkpoint(coerce_types(deliveries.parse_records(files))))
    rejected_count = scalar_aggregate(
        deliveries.check_files(files), "count_if(verdict != 'ok')"
    )
    return report.withColumn("refused_files", rejected_count).selectExpr(
        "explode(null_counts) AS (column_name, null_count)",
        *(
            "quality_status",
            "row_count",
            "duplicate_count",
            "invalid_numeric_count",
            "refused_files",
        ),
    )


def csv_folder_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load every loadable file, including duplicate files, and return the stored typed records."""
    warehouse = Warehouse.scratch(spark)
    landing.load_files(
        warehouse,
        read_table(spark, tables, "supply_files"),
        skip_repeats=False,
        with_curated=False,
    )
    return landing.read_delivered_records(warehouse).drop("inserted_at")


def csv_new_files_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the files in monthly batches, skipping duplicates, and return the stored file ledger."""
    warehouse = Warehouse.scratch(spark)
    landing.backfill_by_month(warehouse, read_table(spark, tables, "supply_files"))
    return landing.file_ledger(warehouse).selectExpr(
        "file_id",
        f"{month_start('arrived_at')} AS run_month",
        "first_file_id",
        "outcome",
        "rows_loaded",
    )


def landing_to_mart(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load the files by month on top of ``supply_raw``; return each sku's curated record, file and fact row count."""
    warehouse = Warehouse.scratch(spark)
    prefix = f"mart_{uuid.uuid4().hex}_"
    loads.bootstrap_from_raw(warehouse, read_table(spark, tables, "supply_raw"))
    publish.set_up(warehouse, prefix)
    landing.backfill_by_month(warehouse, read_table(spark, tables, "supply_files"))
    file_lineage = (
        loads.read_raw_table(warehouse)
        .where("file_id IS NOT NULL")
        .select("id", "file_id")
    )
    curated = publish.read_curated_with_fact_counts(warehouse, prefix).join(
        file_lineage, "id", "left"
    )
    return curated.select(*RECORD_COLUMNS, "file_id", "fact_rows")


def source_rewrite_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect non-append changes in each CSV source version, and report what a watermark would skip or reload."""
    return versions.detect_rewrites(read_table(spark, tables, "source_versions"))


def source_resync(spark: SparkSession, tables: Tables) -> DataFrame:
    """Replay each source's versions, reloading from the first changed record, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    publish.set_up(warehouse, f"mart_{uuid.uuid4().hex}_")
    resync.replay_versions(warehouse, read_table(spark, tables, "source_versions"))
    return loads.read_raw_table(warehouse).selectExpr(
        "table_name AS source_name",
        "id AS row_id",
        "file_id AS version_id",
        *RECORD_COLUMNS,
    )
