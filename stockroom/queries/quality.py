"""Data quality reports, gates and profiles."""

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import drift, gate, profiling, quality
from stockroom.operators.cleaning import coerce_types
from stockroom.queries import shared_sql as sql
from stockroom.schema import NUMERIC_COLUMNS, RECORD_COLUMNS
from stockroom.sources.tables import Tables, read_table

_EXTRACT_VALUES = ("product_type", "sku", "price", "supplier_name", "location")


def quality_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count nulls, duplicate skus and invalid numbers across the feed, and report a pass/fail status."""
    return quality.quality_report(
        coerce_types(read_table(spark, tables, "supply_feed"))
    ).drop("null_counts")


QUALITY_REPORT_SQL = f"""
WITH counts AS (
    SELECT count(*) AS row_count,
           {" + ".join(f"count(*) - count({name})" for name in RECORD_COLUMNS)} AS null_count,
           count(*) - count(DISTINCT [sku]) AS duplicate_count,
           {" + ".join(f"count(*) - count({name})" for name in NUMERIC_COLUMNS)} AS invalid_numeric_count
    FROM {sql.TYPED_FEED}
)
SELECT if(null_count + duplicate_count > 0, 'FAIL', 'PASS') AS quality_status,
       list_where(
           ['nulls', 'duplicates', 'invalid_numbers'], [null_count > 0, duplicate_count > 0, invalid_numeric_count > 0]
       ) AS issues,
       *
FROM counts
"""


def null_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the nulls in each record column of the raw layer."""
    return quality.null_counts(read_table(spark, tables, "supply_raw"))


NULL_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, avg(({name} IS NULL)::INT) AS null_share
    FROM supply_raw
    """ for name in RECORD_COLUMNS)


def invalid_numeric_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count missing and invalid values per numeric feed column, and report the most frequent invalid value."""
    return quality.count_invalid_numerics(read_table(spark, tables, "supply_feed"))


INVALID_NUMERIC_COUNTS_SQL = " UNION ALL ".join(f"""(
    WITH nulled AS (SELECT {name} AS cell, {sql.is_missing(name)} AS gone FROM supply_feed WHERE {sql.cast_column(name)} IS NULL)
    SELECT '{name}' AS column_name, count(*) FILTER (gone) AS missing_count,
           count(*) FILTER (NOT gone) AS invalid_count, count(*) AS null_count,
           (SELECT cell FROM nulled WHERE NOT gone GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1) AS top_invalid
    FROM nulled
    )""" for name in NUMERIC_COLUMNS)


def duplicate_skus(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find skus that violate business key uniqueness, and report whether their records are identical or differ."""
    return quality.find_duplicate_skus(read_table(spark, tables, "supply_raw"))


DUPLICATE_SKUS_SQL = f"""
SELECT sku, count(*) - 1 AS duplicate_count, count(DISTINCT row({sql.RECORD_COLUMNS_SQL})) AS distinct_records,
       min(id) AS first_id, max(id) AS last_id
FROM supply_raw GROUP BY sku HAVING count(*) > 1
"""


def repeated_records(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find duplicate records loaded under a new id, which the quality gate's id checks cannot detect."""
    return quality.repeated_records(read_table(spark, tables, "supply_raw"))


REPEATED_RECORDS_SQL = f"""
SELECT id, sku, min(id) OVER copies AS first_id, row_number() OVER copies AS copy_no
FROM supply_raw WINDOW copies AS (PARTITION BY {sql.RECORD_COLUMNS_SQL} ORDER BY id) QUALIFY copy_no > 1
"""


def quality_gate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check each source's full extract for null and duplicate ids, and report the error that would fail its load."""
    return gate.check_ids(
        read_table(spark, tables, "source_extracts"), ["table_name"]
    ).drop("max_id")


QUALITY_GATE_SQL = """
SELECT table_name, count(*) AS row_count, count(*) - count(id) AS null_ids,
       count(id) - count(DISTINCT id) AS duplicate_ids, null_ids + duplicate_ids = 0 AS passed,
       CASE WHEN null_ids > 0 THEN 'Null values found in ''id'' column'
            WHEN duplicate_ids > 0 THEN 'Found ' || duplicate_ids || ' duplicate IDs' END AS message
FROM source_extracts GROUP BY table_name
"""


def repeated_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each source's duplicate ids, which fail the quality gate, and classify them as exact copies or conflicts."""
    return gate.find_duplicate_ids(
        read_table(spark, tables, "source_extracts"), ["table_name"], _EXTRACT_VALUES
    )


REPEATED_IDS_SQL = f"""
SELECT table_name, id, count(*) AS row_count,
       concat_ws(',', {", ".join(f"if(count(DISTINCT row({name})) > 1, '{name}', NULL)" for name in _EXTRACT_VALUES)})
           AS differing_columns,
       if(differing_columns = '', 'copy', 'conflict') AS kind
FROM source_extracts WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1
"""


def feed_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure each feed column's distribution drift from the raw layer, to detect changed units and codes."""
    feed = coerce_types(read_table(spark, tables, "supply_feed"))
    return drift.compute_column_drift(read_table(spark, tables, "supply_raw"), feed)


def _bins_sql(name: str) -> str:
    bin_expr = (
        f"sign({name}), floor(2 * ln(abs(nullif({name}::DOUBLE, 0))))"
        if name in NUMERIC_COLUMNS
        else name
    )
    return f"SELECT '{name}', countif(NOT is_new), countif(is_new) FROM records GROUP BY {bin_expr}"


FEED_DRIFT_SQL = f"""
WITH records AS (
    SELECT *, false AS is_new FROM supply_raw UNION ALL BY NAME SELECT *, true AS is_new FROM {sql.TYPED_FEED}
), bins(column_name, a, b) AS (
    {" UNION ALL ".join(map(_bins_sql, drift.MONITORED_COLUMNS))}
), shares AS (
    SELECT *, (a + 0.5) / sum(a + 0.5) OVER own AS p, (b + 0.5) / sum(b + 0.5) OVER own AS q
    FROM bins WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, sum(a)::BIGINT AS stored_rows, sum(b)::BIGINT AS new_rows,
       sum(if(a = 0, b, 0))::BIGINT AS unseen_rows,
       if(stored_rows > 0 AND new_rows > 0, sum((p - q) * ln(p / q)), NULL) AS stability_index,
       ['ok', 'warn', 'alert'][1 + (stability_index >= 0.1)::INT + (stability_index >= 0.25)::INT] AS verdict
FROM shares GROUP BY column_name
"""


def layer_checks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run structural, business-rule and consistency checks on the raw, staging and analytics layers."""
    return quality.run_layer_checks(read_table(spark, tables, "supply_raw"))


LAYER_CHECKS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows,
           failed_rows = 0 AS passed
    FROM {relation}
    """
    for name, failure_condition, relation in [
        ("raw_sku_present", "sku IS NULL", "supply_raw"),
        ("staging_price_present", "price IS NULL OR price < 0", "supply_raw"),
        ("staging_stock_not_negative", "stock_levels < 0", "supply_raw"),
        (
            "staging_defect_rate_in_range",
            "defect_rates < 0 OR defect_rates > 100",
            "supply_raw",
        ),
        (
            "fact_has_supplier",
            "supplier_name IS NULL OR location IS NULL",
            "supply_raw",
        ),
        (
            "dim_product_sku_unique",
            "pairs > 1",
            "(SELECT count(*) OVER (PARTITION BY sku) AS pairs FROM supply_raw GROUP BY sku, product_type)",
        ),
    ]
)


def layer_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile row counts and mean prices across the raw, staging and curated layers, per product type."""
    return quality.reconcile_layers(read_table(spark, tables, "supply_raw"))


LAYER_RECONCILIATION_SQL = """
SELECT coalesce(product_type, 'UNKNOWN') AS product_type, count(*) AS raw_rows,
       count(*) FILTER (kept) AS curated_rows, count(*) FILTER (NOT kept) AS superseded_rows,
       count(*) FILTER (price < 0) AS nulled_prices, avg(price) AS raw_avg_price,
       avg(price) FILTER (price >= 0) AS staged_avg_price, avg(coalesce(price, 0)) FILTER (kept) AS curated_avg_price
FROM (SELECT *, id = max(id) OVER (PARTITION BY coalesce(sku, 'UNKNOWN')) AS kept FROM supply_raw)
GROUP BY 1
"""


def dim_product_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find skus with multiple product types, and the revenue that join fan-out on sku would overcount."""
    return quality.find_product_conflicts(read_table(spark, tables, "supply_raw"))


DIM_PRODUCT_CONFLICTS_SQL = """
SELECT sku, count(DISTINCT [product_type]) AS type_count, count(*) AS fact_rows,
       fact_rows * (type_count - 1) AS extra_rows, sum(revenue_generated) * (type_count - 1) AS extra_revenue,
       last(product_type ORDER BY id) AS latest_type
FROM supply_raw WHERE sku IS NOT NULL GROUP BY sku HAVING type_count > 1
"""


def column_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact counts, range, mean and median for each numeric column of the raw layer."""
    return profiling.profile_numeric_columns(read_table(spark, tables, "supply_raw"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, count(DISTINCT {name}) AS distinct_count,
           count(*) FILTER ({name} < 0) AS negative_count, min({name})::DOUBLE AS min_value,
           max({name})::DOUBLE AS max_value, avg({name}) AS mean_value, median({name}::DOUBLE) AS median_value
    FROM supply_raw
    """ for name in NUMERIC_COLUMNS)


def defect_rate_outliers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the mean defect rate per product type after removing outliers until none remain."""
    return profiling.summarize_defect_rate_outliers(
        read_table(spark, tables, "supply_raw")
    )
