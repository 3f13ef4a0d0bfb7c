"""Data quality reports for typed records and checks across warehouse layers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from stockroom.functions.numbers import null_if_negative
from stockroom.operators import marts
from stockroom.operators.cleaning import curate, find_invalid_numbers
from stockroom.operators.frames import (
    derive,
    lookup_join,
    scalar_aggregate,
    summarize,
    pad_with_labels,
)
from stockroom.operators.ordering import group_ordered, min_before, sum_before
from stockroom.schema import NUMERIC_COLUMNS, RECORD_COLUMNS, UNKNOWN

# Maps each reported issue to the count column that triggers it.
_ISSUE_COUNT_COLUMNS = {
    "nulls": "null_count",
    "duplicates": "duplicate_count",
    "invalid_numbers": "invalid_numeric_count",
}

# Maps each row-level check to its failure condition on staged rows. Staging leaves the SKU unchanged.
ROW_CHECKS = {
    "raw_sku_present": "sku IS NULL",
    "staging_price_present": "price IS NULL",
    "staging_stock_not_negative": "stock_levels < 0",
    "staging_defect_rate_in_range": "defect_rates NOT BETWEEN 0 AND 100",
}


def _get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    available_cols = set(df.columns)
    return [name for name in columns if name in available_cols]


def _with_quality_status(counts_df: DataFrame) -> DataFrame:
    issues_sql = ", ".join(
        f"CASE WHEN {count} > 0 THEN '{issue}' END"
        for issue, count in _ISSUE_COUNT_COLUMNS.items()
    )
    return counts_df.selectExpr(
        f"CASE WHEN greatest({', '.join(_ISSUE_COUNT_COLUMNS.values())}) > 0 THEN 'FAIL' ELSE 'PASS' END AS quality_status",
        f"array_compact(array({issues_sql})) AS issues",
        "*",
    )


def build_quality_count_exprs(records_df: DataFrame) -> dict[str, str]:
    """Build the SQL count expressions for a quality report. The counts are additive across partitions of the input."""
    non_null_exprs = {
        f"with_{name}": f"count({name})"
        for name in _get_existing_columns(records_df, RECORD_COLUMNS)
    }
    # Avoid count_if: as an observed metric, it makes Spark copy every row two extra times.
    return {
        "row_count": "count(*)",
        "with_unknown_sku": f"count(if(sku = '{UNKNOWN}', 1, NULL))",
        **non_null_exprs,
    }


def quality_report(
    records_df: DataFrame,
    counts: Mapping[str, int] | None = None,
    curated_df: DataFrame | None = None,
) -> DataFrame:
    """Return a single-row report of nulls, duplicate SKUs and invalid numeric values in typed records.

    A numeric value nulled by casting counts as both null and invalid; null SKUs form one group.
    ``null_counts`` maps each record column present to its null count.

    The report scans the records twice. Precomputed ``counts`` (see ``build_quality_count_exprs``) avoid
    one scan, and a materialized ``curated_df`` of the same records avoids the other.
    """

    def build_null_count_expr(columns: Iterable[str]) -> str:
        return " + ".join(
            [
                "0L",
                *(
                    f"(row_count - with_{name})"
                    for name in _get_existing_columns(records_df, columns)
                ),
            ]
        )

    per_sku_df = (
        records_df.select("sku").distinct() if curated_df is None else curated_df
    )
    if counts is None:
        totals_df = summarize(
            records_df, [], **build_quality_count_exprs(records_df)
        ).withColumn("skus", scalar_aggregate(per_sku_df, "count(*)"))
    else:
        totals_df = summarize(
            per_sku_df,
            [],
            skus="count(*)",
            **{name: f"{count:d}L" for name, count in counts.items()},
        )
    if curated_df is not None:
        # Null and UNKNOWN share one curated row but count as two distinct SKUs here.
        totals_df = derive(
            totals_df, skus="skus + int(with_sku < row_count AND with_unknown_sku > 0)"
        )
    map_args = ", ".join(
        f"'{name}', {build_null_count_expr([name])}"
        for name in _get_existing_columns(records_df, RECORD_COLUMNS)
    )
    return _with_quality_status(
        totals_df.selectExpr(
            "row_count",
            f"{build_null_count_expr(RECORD_COLUMNS)} AS null_count",
            "row_count - skus AS duplicate_count",
            f"{build_null_count_expr(NUMERIC_COLUMNS)} AS invalid_numeric_count",
            f"map({map_args}) AS null_counts",
        )
    )


def compute_quality_by_group(
    records_df: DataFrame, group_cols: Sequence[str], is_record: str = "true"
) -> DataFrame:
    """Compute the quality report for each group in a single pass.

    Rows that don't satisfy ``is_record`` are placeholders that let an empty group pass with zero counts.
    """

    def build_null_count_expr(columns: Iterable[str]) -> str:
        row_nulls = " + ".join(
            [
                "0",
                *(
                    f"CAST({name} IS NULL AS INT)"
                    for name in _get_existing_columns(records_df, columns)
                ),
            ]
        )
        return f"sum(CASE WHEN {is_record} THEN {row_nulls} ELSE 0 END)"

    per_sku_df = summarize(
        records_df,
        [*group_cols, "sku"],
        records=f"count_if({is_record})",
        nulls=build_null_count_expr(RECORD_COLUMNS),
        invalid=build_null_count_expr(NUMERIC_COLUMNS),
    )
    counts_df = summarize(
        per_sku_df,
        group_cols,
        row_count="sum(records)",
        null_count="sum(nulls)",
        duplicate_count="sum(greatest(records - 1, 0))",
        invalid_numeric_count="sum(invalid)",
    )
    return _with_quality_status(counts_df)


def null_counts(records_df: DataFrame) -> DataFrame:
    """Return one row per record column with its ``null_count`` and ``null_share``."""
    columns = _get_existing_columns(records_df, RECORD_COLUMNS)
    counts_df = summarize(
        records_df,
        [],
        row_count="count(*)",
        **{name: f"count(*) - count({name})" for name in columns},
    )
    return counts_df.unpivot(
        "row_count", columns, "column_name", "null_count"
    ).selectExpr(
        "column_name", "null_count", "try_divide(null_count, row_count) AS null_share"
    )


def count_invalid_numerics(feed_df: DataFrame) -> DataFrame:
    """Count missing and invalid values per numeric column of an untyped feed, with the most common invalid value."""
    value_counts_df = summarize(
        find_invalid_numbers(feed_df),
        ["column_name", "cell", "reason = 'missing' AS missing"],
        frequency="count(*)",
    )
    return summarize(
        pad_with_labels(value_counts_df, "column_name", NUMERIC_COLUMNS),
        ["column_name"],
        missing_count="coalesce(sum(frequency) FILTER (WHERE missing), 0)",
        invalid_count="coalesce(sum(frequency) FILTER (WHERE NOT missing), 0)",
        null_count="coalesce(sum(frequency), 0)",
        top_invalid="min_by(cell, struct(-frequency, cell)) FILTER (WHERE NOT missing)",
    )


def find_duplicate_skus(raw_df: DataFrame) -> DataFrame:
    """Return SKUs that have multiple rows, with the number of distinct records for each."""
    record_counts_df = summarize(
        raw_df, RECORD_COLUMNS, copies="count(*)", lowest="min(id)", highest="max(id)"
    )
    return summarize(
        record_counts_df,
        ["sku"],
        duplicate_count="sum(copies) - 1",
        distinct_records="count(*)",
        first_id="min(lowest)",
        last_id="max(highest)",
    ).where("duplicate_count > 0")


def repeated_records(raw_df: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row on all record columns, with ``first_id`` and ``copy_no``.

    Duplicates are rare, so a first pass over row hashes finds the candidates. Only those are
    compared column by column, which keeps the result exact despite hash collisions.
    """
    hashed_df = derive(
        raw_df.select("id", *RECORD_COLUMNS),
        digest=f"xxhash64({', '.join(RECORD_COLUMNS)})",
    )
    duplicate_hashes_df = (
        summarize(hashed_df, ["digest"], copies="count(*)")
        .where("copies > 1")
        .select("digest")
    )
    candidates_df = lookup_join(hashed_df, duplicate_hashes_df, ["digest"], "left_semi")
    records_df = candidates_df.selectExpr(
        "id", "digest", f"struct({', '.join(RECORD_COLUMNS)}) AS record"
    )
    ranked = group_ordered(records_df, ["digest", "record"], ["id"]).add(
        earlier=sum_before("1"), first_id=min_before("id")
    )
    return ranked.rows.where("earlier > 0").selectExpr(
        "id", "record.sku", "first_id", "earlier + 1 AS copy_no"
    )


def check_rows(
    df: DataFrame, checks: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """Run named row-level checks in a single pass. Each check is a SQL condition that matches failing rows.

    ``weight`` is a SQL expression for the number of rows that each input row represents.
    """
    results_sql = ", ".join(f"""struct(
            '{name}' AS check_name,
            coalesce(sum({weight}), 0) AS checked_rows,
            coalesce(sum({weight}) FILTER (WHERE {failure_condition}), 0) AS failed_rows
        )""" for name, failure_condition in checks.items())
    results_df = df.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)"
    )
    return derive(results_df, passed="failed_rows = 0")


def run_layer_checks(raw_df: DataFrame) -> DataFrame:
    """Check row-level rules, fact-to-supplier referential integrity and product dimension key uniqueness."""
    join_keys = list(marts.DIM_SUPPLIER.keys)
    fact_counts_df = summarize(marts.FACT.of(raw_df), join_keys, facts="count(*)")
    joined_df = fact_counts_df.join(
        derive(marts.DIM_SUPPLIER.of(raw_df), found="true"), join_keys, "left"
    )
    sku_counts_df = summarize(marts.DIM_PRODUCT.of(raw_df), ["sku"], pairs="count(*)")
    return (
        check_rows(marts.STAGING.of(raw_df), ROW_CHECKS)
        .union(
            check_rows(
                joined_df, {"fact_has_supplier": "found IS NULL"}, weight="facts"
            )
        )
        .union(
            check_rows(
                sku_counts_df, {"dim_product_sku_unique": "pairs > 1"}, weight="pairs"
            )
        )
    )


def reconcile_layers(raw_df: DataFrame) -> DataFrame:
    """Reconcile the raw, staging and curated layers per product type, reporting nulled prices and superseded rows."""
    df = raw_df.select("id", "sku", "product_type", "price").fillna(
        UNKNOWN, ["sku", "product_type"]
    )
    raw_stats_df = summarize(
        df,
        ["product_type"],
        raw_rows="count(*)",
        nulled_prices="count_if(price < 0)",
        raw_avg_price="avg(price)",
        staged_avg_price=f"avg({null_if_negative('price')})",
    )
    curated_stats_df = summarize(
        curate(df), ["product_type"], kept="count(*)", curated_avg_price="avg(price)"
    )
    return raw_stats_df.join(curated_stats_df, "product_type", "left").selectExpr(
        "product_type",
        "raw_rows",
        "coalesce(kept, 0) AS curated_rows",
        "raw_rows - curated_rows AS superseded_rows",
        "nulled_prices",
        "raw_avg_price",
        "staged_avg_price",
        "curated_avg_price",
    )


def find_product_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return SKUs with multiple product types, and the fact rows and revenue that join fan-out on SKU would add."""
    per_type_df = summarize(
        raw_df.where("sku IS NOT NULL"),
        marts.DIM_PRODUCT.keys,
        facts="count(*)",
        revenue="sum(revenue_generated)",
        last_id="max(id)",
    )
    return summarize(
        per_type_df,
        ["sku"],
        type_count="count(*)",
        fact_rows="sum(facts)",
        extra_rows="sum(facts) * (count(*) - 1)",
        extra_revenue="sum(revenue) * (count(*) - 1)",
        latest_type="max_by(product_type, last_id)",
    ).where("type_count > 1")
