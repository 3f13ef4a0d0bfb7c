"""Supplier scorecards, name normalization and grouping by shared SKUs."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from stockroom.operators.components import connected_components, link_to_min_node
from stockroom.operators.frames import derive, lookup_join, summarize
from stockroom.operators.ordering import (
    group_ordered,
    median_of,
    rank_values,
    sum_before,
)
from stockroom.session import checkpoint


def build_scorecard(raw: DataFrame) -> DataFrame:
    """Compute SKU count, rejection rate, volume-weighted defect rate, exact median lead time and rank per supplier."""
    supplier_rows = raw.where("supplier_name IS NOT NULL")
    weight_filter = "FILTER (WHERE defect_rates IS NOT NULL AND production_volumes > 0)"
    inspected_count_sql = "count_if(inspection_results IN ('accepted', 'rejected'))"
    supplier_metrics = checkpoint(
        summarize(
            supplier_rows,
            ["supplier_name"],
            skus="count(DISTINCT sku)",
            inspected=inspected_count_sql,
            rejection_rate=f"try_divide(count_if(inspection_results = 'rejected'), {inspected_count_sql})",
            weighted_defect_rate=f"""sum(defect_rates * production_volumes) {weight_filter}
                / sum(CAST(production_volumes AS DOUBLE)) {weight_filter}""",
        )
    )
    lead_times = summarize(
        supplier_rows.where("lead_time IS NOT NULL"),
        ["supplier_name", "lead_time"],
        frequency="count(*)",
    )
    medians = summarize(
        rank_values(lead_times, ["supplier_name"], ["lead_time"]),
        ["supplier_name"],
        median_lead_time=median_of("lead_time"),
    )
    rates = summarize(
        supplier_metrics.where("rejection_rate IS NOT NULL"),
        ["rejection_rate"],
        suppliers="count(*)",
    )
    ranks = (
        group_ordered(rates, [], ["rejection_rate"])
        .add(better=sum_before("suppliers"))
        .rows
    )
    return lookup_join(
        supplier_metrics.join(medians, "supplier_name", "left"),
        ranks.selectExpr("rejection_rate", "better + 1 AS quality_rank"),
        ["rejection_rate"],
    )


def map_name_variants(raw: DataFrame) -> DataFrame:
    """Map each supplier name to its most frequent variant, ignoring surrounding spaces, case and Unicode form."""

    # Spark has no built-in Unicode normalization. The UDF runs once per distinct name, not per input row.
    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name.strip(" ")).lower()
        )

    name_counts = summarize(
        raw.where("supplier_name IS NOT NULL"), ["supplier_name"], row_count="count(*)"
    )
    variants = checkpoint(
        name_counts.withColumn("folded", normalize_names("supplier_name"))
    )
    canonical_names = summarize(
        variants,
        ["folded"],
        variants="count(*)",
        preferred_name="min_by(supplier_name, struct(-row_count, supplier_name))",
    )
    return lookup_join(variants, canonical_names, ["folded"]).drop("folded")


def group_connected_suppliers(raw: DataFrame, min_rows: int = 2) -> DataFrame:
    """Group suppliers into connected components by shared SKUs, labeling each with its minimum supplier name.

    A supplier-SKU pair needs at least ``min_rows`` rows to count. A SKU's suppliers are linked to the one
    with the minimum name rather than pairwise, so a SKU shared by all adds only one edge per supplier.
    """
    supplier_rows = raw.where("supplier_name IS NOT NULL")
    sku_suppliers = summarize(
        supplier_rows.where("sku IS NOT NULL"),
        ["sku", "supplier_name"],
        row_count="count(*)",
    )
    edges = link_to_min_node(
        sku_suppliers.where(f"row_count >= {min_rows}"),
        group="sku",
        member="supplier_name",
    )
    members = connected_components(edges).toDF("supplier_name", "group_name")
    sizes = summarize(members, ["group_name"], group_size="count(*) + 1")
    all_suppliers = (
        supplier_rows.select("supplier_name")
        .distinct()
        .join(members, "supplier_name", "left")
    )
    grouped = lookup_join(
        derive(all_suppliers, group_name="coalesce(group_name, supplier_name)"),
        sizes,
        ["group_name"],
    )
    return derive(grouped, group_size="coalesce(group_size, 1)")
