"""Approximate aggregations using mergeable sketches, for metrics whose exact computation would shuffle every SKU."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockroom.functions.times import month_start
from stockroom.operators import marts
from stockroom.operators.frames import derive, summarize
from stockroom.session import checkpoint_and_measure

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000
# Per-task sketches are merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def sku_summaries(raw: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of SKUs per product type and month."""
    return summarize(
        raw.where(
            "sku IS NOT NULL AND product_type IS NOT NULL AND inserted_at IS NOT NULL"
        ),
        ["product_type", f"{month_start('inserted_at')} AS month_start"],
        row_count="count(*)",
        # Hash the SKU first because the sketch ignores empty strings.
        skus=f"hll_sketch_agg(xxhash64(sku), {_HLL_LOG_REGISTERS})",
    )


def estimate_sku_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct SKUs over a cube of product type and month, using only the ``sku_summaries`` output."""
    return sketches.cube("product_type", "month_start").agg(
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(skus)) AS approx_skus"),
    )


def estimate_shipping_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of staged shipping costs per transport mode and route."""
    group_keys = marts.LOGISTICS_METRICS.keys
    return summarize(
        raw.where("shipping_costs >= 0"),
        group_keys,
        value_count="count(*)",
        costs=f"percentile_approx(shipping_costs, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        *group_keys,
        "value_count",
        "costs[0] AS p50",
        "costs[1] AS p90",
        "costs[2] AS p99",
    )


def find_frequent_skus(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all SKUs with at least ``min_share`` of the non-null SKU rows, and none with less than half that share.

    Each merge group builds a frequent-items sketch, with an error of at most 3.5 / num_counters of its
    rows. Reporting only its top candidates adds at most 1 / num_candidates. The combined error is under
    a quarter of ``min_share``, so a cutoff at three quarters separates heavy hitters from other SKUs.
    """
    num_counters = math.ceil(32 / min_share)
    num_candidates = math.ceil(8 / min_share)
    skus = records.where("sku IS NOT NULL").selectExpr(
        "sku", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    )
    group_top_k, metrics = checkpoint_and_measure(
        summarize(
            skus,
            ["merge_group"],
            row_count="count(*)",
            top=f"approx_top_k(sku, {num_candidates}, {num_counters})",
        ),
        rows="coalesce(sum(row_count), 0)",
    )
    estimates = summarize(
        group_top_k.selectExpr("inline(top) AS (sku, estimate)"),
        ["sku"],
        approx_rows="sum(estimate)",
    )
    return derive(estimates, total_rows=f"{metrics['rows']}L").where(
        f"approx_rows >= {0.75 * min_share}D * total_rows"
    )
