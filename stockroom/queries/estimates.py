"""Sketch and ML model queries. Their results are approximate, so they are tested against bounds instead of SQL."""

from pyspark.sql import DataFrame, SparkSession

from stockroom.models import anomalies, demand, inspections, segments, shipping
from stockroom.operators import sketches
from stockroom.operators.cleaning import coerce_types
from stockroom.plans import summaries
from stockroom.sources.tables import Tables, read_table
from stockroom.sources.warehouse import Warehouse


def approx_sku_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate distinct sku counts per product type and month, with totals, from stored sketches."""
    warehouse = Warehouse.scratch(spark)
    summaries.add_sku_summaries(
        warehouse, read_table(spark, tables, "supply_raw"), batch="supply_raw"
    )
    return summaries.read_sku_counts(warehouse)


def approx_shipping_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate shipping cost quantiles per transport mode and route."""
    return sketches.estimate_shipping_quantiles(read_table(spark, tables, "supply_raw"))


def approx_hot_skus(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the most frequent skus (heavy hitters) in the feed without counting every sku."""
    return sketches.find_frequent_skus(
        coerce_types(read_table(spark, tables, "supply_feed").select("sku"))
    )


def inspection_outcome_model(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict each record's rejection probability with a model trained on completed inspections."""
    return inspections.rejection_probabilities(read_table(spark, tables, "supply_raw"))


def shipping_cost_imputation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Impute the shipping costs that are null in staging."""
    return shipping.impute_shipping_costs(read_table(spark, tables, "supply_raw"))


def sku_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster skus into five segments by price, sales and stock."""
    return segments.sku_segments(read_table(spark, tables, "supply_raw"))


def demand_forecast(spark: SparkSession, tables: Tables) -> DataFrame:
    """Forecast next month's unit demand per sku, and flag skus with insufficient stock."""
    return demand.demand_forecast(read_table(spark, tables, "supply_raw"))


def load_anomaly_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each run for anomalies in duration, volume and failures, relative to runs of the same source."""
    return anomalies.score_anomalies(read_table(spark, tables, "load_runs"))
