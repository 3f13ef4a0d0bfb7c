"""Materialized star schema with stable surrogate keys."""

from pyspark.sql import DataFrame

from stockroom.operators import marts
from stockroom.operators.frames import lookup_join, scalar_aggregate
from stockroom.operators.ordering import number_rows
from stockroom.plans.batches import claim_batch
from stockroom.sources.warehouse import Change, Warehouse

FACTS = "star.facts"
DIMENSION_KEYS = {
    "product_key": marts.DIM_PRODUCT,
    "supplier_key": marts.DIM_SUPPLIER,
    "location_key": marts.DIM_LOCATION,
}


def read_dimension(state: Warehouse | Change, key: str) -> DataFrame:
    """Read the dimension table for the surrogate key column ``key``. It is empty before the first load."""
    view = DIMENSION_KEYS[key]
    return state.read(
        f"star.{view.name}",
        if_absent={**dict.fromkeys(view.keys, "string"), key: "bigint"},
    )


def load_star(warehouse: Warehouse, raw_df: DataFrame, batch: str) -> None:
    """Insert the new dimension values from a batch of raw rows, and append its facts.

    Joins are null-safe, so every fact matches exactly one row in each dimension. A batch whose
    name has already been loaded is skipped.
    """

    def load_batch(change: Change) -> None:
        if not claim_batch(change, FACTS, batch):
            return
        for key in DIMENSION_KEYS:
            _insert_new_dimension_rows(change, key, raw_df)
        # A supplier site determines its location, so pre-joining the two dimensions saves a join on the facts.
        sites_df = lookup_join(
            read_dimension(change, "supplier_key"),
            read_dimension(change, "location_key"),
            marts.DIM_LOCATION.keys,
        )
        staged_df = lookup_join(
            marts.STAGING.of(raw_df, keep=["id"]), sites_df, marts.DIM_SUPPLIER.keys
        )
        facts_df = lookup_join(
            staged_df, read_dimension(change, "product_key"), marts.DIM_PRODUCT.keys
        )
        change.append(
            FACTS, facts_df.select("id", *DIMENSION_KEYS, *marts.FACT.measures)
        )

    warehouse.apply(load_batch)


def read_facts_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to the product, supplier and location dimensions."""
    state = warehouse.begin()
    facts_df = state.read(FACTS)
    facts_df = lookup_join(
        facts_df, read_dimension(state, "product_key"), ["product_key"], "inner"
    )
    facts_df = lookup_join(
        facts_df,
        read_dimension(state, "supplier_key").drop("location"),
        ["supplier_key"],
        "inner",
    )
    return lookup_join(
        facts_df, read_dimension(state, "location_key"), ["location_key"], "inner"
    )


def _insert_new_dimension_rows(change: Change, key: str, raw_df: DataFrame) -> None:
    view = DIMENSION_KEYS[key]
    dimension_df = read_dimension(change, key)
    new_df = number_rows(
        lookup_join(view.of(raw_df), dimension_df, view.keys, "left_anti"),
        view.keys,
        key,
    )
    max_key = scalar_aggregate(dimension_df, f"coalesce(max({key}), 0)")
    change.append(f"star.{view.name}", new_df.withColumn(key, new_df[key] + max_key))
