"""Check that incrementally maintained tables match a full recomputation."""

from datetime import datetime

import pytest

from stockroom.operators import history, marts
from stockroom.plans import curated, star, summaries
from stockroom.plans.history import SUPPLIER_HISTORY, merge_history
from stockroom.schema import RAW_TYPES
from stockroom.sources.tables import read_table
from tests.support import assert_same_rows, create_df, to_sorted_tuples


@pytest.fixture
def raw(spark, folders):
    return read_table(spark, folders["odd"], "supply_raw")


@pytest.fixture
def batches(raw):
    """Return three named batches, with the last one repeated to simulate a redelivery."""
    return [(str(n), raw.where(f"id % 3 = {n}")) for n in (0, 1, 2, 2)]


def test_incremental_supplier_metrics_match_full_recomputation(warehouse, raw, batches):
    for batch_name, batch_df in batches:
        summaries.refresh_supplier_metrics(warehouse, batch_df, batch_name)
    metrics_df = summaries.read_supplier_metrics(warehouse)
    assert_same_rows(
        metrics_df.drop("batches"), marts.SUPPLIER_METRICS.of(raw).collect()
    )
    assert {row.batches for row in metrics_df.collect()} == {1, 2, 3}


def test_sku_summaries_merge_across_batches(warehouse, raw, batches):
    for batch_name, batch_df in batches:
        summaries.add_sku_summaries(warehouse, batch_df, batch_name)
    grand_total = (
        summaries.read_sku_counts(warehouse)
        .where("product_type IS NULL AND month_start IS NULL")
        .first()
    )
    expected_df = raw.dropna(subset=["sku", "product_type", "inserted_at"]).selectExpr(
        "count(*)", "count(DISTINCT sku)"
    )
    assert (grand_total.row_count, grand_total.approx_skus) == tuple(
        expected_df.first()
    )


def test_surrogate_keys_are_unique_and_stable_and_joins_preserve_facts(
    warehouse, raw, batches
):
    star.load_star(warehouse, batches[0][1], batches[0][0])
    initial_members = {
        key: set(to_sorted_tuples(star.read_dimension(warehouse, key)))
        for key in star.DIMENSION_KEYS
    }
    for batch_name, batch_df in batches[1:]:
        star.load_star(warehouse, batch_df, batch_name)

    for key, view in star.DIMENSION_KEYS.items():
        members = to_sorted_tuples(star.read_dimension(warehouse, key))
        assert initial_members[key] <= set(members)
        assert [member[:-1] for member in members] == to_sorted_tuples(view.of(raw))
        assert len({member[-1] for member in members} - {None}) == len(members)
    columns = [
        "id",
        "sku",
        "product_type",
        "supplier_name",
        "location",
        *marts.FACT.measures,
    ]
    staged_df = marts.STAGING.of(raw, keep=["id"]).select(columns)
    assert_same_rows(
        star.read_facts_with_dimensions(warehouse).select(columns), staged_df.collect()
    )


@pytest.mark.usefixtures("many_slices")
def test_history_merged_out_of_order_matches_full_rebuild(warehouse, raw, batches):
    for _, batch_df in batches[:-1]:
        merge_history(warehouse, batch_df)
    version_before_replay = warehouse.begin().version
    merge_history(warehouse, batches[0][1])
    assert warehouse.begin().version == version_before_replay
    assert_same_rows(
        warehouse.read(SUPPLIER_HISTORY),
        history.sku_history(raw, ["supplier_name"]).collect(),
    )


@pytest.mark.usefixtures("upserts")
def test_late_rows_split_and_merge_history_versions(spark, warehouse):
    def merge_and_read_history(*rows):
        batch = [
            {
                "id": n,
                "sku": "s",
                "inserted_at": datetime(2026, 1, day),
                "supplier_name": supplier,
            }
            for n, day, supplier in rows
        ]
        merge_history(warehouse, create_df(spark, RAW_TYPES, batch))
        history_df = warehouse.read(SUPPLIER_HISTORY)
        return to_sorted_tuples(
            history_df.selectExpr(
                "version", "supplier_name", "day(valid_from)", "day(valid_to)"
            )
        )

    assert merge_and_read_history((1, 1, "a"), (2, 9, "a")) == [(1, "a", 1, None)]
    assert merge_and_read_history((3, 5, "b")) == [
        (1, "a", 1, 5),
        (2, "b", 5, 9),
        (3, "a", 9, None),
    ]
    assert merge_and_read_history((4, 5, "a")) == [(1, "a", 1, None)]


def test_upsert_overwrites_regardless_of_id_and_is_idempotent(spark, warehouse):
    types = {"id": "bigint", "sku": "string", "price": "double"}
    curated.replace_curated(
        warehouse,
        create_df(spark, types, [{"id": 8, "sku": s, "price": 5.0} for s in "ab"]),
    )
    updates_df = create_df(
        spark, types, [{"id": 1, "sku": "b"}, {"id": 2, "sku": "c", "price": 1.0}]
    )
    merged_rows = to_sorted_tuples(curated.upsert_curated(warehouse, updates_df))
    assert merged_rows == [
        ("a", 5.0, "kept"),
        ("b", 0.0, "updated"),
        ("c", 1.0, "inserted"),
    ]
    assert to_sorted_tuples(
        curated.upsert_curated(warehouse, updates_df), "sku", "price"
    ) == [row[:2] for row in merged_rows]
