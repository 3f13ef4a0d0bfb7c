from datetime import datetime

import pytest

from stockroom.operators.watermarks import compute_batch_watermarks
from stockroom.plans import control, multi_source
from stockroom.schema import CHANGE_TYPES, EXTRACT_TYPES, WATERMARK_TYPES
from stockroom.sources.tables import read_control_table
from tests.support import create_df, to_sorted_tuples

OLD_TIMESTAMP = datetime(2020, 1, 1)


def test_missing_control_table_reads_as_empty(spark, warehouse, tmp_path):
    assert control.read_watermark(warehouse, "depot") == 0
    assert read_control_table(spark, str(tmp_path)).isEmpty()


def test_upsert_leaves_other_rows_unchanged(spark, warehouse):
    rows = [
        {
            "watermark_id": 7,
            "table_name": "depot",
            "last_processed_id": 5,
            "updated_at": OLD_TIMESTAMP,
            "status": "paused",
        },
        {"watermark_id": 2, "table_name": "Depot", "updated_at": OLD_TIMESTAMP},
    ]
    warehouse.replace(
        warehouse.layout.watermarks, create_df(spark, WATERMARK_TYPES, rows)
    )
    control.reset_watermark(warehouse, "depot", to=3)
    control.set_status(warehouse, "o'hare", "archived")
    control_df = control.load_control_table(warehouse).selectExpr(
        "watermark_id",
        "table_name",
        "last_processed_id",
        "status",
        "last_processed_timestamp IS NOT NULL AS moved",
        "year(updated_at) > 2020 AS written",
    )
    assert to_sorted_tuples(control_df) == [
        (2, "Depot", None, None, False, False),
        (7, "depot", 3, "paused", True, True),
        (8, "o'hare", 0, "archived", False, True),
    ]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("batch_rows", [1, 64, 101, 1000])
def test_batch_watermarks_are_every_nth_id_and_max_id(spark, batch_rows):
    ids = [-70, *range(200), *range(1000, 2000, 10), 2**63 - 1]
    df = create_df(spark, {"id": "bigint"}, [{"id": id_} for id_ in [None, *ids]])
    expected = sorted({*ids[batch_rows - 1 :: batch_rows], ids[-1]})
    assert [
        compute_batch_watermarks(df, batch_rows, max_batches)
        for max_batches in (len(ids), 2)
    ] == [expected, expected[:2]]


def test_rejects_unknown_status(warehouse):
    with pytest.raises(ValueError, match="Active"):
        control.set_status(warehouse, "depot", "Active")


def test_redelivered_changes_are_not_applied_or_quarantined_twice(spark, warehouse):
    changes = [
        {
            "change_id": 1,
            "table_name": "depot",
            "last_processed_id": 9,
            "changed_at": OLD_TIMESTAMP,
        },
        {
            "change_id": 2,
            "table_name": "store",
            "last_processed_id": 4,
            "status": "disabled",
            "changed_at": OLD_TIMESTAMP,
        },
    ]
    assert to_sorted_tuples(
        control.apply_changes(warehouse, create_df(spark, CHANGE_TYPES, changes * 2))
    ) == [("depot", 1)]
    assert (
        to_sorted_tuples(
            control.apply_changes(warehouse, create_df(spark, CHANGE_TYPES, changes))
        )
        == []
    )
    assert to_sorted_tuples(
        control.load_control_table(warehouse), "table_name", "last_processed_id"
    ) == [("depot", 9)]
    assert to_sorted_tuples(warehouse.read(control.REJECTED_CHANGES), "change_id") == [
        (2,)
    ]
    assert to_sorted_tuples(
        warehouse.read(warehouse.layout.change_log), "change_id"
    ) == [(1,)]


def test_invalid_source_does_not_block_others_and_rerun_is_idempotent(spark, warehouse):
    ids_by_source = {"good": [1, 2], "holes": [1, None], "twice": [1, 1]}
    extracts_df = create_df(
        spark,
        EXTRACT_TYPES,
        [
            {"table_name": name, "id": n}
            for name in ids_by_source
            for n in ids_by_source[name]
        ],
    )
    rejected_sources = [("holes", "null_id", 0), ("twice", "duplicate_id", 0)]
    assert to_sorted_tuples(multi_source.load_sources(warehouse, extracts_df)) == [
        ("good", "loaded", 0),
        *rejected_sources,
    ]
    assert to_sorted_tuples(multi_source.load_sources(warehouse, extracts_df)) == [
        ("good", "no_new_data", 2),
        *rejected_sources,
    ]
    assert to_sorted_tuples(
        warehouse.read(multi_source.RAW_EXTRACTS), "table_name", "id"
    ) == [("good", 1), ("good", 2)]
    assert to_sorted_tuples(
        control.load_control_table(warehouse), "table_name", "last_processed_id"
    ) == [("good", 2)]


def test_reload_after_resetting_one_watermark_creates_no_duplicates(spark, warehouse):
    def create_extracts_df(sku):
        return create_df(
            spark,
            EXTRACT_TYPES,
            [
                {"table_name": name, "id": n, "sku": sku}
                for name in "ab"
                for n in (1, 2)
            ],
        )

    multi_source.load_sources(warehouse, create_extracts_df("old"))
    control.reset_watermark(warehouse, "a", to=1)
    multi_source.load_sources(warehouse, create_extracts_df("new"))
    assert to_sorted_tuples(
        warehouse.read(multi_source.RAW_EXTRACTS), "table_name", "id", "sku"
    ) == [
        ("a", 1, "old"),
        ("a", 2, "new"),
        ("b", 1, "old"),
        ("b", 2, "old"),
    ]
