import os
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from stockroom.layout import MAIN_SOURCE, TableLayout
from stockroom.operators import quality
from stockroom.operators.gate import QualityGateError
from stockroom.plans import control, loads
from stockroom.plans.run_log import run_log
from stockroom.queries.quality import duplicate_skus, quality_report
from stockroom.queries.runs import (
    gate_pass_rate,
    source_freshness,
    watermark_sync_delay,
)
from stockroom.queries.watermarks import watermark_audit_trail
from stockroom.schema import FEED_TYPES, RAW_TYPES, RECORD_COLUMNS, RUN_TYPES
from stockroom.sources.feeds import TableSource
from stockroom.sources.tables import read_table
from stockroom.sources.warehouse import Warehouse
from tests.support import create_df, get_physical_plan, to_sorted_tuples


class PreWriteHookWarehouse(Warehouse):
    """A warehouse on the same root that calls ``hook`` just before the first write to ``table``."""

    def __init__(self, warehouse, table, hook):
        super().__init__(warehouse.spark, warehouse.root)
        self._events = {table: hook}

    def write_part(self, table, df):
        self._events.pop(table, lambda: None)()
        return super().write_part(table, df)


def lose_disk():
    raise OSError("disk lost")


@pytest.fixture
def source(spark):
    """Return a factory for sources with one record per SKU in ``skus``, each with its price set to its ID."""

    def make_source(skus, ids=None):
        id_sku_pairs = zip(ids or range(1, len(skus) + 1), skus)
        return TableSource(
            create_df(
                spark,
                FEED_TYPES,
                [{"id": n, "sku": sku, "price": str(n)} for n, sku in id_sku_pairs],
            )
        )

    return make_source


def stored(warehouse):
    """Return the raw IDs, the curated price of each SKU, and the watermark."""
    state = warehouse.begin()
    return (
        [id_ for (id_,) in to_sorted_tuples(loads.read_raw_table(state), "id")],
        dict(to_sorted_tuples(loads.read_curated_table(state), "sku", "price")),
        control.read_watermark(state, MAIN_SOURCE),
    )


@pytest.mark.usefixtures("upserts")
def test_incremental_loads_append_and_preserve_existing_skus(warehouse, source):
    results = [
        loads.incremental_load(warehouse, source(skus))
        for skus in ("ab", "abbc", "abbc")
    ]
    assert [
        (r.result, r.rows_processed, r.watermark_before, r.watermark_after)
        for r in results
    ] == [
        ("SUCCESS", 2, 0, 2),
        ("SUCCESS", 2, 2, 4),
        ("SUCCESS: No new data", 0, 4, 4),
    ]
    assert stored(warehouse) == ([1, 2, 3, 4], {"a": 1, "b": 3, "c": 4}, 4)
    assert to_sorted_tuples(
        loads.read_raw_table(warehouse), "run_id", "batch_start"
    ) == [(1, 0), (1, 0), (2, 2), (2, 2)]
    assert loads.read_raw_table(warehouse).where("inserted_at IS NULL").isEmpty()


def test_empty_load_writes_only_to_run_log(warehouse, source):
    loads.incremental_load(warehouse, source(""))
    assert warehouse.begin().tables() == [warehouse.layout.run_log]


@pytest.mark.parametrize("ids", [[1, 2, None], [1, 2, 2]])
def test_rejected_batch_is_logged_and_leaves_data_unchanged(warehouse, source, ids):
    loads.incremental_load(warehouse, source("a"))
    with pytest.raises(QualityGateError) as exc_info:
        loads.incremental_load(warehouse, source("abc", ids))
    assert stored(warehouse) == ([1], {"a": 1}, 1)
    assert to_sorted_tuples(
        run_log(warehouse), "id", "status", "rows_processed", "error_message"
    ) == [
        (1, "SUCCESS", 1, None),
        (2, "FAILED", 0, str(exc_info.value)),
    ]


@pytest.mark.parametrize(
    "table", [TableLayout.curated, TableLayout.watermarks, TableLayout.run_log]
)
def test_load_can_be_retried_after_any_write_failure(warehouse, source, table):
    loads.incremental_load(warehouse, source("a"))
    with pytest.raises(OSError):
        loads.incremental_load(
            PreWriteHookWarehouse(warehouse, table, lose_disk), source("aab")
        )
    assert stored(warehouse) == ([1], {"a": 1}, 1)
    loads.incremental_load(warehouse, source("aabc"))
    assert stored(warehouse) == ([1, 2, 3, 4], {"a": 2, "b": 3, "c": 4}, 4)


def test_killed_load_keeps_running_status_in_run_log(spark, warehouse, source):
    with pytest.raises(SystemExit):
        loads.incremental_load(
            PreWriteHookWarehouse(warehouse, TableLayout.curated, sys.exit), source("a")
        )
    loads.incremental_load(warehouse, source("a"))
    runs_df = read_table(spark, warehouse, "load_runs").where("start_time IS NOT NULL")
    assert to_sorted_tuples(runs_df, "id", "job_name", "status") == [
        (1, MAIN_SOURCE, "RUNNING"),
        (2, MAIN_SOURCE, "SUCCESS"),
    ]


def test_snapshot_load_is_atomic(warehouse, source):
    result = loads.snapshot_load(warehouse, source("aab"))
    assert (result.quality["quality_status"], result.quality["duplicate_count"]) == (
        "FAIL",
        1,
    )
    assert result.quality["null_counts"]["costs"] == 3
    with pytest.raises(OSError):
        loads.snapshot_load(
            PreWriteHookWarehouse(warehouse, TableLayout.curated, lose_disk),
            source("x"),
        )
    with pytest.raises(QualityGateError, match="nulls, invalid_numbers"):
        loads.snapshot_load(warehouse, source("x"), strict=True)
    assert stored(warehouse) == ([1, 2, 3], {"a": 2, "b": 3}, 0)
    loads.snapshot_load(warehouse, source("x"))
    assert stored(warehouse) == ([1], {"x": 1}, 0)


def test_snapshot_quality_report_does_not_rescan_raw_table(
    warehouse, source, monkeypatch
):
    plans = []

    def quality_report_spy(*args):
        report_df = quality.quality_report(*args)
        plans.append(get_physical_plan(report_df))
        return report_df

    monkeypatch.setattr(loads, "quality_report", quality_report_spy)
    loads.snapshot_load(warehouse, source("aab"))
    (plan,) = plans
    assert warehouse.folder_of(TableLayout.raw) not in plan
    assert warehouse.folder_of(TableLayout.curated) in plan


@pytest.mark.parametrize(
    ("skus", "ids", "watermark", "duplicates", "null_skus"),
    [
        ([], [], 0, 0, 0),
        ([], [], 2, 0, 0),
        ([None, "NA", "a"], [1, 2, 3], 0, 1, 2),
        (["UNKNOWN", "a"], [1, 2], 2, 0, 0),
        (["a", "a", None, "UNKNOWN", "", "A"], [1, 1, 2, 3, None, None], 2, 2, 2),
    ],
)
def test_snapshot_quality_report_matches_raw_table_report(
    warehouse, source, skus, ids, watermark, duplicates, null_skus
):
    control.reset_watermark(warehouse, MAIN_SOURCE, to=watermark)
    report = loads.snapshot_load(warehouse, source(skus, ids)).quality
    assert (report["row_count"], report["duplicate_count"]) == (len(skus), duplicates)
    expected_null_counts = dict.fromkeys(RECORD_COLUMNS, len(skus)) | {
        "sku": null_skus,
        "price": ids.count(None),
    }
    assert report["null_counts"] == expected_null_counts
    assert (
        report
        == quality.quality_report(loads.read_raw_table(warehouse)).first().asDict()
    )


def test_strict_snapshot_is_validated_before_curated_write(spark, warehouse):
    def make_populated_source(skus):
        rows = [
            dict.fromkeys(RECORD_COLUMNS, "1") | {"id": n, "sku": sku}
            for n, sku in enumerate(skus, 1)
        ]
        return TableSource(create_df(spark, FEED_TYPES, rows))

    with pytest.raises(QualityGateError, match="failed: duplicates$"):
        loads.snapshot_load(
            PreWriteHookWarehouse(warehouse, TableLayout.curated, lose_disk),
            make_populated_source("aa"),
            strict=True,
        )
    assert (
        loads.snapshot_load(
            warehouse, make_populated_source("ab"), strict=True
        ).quality["quality_status"]
        == "PASS"
    )
    assert stored(warehouse) == ([1, 2], {"a": 1, "b": 1}, 0)


def test_switching_load_modes_does_not_duplicate_ids(warehouse, source):
    modes = [
        loads.run_load(warehouse, source(skus), flag).load_mode
        for flag, skus in [("YES", "a"), (" yes", "abc"), (True, "abcd")]
    ]
    assert modes == ["incremental", "snapshot", "incremental"]
    assert stored(warehouse) == ([1, 2, 3, 4], {"a": 1, "b": 2, "c": 3, "d": 4}, 4)


@pytest.mark.parametrize("snapshot", ["ab", "abcx"])
def test_small_delta_does_not_rewrite_snapshot_files(warehouse, source, snapshot):
    loads.incremental_load(warehouse, source("ab"))
    loads.snapshot_load(warehouse, source(snapshot))

    def get_files_up_to_watermark():
        return to_sorted_tuples(
            loads.read_raw_table(warehouse).where("id <= 2"),
            "id",
            "_metadata.file_path",
        )

    files_before = get_files_up_to_watermark()
    loads.incremental_load(warehouse, source("abc"))
    assert get_files_up_to_watermark() == files_before
    assert stored(warehouse) == ([1, 2, 3], {"a": 1, "b": 2, "c": 3}, 3)


@pytest.mark.usefixtures("upserts")
def test_load_after_reset_replaces_rows_above_watermark(warehouse, source):
    loads.incremental_load(warehouse, source("abac"))
    control.reset_watermark(warehouse, MAIN_SOURCE, to=2)
    loads.incremental_load(warehouse, source("abxy"))
    assert stored(warehouse) == ([1, 2, 3, 4], {"a": 1, "b": 2, "x": 3, "y": 4}, 4)


@pytest.mark.usefixtures("upserts")
def test_reload_merges_batch_without_rescanning_raw_table(
    warehouse, source, monkeypatch
):
    loads.snapshot_load(warehouse, source("ab"))
    plans = []
    write_part = warehouse.write_part
    loses_curated_rows = loads._loses_curated_rows

    def write_part_spy(table, df):
        if table == TableLayout.curated:
            plans.append(get_physical_plan(df))
        return write_part(table, df)

    def loses_curated_rows_spy(txn, df, watermark):
        plans.append(get_physical_plan(df))
        return loses_curated_rows(txn, df, watermark)

    monkeypatch.setattr(warehouse, "write_part", write_part_spy)
    monkeypatch.setattr(loads, "_loses_curated_rows", loses_curated_rows_spy)
    loads.incremental_load(warehouse, source("abbc"))
    assert [warehouse.folder_of(TableLayout.raw) in plan for plan in plans] == [
        False,
        False,
    ]
    assert stored(warehouse) == ([1, 2, 3, 4], {"a": 1, "b": 3, "c": 4}, 4)


@pytest.mark.parametrize(
    ("reloaded", "curated"),
    [
        (["a", "UNKNOWN", "b", None], {"a": 1, "b": 3, "UNKNOWN": 4}),
        (["a", "b", "b", "b"], {"a": 1, "b": 4}),
    ],
)
def test_reload_replaces_or_drops_unknown_sku_row(warehouse, source, reloaded, curated):
    control.reset_watermark(warehouse, MAIN_SOURCE, to=1)
    loads.snapshot_load(warehouse, source(["a", None, "b", "b"], ids=[1, 2, 3, 3]))
    loads.incremental_load(warehouse, source(reloaded))
    assert stored(warehouse) == ([1, 2, 3, 4], curated, 4)
    assert loads.read_curated_table(warehouse).count() == len(curated)


def test_bootstrapped_rows_precede_loaded_rows_and_survive_watermark_reset(
    spark, warehouse, source
):
    history = [
        {"id": n, "sku": sku, "price": float(n)}
        for n, sku in [(1, "a"), (50, "b"), (70, "b"), (90, "c")]
    ]
    loads.bootstrap_from_raw(warehouse, create_df(spark, RAW_TYPES, history))
    loads.incremental_load(warehouse, source("c"))
    control.reset_watermark(warehouse, MAIN_SOURCE)
    loads.incremental_load(warehouse, source("c"))
    assert stored(warehouse) == ([-89, -40, -20, 0, 1], {"a": 1, "b": 70, "c": 1}, 1)


def test_concurrent_runs_load_each_row_exactly_once(warehouse, source):
    raw_written_barrier = threading.Barrier(2, timeout=120)
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(
                loads.incremental_load,
                PreWriteHookWarehouse(
                    warehouse, TableLayout.curated, raw_written_barrier.wait
                ),
                s,
            )
            for s in (source("ab"), source("abc"))
        ]
    assert sum(future.result().rows_processed for future in futures) == 3
    assert stored(warehouse) == ([1, 2, 3], {"a": 1, "b": 2, "c": 3}, 3)
    assert to_sorted_tuples(run_log(warehouse), "id", "status") == [
        (1, "SUCCESS"),
        (2, "SUCCESS"),
    ]


def test_watermark_update_for_another_source_does_not_restart_load(warehouse, source):
    hooked_warehouse = PreWriteHookWarehouse(
        warehouse,
        TableLayout.curated,
        lambda: control.reset_watermark(warehouse, "depot", to=9),
    )
    loads.incremental_load(hooked_warehouse, source("ab"))
    assert len(os.listdir(warehouse.folder_of(TableLayout.raw))) == 1
    watermarks = to_sorted_tuples(
        control.load_control_table(warehouse),
        "watermark_id",
        "table_name",
        "last_processed_id",
    )
    assert watermarks == [(1, "depot", 9), (2, MAIN_SOURCE, 2)]


def test_watermark_reset_during_load_is_not_lost(warehouse, source):
    loads.incremental_load(warehouse, source("a"))
    hooked_warehouse = PreWriteHookWarehouse(
        warehouse,
        TableLayout.curated,
        lambda: control.reset_watermark(warehouse, MAIN_SOURCE),
    )
    assert loads.incremental_load(hooked_warehouse, source("xy")).rows_processed == 2
    assert stored(warehouse) == ([1, 2], {"x": 1, "y": 2}, 2)


def test_load_that_fails_after_commit_is_logged_once(warehouse, source, monkeypatch):
    monkeypatch.setattr(
        warehouse, "sync_catalog", lambda tables: tables and lose_disk()
    )
    with pytest.raises(OSError):
        loads.incremental_load(warehouse, source("a"))
    assert to_sorted_tuples(run_log(warehouse), "id", "status") == [(1, "SUCCESS")]


def test_interrupted_backfill_resumes_from_watermark(warehouse, source):
    backlog = source("abcab", ids=[3, 4, 90, 91, 10**15])
    assert next(loads.backfill(warehouse, backlog, batch_rows=2)).watermark_after == 4
    remaining_loads = [
        (load.rows_processed, load.watermark_after)
        for load in loads.backfill(warehouse, backlog, batch_rows=2)
    ]
    assert remaining_loads == [(2, 91), (1, 10**15)]
    assert stored(warehouse) == (
        [3, 4, 90, 91, 10**15],
        {"a": 91, "b": 10**15, "c": 90},
        10**15,
    )


def test_backfill_with_null_ids_fails_quality_gate(warehouse, source):
    with pytest.raises(QualityGateError):
        list(loads.backfill(warehouse, source("ab", ids=[1, None]), batch_rows=1))


def test_table_locations_are_configurable(spark, tmp_path, source):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        TableLayout(raw="bronze.stock", curated="gold.stock", watermarks=""),
    )
    with pytest.raises(ValueError, match="control table"):
        loads.run_load(warehouse, source("a"), "on")
    loads.run_load(warehouse, source("a"))
    assert warehouse.begin().tables() == [
        TableLayout.run_log,
        "bronze.stock",
        "gold.stock",
    ]


def test_run_ids_continue_from_existing_log(spark, warehouse, source):
    warehouse.replace(TableLayout.run_log, create_df(spark, RUN_TYPES, [{"id": 41}]))
    with pytest.raises(QualityGateError):
        loads.incremental_load(warehouse, TableSource(source("a").rows.drop("id")))
    (row,) = run_log(warehouse).where("id = 42").collect()
    assert (row.job_name, row.load_mode) == (MAIN_SOURCE, "incremental")
    assert row.error_message == "Required column 'id' missing"
    assert row.start_time <= row.end_time


def test_rejected_load_lowers_gate_pass_rate(spark, warehouse, source):
    loads.incremental_load(warehouse, source("a"))
    with pytest.raises(QualityGateError):
        loads.incremental_load(warehouse, source("abc", ids=[1, 2, 2]))
    latest = (
        gate_pass_rate(spark, warehouse).orderBy("run_date", ascending=False).first()
    )
    assert (latest.gate_failures, latest.week_pass_rate, latest.verdict) == (
        1,
        0.5,
        "alert",
    )


def test_single_source_without_recent_runs_is_stale(spark, warehouse):
    base_run = {"job_name": "depot", "status": "SUCCESS"}
    runs = [
        base_run | {"id": day, "end_time": datetime(2020, 1, day)} for day in (1, 2, 3)
    ]
    warehouse.replace(TableLayout.run_log, create_df(spark, RUN_TYPES, runs))
    control.set_status(warehouse, "depot", "active")
    assert to_sorted_tuples(
        source_freshness(spark, warehouse), "table_name", "verdict"
    ) == [("depot", "stale")]


def test_builtin_queries_read_tables_written_by_loads(spark, warehouse, source):
    for skus in ("a", "aab"):
        loads.incremental_load(warehouse, source(skus))
    control.set_status(warehouse, MAIN_SOURCE, "paused")
    control.reset_watermark(warehouse, MAIN_SOURCE)

    audit_trail = to_sorted_tuples(
        watermark_audit_trail(spark, warehouse),
        "changed_at",
        "last_processed_id",
        "kind",
    )
    assert [entry[1:] for entry in audit_trail] == [
        (1, "first"),
        (3, "advance"),
        (0, "reset"),
    ]
    assert to_sorted_tuples(
        watermark_sync_delay(spark, warehouse).where("verdict != 'missing'"), "run_id"
    ) == [(1,), (2,)]
    assert to_sorted_tuples(
        duplicate_skus(spark, warehouse), "sku", "duplicate_count"
    ) == [("a", 1)]
    with pytest.raises(LookupError, match="supply_feed"):
        quality_report(spark, warehouse)


def test_loads_compact_logs_without_losing_rows(spark, warehouse, source, monkeypatch):
    monkeypatch.setattr("stockroom.plans.run_log.MERGE_COUNT", 2)
    for skus in ("a", "ab", "abc", "abcd"):
        loads.incremental_load(warehouse, source(skus))
    state = warehouse.begin()
    layout = warehouse.layout
    assert len(state.parts(layout.run_log)) == len(state.parts(layout.change_log)) == 2
    assert to_sorted_tuples(run_log(state), "id", "status") == [
        (n, "SUCCESS") for n in (1, 2, 3, 4)
    ]
    assert to_sorted_tuples(
        state.read(layout.change_log), "run_id", "last_processed_id"
    ) == [(n, n) for n in (1, 2, 3, 4)]
