from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockroom.plans import loads
from stockroom.schema import (
    CHANGE_TYPES,
    EXTRACT_TYPES,
    FEED_TYPES,
    RAW_TYPES,
    RUN_TYPES,
    SOURCE_HEADERS,
    WATERMARK_TYPES,
)
from stockroom.sources.warehouse import Warehouse
from stockroom.streaming import alerts, ingest, metrics, safe_watermarks
from stockroom.streaming.plumbing import read_parquet_stream
from tests.support import create_arrow_table, create_df, settings, to_sorted_tuples

HEADER = ",".join(["id", *SOURCE_HEADERS.values()])
NOON = datetime(2026, 1, 5, 12)


class LandingFolder:
    """A folder of Parquet files used as a streaming source."""

    def __init__(self, spark, folder: Path, types):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._types = types

    def after(self, *rows):
        """Write ``rows`` to a new Parquet file and return a streaming DataFrame over the folder."""
        pq.write_table(
            create_arrow_table(self._types, rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )
        return read_parquet_stream(self._spark, str(self._folder), self._types)


class FailAfterPublishWarehouse(Warehouse):
    """A warehouse that fails after its own commit but before Spark's checkpoint commit, forcing a micro-batch replay."""

    def apply(self, operation):
        super().apply(operation)
        raise OSError("connection lost")


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda types, name="inbox": LandingFolder(spark, tmp_path / name, types)


@pytest.fixture
def control(spark):
    return create_df(
        spark,
        WATERMARK_TYPES,
        [{"watermark_id": 1, "table_name": "a", "last_processed_id": 60}],
    )


def test_raw_rows_are_ingested_exactly_once_across_replay_and_restarts(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "1.csv").write_text(f'{HEADER}\n1,lamps," a ""b"",\nc\\",7d\n')
    failing_warehouse = FailAfterPublishWarehouse(spark, warehouse.root)
    with pytest.raises(StreamingQueryException):
        ingest.ingest_raw(str(folder), failing_warehouse).awaitTermination()
    (folder / "2.csv").write_text(f"{HEADER}\n2,lamps,NA,-1.5\n")
    for _ in range(2):
        ingest.ingest_raw(str(folder), warehouse).awaitTermination()
    raw_df = loads.read_raw_table(warehouse).where("inserted_at IS NOT NULL")
    assert to_sorted_tuples(raw_df, "id", "sku", "price") == [
        (1, ' a "b",\nc\\', None),
        (2, None, -1.5),
    ]


@pytest.mark.parametrize(
    ("records", "message"),
    [
        (f'3{",1" * 23},"7\n4\n5\n', "never closed"),
        (",lamps\n", "Null values"),
        ("3\n3\n", "1 duplicate IDs"),
    ],
)
def test_invalid_file_fails_stream_until_corrected(
    warehouse, tmp_path, records, message
):
    folder = tmp_path / "in box"
    folder.mkdir()
    # The invalid records are synthetic test data.
    (folder / "day [1].csv").write_text(f"{HEADER}\n2\n{records}")
    with pytest.raises(StreamingQueryException, match=message):
        ingest.ingest_raw(str(folder), warehouse).awaitTermination()
    assert warehouse.begin().tables() == []
    (folder / "day [1].csv").write_text(f"{HEADER}\n2\n3\n")
    ingest.ingest_raw(str(folder), warehouse).awaitTermination()
    assert to_sorted_tuples(loads.read_raw_table(warehouse), "id") == [(2,), (3,)]


def test_large_file_is_split_across_tasks_and_existing_ids_are_skipped(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "inbox"
    folder.mkdir()
    records = (
        "".join(f"{n},lamps,plain,{n}\r\n" for n in range(2, 1000))
        + '1000,lamps,"x\r\ny",1000\r\n'
    )
    (folder / "1.csv").write_bytes(f"{HEADER}\r\n{records}".encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        ingest.ingest_raw(str(folder), warehouse).awaitTermination()
    assert len(loads.read_raw_table(warehouse).inputFiles()) > 4
    (folder / "2.csv").write_bytes(
        f'{HEADER}\n1000,lamps,again\n1,lamps,"x\r\ny",1\n'.encode()
    )
    ingest.ingest_raw(str(folder), warehouse).awaitTermination()
    assert to_sorted_tuples(loads.read_raw_table(warehouse), "id") == [
        (n,) for n in range(1, 1001)
    ]
    assert to_sorted_tuples(loads.read_curated_table(warehouse), "sku", "price") == [
        ("plain", 999),
        ("x\r\ny", 1000),
    ]


def test_rejected_delivery_is_recorded_without_blocking_others(warehouse, inbox):
    extracts_inbox = inbox(EXTRACT_TYPES)
    next_month = NOON + timedelta(days=31)
    batches = [
        [
            ("a", 1, "x", NOON),
            ("b", 1, "x", NOON),
            ("b", 1, "y", NOON),
            ("b", 2, "x", None),
        ],
        [
            ("a", 1, "again", next_month),
            ("b", 1, "y", next_month),
            ("c", None, "z", next_month),
        ],
    ]
    for rows in batches:
        stream = extracts_inbox.after(
            *(
                dict(zip(["table_name", "id", "sku", "extracted_at"], row))
                for row in rows
            )
        )
        ingest.ingest_deliveries(stream, warehouse).awaitTermination()
    assert to_sorted_tuples(loads.read_raw_table(warehouse), "table_name", "id") == [
        ("a", 1),
        ("b", 1),
        ("b", 2),
    ]
    assert to_sorted_tuples(
        loads.read_curated_table(warehouse), "sku", "table_name"
    ) == [("x", "a"), ("y", "b")]
    assert to_sorted_tuples(
        warehouse.read(ingest.REJECTED_DELIVERIES), "table_name", "message"
    ) == [
        ("b", "Found 1 duplicate IDs"),
        ("c", "Null values found in 'id' column"),
    ]


@pytest.mark.usefixtures("upserts")
def test_late_record_does_not_overwrite_newer_record(warehouse, inbox):
    feed_inbox = inbox(FEED_TYPES)
    for rows in (
        [{"id": 5, "sku": "a"}, {"id": 2}],
        [{"id": 4, "sku": "a"}, {"id": 3, "sku": "UNKNOWN"}],
    ):
        ingest.maintain_curated(feed_inbox.after(*rows), warehouse).awaitTermination()
    assert to_sorted_tuples(
        loads.read_curated_table(warehouse), "id", "sku", "price"
    ) == [(3, "UNKNOWN", 0.0), (5, "a", 0.0)]


def test_running_totals_do_not_double_count_replayed_batch(spark, warehouse, inbox):
    feed_inbox = inbox(FEED_TYPES)
    first_stream = feed_inbox.after(
        {"routes": "north", "shipping_times": "2"}, {"shipping_costs": "-1"}
    )
    with pytest.raises(StreamingQueryException):
        metrics.maintain_logistics_metrics(
            first_stream, FailAfterPublishWarehouse(spark, warehouse.root)
        ).awaitTermination()
    second_stream = feed_inbox.after(
        {"routes": "north", "shipping_times": "5"},
        {"routes": "north", "shipping_times": "?"},
    )
    metrics.maintain_logistics_metrics(second_stream, warehouse).awaitTermination()
    metrics_df = warehouse.read(metrics.LIVE_LOGISTICS)
    assert to_sorted_tuples(metrics_df) == [
        (None, None, 1, None, -1.0),
        (None, "north", 3, 3.5, None),
    ]


def test_late_rows_update_daily_metrics_in_running_query(warehouse, inbox):
    raw_inbox = inbox(RAW_TYPES)
    next_year = NOON.replace(year=2027)
    stream = raw_inbox.after(
        {"id": 1, "inserted_at": NOON}, {"id": 2, "inserted_at": next_year}, {"id": 3}
    )
    query = metrics.maintain_daily_quality(stream, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        raw_inbox.after({"id": 4, "inserted_at": NOON, "shipping_costs": -1.0})
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(warehouse.read(metrics.DAILY_QUALITY)) == [
        (NOON.date(), 2, 2, 1, 4),
        (next_year.date(), 1, 1, 0, 2),
    ]


def test_extracts_are_deduplicated_across_restarts(warehouse, inbox, control):
    extracts_inbox = inbox(EXTRACT_TYPES)
    row = {"table_name": "a", "id": 61, "price": 0.0}
    for rows in (
        [row, row, row | {"id": 60}, row | {"id": None}],
        [row | {"price": -0.0}, row | {"sku": "other"}],
    ):
        ingest.ingest_extracts(
            extracts_inbox.after(*rows), control, warehouse
        ).awaitTermination()
    assert to_sorted_tuples(warehouse.read(ingest.STREAMED_EXTRACTS), "id", "sku") == [
        (61, None),
        (61, "other"),
    ]
    assert to_sorted_tuples(
        warehouse.read(ingest.EXTRACTS_WITHOUT_ID), "table_name", "id"
    ) == [("a", None)]


def test_extracts_are_deduplicated_at_batch_time_range_boundaries(
    warehouse, inbox, control
):
    extracts_inbox = inbox(EXTRACT_TYPES)
    rows = [
        {"table_name": "b", "id": n, "extracted_at": NOON + timedelta(microseconds=n)}
        for n in range(1, 6)
    ]
    for batch in (rows[:4], rows[1:3], rows[3:]):
        ingest.ingest_extracts(
            extracts_inbox.after(*batch), control, warehouse
        ).awaitTermination()
    assert to_sorted_tuples(warehouse.read(ingest.STREAMED_EXTRACTS), "id") == [
        (n,) for n in range(1, 6)
    ]


@pytest.mark.usefixtures("upserts")
def test_watermark_does_not_advance_past_id_gap_until_filled(warehouse, inbox, control):
    extracts_inbox = inbox(EXTRACT_TYPES)

    def ingest_and_get_watermarks(**ids_by_source):
        stream = extracts_inbox.after(
            *(
                {"table_name": name, "id": n}
                for name in ids_by_source
                for n in ids_by_source[name]
            )
        )
        safe_watermarks.advance_safe_watermarks(
            stream, control, warehouse
        ).awaitTermination()
        return to_sorted_tuples(safe_watermarks.safe_watermarks(warehouse))

    assert ingest_and_get_watermarks(
        a=[3, 61, 62, 63, *range(65, 200), 300], b=[None]
    ) == [("a", 60, 63, 136), ("b", 0, 0, 0)]
    assert ingest_and_get_watermarks(a=[64, 64, 300], c=[2]) == [
        ("a", 60, 199, 1),
        ("b", 0, 0, 0),
        ("c", 0, 0, 1),
    ]
    assert ingest_and_get_watermarks(c=[1]) == [
        ("a", 60, 199, 1),
        ("b", 0, 0, 0),
        ("c", 0, 2, 0),
    ]


def test_alerts_do_not_depend_on_stream_arrival_order(warehouse, inbox):
    runs_inbox = inbox(RUN_TYPES, "runs")
    changes_inbox = inbox(CHANGE_TYPES, "changes")

    def make_run(run_id, duration_seconds=10, status="SUCCESS"):
        timestamps = {
            "start_time": NOON - timedelta(seconds=duration_seconds),
            "end_time": NOON,
        }
        return {
            "id": run_id,
            "load_mode": "incremental",
            "status": status,
            "rows_processed": 1,
            **timestamps,
        }

    def make_change(run_id, delay_seconds):
        return {"run_id": run_id, "changed_at": NOON + timedelta(seconds=delay_seconds)}

    first_streams = runs_inbox.after(
        make_run(1), make_run(3), make_run(4, 121, "FAILED")
    ), changes_inbox.after(make_change(2, -60), make_change(3, 61))
    alerts.watch_runs(*first_streams, warehouse).awaitTermination()
    second_streams = runs_inbox.after(
        make_run(2), make_run(4, 121, "FAILED")
    ), changes_inbox.after(make_change(1, 60), make_change(3, -61))
    alerts.watch_runs(*second_streams, warehouse).awaitTermination()
    assert to_sorted_tuples(alerts.get_active_alerts(warehouse), "run_id", "alert") == [
        (3, "unsynced"),
        (4, "failed"),
        (4, "slow"),
    ]
    assert (
        alerts.get_active_alerts(warehouse, now=NOON + timedelta(seconds=30)).count()
        == 2
    )


def test_watermark_change_matches_run_when_batch_time_ranges_do_not_overlap(
    warehouse, inbox
):
    runs_inbox = inbox(RUN_TYPES, "runs")
    changes_inbox = inbox(CHANGE_TYPES, "changes")
    base_run = {
        "load_mode": "incremental",
        "status": "SUCCESS",
        "rows_processed": 1,
        "end_time": NOON,
    }

    def ingest_and_get_alerts(run_ids, delays_by_run_id):
        changes = [
            {"run_id": id_, "changed_at": NOON + timedelta(seconds=delay)}
            for id_, delay in delays_by_run_id.items()
        ]
        streams = runs_inbox.after(
            *(base_run | {"id": id_} for id_ in run_ids)
        ), changes_inbox.after(*changes)
        alerts.watch_runs(*streams, warehouse).awaitTermination()
        return to_sorted_tuples(alerts.get_active_alerts(warehouse), "run_id")

    assert ingest_and_get_alerts([], {1: -60}) == []
    assert ingest_and_get_alerts([1, 2], {}) == [(2,)]
    assert ingest_and_get_alerts([], {2: 60}) == []
