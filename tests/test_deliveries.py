"""Test CSV deliveries against a character-by-character reference parser. All malformed data is synthetic."""

import os
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from stockroom.functions import csv_text
from stockroom.plans import landing
from stockroom.queries import files as queries
from stockroom.schema import (
    DELIVERY_TYPES,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    SOURCE_HEADERS,
)
from stockroom.sources import deliveries
from tests.brute_force import parse_file, split_csv
from tests.support import assert_same_rows, create_df, settings, to_sorted_tuples

HEADER = ",".join(SOURCE_HEADERS.values())
SKU = RECORD_COLUMNS.index("sku")


@pytest.fixture
def delivered(folder):
    """Return (file, reference parse result) pairs in arrival order."""
    files = pq.read_table(f"{folder}/supply_files.parquet").to_pylist()
    files.sort(key=lambda file: (file["arrived_at"], file["file_id"]))
    return [(file, parse_file(file["content"])) for file in files]


def test_splitting_random_text_matches_reference_parser(spark):
    rng = random.Random(2)
    texts = {
        "".join(rng.choices('a\U0001f4e6,,"""\n\n\r \\', k=rng.randrange(14)))
        for _ in range(8000)
    }
    texts.add('a,"' + 'long ""note"",\n' * 50_000 + '"\n')
    lines_df = create_df(
        spark, {"text": "string"}, [{"text": text} for text in texts]
    ).selectExpr("text", f"{csv_text.split_lines('text')} AS lines")
    actual_df = lines_df.selectExpr(
        "text",
        f"""CASE WHEN NOT exists(lines, one -> {csv_text.has_unclosed_quote("one")})
            THEN transform(lines, one -> {csv_text.split_fields("one")}) END""",
    )
    assert dict(actual_df.collect()) == {text: split_csv(text) for text in texts}


def test_structure_check(spark, folder, delivered):
    assert_same_rows(
        queries.csv_file_check(spark, folder),
        [(f["file_id"], *parsed[:4]) for f, parsed in delivered],
    )


def test_unknown_header_fields_are_counted_by_file(spark, folder, delivered):
    headers = [
        split_csv(file["content"])[0]
        for file, parsed in delivered
        if parsed.missing_columns is not None
    ]
    known = {*RECORD_COLUMNS, *SOURCE_HEADERS.values()}
    actual_df = queries.csv_unknown_headers(spark, folder).groupBy("field").sum("files")
    assert dict(actual_df.collect()) == Counter(
        field for header in headers for field in set(header) - known
    )


def test_misspelt_header_matches_only_missing_columns(spark):
    misspelt_header = HEADER.replace("SKU", " sku").replace("Lead time,", "LEED_TIME,")
    files = [
        {"content": f"{header},notes,Prices"} for header in (HEADER, misspelt_header)
    ]
    assert to_sorted_tuples(
        deliveries.find_unknown_headers(create_df(spark, DELIVERY_TYPES, files)).drop(
            "last_arrived_at"
        )
    ) == [
        (" sku", "sku", 1),
        ("LEED_TIME", "lead_time", 1),
        ("Prices", None, 2),
        ("notes", None, 2),
    ]


@pytest.mark.usefixtures("many_slices")
def test_large_file_records_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 10_000)
    sizes = {1: 60_000, 2: 3}
    files = [
        {
            "file_id": id_,
            "content": HEADER + "".join(f"\nlamps,{n}" for n in range(1, size + 1)),
        }
        for id_, size in sizes.items()
    ]
    records_df = deliveries.parse_records(create_df(spark, DELIVERY_TYPES, files))
    actual = to_sorted_tuples(
        records_df.selectExpr("file_id", "record_no", "sku", "spark_partition_id()")
    )
    assert [row[:3] for row in actual] == [
        (id_, n, str(n)) for id_, size in sizes.items() for n in range(1, size + 1)
    ]
    assert max(Counter(row[3] for row in actual).values()) <= sizes[1] / 2


def test_row_ids_are_sequential_across_files(spark, folder, delivered):
    records = [
        (f["file_id"], n, record[SKU])
        for f, parsed in delivered
        for n, record in enumerate(parsed.records, 1)
    ]
    assert_same_rows(
        queries.csv_row_ids(spark, folder),
        [(n, *record) for n, record in enumerate(records, 1)],
    )


def test_folder_load_stores_every_typed_record(spark, folder, delivered):
    expected = [
        (f["file_id"], n, *record)
        for f, parsed in delivered
        for n, record in enumerate(parsed.records, 1)
    ]
    assert_same_rows(queries.csv_folder_load(spark, folder), expected)


def test_quality_by_file(spark, folder, delivered):
    def build_report_row(file, records):
        nulls = [
            name
            for record in records
            for name, value in zip(RECORD_COLUMNS, record)
            if value is None
        ]
        counts = (
            len(nulls),
            len(records) - len({r[SKU] for r in records}),
            sum(n in NUMERIC_COLUMNS for n in nulls),
        )
        return file["file_id"], "FAIL" if any(counts) else "PASS", len(records), *counts

    expected = [
        build_report_row(file, parsed.records)
        for file, parsed in delivered
        if parsed.verdict == "ok"
    ]
    assert_same_rows(queries.quality_by_file(spark, folder), expected)


def test_monthly_runs_skip_duplicate_files(spark, folder, delivered):
    first_file_ids, expected = {}, []
    for file, parsed in delivered:
        first_file_id = first_file_ids.setdefault(
            (file["file_name"], file["content"]), file["file_id"]
        )
        outcome = (
            "repeat"
            if first_file_id != file["file_id"]
            else "loaded" if parsed.verdict == "ok" else "refused"
        )
        month = file["arrived_at"].date().replace(day=1)
        expected.append(
            (
                file["file_id"],
                month,
                first_file_id,
                outcome,
                len(parsed.records) * (outcome == "loaded"),
            )
        )
    assert_same_rows(queries.csv_new_files_load(spark, folder), expected)


def test_preflight_validates_all_loadable_files_as_one_batch(spark, folder, delivered):
    records = [record for _, parsed in delivered for record in parsed.records]
    null_counts = {
        name: sum(record[n] is None for record in records)
        for n, name in enumerate(RECORD_COLUMNS)
    }
    duplicate_count = len(records) - len({record[SKU] for record in records})
    status = "FAIL" if duplicate_count or any(null_counts.values()) else "PASS"
    rejected_count = sum(parsed.verdict != "ok" for _, parsed in delivered)
    totals = (
        status,
        len(records),
        duplicate_count,
        sum(null_counts[name] for name in NUMERIC_COLUMNS),
        rejected_count,
    )
    assert_same_rows(
        queries.csv_preflight(spark, folder),
        [(*column, *totals) for column in null_counts.items()],
    )


def test_landed_records_propagate_to_curated_table_and_fact_view(
    spark, folder, delivered
):
    raw_rows = (
        pq.read_table(f"{folder}/supply_raw.parquet")
        .sort_by("id")
        .select(RECORD_COLUMNS)
        .to_pylist()
    )
    loaded, first_file_ids = [(tuple(row.values()), None) for row in raw_rows], {}
    for file, parsed in delivered:
        if (
            first_file_ids.setdefault(
                (file["file_name"], file["content"]), file["file_id"]
            )
            == file["file_id"]
        ):
            loaded += [(record, file["file_id"]) for record in parsed.records]
    defaults = [
        {"string": "UNKNOWN", "bigint": 0, "double": 0.0}[dtype]
        for dtype in RECORD_TYPES.values()
    ]
    rows = [
        (*(fill if cell is None else cell for cell, fill in zip(row, defaults)), file)
        for row, file in loaded
    ]
    latest = {row[SKU]: row for row in rows}
    counts = Counter(row[SKU] for row in rows)
    assert_same_rows(
        queries.landing_to_mart(spark, folder),
        [(*row, counts[sku]) for sku, row in latest.items()],
    )


def test_backdated_file_copy_is_still_a_duplicate(spark, warehouse):
    file = {"file_name": "a.csv", "content": f"{HEADER}\nlamps,L-1\n"}
    for file_id, day in [(2, 20), (1, 10)]:
        delivery = file | {"file_id": file_id, "arrived_at": datetime(2026, 1, day)}
        landing.load_files(warehouse, create_df(spark, DELIVERY_TYPES, [delivery]))
    ledger = to_sorted_tuples(
        landing.file_ledger(warehouse), "file_id", "first_file_id", "outcome"
    )
    assert ledger == [(1, 2, "repeat"), (2, 2, "loaded")]
    assert landing.read_delivered_records(warehouse).count() == 1


def test_landing_folder_load_end_to_end(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "in box"
    landing_dir.mkdir()
    # The malformed files are synthetic.
    contents = {
        "good.csv": f"{HEADER}\nlamps,L-1,2.5\n",
        "cut.csv": f'{HEADER}\n"lam',
        "thin.csv": HEADER[:-6],
    }
    arrived_at = datetime(2026, 3, 8, 2, 30)
    for name, content in contents.items():
        (landing_dir / name).write_text(content)
        os.utime(landing_dir / name, (0, arrived_at.replace(tzinfo=UTC).timestamp()))
    files_df = deliveries.read_landing_folder(spark, str(landing_dir))

    assert landing.load_files(warehouse, files_df) == 3
    published_version = warehouse.begin().version
    assert landing.load_files(warehouse, files_df) == 0
    assert warehouse.begin().version == published_version
    assert to_sorted_tuples(
        landing.file_ledger(warehouse),
        "file_name",
        "arrived_at",
        "reason",
        "rows_loaded",
    ) == [
        ("cut.csv", arrived_at, "malformed", 0),
        ("good.csv", arrived_at, None, 1),
        ("thin.csv", arrived_at, "missing_columns: costs", 0),
    ]
    assert to_sorted_tuples(
        landing.read_delivered_records(warehouse), "sku", "price", "costs"
    ) == [("L-1", 2.5, None)]


def test_previously_loaded_files_are_not_reread(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "old.csv").write_text(f"{HEADER}\nlamps,old" + "\n" * 1000)
    os.utime(landing_dir / "old.csv", (0, 1_000_000))
    landing.load_files(
        warehouse, deliveries.read_landing_folder(spark, str(landing_dir))
    )

    (landing_dir / "new.csv").write_text(f"{HEADER}\nlamps,new\n")
    # The old file exceeds this limit, so reading its content would fail.
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert (
            landing.load_files(
                warehouse, deliveries.read_landing_folder(spark, str(landing_dir))
            )
            == 1
        )
    assert to_sorted_tuples(landing.read_delivered_records(warehouse), "sku") == [
        ("new",),
        ("old",),
    ]
