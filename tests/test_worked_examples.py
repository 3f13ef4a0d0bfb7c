"""Tests against hand-calculated results, to catch bugs shared by a query and its reference SQL."""

from datetime import date, datetime, timedelta

import pytest

from stockroom.operators import (
    cleaning,
    drift,
    gate,
    marts,
    quality,
    reporting,
    run_health,
)
from stockroom.operators.frames import derive
from stockroom.queries import reports
from stockroom.schema import (
    EXTRACT_TYPES,
    RAW_TYPES,
    RECORD_TYPES,
    RUN_TYPES,
    WATERMARK_TYPES,
)
from stockroom.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_same_rows, create_df, to_sorted_tuples

MONDAY = datetime(2026, 1, 5)


def test_negative_prices_are_included_in_metrics_but_nulled_in_fact_table(spark):
    base_record = {
        "product_type": "lamps",
        "number_of_products_sold": 2,
        "revenue_generated": 5.0,
    }
    raw_df = create_df(
        spark,
        RAW_TYPES,
        [base_record | {"price": price} for price in (9.0, 0.0, -3.0, None)] + [{}],
    )
    assert to_sorted_tuples(marts.PRODUCT_METRICS.of(raw_df)) == [
        (None, 1, None, None, None, None),
        ("lamps", 4, 8, 20, 2, None),
    ]
    assert to_sorted_tuples(marts.FACT.of(raw_df), "price") == [
        (None,),
        (None,),
        (None,),
        (0,),
        (9,),
    ]
    assert marts.staged_without_price(raw_df).count() == 3


def test_quality_report_passes_complete_record_and_flags_each_issue(spark):
    record = {
        name: {"string": "a", "bigint": -1, "double": -1.0}[dtype]
        for name, dtype in RECORD_TYPES.items()
    }

    def run_report(*records):
        return quality.quality_report(create_df(spark, RECORD_TYPES, records)).first()[
            :6
        ]

    assert run_report(record) == ("PASS", [], 1, 0, 0, 0)
    assert run_report(record | {"price": None}) == (
        "FAIL",
        ["nulls", "invalid_numbers"],
        1,
        1,
        0,
        1,
    )
    assert run_report(*[record | {"sku": None}] * 3) == (
        "FAIL",
        ["nulls", "duplicates"],
        3,
        3,
        2,
        0,
    )


def test_duplicate_ids_are_classified_as_copies_or_conflicts(spark):
    rows = [
        (1, "a", 1.0),
        (2, "a", None),
        (2, "a", None),
        (3, "a", 1.0),
        (3, "A", None),
        (None, "a", 1.0),
    ]
    extracts_df = create_df(
        spark, EXTRACT_TYPES, [dict(zip(["id", "sku", "price"], row)) for row in rows]
    )
    result_df = gate.find_duplicate_ids(extracts_df, [], ["sku", "price", "location"])
    assert to_sorted_tuples(result_df) == [
        (2, 2, "", "copy"),
        (3, 2, "sku,price", "conflict"),
    ]


def test_changed_units_or_category_values_trigger_drift_alerts(spark, folders):
    raw_df = read_table(spark, folders["sample"], "supply_raw")
    changed_df = derive(
        raw_df, price="100 * price", routes="upper(routes)", costs="1.02 * costs"
    )
    drift_df = drift.compute_column_drift(raw_df, changed_df).where("verdict != 'ok'")
    assert to_sorted_tuples(drift_df, "column_name", "verdict") == [
        ("price", "alert"),
        ("routes", "alert"),
    ]


def test_source_freshness_is_relative_to_its_load_interval(spark):
    load_hours = {
        "hourly": [0, 1, 2],
        "daily": [-24, 0],
        "once": [6],
        "never": [],
        "paused": [0, 1],
    }
    runs = [
        {
            "job_name": name,
            "status": "SUCCESS",
            "end_time": MONDAY + timedelta(hours=hour),
        }
        for name in load_hours
        for hour in load_hours[name]
    ]
    watermarks = [
        {"table_name": name, "status": name if name == "paused" else None}
        for name in load_hours
    ]
    result_df = run_health.compute_source_freshness(
        create_df(spark, WATERMARK_TYPES, watermarks), create_df(spark, RUN_TYPES, runs)
    )
    assert dict(to_sorted_tuples(result_df, "table_name", "verdict")) == {
        "hourly": "stale",
        "daily": "fresh",
        "once": "too_new",
        "never": "never_loaded",
        "paused": "not_expected",
    }


def test_safety_stock_is_required_only_with_variability(spark):
    daily_sales = {"steady": [5, 5], "lumpy": [10, 0]}
    rows = [
        {
            "id": day,
            "sku": sku,
            "inserted_at": MONDAY + timedelta(days=day),
            "number_of_products_sold": units,
        }
        | {"lead_times": 4, "stock_levels": 30 - day}
        for sku in daily_sales
        for day, units in enumerate(daily_sales[sku])
    ]
    result_df = reporting.reorder_points(
        create_df(spark, RAW_TYPES, rows), service_level=0.975
    )
    assert_same_rows(
        result_df.where("sku = 'steady'"), [("steady", 5.0, 4.0, 0.0, 20.0, 29, False)]
    )
    assert result_df.where("sku = 'lumpy'").first()[3:] == pytest.approx(
        (19.6, 39.6, 29, True), abs=0.01
    )


def make_rows_with_ids(columns, *rows):
    """Convert tuples to dicts keyed by the space-separated column names, with sequential ids starting at 1."""
    return [
        {"id": row_id, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(rows, 1)
    ]


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table):
        odd_tables.write(tmp_path, rows_by_table)
        return str(tmp_path)

    return write_tables


def test_stock_is_forward_filled_through_months_without_loads(spark, tables):
    march = datetime(2026, 3, 1)
    raw_rows = make_rows_with_ids(
        "sku location inserted_at stock_levels",
        ("a", "port", MONDAY, 9),
        ("a", "port", MONDAY, 5),
        ("b", "port", MONDAY, 0),
        ("a", "port", march, -1),
        ("b", "port", march, 2),
        ("a", "hill", march, 1),
    )
    assert to_sorted_tuples(
        reports.month_end_stock(spark, tables(supply_raw=raw_rows))
    ) == [
        ("hill", date(2026, 3, 1), 1, 1, 0),
        ("port", date(2026, 1, 1), 2, 5, 1),
        ("port", date(2026, 2, 1), 2, 5, 1),
        ("port", date(2026, 3, 1), 2, 7, 0),
    ]


def test_price_as_of_returns_latest_valid_price_at_extract_time(spark, tables):
    days = [MONDAY + timedelta(days=n) for n in range(4)]
    prices = [(1, 1.0), (1, 2.0), (2, -3.0), (3, 4.0)]
    raw_rows = make_rows_with_ids(
        "sku inserted_at price", *(("a", days[day], price) for day, price in prices)
    )
    extract_rows = make_rows_with_ids(
        "sku extracted_at",
        *(("a", day) for day in days[:3]),
        ("a", None),
        ("A", days[3]),
    )
    result_df = reports.price_as_of(
        spark, tables(supply_raw=raw_rows, source_extracts=extract_rows)
    )
    known_prices = [
        row[1:] for row in to_sorted_tuples(result_df, "id", "known_price", "known_at")
    ]
    assert known_prices == [
        (None, None),
        (2, days[1]),
        (2, days[1]),
        (None, None),
        (None, None),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_skus(spark, tables):
    raw_rows = make_rows_with_ids(
        "sku number_of_products_sold", *zip("aabdcef", [50, 30, 15, 2, 2, 1, -9])
    )
    assert to_sorted_tuples(
        reports.sku_abc_classes(spark, tables(supply_raw=raw_rows))
    ) == [
        ("a", 80, 1, 0.8, "A"),
        ("b", 15, 2, 0.95, "B"),
        ("c", 2, 3, 0.97, "C"),
        ("d", 2, 4, 0.99, "C"),
        ("e", 1, 5, 1, "C"),
    ]


def test_suppliers_with_equal_rejection_rates_share_a_rank(spark, tables):
    raw_rows = make_rows_with_ids(
        "supplier_name sku inspection_results defect_rates production_volumes lead_time",
        ("x", "a", "rejected", 1.0, 3, 2),
        ("x", "a", "accepted", 5.0, 1, 7),
        ("x", "b", "awaiting", 9.0, 0, None),
        ("y", "a", "accepted"),
        ("z", None, "accepted"),
        ("new", "a", "awaiting"),
    )
    assert to_sorted_tuples(
        reports.supplier_scorecard(spark, tables(supply_raw=raw_rows))
    ) == [
        ("new", 1, 0, None, None, None, None),
        ("x", 2, 2, 0.5, 2, 4.5, 3),
        ("y", 1, 1, 0, None, None, 1),
        ("z", 0, 1, 0, None, None, 1),
    ]


def test_incident_is_resolved_only_by_a_successful_run(spark):
    statuses = ["FAILED", "RUNNING", "FAILED", "SUCCESS", "SUCCESS", "FAILED"]
    rows = [
        ("depot", MONDAY, MONDAY, status, f"error {run_id}")
        for run_id, status in enumerate(statuses, 1)
    ]
    runs_df = create_df(
        spark,
        RUN_TYPES,
        make_rows_with_ids("job_name start_time end_time status error_message", *rows),
    )
    assert to_sorted_tuples(run_health.find_failure_incidents(runs_df)) == [
        ("depot", 1, MONDAY, "error 1", 2, 4, MONDAY),
        ("depot", 6, MONDAY, "error 6", 1, None, None),
    ]


def test_snapshot_diff_compares_latest_record_per_sku(spark):
    old_rows = make_rows_with_ids(
        "sku price location",
        ("same", 1.0),
        ("same", None),
        ("gone", 2.0),
        ("moved", 3.0, "port"),
    )
    new_rows = make_rows_with_ids(
        "sku price location",
        ("same", None),
        ("moved", -3.0, None),
        ("fresh", 4.0),
        (None, 2.0),
    )
    assert to_sorted_tuples(
        cleaning.snapshot_diff(
            create_df(spark, RAW_TYPES, old_rows), create_df(spark, RAW_TYPES, new_rows)
        )
    ) == [
        ("fresh", "added", None, None, 4),
        ("gone", "removed", None, 2, None),
        ("moved", "changed", "price,location", 3, -3),
    ]
