import json

import pytest

from stockroom.cli import main
from stockroom.layout import TableLayout
from stockroom.plans.loads import read_raw_table
from stockroom.schema import SOURCE_HEADERS
from stockroom.settings import Settings
from stockroom.sources.warehouse import Warehouse
from tests.support import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_empty_environment_uses_default_layout():
    assert Settings.from_environment({}) == Settings(None, None, None, TableLayout())


def test_environment_can_override_or_clear_table_names():
    layout = Settings.from_environment(
        {"RAW_SCHEMA": "bronze", "ANALYTICS_TABLE": "skus", "CONTROL_SCHEMA": ""}
    ).layout
    assert (layout.raw, layout.curated, layout.watermarks) == (
        "bronze.supply_chain_data",
        "analytics.skus",
        "",
    )


def test_scheduled_load_is_configured_by_environment_and_options(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "stock.csv").write_text(
        ",".join(SOURCE_HEADERS.values()) + "\nlamps,a,2\nlamps,b,4\n"
    )
    monkeypatch.setenv("WAREHOUSE_PATH", str(tmp_path / "warehouse"))
    monkeypatch.setenv("CSV_PATH", str(tmp_path / "stock.csv"))
    monkeypatch.setenv("WATERMARK_ENABLED", "On")

    def run_load(*options):
        assert main(["load", *options]) == 0
        summary = json.loads(capsys.readouterr().out)
        return summary["load_mode"], summary["result"], summary["rows_processed"]

    assert run_load() == ("incremental", "SUCCESS", 2)
    assert run_load() == ("incremental", "SUCCESS: No new data", 0)
    assert main(["reset", "--to", "1"]) == 0
    assert run_load() == ("incremental", "SUCCESS", 1)
    assert run_load("--no-incremental") == ("snapshot", "SUCCESS", 2)
    assert main(["load", "--csv", str(tmp_path / "absent.csv")]) == 1

    assert main(["status"]) == 0
    assert "FAILED" in capsys.readouterr().out
    assert main(["query", "watermark_audit_trail"]) == 0
    assert "rewind" in capsys.readouterr().out
    assert main(["view", "product_metrics", "--output", str(tmp_path / "out")]) == 0
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "total_orders", "avg_price"
    ) == [(2, 3.0)]


def test_follow_and_maintenance_commands(spark, tmp_path, monkeypatch, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.csv").write_text(
        ",".join(["id", *SOURCE_HEADERS.values()]) + "\n7,lamps,a,2\n"
    )
    monkeypatch.setenv("WAREHOUSE_PATH", str(tmp_path / "warehouse"))
    assert main(["follow", str(tmp_path / "inbox")]) == 0
    assert main(["load", "--csv", str(tmp_path / "inbox"), "--strict"]) == 1
    assert to_sorted_tuples(
        read_raw_table(Warehouse(spark, str(tmp_path / "warehouse"))), "id", "price"
    ) == [(7, 2.0)]

    assert main(["compact"]) == 0
    assert json.loads(capsys.readouterr().out) == {"merged_parts": 0}
    assert main(["unused", "--days", "0"]) == 0
    assert capsys.readouterr().out.count("raw/supply_chain_data") == 1


def test_runs_query_by_name(folders, capsys):
    assert main(["query", "null_counts", "--tables", folders["sample"]]) == 0
    assert "null_share" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["follow", "load-files"])
def test_every_load_updates_curated_table_and_metrics(
    spark, tmp_path, monkeypatch, command
):
    (tmp_path / "inbox").mkdir()
    monkeypatch.setenv("WAREHOUSE_PATH", str(tmp_path / "warehouse"))
    for name, records in [
        ("1.csv", "1,lamps,a,2\n2,lamps,b,3\n"),
        ("2.csv", "3,lamps,a,7\n"),
    ]:
        (tmp_path / "inbox" / name).write_text(
            ",".join(["id", *SOURCE_HEADERS.values()]) + f"\n{records}"
        )
        assert main([command, str(tmp_path / "inbox")]) == 0

    def run_query(output_name, statement):
        assert main(["sql", statement, "--output", str(tmp_path / output_name)]) == 0
        return to_sorted_tuples(spark.read.parquet(str(tmp_path / output_name)))

    assert run_query("curated", "SELECT id, sku, price FROM analytics_curated") == [
        (2, "b", 3),
        (3, "a", 7),
    ]
    assert run_query(
        "metrics", "SELECT total_orders, avg_price FROM product_metrics"
    ) == [(3, 4)]


@pytest.mark.parametrize("name", ["quality_report", "csv_preflight"])
def test_validates_csv_file_without_loading_it(spark, tmp_path, name):
    (tmp_path / "stock.csv").write_text(
        ",".join(SOURCE_HEADERS.values()) + "\nlamps,a,2\nlamps,a,7d\n"
    )
    assert (
        main(
            [
                "query",
                name,
                "--csv",
                str(tmp_path / "stock.csv"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    columns = (
        "quality_status",
        "row_count",
        "duplicate_count",
        "invalid_numeric_count",
    )
    assert set(
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "out")), *columns)
    ) == {("FAIL", 2, 1, 29)}
