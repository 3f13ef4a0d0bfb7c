"""Command-line interface for scheduled and manual runs. Exits with status 1 when a job fails."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockroom import queries
from stockroom.layout import MAIN_SOURCE
from stockroom.operators import gate, marts, run_health
from stockroom.operators.watermarks import STATUSES
from stockroom.plans import control, landing, loads, maintenance, publish
from stockroom.plans.run_log import run_log
from stockroom.schema import RECORD_COLUMNS
from stockroom.session import build_session
from stockroom.settings import Settings
from stockroom.sources.deliveries import read_landing_folder
from stockroom.sources.feeds import CsvSource
from stockroom.sources.tables import Tables
from stockroom.sources.warehouse import Warehouse
from stockroom.streaming.ingest import ingest_raw

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s %(message)s"
    )
    logging.getLogger("stockroom").setLevel(logging.INFO)
    options = _build_parser(Settings.from_environment(os.environ)).parse_args(argv)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except Exception:
        logger.exception("Failed")
        return 1
    return 0


def available_queries() -> dict[str, Callable[[SparkSession, Tables], DataFrame]]:
    """Return all functions in ``stockroom.queries`` with the signature ``(spark, tables)``, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and [*inspect.signature(function).parameters] == ["spark", "tables"]
    }


def _build_parser(settings: Settings) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockroom", description="Load, check and report on supply-chain records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(
            command=command, layout=settings.layout, warehouse=settings.warehouse_path
        )
        is_required = needs_warehouse and not settings.warehouse_path
        subparser.add_argument(
            "--warehouse", required=is_required, help="folder; or WAREHOUSE_PATH"
        )
        return subparser

    def with_source(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--source",
            default=MAIN_SOURCE,
            help="the source's name in the control table",
        )
        return subparser

    def with_output(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--output",
            help="write all rows as Parquet to this new folder, instead of showing a few",
        )
        return subparser

    with_source(add_command("setup", _set_up)).add_argument(
        "--prefix", default="", help="goes before each layer's name"
    )
    load_parser = with_source(add_command("load", _load))
    load_parser.add_argument(
        "--csv",
        default=settings.csv_path,
        required=not settings.csv_path,
        help="path; or CSV_PATH",
    )
    bool_action = argparse.BooleanOptionalAction
    load_parser.add_argument(
        "--incremental",
        action=bool_action,
        default=settings.incremental,
        help="or WATERMARK_ENABLED",
    )
    load_parser.add_argument(
        "--has-ids", action="store_true", help="the records carry an id column"
    )
    load_parser.add_argument(
        "--require",
        nargs="+",
        default=RECORD_COLUMNS,
        metavar="COLUMN",
        help="default: all 24",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="let a failing quality report stop a snapshot",
    )
    add_command("load-files", _load_files).add_argument(
        "folder", help="the landing folder"
    )
    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument(
        "folder", help="where CSV files with an id column turn up"
    )
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; default: catch up once",
    )
    with_source(add_command("reset", _reset)).add_argument(
        "--to", type=int, default=0, help="the new watermark"
    )
    with_source(add_command("label", _label)).add_argument("status", choices=STATUSES)
    add_command("status", _status)
    add_command("compact", _compact)
    with_output(add_command("unused", _unused)).add_argument(
        "--days", type=float, default=7, help="their least age"
    )
    with_output(add_command("view", _view)).add_argument(
        "name", choices=[view.name for view in marts.VIEWS]
    )
    query_parser = with_output(add_command("query", _query, needs_warehouse=False))
    query_parser.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--tables", help="a folder of Parquet tables to read instead of the warehouse"
    )
    query_parser.add_argument(
        "--csv", help="a CSV file or folder to read as the source, without loading it"
    )
    with_output(add_command("sql", _sql)).add_argument(
        "statement", help="such as 'SELECT * FROM product_metrics'"
    )
    return parser


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.layout)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=200)


def _set_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the layers and tables, and publish the views in the catalog."""
    publish.set_up(_warehouse(spark, options), options.prefix, options.source)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a CSV source, as a snapshot unless told to load incrementally."""
    source = CsvSource(options.csv, options.source, options.has_ids, options.require)
    outcome = loads.run_load(
        _warehouse(spark, options), source, options.incremental, options.strict
    )
    print(json.dumps({"result": outcome.result, **asdict(outcome)}))


def _load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files of a landing folder that aren't in the ledger yet."""
    new_files = landing.load_files(
        _warehouse(spark, options), read_landing_folder(spark, options.folder)
    )
    print(json.dumps({"new_files": new_files}))


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV files that turn up in a folder, each once."""
    ingest_raw(
        options.folder, _warehouse(spark, options), options.every
    ).awaitTermination()


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set a source's watermark back, so that its next incremental load reprocesses."""
    control.reset_watermark(_warehouse(spark, options), options.source, options.to)


def _label(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set a source's status in the control table."""
    control.set_status(_warehouse(spark, options), options.source, options.status)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest watermarks, runs and service levels."""
    state = _warehouse(spark, options).begin()
    runs_df = run_log(state)
    for df, sort_col in [
        (control.load_control_table(state), "updated_at"),
        (runs_df, "id"),
        (run_health.compute_duration_sla(runs_df), "run_date"),
        (
            run_health.compute_gate_pass_rate(runs_df, gate.ERROR_MESSAGE_PREFIXES),
            "run_date",
        ),
    ]:
        df.orderBy(sort_col, ascending=False).show(truncate=60)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small parts that many loads have left."""
    print(json.dumps({"merged_parts": maintenance.compact(_warehouse(spark, options))}))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the old folders that no table points to. Nothing is deleted."""
    _write_or_show(
        maintenance.find_orphan_folders(
            _warehouse(spark, options), timedelta(days=options.days)
        ),
        options,
    )


def _view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute one of the mart's views from the stored raw table."""
    (view,) = (view for view in marts.VIEWS if view.name == options.name)
    _write_or_show(view.of(loads.read_raw_table(_warehouse(spark, options))), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over the warehouse, a folder of Parquet tables, or CSV files."""
    if not (options.csv or options.tables or options.warehouse):
        raise ValueError("Name the data with --csv, --tables or --warehouse")
    tables = (
        CsvSource(options.csv)
        if options.csv
        else options.tables or _warehouse(spark, options)
    )
    _write_or_show(available_queries()[options.name](spark, tables), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the warehouse's views and tables by name, without writing to it."""
    publish.attach(_warehouse(spark, options))
    _write_or_show(spark.sql(options.statement), options)
