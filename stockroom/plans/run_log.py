"""The run log: one row for every snapshot or incremental load, whether it loaded rows, found no new data or failed."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stockroom.functions.times import utc_now
from stockroom.operators.frames import create_single_row_df
from stockroom.plans.maintenance import MERGE_COUNT, compact
from stockroom.schema import RUN_TYPES
from stockroom.sources.tables import read_runs, get_running_marker_name
from stockroom.sources.warehouse import Change, ConcurrentChangeError, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A load that has started."""

    id: int
    job_name: str
    load_mode: str
    start_time: datetime

    def record(
        self,
        change: Change,
        status: str,
        rows_processed: int,
        error_message: str | None = None,
    ) -> None:
        """Append this run to the run log. On success, pass the load's own change so that both commit atomically."""
        outcome = {
            "end_time": max(self.start_time, utc_now()),
            "status": status,
            "rows_processed": rows_processed,
            "error_message": error_message,
        }
        change.append(
            change.layout.run_log,
            create_single_row_df(change.spark, RUN_TYPES, asdict(self) | outcome),
        )
        change.set_note(get_running_marker_name(change, self.id), None)


def run_log(state: Warehouse | Change) -> DataFrame:
    """Read the run log, which is empty if it doesn't exist yet. In-progress and killed loads show as ``RUNNING``."""
    return read_runs(state.begin() if isinstance(state, Warehouse) else state)


@contextmanager
def logged_run(warehouse: Warehouse, job_name: str, load_mode: str) -> Iterator[Run]:
    """Start a run with the next id. If the block raises, record the run as failed and re-raise.

    Runs add parts to the run log and the watermark change log, so accumulated parts are compacted first.
    """

    def start_run(change: Change) -> Run:
        new_run = Run(_allocate_run_id(change), job_name, load_mode, utc_now())
        row = asdict(new_run) | {
            "start_time": new_run.start_time.isoformat(),
            "status": "RUNNING",
        }
        change.set_note(get_running_marker_name(change, new_run.id), row)
        return new_run

    run = warehouse.apply(start_run)
    status = "FAILED"
    try:
        # If concurrent loads keep writing to the logs, defer compaction to a later run.
        with suppress(ConcurrentChangeError):
            compact(
                warehouse,
                [warehouse.layout.run_log, warehouse.layout.change_log],
                MERGE_COUNT,
            )
        yield run
        status = "SUCCESS"
    except Exception as error:
        _record_failure(warehouse, run, str(error) or type(error).__name__)
        raise
    finally:
        seconds = (utc_now() - run.start_time).total_seconds()
        logger.info(
            "run_id=%d job=%s mode=%s status=%s seconds=%.1f",
            run.id,
            job_name,
            load_mode,
            status,
            seconds,
        )


def _allocate_run_id(change: Change) -> int:
    counter_key = f"last id of {change.layout.run_log}"
    last_id = change.note(counter_key)
    if last_id is None:
        has_rows = change.parts(change.layout.run_log)
        last_id = (
            run_log(change).selectExpr("coalesce(max(id), 0)").first()[0]
            if has_rows
            else 0
        )
    change.set_note(counter_key, last_id + 1)
    return last_id + 1


def _record_failure(warehouse: Warehouse, run: Run, message: str) -> None:
    """Record the run as failed. Errors from this write are only logged, so they don't mask the original error."""
    try:
        # A load can fail after committing, while updating the catalog. In that case its row is already in the log.
        if (
            run_log(warehouse)
            .where(f"id = {run.id:d} AND status != 'RUNNING'")
            .isEmpty()
        ):
            warehouse.apply(lambda change: run.record(change, "FAILED", 0, message))
    except Exception:
        logger.exception("Could not record the failure of run %d", run.id)
