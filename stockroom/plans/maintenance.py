"""Warehouse maintenance: small-file compaction and orphan folder detection."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockroom.operators.frames import summarize
from stockroom.sources.warehouse import Change, Part, Warehouse

# Compact parts once this many of similar size have accumulated, so no row is rewritten more than a few times.
MERGE_COUNT = 32
# Parts of at least this size are never compacted.
FULL_PART_BYTES = 16 * 1024**3
TARGET_FILE_BYTES = 128 * 1024**2


def compact(
    warehouse: Warehouse,
    tables: Iterable[str] | None = None,
    merge_count: int = MERGE_COUNT,
) -> int:
    """Compact the small parts left by appends in ``tables`` (default: all), and return how many were merged.

    Readers see the same rows before and after. No Spark job runs if there is nothing to compact.
    """
    return sum(
        warehouse.apply(
            lambda change, table=table: _compact_size_tiers(change, table, merge_count)
        )
        for table in (warehouse.begin().tables() if tables is None else tables)
    )


def find_orphan_folders(
    warehouse: Warehouse, min_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the ``folder``, ``size`` and ``last_written`` time of every part that no table references.

    These parts were replaced, or written by a job that never committed. Folders newer than ``min_age``
    are excluded, as a running job may be about to commit them. Deleting the listed folders is left to
    the warehouse's owner, who should wait for the queries running at the time of listing to finish.
    """
    state = warehouse.begin()
    used = [
        (part["folder"],)
        for name in state.tables()
        for part in [*state.parts(name), state.patch(name)]
        if part
    ]
    # Spark's file listing skips the manifest and stream folders because their names start with an underscore.
    files = state.spark.read.load(
        warehouse.root,
        "binaryFile",
        pathGlobFilter="*.parquet",
        recursiveFileLookup=True,
    )
    folders = summarize(
        files.where(r"path RLIKE r'/[0-9a-f]{32}/[^/]+\z'"),
        [r"regexp_replace(path, r'/[^/]+\z', '') AS folder"],
        size="sum(length)",
        last_written="max(modificationTime)",
    )
    candidates_df = folders.where(col("last_written") < datetime.now(UTC) - min_age)
    referenced_df = state.spark.createDataFrame(used, "name string")
    return candidates_df.join(
        referenced_df, expr("substring_index(folder, '/', -1) = name"), "left_anti"
    )


def _compact_size_tiers(change: Change, table: str, merge_count: int) -> int:
    """Compact each tier that has at least ``merge_count`` parts, and return the number of parts merged.

    A tier holds parts from one source whose sizes are within a factor of 32.
    """
    tiers: dict[tuple, list[Part]] = defaultdict(list)
    for part in change.parts(table):
        if part["size"] < FULL_PART_BYTES:
            tiers[
                part.get("source"), "max_id" in part, part["size"].bit_length() // 5
            ].append(part)
    eligible_tiers = [tier for tier in tiers.values() if len(tier) >= merge_count]
    for tier in eligible_tiers:
        metadata = {
            name: max(part[name] for part in tier)
            for name in ("source", "max_id")
            if name in tier[0]
        }
        change.withdraw(table, tier)
        # Coalesce avoids a shuffle, preserving the row order that enables data skipping by id or day.
        file_count = sum(part["size"] for part in tier) // TARGET_FILE_BYTES + 1
        change.append(
            table, change.read_parts(table, tier).coalesce(file_count), **metadata
        )
    return sum(map(len, eligible_tiers))
