"""Plain Parquet tables with atomic multi-table commits.

A job writes its output to new directories, then commits by publishing one small manifest that lists
every table's directories. Until then readers see the previous version, and an aborted job leaves
only unreferenced directories. Nothing is ever overwritten or deleted.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NotRequired, TypedDict, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stockroom.layout import TableLayout
from stockroom.operators import frames
from stockroom.schema import to_ddl, empty_table_sql
from stockroom.session import new_scratch_path
from stockroom.sources import catalog
from stockroom.sources.manifests import ManifestStore
from stockroom.sources.storage import Storage

logger = logging.getLogger(__name__)

T = TypeVar("T")

MAX_ATTEMPTS = 5

# An upsert rewrites a table up to this size, and compacts a larger one once its patch exceeds PATCH_SHARE of it.
REWRITE_BYTES_SETTING = "spark.stockroom.rewriteBytes"
DEFAULT_REWRITE_BYTES = 256 * 1024**2
PATCH_SHARE = 0.2

_TABLE_NAME = re.compile(r"[A-Za-z]\w*\.[A-Za-z]\w*", re.ASCII)
_CATALOG_PREFIX = "catalog prefix"


class ConcurrentChangeError(RuntimeError):
    """The commit failed because another job modified data that this transaction had read."""


class Part(TypedDict):
    """A directory of Parquet files and its size in bytes.

    Loads also record the source and id range. Snapshot loads record ``counts`` for the data quality report.
    """

    folder: str
    size: int
    source: NotRequired[str]
    min_id: NotRequired[int]
    max_id: NotRequired[int]
    counts: NotRequired[dict[str, int]]


class _TableEntry(TypedDict):
    """A table's manifest entry. Rows in ``patch`` supersede rows in ``parts`` with the same ``keys``."""

    types: dict[str, str]
    parts: list[Part]
    patch: NotRequired[Part]
    keys: NotRequired[list[str]]


class Warehouse:
    """Tables named ``layer.table``, with all data and metadata stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, layout: TableLayout | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout or TableLayout()
        self._storage = Storage(spark, self.root)
        self.manifests = ManifestStore(self._storage, f"{self.root}/_manifests")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def read(self, table: str, if_absent: Mapping[str, str] | None = None) -> DataFrame:
        """Read the table's latest committed version. For a consistent snapshot across tables, use one ``begin()``."""
        return self.begin().read(table, if_absent)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``rows``, commit, and return the written rows."""
        return self.apply(lambda change: change.replace(table, rows))

    def begin(self) -> "Change":
        """Start a transaction on the latest snapshot, for reading or writing."""
        return Change(self)

    def apply(self, func: Callable[["Change"], T]) -> T:
        """Run ``func`` in a transaction and commit its writes atomically. On a conflict, ``func`` is retried."""
        for _ in range(MAX_ATTEMPTS):
            change = self.begin()
            try:
                result = func(change)
                change.publish()
                return result
            except ConcurrentChangeError as conflict:
                logger.info("Starting over: %s", conflict)
        raise ConcurrentChangeError(
            f"Other jobs changed {self.root} during each of {MAX_ATTEMPTS} attempts"
        )

    def write_part(self, table: str, rows: DataFrame) -> Part:
        """Write ``rows`` to a new directory under the table, without committing."""
        part_name = uuid.uuid4().hex
        path = f"{self.folder_of(table)}/{part_name}"
        rows.write.parquet(path)
        return {"folder": part_name, "size": self._storage.size(path)}

    def folder_of(self, table: str) -> str:
        """Return the directory that holds all the table's parts, committed or not."""
        if not _TABLE_NAME.fullmatch(table):
            raise ValueError(
                f"Expected a table name of the form layer.table, got {table!r}"
            )
        return f"{self.root}/{table.replace('.', '/')}"

    def create_layer(self, layer: str, prefix: str = "") -> None:
        """Create a layer's catalog database outside the table directories, so that dropping it deletes no data."""
        catalog.create_database(
            self.spark, prefix + layer, f"{self.root}/_catalog/{layer}"
        )

    def expose(self, prefix: str = "") -> None:
        """Register every table in the catalog as ``<prefix><layer>.<table>``, and sync it on future commits."""
        self.apply(lambda change: change.set_note(_CATALOG_PREFIX, prefix))
        self.sync_catalog()

    def sync_catalog(self, tables: Iterable[str] | None = None) -> None:
        """Update the catalog views for ``tables`` (default: all) to the latest commit, if the warehouse is exposed."""
        synced_version = None
        # A slower job could overwrite a view with a stale one, so each job rechecks the version after its update.
        while (snapshot := self.begin()).version != synced_version and (
            prefix := snapshot.note(_CATALOG_PREFIX)
        ) is not None:
            for table in snapshot.tables() if tables is None else tables:
                self.create_layer(table.partition(".")[0], prefix)
                catalog.define_view(self.spark, prefix + table, snapshot.sql(table))
            synced_version = snapshot.version


class Change:
    """A transaction: a snapshot of the warehouse plus this job's uncommitted writes.

    It also holds notes: small JSON metadata values that are committed together with the tables.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.layout = warehouse.layout
        self._warehouse = warehouse
        self.version, manifest = warehouse.manifests.latest()
        self._base = dict(manifest)
        self._entries = dict(manifest)
        self._edits: list[tuple[str, Callable[[Any], Any]]] = []
        self._relied_on: set[str] = set()

    def tables(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(key for key in self._entries if _TABLE_NAME.fullmatch(key))

    def written_tables(self) -> list[str]:
        """Return the tables with uncommitted writes, ordered by first write."""
        return list(
            dict.fromkeys(key for key, _ in self._edits if _TABLE_NAME.fullmatch(key))
        )

    def parts(self, table: str) -> list[Part]:
        """Return the table's parts, excluding its patch, or an empty list if the table doesn't exist."""
        return (self._get(table) or {}).get("parts", [])

    def patch(self, table: str) -> Part | None:
        """Return the part that holds the upserts since the table was last rewritten, if any."""
        return (self._get(table) or {}).get("patch")

    def read(self, table: str, if_absent: Mapping[str, str] | None = None) -> DataFrame:
        """Read the table. If it is missing, return an empty DataFrame with the ``if_absent`` schema, or raise."""
        entry = self._get(table)
        if entry is None:
            if if_absent is None:
                raise LookupError(f"No table {table} in {self._warehouse.root}")
            return self.spark.sql(empty_table_sql(if_absent))
        base_df = self.read_parts(table, entry["parts"])
        patch = self.patch(table)
        return (
            frames.upsert(base_df, self.read_parts(table, [patch]), entry["keys"])
            if patch
            else base_df
        )

    def read_parts(self, table: str, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts of the table."""
        types = self._entries[table]["types"]
        table_dir = self._warehouse.folder_of(table)
        if not parts:
            return self.spark.sql(empty_table_sql(types))
        return self.spark.read.schema(to_ddl(types)).parquet(
            *(f"{table_dir}/{part['folder']}" for part in parts)
        )

    def sql(self, table: str) -> str:
        """Return a SQL query that reads the table from any session."""

        def build_scan(parts: Sequence[Part]) -> str:
            return f"parquet.`{self._warehouse.folder_of(table)}/{{{','.join(part['folder'] for part in parts)}}}`"

        entry, patch = self._get(table), self.patch(table)
        if not patch:
            return (
                f"SELECT * FROM {build_scan(entry['parts'])}"
                if entry["parts"]
                else empty_table_sql(entry["types"])
            )
        join_condition = " AND ".join(
            f"stored.{key} <=> patch.{key}" for key in entry["keys"]
        )
        return f"""
            SELECT * FROM {build_scan(entry["parts"])} AS stored LEFT ANTI JOIN {build_scan([patch])} AS patch ON {join_condition}
            UNION ALL SELECT * FROM {build_scan([patch])}
        """

    def create(self, table: str, types: Mapping[str, str]) -> None:
        """Create an empty table if it doesn't exist."""
        if self._get(table) is None:
            self._edit(table, lambda _: _TableEntry(types=dict(types), parts=[]))

    def replace(self, table: str, rows: DataFrame, **facts: Any) -> DataFrame:
        """Overwrite the table's data and schema with ``rows``, and return the written rows.

        ``facts`` are stored as metadata on the new part. Aggregate expressions are evaluated during the write.
        """
        types = dict(rows.dtypes)
        part = self._write(table, rows, facts)
        self._edit(table, lambda _: _TableEntry(types=types, parts=[part]))
        return self.read_parts(table, [part])

    def append(self, table: str, rows: DataFrame, **facts: Any) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the written rows.

        The schema may evolve by adding trailing columns, which are null in existing rows. If the
        table also receives upserts, the appended keys must be new.
        """
        types = dict(rows.dtypes)
        part = self._write(table, rows, facts)

        def add_part(entry: _TableEntry | None) -> _TableEntry:
            entry = entry or _TableEntry(types=types, parts=[])
            if (
                list(entry["types"].items())
                != list(types.items())[: len(entry["types"])]
            ):
                raise ValueError(
                    f"Cannot append ({to_ddl(types)}) to {table} ({to_ddl(entry['types'])})"
                )
            return entry | {"types": types, "parts": [*entry["parts"], part]}

        self._edit(table, add_part)
        return self.read_parts(table, [part])

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, replacing existing rows that match on ``keys`` and inserting the rest.

        Large tables use merge-on-read so that a small batch doesn't trigger a full rewrite. Only the
        patch is rewritten, until it is large enough to be worth compacting.
        """
        size = sum(part["size"] for part in self.parts(table))
        patch = self.patch(table)
        is_small = size <= int(
            self.spark.conf.get(REWRITE_BYTES_SETTING, str(DEFAULT_REWRITE_BYTES))
        )
        needs_compaction = patch and (
            patch["size"] > PATCH_SHARE * size or self._get(table)["keys"] != list(keys)
        )
        if not size:
            self.replace(table, rows)
        elif (
            is_small
            or needs_compaction
            or list(self._get(table)["types"].items()) != rows.dtypes
        ):
            self.replace(table, frames.upsert(self.read(table), rows, keys))
        else:
            merged_df = (
                frames.upsert(self.read_parts(table, [patch]), rows, keys)
                if patch
                else rows
            )
            patch_fields = {
                "patch": self._warehouse.write_part(table, merged_df),
                "keys": list(keys),
            }
            self._edit(table, lambda entry: entry | patch_fields)

    def withdraw(self, table: str, parts: Sequence[Part]) -> None:
        """Remove ``parts`` from the table's manifest entry without deleting their files."""
        remaining_parts = [part for part in self.parts(table) if part not in parts]
        self._edit(table, lambda entry: entry | {"parts": remaining_parts})

    def note(self, name: str) -> Any:
        """Return the note's value, or None if it is not set."""
        return self._get(f"note: {name}")

    def notes(self, prefix: str) -> list[Any]:
        """Return the values of the notes whose names start with ``prefix``."""
        return [
            value
            for key, value in self._entries.items()
            if key.startswith(f"note: {prefix}") and value
        ]

    def set_note(self, name: str, value: Any) -> None:
        """Set note ``name`` to ``value`` as part of this transaction. None removes the note."""
        self._edit(f"note: {name}", lambda _: value)

    def refresh(self, table: str) -> bool:
        """Load the latest version of a table that this transaction hasn't written. Return True if it changed.

        Earlier reads of the table are no longer covered by conflict detection, so the caller must revalidate them.
        """
        base_entry = self._base.get(table)
        latest_entry = self._warehouse.manifests.latest()[1].get(table)
        if latest_entry != base_entry:
            self._base[table] = self._entries[table] = latest_entry
        return latest_entry != base_entry

    def publish(self) -> None:
        """Commit all writes atomically, or raise ``ConcurrentChangeError`` if anything in the read set has changed."""
        while self._edits:
            version, latest = self._warehouse.manifests.latest()
            if conflicts := sorted(
                key for key in self._relied_on if latest.get(key) != self._base.get(key)
            ):
                raise ConcurrentChangeError(
                    f"Another job changed {', '.join(conflicts)}"
                )
            entries = dict(latest)
            for key, edit in self._edits:
                entries[key] = edit(entries.get(key))
            entries = {
                key: entry for key, entry in entries.items() if entry is not None
            }
            if self._warehouse.manifests.publish(version + 1, entries):
                written_tables, self._edits = self.written_tables(), []
                self._warehouse.sync_catalog(written_tables)

    def _write(self, table: str, rows: DataFrame, facts: Mapping[str, Any]) -> Part:
        aggregates = [
            value.alias(name)
            for name, value in facts.items()
            if isinstance(value, Column)
        ]
        if not aggregates:
            return self._warehouse.write_part(table, rows) | facts
        observation = Observation()
        return (
            self._warehouse.write_part(table, rows.observe(observation, *aggregates))
            | facts
            | observation.get
        )

    def _get(self, key: str) -> Any:
        self._relied_on.add(key)
        return self._entries.get(key)

    def _edit(self, key: str, edit: Callable[[Any], Any]) -> None:
        self._entries[key] = edit(self._entries.get(key))
        self._edits.append((key, edit))
