"""Test CSV source versioning against a character-by-character reference parser."""

from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stockroom.plans import control, loads, resync
from stockroom.queries import files as queries
from stockroom.schema import SOURCE_HEADERS, VERSION_TYPES
from tests.brute_force import parse_file, split_csv
from tests.support import assert_same_rows, create_df, to_sorted_tuples


def parse_version_records(content):
    """Return a version's records, excluding a truncated final record, or None if the version can't be loaded."""
    parsed = parse_file(content)
    if parsed.verdict != "ok":
        return None
    lines = split_csv(content)
    is_truncated = len(lines[-1]) < len(lines[0]) and bool(
        content.rpartition("\n")[2].strip()
    )
    return parsed.records[: len(parsed.records) - is_truncated]


def agreed(old_records, new_records):
    return next(
        (n for n, (old, new) in enumerate(zip(old_records, new_records)) if old != new),
        min(len(old_records), len(new_records)),
    )


@pytest.fixture
def seen(folder):
    """Return the ID, source name and records of each version, oldest first."""
    table = pq.read_table(f"{folder}/source_versions.parquet")
    versions = sorted(
        table.to_pylist(),
        key=lambda version: (version["seen_at"], version["version_id"]),
    )
    return [
        (
            version["version_id"],
            version["source_name"],
            parse_version_records(version["content"]),
        )
        for version in versions
    ]


def test_each_version_is_compared_with_previous_loadable_version(spark, folder, seen):
    latest_by_source, expected = {}, []
    for version_id, source, new_records in seen:
        if new_records is None:
            expected.append((version_id, source, "unloadable", *[None] * 5))
            continue
        old_records = latest_by_source.get(source, ())
        first_changed_id = (
            agreed(old_records, new_records) + 1
            if agreed(old_records, new_records) < len(old_records)
            else None
        )
        old_counts = Counter(old_records)
        prefix_counts = Counter(new_records[: len(old_records)])
        suffix_counts = Counter(new_records[len(old_records) :])
        append_verdict = (
            "appended" if len(new_records) > len(old_records) else "unchanged"
        )
        verdict = (
            "first"
            if source not in latest_by_source
            else "rewritten" if first_changed_id else append_verdict
        )
        missed_and_duplicated_counts = (prefix_counts - old_counts).total(), (
            (old_counts - prefix_counts) & suffix_counts
        ).total()
        expected.append(
            (
                version_id,
                source,
                verdict,
                len(new_records),
                len(old_records),
                first_changed_id,
                *missed_and_duplicated_counts,
            )
        )
        latest_by_source[source] = new_records
    assert_same_rows(queries.source_rewrite_check(spark, folder), expected)


def test_sources_are_reloaded_from_first_changed_record(spark, folder, seen):
    rows_by_source = defaultdict(list)
    for version_id, source, new_records in seen:
        if new_records is not None:
            prefix_length = agreed(
                [row[1:] for row in rows_by_source[source]], new_records
            )
            rows_by_source[source][prefix_length:] = [
                (version_id, *record) for record in new_records[prefix_length:]
            ]
    expected = [
        (source, n, *row)
        for source, rows in rows_by_source.items()
        for n, row in enumerate(rows, 1)
    ]
    assert_same_rows(queries.source_resync(spark, folder), expected)


def test_source_deletes_propagate_to_curated_table_and_lower_watermark(
    spark, warehouse
):
    def resync_versions(first_version_id, **bodies_by_source):
        header = ",".join(SOURCE_HEADERS.values())
        rows = [
            {
                "version_id": n,
                "source_name": name,
                "seen_at": datetime(2026, 1, n),
                "content": f"{header}\n{body}\n",
            }
            for n, (name, body) in enumerate(bodies_by_source.items(), first_version_id)
        ]
        resync.resync(warehouse, create_df(spark, VERSION_TYPES, rows))

    resync_versions(1, north="lamps,a,1", south="lamps,b,2\nlamps,a,3\nlamps,c,4")
    resync_versions(3, north='"cut off', south="lamps,b,2.0")
    assert to_sorted_tuples(loads.read_curated_table(warehouse), "sku", "price") == [
        ("a", 1),
        ("b", 2),
    ]
    assert to_sorted_tuples(
        control.load_control_table(warehouse), "table_name", "last_processed_id"
    ) == [("north", 1), ("south", 1)]
    assert to_sorted_tuples(
        warehouse.read(resync.REJECTED_VERSIONS), "version_id", "reason"
    ) == [(3, "malformed")]
