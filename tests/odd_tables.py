"""Generate small tables from a few edge-case values, so that ties, nulls, duplicates and hot keys are common.

All data is synthetic, including the deliberately malformed files.
"""

import csv
import io
import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stockroom.functions.cells import NULL_TOKENS
from stockroom.schema import RECORD_COLUMNS, RECORD_TYPES, SOURCE_HEADERS
from stockroom.sources.tables import TABLE_TYPES
from tests.support import create_arrow_table

TEXTS = [
    "a",
    "A",
    " a",
    "a ",
    "é",
    "e\u0301",
    "ｂ",
    "\U0001f4e6",
    "",
    " ",
    "UNKNOWN",
    "NA",
    "007",
    None,
]
TEXTS += [
    '12" tray',
    '"',
    "x,y",
    "dock\\",
    "two\nlines",
    "cr\r\nlf",
    "it's",
    "${env:HOME}",
]
TEXTS += ["a\x00b", "lone\r", "\ufeffx", "#c", 'a"\n"b']
DOUBLES = [0.0, -0.0, 0.5, 1.25, 1.25, 7.0, 100.0, 100.5, -3.5, 1e9, None]
BIGINTS = [0, 0, 1, 2, 2, 7, 30, -4, 10**12, None]
CELLS = [
    "1",
    "2",
    "12",
    "-3",
    "+12",
    " 12 ",
    "\t5",
    "12.0",
    "1.2e1",
    "1e3",
    "3.5",
    ".5",
    "5.",
    "-0",
    "007",
    None,
]
CELLS += [
    "7d",
    "2f",
    "12,50",
    "1_000",
    "NAN",
    " ",
    "0x1F",
    "1e",
    "４",
    "8\u00a0",
    "inf",
    " inf",
    *NULL_TOKENS[:4],
]
CELLS += ["1e400", "1\x00", "1\x0b", "1;2", "9" * 20]
SOURCES = ["hot"] * 8 + [
    "Hot",
    "hot ",
    "",
    "a",
    "b",
    "c",
    "d",
    "untracked",
    "supply_feed",
]

# Start of the hour skipped by daylight saving time in New York, the test session's time zone.
DST_GAP_START = datetime(2026, 3, 8, 2)


def build_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = _runs(rng)
    return {
        "supply_feed": _add_duplicates(
            rng,
            [
                _generate_record(rng, {"double": CELLS, "bigint": CELLS})
                for _ in range(150)
            ],
        ),
        "supply_raw": _generate_raw_rows(rng),
        "supply_files": _files(rng),
        "source_extracts": _generate_extracts(rng),
        "load_watermarks": _generate_watermarks(rng),
        "load_runs": runs,
        "watermark_changes": _generate_changes(rng, runs),
        "source_versions": _generate_versions(rng),
    }


def write(folder: Path, tables: Mapping[str, list[dict]]) -> None:
    """Write each table as three Parquet files. Tables missing from ``tables`` are written empty."""
    for name, column_types in TABLE_TYPES.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            pq.write_table(
                create_arrow_table(column_types, rows),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )


def _random_timestamp(rng: random.Random) -> datetime:
    return DST_GAP_START + timedelta(
        days=rng.choice([-130, -70, -3, 0, 0, 0, 23]),
        minutes=rng.choice([-30, 0, 30, 90]),
    )


def _randomly_nullify(rng: random.Random, value):
    return None if rng.random() < 0.1 else value


def _random_sku(rng: random.Random) -> str | None:
    return rng.choice(["hot", rng.choice(TEXTS), f"sku-{rng.randrange(30)}"])


def _generate_record(rng: random.Random, values_by_type: Mapping[str, list]) -> dict:
    record = {
        name: rng.choice(values_by_type.get(dtype, TEXTS))
        for name, dtype in RECORD_TYPES.items()
    }
    return record | {
        "sku": _random_sku(rng),
        "inspection_results": rng.choice(["accepted", "rejected", "Accepted", None]),
    }


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    """Add duplicates so one record makes up about a third of the rows, and assign unordered, non-contiguous IDs."""
    rows = records + rng.sample(records, 10) + [records[0]] * (len(records) // 2)
    return [
        row | {"id": id_}
        for row, id_ in zip(rows, rng.sample(range(3, 3 * len(rows)), len(rows)))
    ]


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    records = [
        _generate_record(rng, {"double": DOUBLES, "bigint": BIGINTS})
        for _ in range(260)
    ]
    for record in records[::2]:
        record.update(
            product_type="a",
            price=rng.choice([1.25, None]),
            supplier_name=rng.choice(["a", "A", None]),
        )
    records[5].update(price=math.inf, shipping_costs=math.inf, costs=-math.inf)
    records[7].update(availability=2**53)
    records[9].update(availability=2**53 + 1, defect_rates=math.inf)
    return [
        row | {"inserted_at": _randomly_nullify(rng, _random_timestamp(rng))}
        for row in _add_duplicates(rng, records)
    ]


def _files(rng: random.Random) -> list[dict]:
    def generate_csv(header: list[str], row_count: int) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, 0, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(row_count):
            writer.writerow(
                [rng.choice(TEXTS + CELLS) for _ in header][
                    : rng.choice([99, 99, 99, 3])
                ]
            )
        return buffer.getvalue()

    default_header = list(SOURCE_HEADERS.values())
    header_line = ",".join(default_header)
    contents = [
        generate_csv(rng.sample(default_header, 24), rng.randrange(9)) for _ in range(8)
    ] + [
        "",
        "\ufeff",
        " \n\t\r\n\n",
        header_line,
        header_line + "\n",
        "\ufeff" + generate_csv(default_header, 3),
        "\n \n" + generate_csv(list(RECORD_COLUMNS), 2) + "\n  \n",
        generate_csv(["note", *default_header, "sku", "Price"], 4),
        generate_csv(default_header[2:], 2),
        generate_csv([name.upper() for name in default_header], 1),
        header_line
        + '\nlamps,12" tray,1\nlamps,"a"b,2\n""\n,\nlamps,"\n\n",3\nlamps,lone\rreturn',
        header_line + '\nlamps,"cut off',
        header_line + '\nlamps,"cut off""\nlamps,more\n',
        header_line + "\n" + "1," * 24 + "\n",
        header_line + "\n" + ",".join(["1"] * 24),
        '"' + header_line,
    ]
    files = [
        {"file_name": f"{n}.csv", "content": content}
        for n, content in enumerate(contents)
    ]
    files += [files[1]] * 4 + [
        files[8],
        files[-2],
        files[1] | {"file_name": "renamed.csv"},
    ]
    arrival_times = [DST_GAP_START + timedelta(days=days) for days in (-8, 0, 0, 1)]
    return [
        file | {"file_id": n, "arrived_at": rng.choice(arrival_times)}
        for n, file in enumerate(files)
    ]


def _generate_versions(rng: random.Random) -> list[dict]:
    record_variants = [
        ["lamps,a,0", '"lamps",a,-0.0'],
        ["lamps,b,12", "lamps,b,1.2e1,NA"],
        [",", "NA,,7d"],
        ['x,"c\r\nd"'],
    ]
    versions = []
    for source in range(12):
        records = rng.choices(record_variants, k=rng.randrange(5))
        for day in range(rng.choice([1, 3, 4])):
            edit_index = rng.choice([len(records), rng.randint(0, len(records))])
            records[edit_index : edit_index + rng.randrange(3)] = rng.choices(
                record_variants, k=rng.randrange(3)
            )
            header = rng.choice(
                [list(SOURCE_HEADERS.values()), RECORD_COLUMNS] * 4
                + [RECORD_COLUMNS[:9]]
            )
            suffix = rng.choice(
                ["\n"] * 6 + ["", "\n ", "\nlamps,half", "\n" + "1," * 23, '\n"open']
            )
            content = (
                rng.choice(["\n", "\r\n"]).join(
                    [",".join(header), *map(rng.choice, records)]
                )
                + suffix
            )
            seen_at = DST_GAP_START + timedelta(days=day // 2)
            versions.append(
                {"source_name": f"s{source}", "seen_at": seen_at, "content": content}
            )
    return [
        version | {"version_id": n}
        for n, version in zip(rng.sample(range(99), len(versions)), versions)
    ]


def _generate_extracts(rng: random.Random) -> list[dict]:
    def generate_row(source: str, id_: int | None) -> dict:
        return {
            "id": id_,
            "table_name": source,
            "sku": _random_sku(rng),
            "price": rng.choice(DOUBLES),
            "location": rng.choice(TEXTS),
            "extracted_at": _randomly_nullify(rng, _random_timestamp(rng)),
        }

    rows = [
        generate_row(
            rng.choice(SOURCES), _randomly_nullify(rng, rng.randrange(-70, 200))
        )
        for _ in range(200)
    ]
    rows += [generate_row("complete", id_) for id_ in range(1, 140)]
    rows += [
        generate_row("edges", id_)
        for id_ in (
            -(2**62),
            -1,
            0,
            *range(1, 64),
            65,
            127,
            128,
            192,
            2**63 - 2,
            2**63 - 1,
        )
    ]
    rows += [
        generate_row("idless", None),
        generate_row("behind", 2),
        generate_row("behind", 2),
        generate_row("repeated", 4),
        generate_row("repeated", 4),
    ]
    return (
        rows
        + rng.sample(rows[:200], 20)
        + [rows[0] | {"id": 999, "price": zero} for zero in (0.0, -0.0)]
    )


def _generate_watermarks(rng: random.Random) -> list[dict]:
    watermarks = {
        "supply_feed": 400,
        "hot": 63,
        "Hot": None,
        "a": 0,
        "b": 9999,
        "c": -5,
    }
    watermarks |= {"complete": 64, "behind": 2, "idle": 1}
    return [
        {
            "watermark_id": 3 * n,
            "table_name": source,
            "last_processed_id": watermark,
            "last_processed_timestamp": _randomly_nullify(rng, DST_GAP_START),
            "updated_at": _randomly_nullify(rng, _random_timestamp(rng)),
            "status": rng.choice(["active", "paused", "archived", None]),
        }
        for n, (source, watermark) in enumerate(watermarks.items())
    ]


def _runs(rng: random.Random) -> list[dict]:
    def generate_run(id_: int) -> dict:
        start = DST_GAP_START + timedelta(
            days=rng.choice([-7, -6, 0, 0, 0, 1]), seconds=15 * rng.randrange(-40, 40)
        )
        duration_seconds = rng.choice(
            [-1, 0, 15, 15, 44.999999, 45, 120, 120.000001, 180, 181, 900]
        )
        return {
            "id": id_,
            "job_name": _randomly_nullify(rng, rng.choice(SOURCES)),
            "load_mode": rng.choice(
                ["incremental"] * 4 + ["snapshot", "Snapshot", None]
            ),
            "start_time": _randomly_nullify(rng, start),
            "end_time": _randomly_nullify(
                rng, start + timedelta(seconds=duration_seconds)
            ),
            "status": rng.choice(
                ["SUCCESS"] * 4 + ["FAILED"] * 3 + ["RUNNING", "failed", None]
            ),
            "rows_processed": rng.choice([0, 1, 2, 3, -1, None]),
            "error_message": rng.choice(
                ["gate: null ids", "gateway timed out", "Gate: no", "", None]
            ),
        }

    return [generate_run(id_) for id_ in rng.sample(range(1000), 400)]


def _generate_changes(rng: random.Random, runs: list[dict]) -> list[dict]:
    def generate_change(id_: int) -> dict:
        run = rng.choice(runs)
        delay = timedelta(
            seconds=rng.choice([0, 5, 5.000001, 60, 60.000001, 4000])
            * rng.choice([1, -1])
        )
        return {
            "change_id": id_,
            "table_name": rng.choice(SOURCES),
            "run_id": _randomly_nullify(rng, run["id"]),
            "last_processed_id": rng.choice([0, 0, 1, 5, 5, -2, None]),
            "status": rng.choice(
                [None, None, None, "active", "paused", "disabled", "Active"]
            ),
            "changed_at": (run["end_time"] or DST_GAP_START) + delay,
        }

    changes = [generate_change(id_) for id_ in rng.sample(range(1000), 400)]
    return changes + rng.sample(changes, 30)
