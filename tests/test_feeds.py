"""Test the append-only CSV source. All malformed files are synthetic."""

import gzip
import random
import re

import pytest

from stockroom.operators.cleaning import coerce_types
from stockroom.operators.gate import enforce_ids
from stockroom.plans import control, loads
from stockroom.plans.run_log import run_log
from stockroom.schema import (
    FEED_TYPES,
    RECORD_COLUMNS,
    SOURCE_HEADERS,
    MissingColumnsError,
)
from stockroom.sources import csv_files
from stockroom.sources.csv_files import export_csv
from stockroom.sources.feeds import CsvSource, SourceRewrittenError
from stockroom.sources.tables import read_table
from tests.brute_force import parse_file
from tests.support import (
    MANY_SLICES_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)

HEADER = ",".join(SOURCE_HEADERS.values())
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "333",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture(params=["whole files", "tiny splits"])
def open_source(request, spark):
    """Yield a CsvSource factory, with Spark configured for either one or many input splits per file."""
    with settings(spark, SMALL_SPLITS_CONF if request.param == "tiny splits" else {}):
        yield lambda path, **options: CsvSource(str(path), **options)


def lines(skus):
    return "".join(f"lamps,{sku}{',1' * 22}\n" for sku in skus)


def write(path, skus):
    path.write_text(f"{HEADER}\n{lines(skus)}")


def append(path, text):
    with path.open("ab") as file:
        file.write(text.encode())


def get_id_sku_pairs(batch):
    return to_sorted_tuples(batch.cells, "id", "sku")


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("with_ids", [True, False])
def test_export_and_read_round_trip(spark, folders, tmp_path, open_source, with_ids):
    feed_df = read_table(spark, folders["odd"], "supply_feed")
    export_csv(feed_df, str(tmp_path / "feed"), with_ids)
    actual_df = open_source(tmp_path / "feed", has_ids=with_ids).read(spark).cells
    expected = [
        (row[0] if with_ids else n, *row[1:])
        for n, row in enumerate(to_sorted_tuples(coerce_types(feed_df)), 1)
    ]
    assert_same_rows(coerce_types(actual_df), expected)


def test_round_trip_preserves_random_values(spark, tmp_path, open_source):
    rng = random.Random(5)
    rows = [
        {
            "id": n,
            **{
                name: "".join(rng.choices('a,""\n\r \\#', k=rng.randint(1, 4)))
                for name in RECORD_COLUMNS
            },
        }
        for n in range(1, 200)
    ] + [{"id": 200}]
    feed_df = create_df(spark, FEED_TYPES, rows)
    export_csv(feed_df, str(tmp_path / "feed"))
    assert to_sorted_tuples(
        open_source(tmp_path / "feed").read(spark).cells
    ) == to_sorted_tuples(feed_df)


@pytest.mark.parametrize("ending", ["", "\n"])
def test_ids_follow_file_and_line_order_across_splits(spark, tmp_path, ending):
    skus = iter(f"S-{n}" for n in range(1, 1000))
    for file_index, record_count in enumerate([3, 90, 0, 1, 40]):
        write(tmp_path / f"{file_index}.csv", [next(skus) for _ in range(record_count)])
    append(tmp_path / "1.csv", ending)
    with settings(spark, SMALL_SPLITS_CONF | MANY_SLICES_CONF):
        batch = CsvSource(str(tmp_path)).read(spark)
        assert get_id_sku_pairs(batch) == [(n, f"S-{n}") for n in range(1, 135)]
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(batch.cells))


def test_parses_unescaped_quotes_and_long_fields_across_word_and_split_boundaries(
    spark, tmp_path, open_source
):
    rng = random.Random(6)
    cells = [
        "a",
        "",
        '12" tray',
        '"12" tray',
        '"x,y"',
        '"two\nlines"',
        '"\r\n\n"',
        '""',
        '"a""\n""b"',
    ]
    cells = cells * 20 + ['"' + "long\n" * 150 + '"']
    text = HEADER + "".join(
        rng.choice(["\n", "\r\n", "\n \n"]) + ",".join(rng.choices(cells, k=2))
        for _ in range(400)
    )
    (tmp_path / "stock.csv").write_bytes(text.encode())
    expected = [(n, *record) for n, record in enumerate(parse_file(text).records, 1)]
    assert_same_rows(coerce_types(open_source(tmp_path).read(spark).cells), expected)


@pytest.mark.parametrize(
    ("watermark", "ids"), [(0, [1, 2, 3, 4, 5]), (2, [3, 4, 5]), (5, [])]
)
def test_only_records_above_the_watermark_are_read(spark, tmp_path, watermark, ids):
    write(tmp_path / "stock.csv", "abcde")
    assert [
        id_
        for id_, _ in get_id_sku_pairs(
            CsvSource(str(tmp_path / "stock.csv")).read(spark, watermark)
        )
    ] == ids


@pytest.mark.parametrize(
    "text",
    [
        pytest.param(f"\ufeff{HEADER}\n{lines('ab')}", id="byte order mark"),
        pytest.param(f"{HEADER}\n{lines('ab')}".replace("\n", "\r\n"), id="CRLF"),
        pytest.param(
            f'{HEADER}\r\nlamps,"one\r\ntwo\nthree",1\r\n',
            id="line breaks in a CRLF file",
        ),
        pytest.param(
            f"\n \n{HEADER}\n\n{lines('a')}  \n{lines('b')}\n", id="blank lines"
        ),
        pytest.param(f'{HEADER}\nlamps,a\nlamps,12" tray,3', id="short records"),
        pytest.param(
            f"note,{HEADER},sku,Price\nx,{lines('a').strip()},second,9\n",
            id="extra columns",
        ),
        pytest.param(
            f"{','.join(reversed(RECORD_COLUMNS))}\n{lines('ab')}",
            id="own names, reversed",
        ),
        pytest.param(f"{HEADER}\n", id="header only"),
        pytest.param(f'{HEADER}\nlamps,"12" tray,3\n', id="text after a closing quote"),
        pytest.param(
            f"{HEADER}\r\n{lines('a').strip()}\r\n{lines('bc')}",
            id="LF records after CRLF ones",
        ),
        pytest.param(
            f'"my\nnote",{HEADER}\nx,{lines("a")}', id="line break in the header"
        ),
    ],
)
def test_source_matches_reference_delivery_parser(spark, tmp_path, open_source, text):
    (tmp_path / "stock.csv").write_bytes(text.encode())
    expected = [(n, *record) for n, record in enumerate(parse_file(text).records, 1)]
    assert_same_rows(coerce_types(open_source(tmp_path).read(spark).cells), expected)


def test_error_lists_all_missing_columns(spark, tmp_path):
    (tmp_path / "stock.csv").write_text(
        HEADER.replace("SKU", "Sku").replace(",Costs", "")
    )
    with pytest.raises(MissingColumnsError, match="sku, costs"):
        CsvSource(str(tmp_path)).read(spark)


def test_optional_columns_may_be_missing(spark, tmp_path, open_source):
    (tmp_path / "stock.csv").write_text("SKU,Price\na,2.5\nb,4\nc,1\n")
    df = open_source(tmp_path, required=["sku"]).read(spark, after=1).cells
    assert df.columns == list(FEED_TYPES)
    assert to_sorted_tuples(df, "id", "sku", "price", "costs") == [
        (2, "b", "4", None),
        (3, "c", "1", None),
    ]


@pytest.mark.parametrize(
    "record",
    [
        lines("a").strip() + ",one too many\n",
        *(f'{"1," * position}"7\n{lines("bcd")}' for position in (0, 1, 23)),
    ],
)
def test_malformed_record_fails_the_read(spark, tmp_path, open_source, record):
    (tmp_path / "stock.csv").write_text(f"{HEADER}\n{record}")
    with pytest.raises(Exception, match="Malformed CSV record in .*stock.csv"):
        open_source(tmp_path).read(spark).cells.collect()


def test_unclosed_quote_fails_the_load_and_commits_no_data(warehouse, tmp_path):
    source = CsvSource(str(tmp_path / "stock.csv"))
    write(tmp_path / "stock.csv", "a")
    loads.snapshot_load(warehouse, source)
    append(tmp_path / "stock.csv", f'{"1," * 23}"7\n{lines("cde")}')
    with pytest.raises(ValueError, match="never closed"):
        loads.snapshot_load(warehouse, source)
    assert to_sorted_tuples(loads.read_raw_table(warehouse), "sku") == [("a",)]
    assert to_sorted_tuples(run_log(warehouse), "id", "status") == [
        (1, "SUCCESS"),
        (2, "FAILED"),
    ]


def test_files_may_differ_in_line_endings_and_compression(spark, tmp_path, open_source):
    write(tmp_path / "1.csv", "a")
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{lines('b')}".replace("\n", "\r\n").encode())
    )
    first_batch = open_source(tmp_path).read(spark, 0)
    assert get_id_sku_pairs(first_batch) == [(1, "a"), (2, "b")]
    write(tmp_path / "3.csv", "c")
    assert get_id_sku_pairs(
        open_source(tmp_path).read(spark, 2, first_batch.bookmark)
    ) == [(3, "c")]


@pytest.mark.parametrize("extra", ["", ",,"])
def test_header_mismatch_fails_the_read(spark, tmp_path, open_source, extra):
    (tmp_path / "1.csv").write_text(f"{HEADER}{extra}\n{lines('ab')}")
    (tmp_path / "2.csv").write_text(
        f"{HEADER.replace('Product type,SKU', 'SKU,Product type')}{extra}\n{lines('c')}"
    )
    with pytest.raises(Exception, match="2.csv"):
        open_source(tmp_path).read(spark).cells.collect()


@pytest.mark.parametrize(
    "second", [lines("b"), '\nlamps,"b\n\nb"\n'], ids=["one line", "several lines"]
)
def test_quality_gate_receives_all_ids_without_parsing_fields(
    warehouse, tmp_path, open_source, monkeypatch, second
):
    folder, gate_inputs = tmp_path / "feed", []
    folder.mkdir()
    (folder / "1.csv").write_text(f"{HEADER}\n{lines('a')}{second},,\n")
    (folder / "2.csv").write_text(f"{HEADER}\n{lines('cc')}lamps,unfinished")
    control.reset_watermark(warehouse, open_source(folder).name, to=1)

    def enforce_ids_spy(df):
        gate_inputs.append(df)
        return enforce_ids(df)

    monkeypatch.setattr(loads, "enforce_ids", enforce_ids_spy)
    loads.incremental_load(warehouse, open_source(folder))
    assert (
        to_sorted_tuples(loads.read_raw_table(warehouse), "id")
        == to_sorted_tuples(gate_inputs[0], "id")
        == [(2,), (3,), (4,), (5,)]
    )
    assert not re.search(
        "Generate|collect_list", get_physical_plan(gate_inputs[0].select("id"))
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (f"{HEADER}\nlamps{',1' * 24}\n", "Malformed CSV record"),
        (f"{HEADER},More\n{lines('b')}", "Other header"),
        (f"{HEADER},More\n", "Other header"),
    ],
    ids=["long record", "other header", "other header alone"],
)
def test_invalid_new_file_fails_the_load_and_commits_no_data(
    warehouse, tmp_path, text, message
):
    folder = tmp_path / "feed"
    folder.mkdir()
    source = CsvSource(str(folder))
    write(folder / "1.csv", "a")
    loads.incremental_load(warehouse, source)
    (folder / "2.csv").write_text(text)
    with pytest.raises(Exception, match=f"{message} in .*2.csv"):
        loads.incremental_load(warehouse, source)
    assert to_sorted_tuples(loads.read_raw_table(warehouse), "id", "sku") == [(1, "a")]
    assert control.read_watermark(warehouse, source.name) == 1
    assert (
        message in run_log(warehouse).where("status = 'FAILED'").first().error_message
    )


def test_bookmark_skips_loaded_files(spark, tmp_path):
    source = CsvSource(str(tmp_path))
    write(tmp_path / "1.csv", "ab")
    write(tmp_path / "2.csv", "c")
    bookmark = source.read(spark, 0).bookmark
    assert source.read(spark, 3, bookmark).cells.isEmpty()

    # Corrupt the first file without changing its size, so a successful read proves it was skipped.
    (tmp_path / "1.csv").write_text(
        (tmp_path / "1.csv").read_text().replace("lamps", ",,,,,")
    )
    write(tmp_path / "2.csv", "cd")
    write(tmp_path / "3.csv", "e")
    assert get_id_sku_pairs(source.read(spark, 3, bookmark)) == [(4, "d"), (5, "e")]


def test_out_of_order_file_is_rejected_until_watermark_reset(warehouse, tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    source = CsvSource(str(folder))
    write(folder / "8.csv", "ab")
    write(folder / "9.csv", "cd")
    loads.incremental_load(warehouse, source)
    write(folder / "10.csv", "ef")
    with pytest.raises(SourceRewrittenError) as exc_info:
        loads.incremental_load(warehouse, source)
    assert to_sorted_tuples(loads.read_raw_table(warehouse), "id", "sku") == list(
        enumerate("abcd", 1)
    )
    assert to_sorted_tuples(
        run_log(warehouse).where("status = 'FAILED'"), "error_message"
    ) == [(str(exc_info.value),)]

    control.reset_watermark(warehouse, source.name)
    loads.incremental_load(warehouse, source)
    assert to_sorted_tuples(loads.read_raw_table(warehouse), "id", "sku") == list(
        enumerate("efabcd", 1)
    )


@pytest.mark.parametrize("later", [lines("xab"), lines("a"), lines("bac")])
def test_change_to_loaded_records_in_last_file_is_rejected(spark, tmp_path, later):
    (tmp_path / "stock.csv").write_text(f"{HEADER}\n{lines('ab').strip()}")
    bookmark = CsvSource(str(tmp_path)).read(spark, 0).bookmark
    (tmp_path / "stock.csv").write_text(f"{HEADER}\n{later}")
    with pytest.raises(SourceRewrittenError):
        CsvSource(str(tmp_path)).read(spark, 2, bookmark)


def test_rewritten_source_with_explicit_ids_is_reread(spark, tmp_path):
    source = CsvSource(str(tmp_path), has_ids=True)
    (tmp_path / "stock.csv").write_text(f"id,{HEADER}\n5,lamps,a\n")
    bookmark = source.read(spark, 0).bookmark
    (tmp_path / "stock.csv").write_text(f"id,{HEADER}\n70,lamps,b\n5,lamps,a\n")
    assert get_id_sku_pairs(source.read(spark, 5, bookmark)) == [(70, "b")]


def test_partially_written_record_is_fully_loaded_by_later_run(
    warehouse, tmp_path, open_source
):
    path = tmp_path / "stock.csv"
    path.write_bytes(f"\ufeff{HEADER}\r\n".encode())
    outcomes = []
    for text in [
        f"{lines('a')}lamps,bb",
        "b",
        "b,2.5\r\n  ",
        f"lamps,c{',3' * 22}",
        "5",
        '\r\nlamps,"d\nd",4\n',
    ]:
        append(path, text)
        result = loads.incremental_load(warehouse, open_source(path))
        outcomes.append((result.rows_processed, result.rows_unfinished))
    assert outcomes == [(1, 1), (0, 1), (1, 0), (1, 0), (1, 0), (1, 0)]
    assert to_sorted_tuples(
        loads.read_raw_table(warehouse), "id", "product_type", "sku", "price", "costs"
    ) == [
        (1, "lamps", "a", 1, 1),
        (2, "lamps", "bbbb", 2.5, None),
        (3, "  lamps", "c", 3, 35),
        (4, "lamps", "d\nd", 4, None),
    ]


@pytest.mark.parametrize("shift", [-1, 0, 1, 500])
def test_appending_to_large_file_stores_only_its_tail(
    spark, tmp_path, monkeypatch, shift
):
    path = tmp_path / "stock.csv"
    split_bytes = 1000
    stored_bytes = []
    write(path, [f'"é\n{n}"' for n in range(2999)])
    # Pad the last record so the file's final line feed is ``shift`` bytes after the start of a split.
    append(path, "x" * ((shift - path.stat().st_size - 1) % split_bytes + 1) + "\n")
    bookmark = CsvSource(str(path)).read(spark, 0).bookmark
    append(path, lines("xy"))

    def store_lines_spy(*args, store_lines=csv_files.store_lines, **kwargs):
        result = store_lines(*args, **kwargs)
        stored_bytes.append(
            result[0].rows.selectExpr("sum(octet_length(value))").first()[0]
        )
        return result

    monkeypatch.setattr(csv_files, "store_lines", store_lines_spy)
    with settings(
        spark,
        SMALL_SPLITS_CONF | {"spark.sql.files.maxPartitionBytes": str(split_bytes)},
    ):
        assert get_id_sku_pairs(CsvSource(str(path)).read(spark, 3000, bookmark)) == [
            (3001, "x"),
            (3002, "y"),
        ]
    assert sum(stored_bytes) < split_bytes + 200 < path.stat().st_size / 8
