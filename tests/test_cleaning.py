"""Tests for type coercion and curation. The malformed numbers are synthetic test data."""

import math
import random

import pytest

from stockroom.functions.cells import NULL_TOKENS
from stockroom.functions.text import text_literal
from stockroom.operators import cleaning
from stockroom.schema import RECORD_COLUMNS, SOURCE_HEADERS, MissingColumnsError
from tests import brute_force
from tests.odd_tables import TEXTS
from tests.support import assert_same_rows, create_df, settings, to_sorted_tuples

CELL_COLUMNS = {
    "cell": "string",
    "sku": "string",
    "price": "string",
    "lead_time": "string",
}

# Maps each raw string to its expected (double, bigint) values.
NUMBERS = {
    " 12 ": (12.0, 12),
    "+12": (12.0, 12),
    "12\n": (12.0, 12),
    "1.2e1": (12.0, 12),
    "1200e-2": (12.0, 12),
    "120.0E-1": (12.0, 12),
    "0012.000": (12.0, 12),
    "5.": (5.0, 5),
    ".5": (0.5, None),
    "-3.5": (-3.5, None),
    "0e99999999999": (0.0, 0),
    "1e-999": (0.0, None),
    "1e30": (1e30, None),
    "1e999": (math.inf, None),
    "9007199254740993": (2.0**53, 2**53 + 1),
    "9007199254740992.5": (2.0**53, None),
    "9223372036854775807.0": (2.0**63, 2**63 - 1),
    "9223372036854775808": (2.0**63, None),
    "-9223372036854775808": (-(2.0**63), -(2**63)),
    "1." + "0" * 60: (1.0, 1),
    "1." + "0" * 60 + "1": (1.0, None),
    "-INF": (-math.inf, None),
    "+Infinity": (math.inf, None),
    **dict.fromkeys(["7d", "2f", "12,50", "1_000", "NAN", " "], (None, None)),
    **dict.fromkeys(["0x1F", "1e", ".", "- 1", " inf", "\x001"], (None, None)),
}


def coerce_cells(spark, cells):
    return cleaning.coerce_types(
        create_df(
            spark, CELL_COLUMNS, [dict.fromkeys(CELL_COLUMNS, cell) for cell in cells]
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_exactly_without_raising(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = {
            row.cell: (row.price, row.lead_time)
            for row in coerce_cells(spark, NUMBERS).collect()
        }
    assert actual == NUMBERS


def test_only_exact_null_tokens_become_null(spark):
    near_matches = [" NA", "none", "00731", "NaN ", "unknown"]
    rows = coerce_cells(spark, [*NULL_TOKENS, *near_matches]).collect()
    assert sorted(row.sku for row in rows if row.sku is not None) == sorted(
        near_matches
    )


def test_coercion_matches_reference_implementation_on_random_input(spark):
    rng = random.Random(1)
    cells = {
        "".join(rng.choices("000019..eE+- ", k=rng.randint(1, 7)))
        for _ in range(20_000)
    }
    expected = [
        (
            cell,
            *(
                brute_force.cast_cell(cell, dtype)
                for dtype in ("string", "double", "bigint")
            ),
        )
        for cell in cells
    ]
    assert_same_rows(coerce_cells(spark, cells), expected)


def test_coercion_applies_same_rules_to_typed_columns(spark):
    df = create_df(
        spark,
        {"price": "double", "lead_time": "double"},
        [{"price": math.nan, "lead_time": 1e10}],
    )
    assert to_sorted_tuples(cleaning.coerce_types(df)) == [(None, 10**10)]


def test_conform_columns_renames_reorders_and_drops_extras(spark):
    header = ["note", *reversed(SOURCE_HEADERS.values()), "sku"]
    df = spark.range(1).selectExpr(*(f"'{field}' AS `{field}`" for field in header))
    conformed_df = cleaning.conform_columns(df)
    assert conformed_df.columns == list(RECORD_COLUMNS)
    assert to_sorted_tuples(conformed_df) == [tuple(SOURCE_HEADERS.values())]


def test_error_lists_all_missing_columns(spark):
    header = [
        name.upper() if name in ("price", "routes") else name for name in RECORD_COLUMNS
    ]
    with pytest.raises(MissingColumnsError, match="columns: price, routes$"):
        cleaning.conform_columns(create_df(spark, dict.fromkeys(header, "string"), []))


def test_null_skus_are_grouped_with_unknown_only_during_curation(spark):
    df = create_df(
        spark,
        {"id": "bigint", "sku": "string", "price": "double"},
        [{"id": 1, "sku": "UNKNOWN", "price": 1.0}, {"id": 3}, {"id": 2, "price": 2.0}],
    )
    assert to_sorted_tuples(cleaning.deduplicate_keep_last(df)) == [
        (1, "UNKNOWN", 1.0),
        (3, None, None),
    ]
    assert to_sorted_tuples(cleaning.curate(df)) == [(3, "UNKNOWN", 0.0)]


def test_strings_round_trip_as_sql_literals(spark):
    texts = tuple(text for text in TEXTS if text is not None)
    assert to_sorted_tuples(
        spark.sql(f"SELECT {', '.join(map(text_literal, texts))}")
    ) == [texts]
