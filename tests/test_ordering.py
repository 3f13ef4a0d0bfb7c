import math
import random
import statistics
from datetime import datetime

import pytest

from stockroom.operators import ordering
from stockroom.operators.frames import summarize
from tests.odd_tables import TEXTS
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_slices")

TYPES = {"key": "string", "turn": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 4 + list("abcxyz")
    return [
        {
            "key": rng.choice(keys),
            "turn": turn,
            "value": rng.randrange(-9, 99) if rng.random() < 0.05 else None,
        }
        for turn in rng.sample(range(1000), 400)
    ]


@pytest.fixture(params=["tiny slices", "sampled slices", "no slices", "spilling"])
def slicing(request, spark):
    conf_by_scenario = {
        "sampled slices": {ordering.SLICE_ROWS_SETTING: "40"},
        "no slices": {ordering.SLICE_ROWS_SETTING: "1000"},
        "spilling": {
            ordering.SLICE_ROWS_SETTING: "40",
            "spark.sql.windowExec.buffer.in.memory.threshold": "2",
        },
    }
    with settings(spark, conf_by_scenario.get(request.param, {})):
        yield


@pytest.mark.usefixtures("slicing")
def test_running_aggregates_carry_across_slices(spark, rows):
    result = ordering.group_ordered(
        create_df(spark, TYPES, rows), ["key"], ["turn"]
    ).add(
        total_before=ordering.sum_before("value"),
        total_after=ordering.sum_after("value"),
        lowest=ordering.min_before("value"),
        previous=ordering.last_before("value"),
        following=ordering.first_after("value"),
    )

    def compute_expected_row(row):
        group = sorted(
            (r["turn"], r["value"])
            for r in rows
            if r["key"] == row["key"] and r["value"] is not None
        )
        preceding = [value for turn, value in group if turn < row["turn"]]
        following = [value for turn, value in group if turn > row["turn"]]
        neighbors = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        return (
            *row.values(),
            sum(preceding),
            sum(following),
            min(preceding, default=None),
            *neighbors,
        )

    assert_same_rows(result.rows, map(compute_expected_row, rows))


def test_skewed_group_is_split_across_slices(spark, rows):
    sliced_df = ordering.group_ordered(
        create_df(spark, TYPES, rows), ["key"], ["turn"]
    ).sliced
    assert (
        max(row["count"] for row in sliced_df.groupBy("_slice").count().collect())
        < len(rows) / 5
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", TEXTS),
        ("double", [None, -math.inf, -1e-300, 0.0, 0.1, math.inf]),
        ("bigint", [None, -(2**63), 2**53, 2**53 + 1, 2**63 - 1]),
        (
            "timestamp_ntz",
            [None, datetime.min, datetime(2026, 3, 8, 2, 0, 0, 1), datetime.max],
        ),
    ],
)
def test_slice_boundaries_can_split_any_repeated_value(spark, kind, values):
    df = create_df(
        spark,
        {"value": kind, "turn": "bigint"},
        [{"value": v, "turn": n} for v in values for n in range(9)],
    )
    ordered = ordering.group_ordered(df, [], ["value", "turn"])
    assert (
        max(row["count"] for row in ordered.sliced.groupBy("_slice").count().collect())
        < 5
    )
    numbered_rows = to_sorted_tuples(
        ordered.add(n=ordering.sum_before("1")).rows, "n", "value", "turn"
    )
    assert numbered_rows == [(n, *row) for n, row in enumerate(to_sorted_tuples(df))]


def test_small_groups_use_one_shuffle_and_sort_without_joins(spark):
    pairs_df = spark.range(400).selectExpr("id DIV 2 AS key", "id")
    ordered = ordering.group_ordered(pairs_df, ["key"], ["id"], rescan=True).add(
        a=ordering.sum_before("id")
    )
    plan = get_physical_plan(ordered.add(b=ordering.first_after("a")).rows)
    assert (plan.count(") Exchange"), plan.count(") Sort"), "Join" in plan) == (
        1,
        1,
        False,
    )


def test_slice_boundaries_are_not_parsed_per_row(spark, rows):
    plan = get_physical_plan(
        ordering.group_ordered(create_df(spark, TYPES, rows), ["key"], ["turn"]).sliced
    )
    assert "<= _key" in plan and "json" not in plan.lower()


def test_slice_count_is_capped(spark):
    ordered = ordering.group_ordered(spark.range(4 * ordering.MAX_SLICES), [], ["id"])
    assert ordered.sliced.select("_slice").distinct().count() == pytest.approx(
        ordering.MAX_SLICES, rel=0.05
    )
    assert (
        ordered.add(n=ordering.sum_before("1")).rows.where("n = id").count()
        == 4 * ordering.MAX_SLICES
    )


def test_row_numbers_have_no_gaps(spark, rows):
    numbered_df = ordering.number_rows(create_df(spark, TYPES, rows), ["turn"], "n")
    assert to_sorted_tuples(numbered_df, "n", "turn") == list(
        enumerate(sorted(row["turn"] for row in rows), start=1)
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        str(size): sorted(rng.randrange(size // 2 + 2) for _ in range(size))
        for size in [*range(1, 42), 600]
    }
    values_df = create_df(
        spark,
        TYPES,
        [
            {"key": key, "value": value}
            for key, group in groups.items()
            for value in group
        ],
    )
    ranked_df = ordering.rank_values(
        summarize(values_df, ["key", "value"], frequency="count(*)"), ["key"], ["value"]
    )
    quantiles_df = summarize(
        ranked_df,
        ["key"],
        median=ordering.median_of("value"),
        p95=ordering.percentile_sql("value", 95),
    )
    assert_same_rows(
        quantiles_df,
        [
            (key, float(statistics.median(g)), g[-(-95 * len(g) // 100) - 1])
            for key, g in groups.items()
        ],
    )
