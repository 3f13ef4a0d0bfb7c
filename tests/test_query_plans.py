"""Check the physical plan properties that matter at scale: predicate pushdown, column pruning and shuffles."""

import re

import pytest

from stockroom.queries import cleaning, marts, quality, watermarks
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, folders):
    return lambda query: get_physical_plan(query(spark, folders["sample"]))


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: .*", plan))


def test_watermark_filter_is_pushed_down(plan):
    assert "GreaterThan(id," in get_pushed_filters(plan(watermarks.incremental_delta))


def test_price_filter_is_pushed_down(plan):
    assert "Or(IsNull(price),LessThan(price,0.0))" in get_pushed_filters(
        plan(marts.staging_null_prices)
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (marts.dim_location, {"location"}),
        (
            marts.logistics_metrics,
            {"transportation_modes", "routes", "shipping_times", "shipping_costs"},
        ),
        (quality.quality_gate, {"table_name", "id"}),
    ],
)
def test_unused_columns_are_pruned(plan, query, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(query))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "query", [cleaning.coerce_types, cleaning.fill_defaults, marts.fact_supply_chain]
)
def test_narrow_transformations_do_not_shuffle(plan, query):
    assert "Exchange" not in plan(query)


def test_deduplication_applies_window_group_limit_before_shuffle(plan):
    assert re.search(
        r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan(cleaning.dedupe_keep_last)
    )
