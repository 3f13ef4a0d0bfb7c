import uuid

import pytest

from stockroom.layout import MAIN_SOURCE
from stockroom.operators import marts
from stockroom.plans import loads, publish
from stockroom.schema import FEED_TYPES
from stockroom.sources.feeds import TableSource
from stockroom.sources.tables import read_table
from stockroom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, create_df, to_sorted_tuples


@pytest.fixture
def prefix():
    return f"test_{uuid.uuid4().hex}_"


def test_published_views_match_dataframe_equivalents(spark, warehouse, prefix, folders):
    raw_df = read_table(spark, folders["odd"], "supply_raw")
    loads.bootstrap_from_raw(warehouse, raw_df)
    publish.set_up(warehouse, prefix)
    for view in marts.VIEWS:
        published_df = spark.table(publish.get_catalog_name(view, prefix))
        assert published_df.dtypes == view.of(raw_df).dtypes
        assert_same_rows(published_df, view.of(raw_df).collect())


def test_views_reflect_new_loads_and_set_up_is_idempotent(spark, tmp_path, prefix):
    root = str(tmp_path / "ware house")
    publish.set_up(Warehouse(spark, root), prefix)
    watermarks_sql = (
        f"SELECT table_name, last_processed_id, status FROM {prefix}control.watermarks"
    )
    prices_sql = f"SELECT price FROM {prefix}analytics.fact_supply_chain"
    assert (
        to_sorted_tuples(spark.sql(watermarks_sql)),
        to_sorted_tuples(spark.sql(prices_sql)),
    ) == ([(MAIN_SOURCE, 0, "active")], [])

    rows = [{"id": 1, "price": "-2"}, {"id": 2, "price": "3"}]
    for row_count in (1, 2):
        loads.incremental_load(
            Warehouse(spark, root),
            TableSource(create_df(spark, FEED_TYPES, rows[:row_count])),
        )
    expected = ([(MAIN_SOURCE, 2, "active")], [(None,), (3.0,)])
    assert (
        to_sorted_tuples(spark.sql(watermarks_sql)),
        to_sorted_tuples(spark.sql(prices_sql)),
    ) == expected
    publish.set_up(Warehouse(spark, root), prefix)
    assert (
        to_sorted_tuples(spark.sql(watermarks_sql)),
        to_sorted_tuples(spark.sql(prices_sql)),
    ) == expected


def test_table_conflicting_with_view_name_is_renamed(spark, warehouse, prefix):
    spark.sql(f"CREATE DATABASE {prefix}analytics")
    spark.range(3).write.saveAsTable(f"{prefix}analytics.product_metrics")
    publish.set_up(warehouse, prefix)
    assert "total_orders" in spark.table(f"{prefix}analytics.product_metrics").columns
    (renamed_table,) = spark.sql(
        f"SHOW TABLES IN {prefix}analytics LIKE 'product_metrics_replaced_*'"
    ).collect()
    assert spark.table(f"{prefix}analytics.{renamed_table.tableName}").count() == 3


def test_new_session_attaches_views_without_writing(spark, warehouse, tmp_path):
    loads.snapshot_load(
        warehouse, TableSource(create_df(spark, FEED_TYPES, [{"id": 1, "price": "-2"}]))
    )
    reader_session = spark.newSession()
    paths_before = sorted(tmp_path.rglob("*"))
    publish.attach(Warehouse(reader_session, warehouse.root))
    assert to_sorted_tuples(
        reader_session.sql("SELECT avg_price FROM product_metrics")
    ) == [(-2,)]
    assert to_sorted_tuples(
        reader_session.sql("SELECT price FROM fact_supply_chain")
    ) == [(None,)]
    with pytest.raises(LookupError):
        publish.attach(Warehouse(reader_session, str(tmp_path / "elsewhere")))
    assert sorted(tmp_path.rglob("*")) == paths_before
