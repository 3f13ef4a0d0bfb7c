"""Test that all join strategies return the same rows and that skewed keys are split across tasks."""

from datetime import datetime

import pytest

from stockroom.operators import frames
from tests.odd_tables import TEXTS
from tests.support import create_df, get_physical_plan, settings, to_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on join key 0, and a lookup table with one row per key."""
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    return df, spark.range(60_000).selectExpr("id AS key", "id + 1 AS value")


@pytest.mark.parametrize("route", ["adaptive", "shuffled", "broadcast", "salted"])
def test_lookup_join_is_null_safe(spark, monkeypatch, route):
    df = create_df(
        spark, {"key": "string"}, [{"key": key} for key in ["a", "a", "b", None]]
    )
    lookup_df = create_df(
        spark,
        {"key": "string", "n": "bigint"},
        [{"key": "a", "n": 1}, {"n": 2}, {"key": "c", "n": 3}],
    )
    monkeypatch.setattr(
        frames, "BROADCAST_LIMIT_BYTES", 0 if route == "salted" else 1000
    )
    with settings(
        spark, {"adaptive": {}, "shuffled": NO_BROADCAST_CONF}.get(route, NO_AQE_CONF)
    ):
        assert to_sorted_tuples(frames.lookup_join(df, lookup_df, ["key"])) == [
            (None, 2),
            ("a", 1),
            ("a", 1),
            ("b", None),
        ]
        assert to_sorted_tuples(
            frames.lookup_join(df, lookup_df, ["key"], "left_anti")
        ) == [("b",)]
        name_collision_df = frames.derive(
            df.where("key IS NULL"), _salt="7", _found_key="8"
        )
        assert to_sorted_tuples(
            frames.lookup_join(name_collision_df, lookup_df, ["key"])
        ) == [(None, 7, 8, 2)]


def test_skewed_key_is_split_even_before_aggregation_on_join_key(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        totals_df = frames.summarize(
            frames.lookup_join(*skewed, ["key"]), ["key"], total="sum(value + id)"
        )
        assert len(totals_df.collect()) == 40_001
        assert "skew=true" in get_physical_plan(totals_df)


def test_skewed_key_is_salted_when_aqe_is_disabled(spark, skewed, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    with settings(spark, NO_AQE_CONF):
        joined_df = frames.derive(
            frames.lookup_join(*skewed, ["key"]), task="spark_partition_id()"
        )
        rows_per_task = [
            row["count"]
            for row in joined_df.where("key = 0").groupBy("task").count().collect()
        ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 10_000


def test_single_row_df_preserves_strings_and_timestamps(spark):
    values = {f"text_{n}": text for n, text in enumerate(TEXTS)} | {
        "time": datetime(2026, 3, 8, 2, 30, 0, 1)
    }
    types = dict.fromkeys(values, "string") | {"time": "timestamp_ntz"}
    assert frames.create_single_row_df(spark, types, values).first().asDict() == values


def test_table_with_few_rows_but_long_strings_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 1000)
    with settings(spark, NO_BROADCAST_CONF):
        for length, is_broadcast in [(1, True), (500, False)]:
            lookup_df = frames.broadcast_if_small(
                spark.range(3).selectExpr("id", f"repeat('x', {length}) AS note"), 3
            )
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(spark.range(9).join(lookup_df, "id"))
            ) == is_broadcast
