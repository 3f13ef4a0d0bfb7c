import uuid
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from stockroom.session import new_scratch_path, get_shared_folder
from stockroom.sources.manifests import ManifestStore
from stockroom.sources.storage import Storage
from stockroom.sources.warehouse import (
    REWRITE_BYTES_SETTING,
    ConcurrentChangeError,
    Warehouse,
)
from tests.support import create_df, settings, to_sorted_tuples


def ids(reader, table):
    return [id_ for (id_,) in to_sorted_tuples(reader.read(table))]


def test_writes_become_visible_atomically_on_publish(spark, warehouse):
    warehouse.replace("a.one", spark.range(1))
    txn = warehouse.begin()
    txn.append("a.one", spark.range(1, 2))
    txn.replace("a.two", spark.range(5, 6))
    assert ids(txn, "a.one") == [0, 1]
    assert (ids(warehouse, "a.one"), warehouse.begin().tables()) == ([0], ["a.one"])

    txn.publish()
    reopened = Warehouse(spark, warehouse.root)
    assert (ids(reopened, "a.one"), ids(reopened, "a.two")) == ([0, 1], [5])


def test_reader_keeps_snapshot_after_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace("a.one", spark.range(2))
    warehouse.replace("a.one", spark.range(9))
    assert snapshot_df.count() == 2


def test_publish_fails_on_read_write_conflict(spark, warehouse):
    warehouse.replace("a.one", spark.range(1))
    stale_txn = warehouse.begin()
    stale_txn.replace("a.two", stale_txn.read("a.one"))
    warehouse.replace("a.one", spark.range(2))
    with pytest.raises(ConcurrentChangeError, match="a.one"):
        stale_txn.publish()
    assert warehouse.begin().tables() == ["a.one"]


def test_blind_appends_do_not_conflict(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append("a.log", spark.range(1))
    second_txn.append("a.log", spark.range(1, 2))
    second_txn.publish()
    first_txn.publish()
    assert ids(warehouse, "a.log") == [0, 1]


def test_upsert_replaces_all_matching_rows_in_direct_and_catalog_reads(
    spark, warehouse, upserts
):
    prefix = f"test_{uuid.uuid4().hex}_"
    warehouse.expose(prefix)
    for batch_id, keys in enumerate(
        [["a", "a", "b", "c", None], ["a", "d"], ["d", "d", None], []]
    ):
        updates_df = create_df(
            spark,
            {"key": "string", "n": "bigint"},
            [{"key": key, "n": batch_id} for key in keys],
        )
        warehouse.apply(
            lambda txn, updates_df=updates_df: txn.upsert("a.one", updates_df, ["key"])
        )
    expected = [(None, 2), ("a", 1), ("b", 0), ("c", 0), ("d", 2), ("d", 2)]
    assert (
        to_sorted_tuples(warehouse.read("a.one"))
        == to_sorted_tuples(spark.table(f"{prefix}a.one"))
        == expected
    )
    assert (warehouse.begin().patch("a.one") is not None) == (upserts == "patched")


def test_large_table_is_rewritten_only_after_patch_exceeds_threshold(spark, warehouse):
    def upsert(row_count):
        updates_df = spark.range(row_count, numPartitions=1).selectExpr(
            "id", f"{row_count} AS batch"
        )
        warehouse.apply(lambda txn: txn.upsert("a.one", updates_df, ["id"]))
        return warehouse.begin().parts("a.one")

    with settings(spark, {REWRITE_BYTES_SETTING: "1000"}):
        original_parts = upsert(50_000)
        assert upsert(10) == upsert(20_000) == original_parts
        assert upsert(5) != original_parts
    assert warehouse.begin().patch("a.one") is None
    assert to_sorted_tuples(warehouse.read("a.one").groupBy("batch").count()) == [
        (5, 5),
        (20_000, 19_995),
        (50_000, 30_000),
    ]


def test_apply_raises_when_every_retry_conflicts(warehouse):
    def write_with_conflict(txn):
        counter = txn.note("counter") or 0
        warehouse.apply(
            lambda concurrent_txn: concurrent_txn.set_note("counter", counter + 1)
        )
        txn.set_note("counter", -1)

    with pytest.raises(ConcurrentChangeError):
        warehouse.apply(write_with_conflict)
    assert warehouse.begin().note("counter") > 0


def test_exactly_one_concurrent_writer_publishes_each_manifest_version(spark, tmp_path):
    def open_store():
        return ManifestStore(Storage(spark, str(tmp_path)), str(tmp_path))

    with ThreadPoolExecutor(6) as pool:
        for version in range(1, 12):
            futures = [
                pool.submit(open_store().publish, version, {"by": writer_id})
                for writer_id in range(6)
            ]
            (winner,) = (
                writer_id for writer_id, future in enumerate(futures) if future.result()
            )
            assert open_store().latest() == (version, {"by": winner})


def test_handles_missing_tables_invalid_names_and_schema_mismatches(spark, warehouse):
    assert warehouse.read("a.none", if_absent={"id": "bigint"}).dtypes == [
        ("id", "bigint")
    ]
    with pytest.raises(LookupError):
        warehouse.read("a.none")
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.replace("../elsewhere", spark.range(1))
    warehouse.replace("a.one", spark.range(1))
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.begin().append("a.one", spark.range(1).toDF("other"))


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
