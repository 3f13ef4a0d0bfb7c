import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from stockroom.llm import queries
from stockroom.llm.sharding import assign_shards, build_histogram, write_shards
from tests.llm.support import documents, read_rows, add_placeholder_columns
from tests.support import get_physical_plan, to_sorted_tuples


def group_by_shard(df):
    """Group rows by shard in slot order, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_within_one_document_of_mean(spark, corpus):
    encoded_texts = {
        doc["doc_id"]: (doc["text"] or "").encode() for doc in read_rows(corpus)
    }
    sharded_df = queries.balanced_shards(spark, corpus)
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_texts.items()
    )
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == expected
    shards = group_by_shard(sharded_df)
    doc_sizes = [row[1] for row in expected]
    assert set(shards) <= set(range(16))
    assert all(
        abs(sum(row.size for row in shards[n]) - sum(doc_sizes) / 16)
        <= max(doc_sizes, default=0)
        for n in range(16)
    )


@pytest.mark.parametrize(
    "key",
    ["doc_id", "if(doc_id % 3 = 0, 7, doc_id)", "bigint(pow(1.002, doc_id))", "NULL"],
)
def test_shards_are_balanced_within_tolerance_for_any_key_distribution(spark, key):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('é', id % 9) AS text", f"bigint({key}) AS key"
    )
    shards = group_by_shard(assign_shards(docs_df, 7, col("key"), tolerance=0.002))
    shard_sizes = [sum(row.size for row in shards[n]) for n in range(7)]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 7] * 7, rel=0.004)
    keys = [row.key or 0 for n in range(7) for row in shards[n]]
    assert keys == sorted(keys)


def test_splits_hot_key_across_shards_but_colocates_small_duplicate_groups(spark):
    text_expr = "CASE WHEN id = 1 THEN repeat('long', 20) WHEN id % 3 = 0 THEN 'hot text' ELSE string(id DIV 6) END"
    docs_df = spark.range(9000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    sharded_df = assign_shards(docs_df, 16, tolerance=0)
    multi_shard_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("shards"))
        .where("shards > 1")
    )
    assert to_sorted_tuples(multi_shard_df, "text") == [("hot text",)]
    assert to_sorted_tuples(
        assign_shards(docs_df.repartition(3), 16, tolerance=0)
    ) == to_sorted_tuples(sharded_df.select("*"))
    plan = get_physical_plan(sharded_df)
    assert plan.count("shufflepartitionidpassthrough") == 1
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "rangepartitioning", "Python")
    )


def test_histogram_buckets_respect_byte_limit(spark):
    sizes_df = spark.range(10_000).selectExpr(
        "CAST(id * id * id AS decimal(38, 0)) AS place", "10L AS size"
    )
    buckets = build_histogram(sizes_df, shards=2, tolerance=0.1, cell_bytes=500)
    assert (
        max(bucket.bytes for bucket in buckets) <= 500
        and sum(bucket.rows for bucket in buckets) == 10_000
    )


def test_identical_rows_get_same_shard_and_distinct_slots(spark):
    sharded_df = assign_shards(documents(spark, [{"doc_id": None}] * 5), 3)
    assert [len(rows) for rows in group_by_shard(sharded_df).values()] == [5]


def test_each_partition_holds_one_bounded_range_despite_skew(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot text', string(id)) AS text"
    )
    rows = (
        assign_shards(docs_df, 3, cell_bytes=2000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    positions = [(row.shard, row.slot) for row in rows]
    bytes_by_partition = defaultdict(int)
    for row in rows:
        bytes_by_partition[row.task] += row.size
    assert positions == sorted(set(positions)) and len(positions) == 6000
    assert max(bytes_by_partition.values()) <= 2000


def test_written_shards_contain_all_rows_in_slot_order(spark, corpus, tmp_path):
    docs_df = add_placeholder_columns(
        queries.read_corpus_table(spark, corpus), ["rows", "files", "_metadata"]
    )
    manifest = write_shards(
        assign_shards(docs_df, 3), str(tmp_path / "shards")
    ).collect()
    texts_by_id = {}
    for shard, row_count, size, file_count in manifest:
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(row_count))
        assert (sum(row["size"] for row in rows), len(files)) == (size, file_count)
        texts_by_id |= {row["doc_id"]: row["text"] for row in rows}
    assert texts_by_id == {doc["doc_id"]: doc["text"] for doc in read_rows(corpus)}
    assert sum(shard.rows for shard in manifest) == len(texts_by_id)
