import pytest

from stockroom.llm.sieve import deduplicate_rows, split_by_bloom_filter
from tests.llm.support import documents, add_placeholder_columns
from tests.support import get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize(
    ("max_words", "least", "most"), [(10_000, 0, 0.01), (625, 0.1, 0.25), (100, 1, 1)]
)
def test_smaller_bloom_filter_has_more_false_positives_and_no_false_negatives(
    spark, max_words, least, most
):
    df = spark.range(100_000).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(0, 100_000, 10), 10_000, max_words
    )
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert candidates_df.count() + unmatched_df.count() == 100_000
    assert least <= candidates_df.where("id % 10 > 0").count() / 90_000 <= most


@pytest.mark.parametrize(("key_count", "found"), [(0, []), (1, [0, 0])])
def test_null_keys_never_match_and_rows_are_preserved(spark, key_count, found):
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": "a"} for doc_id in (None, 0, 0)]
    )
    docs_df = add_placeholder_columns(docs_df, ["word", "bits", "a.b"])
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, spark.range(key_count).toDF("doc_id"), key_count
    )
    assert [doc_id for (doc_id,) in to_sorted_tuples(candidates_df, "doc_id")] == found
    assert to_sorted_tuples(candidates_df.union(unmatched_df)) == to_sorted_tuples(
        docs_df
    )


def test_only_the_keys_are_shuffled(spark):
    for split_df in split_by_bloom_filter(
        spark.range(1000), spark.range(0, 1000, 10), 100
    ):
        assert get_physical_plan(split_df).count("hashpartitioning") == 1


def test_deduplicates_only_identical_rows_and_skips_shuffle_for_unique_keys(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "b")]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert (
        to_sorted_tuples(
            deduplicate_rows(docs_df, docs_df.select("doc_id")), "doc_id", "text"
        )
        == rows[:-1]
    )
    assert "Exchange" not in get_physical_plan(
        deduplicate_rows(spark.range(9), spark.range(9))
    )
