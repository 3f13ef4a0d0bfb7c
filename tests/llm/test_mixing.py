import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stockroom.llm import queries
from stockroom.llm.mixing import mix_sources, weights_by_name, round_robin_weights
from tests.llm.support import assert_agrees_with_sql, documents, read_rows, words_of
from tests.support import get_physical_plan, to_sorted_tuples


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        sources_over_cap = [
            name for name in allocations if allocations[name] > 3 * sizes[name]
        ]
        if not sources_over_cap:
            return targets | allocations
        for name in sources_over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_targets_and_copy_counts_match_weights(spark, corpus):
    mixed_df = queries.source_mix(spark, corpus)
    docs = read_rows(corpus)
    sizes = Counter()
    assert_agrees_with_sql(mixed_df, queries.SOURCE_SIZES_SQL, corpus)
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    targets = compute_redistributed_targets(sizes)
    source_by_doc_id = {doc["doc_id"]: doc["source"] for doc in docs}
    for row in mixed_df.collect():
        assert row.target == pytest.approx(targets[source_by_doc_id[row.doc_id]])
        sampling_rate = row.target / (row.source_size or 1)
        assert row.taken in (
            math.floor(sampling_rate) * row.size,
            math.ceil(sampling_rate) * row.size,
        )


@pytest.mark.usefixtures("many_slices")
def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 1, "b": 25, "c": 900, "d": 100, "e": 0, "f": 28, None: 3}
    docs_df = documents(
        spark, [{"source": name, "text": "w " * size} for name, size in sizes.items()]
    )
    mixed_df = mix_sources(docs_df, round_robin_weights(5, 2, 1), keep_unused=True)
    assert dict(mixed_df.select("source", "target").collect()) == pytest.approx(
        compute_redistributed_targets(sizes)
    )
    assert to_sorted_tuples(
        mixed_df.where("source IN ('a', 'e')"), "source", "copy"
    ) == [("a", 0), ("a", 1), ("a", 2), ("e", None)]


def test_large_mix_approximates_targets_and_is_deterministic(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 10 < 7, 'hot', if(id % 10 < 9, 'warm', NULL)) AS source",
    )
    options = {
        "weights": weights_by_name({"hot": 1, None: 1}),
        "share": 0.5,
        "size": col("doc_id") % 7,
    }
    mixed_df = mix_sources(docs_df, **options)
    sampled_sizes = dict(mixed_df.groupBy("source").sum("size").collect())
    assert sampled_sizes == pytest.approx({"hot": 22_500, None: 22_500}, rel=0.03)

    def checksum(df):
        return df.selectExpr("bit_xor(xxhash64(doc_id, copy))").first()

    assert checksum(mix_sources(docs_df.repartition(5), **options)) == checksum(
        mixed_df
    )
    assert checksum(mix_sources(docs_df, seed=1, **options)) != checksum(mixed_df)
    assert not any(
        node in get_physical_plan(mixed_df)
        for node in ("Python", "Arrow", "hashpartitioning")
    )


def test_samples_duplicate_rows_together_and_null_ids_by_text(spark):
    docs_df = documents(
        spark, [{"doc_id": None, "text": f"w{n}"} for n in range(100)] * 2
    )
    copy_counts = Counter(
        text
        for (text,) in mix_sources(docs_df, round_robin_weights(1), share=0.5)
        .select("text")
        .collect()
    )
    assert set(copy_counts.values()) == {2} and 30 < len(copy_counts) < 70


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, ["a"]), round_robin_weights(-1))
