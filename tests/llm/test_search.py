import math
import random
import re
import string
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from stockroom.llm import queries
from stockroom.llm.search import _search_blocks, build_index, search
from stockroom.llm.wand import ScoredPostingLists
from tests.llm.support import (
    make_document_rows,
    documents,
    prose,
    read_rows,
    add_placeholder_columns,
)
from tests.support import create_df, to_sorted_tuples

QUERY_TYPES = {"query_id": "bigint", "text": "string"}


def extract_terms(text):
    chars = (char if char != "İ" else "i" for char in text or "")
    return re.findall(
        f"[^\\x20\\x09-\\x0D{re.escape(string.punctuation)}]+", "".join(chars).lower()
    )


def rank_by_brute_force(docs, query_rows, k):
    term_freqs = [(doc["doc_id"], Counter(extract_terms(doc["text"]))) for doc in docs]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / max(len(term_freqs), 1)

    def compute_bm25(query_terms, tf):
        norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            term: math.log(
                1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query_terms
        }
        return math.fsum(
            idf[term] * tf[term] * 2.2 / (tf[term] + norm) for term in query_terms
        )

    results = []
    for query_id, text in query_rows:
        query_terms = set(extract_terms(text))
        ranked = sorted(
            (-compute_bm25(matched_terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if (matched_terms := query_terms & set(tf))
        )
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def assert_same_ranking(actual, expected):
    actual = to_sorted_tuples(actual, "query_id", "rank", "doc_id", "score")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-8
    )


def test_similar_documents_match_brute_force(spark, corpus):
    docs = read_rows(corpus)
    query_rows = [
        (doc["doc_id"], doc["text"]) for doc in docs if doc["doc_id"] % 50 == 0
    ]
    assert_same_ranking(
        queries.similar_documents(spark, corpus),
        rank_by_brute_force(docs, query_rows, 10),
    )


def test_ranking_is_independent_of_sharding_and_batching(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        prose(0, 9) if n % 3 == 0 else prose(n, rng.choice([0, 2, 20, 200]))
        for n in range(600)
    ]
    texts += [None, prose(5, 50_000) + " needle"]
    query_rows = list(
        enumerate(
            [texts[0], "ba", "BA, ke!", "needle", "unknown", None, *texts[1:40:4]]
        )
    )
    docs_df = add_placeholder_columns(
        documents(spark, texts), ["terms", "wave", "score"]
    )
    build_index(
        docs_df.repartition(3 * spark.sparkContext.defaultParallelism),
        str(tmp_path / "index"),
        700,
    )
    queries_df = create_df(
        spark, QUERY_TYPES, [dict(zip(QUERY_TYPES, query)) for query in query_rows]
    )
    result_df = search(
        str(tmp_path / "index"),
        add_placeholder_columns(queries_df, ["terms", "query"]),
        k=5,
        block_terms=200,
    )
    assert_same_ranking(
        result_df, rank_by_brute_force(make_document_rows(texts), query_rows, 5)
    )
    assert (
        spark.read.parquet(str(tmp_path / "index")).select("wave").distinct().count()
        == 2
    )


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        {"doc_id": 1, "text": "a"},
        {"doc_id": 1, "text": "a"},
        {"doc_id": None, "text": "a"},
        "b",
    ]
    build_index(documents(spark, rows), str(tmp_path / "index"))
    queries_df = create_df(spark, QUERY_TYPES, [{"text": "a"}, {"text": "b"}])
    result_df = search(str(tmp_path / "index"), queries_df)
    assert to_sorted_tuples(result_df, "query_id", "rank", "doc_id") == [
        (None, 1, 3),
        (None, 2, 1),
        (None, 3, 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_pruning_skips_most_documents_and_preserves_top_k(seed):
    rng = np.random.default_rng(seed)
    term_probs = 1 / np.arange(1, 80)[:, None]
    scores = (rng.random((79, 3001)) < term_probs) * np.ceil(
        rng.random((79, 3001)) * (1 - 4 * np.log(term_probs))
    )
    terms, docs = np.nonzero(scores)
    postings = ScoredPostingLists(3001, np.bincount(terms), docs, scores[terms, docs])
    for size in [2, 3, 10, 40] * 5:
        query = rng.choice(79, size, replace=False)
        totals = scores[query].sum(axis=0)
        for min_score in (0, np.sort(totals)[-3], totals.max() + 1):
            expected_docs = np.flatnonzero(
                totals >= max(np.sort(totals)[-10], min_score)
            )
            assert dict(zip(*postings.top(query, 10, min_score))) == dict(
                zip(expected_docs, totals[expected_docs])
            )
    assert postings.evaluated < 0.05 * 60 * 3001


def build_scored_lists(scores):
    terms, docs = np.nonzero(scores)
    return ScoredPostingLists(
        scores.shape[1],
        np.bincount(terms, minlength=len(scores)),
        docs,
        scores[terms, docs],
    )


def test_whole_document_queries_fully_score_few_candidates():
    rng = np.random.default_rng(0)
    term_probs = 0.7 * np.arange(1, 1501)[:, None] ** -0.4
    scores = (rng.random((1500, 3000)) < term_probs) * np.ceil(
        rng.uniform(50, 100, (1500, 3000)) * -np.log(term_probs)
    )
    postings = build_scored_lists(scores)
    for doc in range(20):
        query = np.flatnonzero(scores[:, doc])
        totals = scores[query].sum(axis=0)
        expected_docs = np.flatnonzero(totals >= np.sort(totals)[-10])
        assert dict(zip(*postings.top(query, 10))) == dict(
            zip(expected_docs, totals[expected_docs])
        )
    assert postings.evaluated < 20 * 40


@pytest.mark.parametrize("doc_count", [1, 2, 70, 2500, 70_000])
def test_quantized_bounds_preserve_ties_and_outliers(doc_count, monkeypatch):
    monkeypatch.setattr("stockroom.llm.wand._PAIRS_AT_ONCE", 300_000)
    monkeypatch.setattr("stockroom.llm.wand._TABLE_CELLS", 700_000)
    rng = np.random.default_rng(doc_count)
    has_term = rng.random((60, doc_count)) < 1 / np.arange(1, 61)[:, None]
    scores = has_term * np.ceil(100 * rng.lognormal(0, 1.5, has_term.shape))
    scores[:, 2::3] = scores[:, [scores.sum(axis=0).argmax()]]
    query_batch = [
        rng.choice(60, size, replace=False) for size in [0, 1, 2, 9, 30, 60] * 15
    ]
    totals_by_query = [scores[query].sum(axis=0) for query in query_batch]
    min_scores = np.array(
        [
            rng.choice([0, 1, np.quantile(totals, 0.9), totals.max(), totals.max() + 1])
            for totals in totals_by_query
        ]
    )

    actual = build_scored_lists(scores).top_of_each(
        np.cumsum([0, *map(len, query_batch)]),
        np.concatenate(query_batch),
        4,
        min_scores,
    )
    actual = {query_id: dict(zip(docs, totals)) for query_id, docs, totals in actual}
    for query_id, (totals, min_score) in enumerate(zip(totals_by_query, min_scores)):
        expected_docs = np.flatnonzero(
            totals >= max(np.sort(totals)[-4:][0], min_score, 1)
        )
        assert actual.get(query_id, {}) == dict(
            zip(expected_docs, totals[expected_docs])
        )


def test_million_term_document_matches_itself():
    num_terms = 1_000_000
    postings = ScoredPostingLists(
        1, np.ones(num_terms, int), np.zeros(num_terms, int), np.ones(num_terms)
    )
    assert dict(zip(*postings.top(np.arange(num_terms), 1, num_terms))) == {
        0: num_terms
    }


def test_shards_cluster_by_language_and_length_without_changing_ranking(
    spark, tmp_path
):
    rows = make_document_rows(
        {"text": prose(n, [30, 300][n % 2]), "lang": ["a", "b", None][n % 3]}
        for n in range(600)
    )
    build_index(
        documents(spark, rows).repartition(24), str(tmp_path / "index"), by=["lang"]
    )
    shards = [
        shard.doc_ids for shard in spark.read.parquet(str(tmp_path / "index")).collect()
    ]
    assert sorted(doc_id for shard in shards for doc_id in shard) == list(range(600))
    # The six (language, length) groups have five boundaries, each of which may fall inside a shard.
    assert (
        len(shards) == 24
        and sum(len({doc_id % 6 for doc_id in shard}) for shard in shards) <= 24 + 5
    )

    query_rows = [(row["doc_id"], row["text"]) for row in rows[:6]]
    result_df = search(
        str(tmp_path / "index"),
        create_df(
            spark, QUERY_TYPES, [dict(zip(QUERY_TYPES, row)) for row in query_rows]
        ),
    )
    assert_same_ranking(result_df, rank_by_brute_force(rows, query_rows, 10))


def test_query_blocks_share_index_scans(spark, tmp_path):
    texts = [prose(n, 20) for n in range(40)]
    build_index(documents(spark, texts), str(tmp_path / "index"))
    query_rows = list(enumerate(texts[:7]))
    queries_df = create_df(
        spark, QUERY_TYPES, [dict(zip(QUERY_TYPES, query)) for query in query_rows]
    )
    with mock.patch(
        "stockroom.llm.search._search_blocks", wraps=_search_blocks
    ) as search_blocks_spy:
        result_df = search(str(tmp_path / "index"), queries_df, k=3, block_terms=1)
    assert search_blocks_spy.call_count == 2
    assert_same_ranking(
        result_df, rank_by_brute_force(make_document_rows(texts), query_rows, 3)
    )
