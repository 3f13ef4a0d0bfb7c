import random

import numpy as np
import pyarrow as pa
import pytest

from stockroom.llm import queries
from stockroom.llm.minhash import MinHash
from stockroom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    make_document_rows,
    assert_agrees_with_sql,
    documents,
    prose,
    write_corpus,
)
from tests.support import to_sorted_tuples


def make_numbered_text(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def apply_random_edits(text, num_edits, rng):
    """Replace random words, drawing from a small pool of edits so that some copies match only transitively."""
    words = text.split()
    for pos in rng.sample(range(0, len(words), 8), num_edits):
        words[pos] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_groups_match_reference_sql(spark, corpus):
    assert_agrees_with_sql(
        queries.near_duplicate_groups(spark, corpus),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        corpus,
    )


@pytest.mark.parametrize("block_shingles", [2000, 500_000])
def test_skewed_buckets_preserve_connected_components(spark, tmp_path, block_shingles):
    rng = random.Random(4)
    texts = [
        apply_random_edits(prose(1, 80), rng.randrange(5), rng) for _ in range(200)
    ]
    texts += [f"{prose(2, 40)} {prose(100 + n // 2, 12)} tail{n}" for n in range(80)]
    texts += [make_numbered_text(6 * n, 6 * n + 60) for n in range(40)] + [
        prose(3, 30)
    ] * 150
    rng.shuffle(texts)
    corpus_dir = write_corpus(tmp_path, make_document_rows(texts))
    groups_df = find_near_duplicates(
        queries.read_corpus_table(spark, corpus_dir), block_shingles=block_shingles
    )
    assert_agrees_with_sql(groups_df, queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)


def test_similarity_threshold_is_exact_on_full_shingle_sets(spark):
    texts = [
        make_numbered_text(0, 100_004),
        make_numbered_text(0, 75_004),
        make_numbered_text(200_000, 300_004),
        make_numbered_text(200_000, 275_003),
    ]
    groups_df = find_near_duplicates(documents(spark, texts))
    assert to_sorted_tuples(groups_df, "n_shingles", "component_id") == [
        (74_999, 3),
        (75_000, 0),
        (100_000, 0),
        (100_000, 2),
    ]


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash()
    texts = [
        make_numbered_text(1000 * n + shift, 1000 * n + shift + 74)
        for n in range(400)
        for shift in (0, 10)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    buckets = minhash.buckets(signatures)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.01)
    assert np.mean(buckets[::2] == buckets[1::2]) == pytest.approx(0.75**5, abs=0.015)


def test_handles_null_ids_and_duplicate_rows(spark):
    text, other_text = prose(1, 50), prose(2, 50)
    rows = [
        (None, text),
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (3, other_text),
        (4, None),
        (5, None),
    ]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert sorted(
        set(
            to_sorted_tuples(
                find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
            )
        ),
        key=str,
    ) == [
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
        (5, 5, True),
        (None, None, True),
    ]
    assert to_sorted_tuples(drop_near_duplicates(docs_df), "doc_id", "text") == [
        *rows[:3],
        *rows[-2:],
    ]
