"""Tests for the corpus pipeline. The toxic term and low-quality texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from stockroom.llm import (
    licenses,
    mixing,
    packing,
    queries,
    repetition,
    sharding,
    text_quality,
    tokens,
    toxicity,
)
from tests.llm.support import (
    make_document_rows,
    documents,
    prose,
    add_placeholder_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples

# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """
    kept Score size threshold rejected n_words rate target source_size copy shard slot place cell words labels
    text_hash run template hit length piece start ids key partition offset sequence_id component_id member low rows
    row original votes toxic fold draw a.b
""".split() + ["two words"]

OPERATORS = {
    "repetition": repetition.judge_repetition,
    "toxicity": lambda df: toxicity.score_toxicity(
        df,
        toxicity.train_toxicity_model(
            df, df.selectExpr("doc_id", "doc_id % 2 AS toxic")
        ),
    ),
    "quality": lambda df: text_quality.score_quality(
        df, text_quality.train_quality_model(df)
    ),
    "mixing": lambda df: mixing.mix_sources(df, mixing.round_robin_weights(1)),
    "sharding": lambda df: sharding.assign_shards(df, 2),
    "licenses": licenses.scan_licenses,
    "packing": lambda df: packing.pack_pieces(
        tokens.tokenize_pieces(df, 1024, 2), 1024
    ).pieces,
}


@pytest.fixture
def odd_docs(spark):
    duplicate_row = {"doc_id": 7, "text": prose(1, 80), "lang": "en"}
    return documents(
        spark,
        [
            {"doc_id": None},
            {"doc_id": None, "text": prose(2, 20_000)},
            "",
            duplicate_row,
            duplicate_row,
        ],
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a three-source corpus: clean documents (IDs 0-199), then toxic, low-quality and duplicate ones."""
    texts = [prose(n, 80) + " grolnak" * (n >= 200) for n in range(260)]
    texts += ["too short", None, "buy now " * 50, texts[3], texts[4] + " and more"]
    rows = make_document_rows(
        {"text": text, "source": "abc"[n % 3]} for n, text in enumerate(texts)
    )
    labels = [{"doc_id": n, "toxic": int(n >= 200)} for n in range(20, 250)]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows, labels)


def get_document_ids(result_df):
    """Return the sorted document IDs, counting a document that was split into pieces only once."""
    docs_df = (
        result_df.where("piece = 0")
        if ("piece", "int") in result_df.dtypes
        else result_df
    )
    return [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]


def test_each_stage_outputs_expected_documents(spark, planted, tmp_path):
    docs_df = queries.read_corpus_table(spark, planted)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = get_document_ids(docs_df)
    assert ids_by_stage["quality_rules"] == [*range(260), 263, 264]
    assert ids_by_stage["toxicity"] == [*range(200), 263, 264]
    assert ids_by_stage["near_duplicates"] == list(range(200))
    assert Counter(doc_id % 3 for doc_id in ids_by_stage["mixing"]) == pytest.approx(
        {0: 125, 1: 50, 2: 25}, abs=12
    )
    assert (
        get_document_ids(corpus_pipeline.run(spark, planted)) == ids_by_stage["mixing"]
    )


@pytest.mark.parametrize(("name", "has_rows"), [("sample", True), ("empty", False)])
def test_pipeline_runs_end_to_end(spark, corpora, name, has_rows):
    packed_df = corpus_pipeline.run(spark, corpora[name])
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty() != has_rows


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 7, 7]),
        ("toxicity", [None, None, 2, 7, 7]),
        ("near_duplicates", [None, None, 2, 7]),
        ("mixing", [None, None, 2, 7, 7]),
        ("packing", [None, None, 2, 7, 7]),
    ],
)
def test_stages_handle_nulls_duplicate_rows_and_extra_columns(
    spark, planted, odd_docs, name, ids
):
    docs_df = add_placeholder_columns(odd_docs, CONFLICTING_COLUMNS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, planted)
    assert get_document_ids(result_df) == ids
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and set(
            to_sorted_tuples(result_df)
        ) <= set(to_sorted_tuples(docs_df))


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_overwritten_without_affecting_results(
    odd_docs, name
):
    baseline_df = OPERATORS[name](odd_docs)
    with_extras_df = OPERATORS[name](
        add_placeholder_columns(odd_docs, CONFLICTING_COLUMNS)
    )
    assert get_document_ids(baseline_df) == get_document_ids(odd_docs)
    assert to_sorted_tuples(with_extras_df, *baseline_df.columns) == to_sorted_tuples(
        baseline_df
    )
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in baseline_df.columns
    ]
    assert len(with_extras_df.columns) == len(baseline_df.columns) + len(
        passthrough_columns
    )
    assert set(
        to_sorted_tuples(
            with_extras_df, *(f"`{column}`" for column in passthrough_columns)
        )
    ) == {tuple(passthrough_columns)}
