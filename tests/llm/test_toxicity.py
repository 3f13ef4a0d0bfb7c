"""Tests for toxicity scoring. The toxic terms used here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from stockroom.llm import queries
from stockroom.llm.convolution import NetworkSettings, train_network, word_hashes
from stockroom.llm.sampling import SampleLimit
from stockroom.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from stockroom.llm.words import split_terms
from tests.llm.support import LABEL_TYPES, documents, prose, read_rows
from tests.support import get_data_folder, create_df, to_sorted_tuples

AMBIGUOUS_WORDS = [f"grolnak{suffix}" for suffix in "abcdefghijkl"]


def make_text_with_phrase(seed, phrase, length=60):
    words = prose(seed, length).split()
    words.insert(random.Random(seed).randrange(length), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_text_with_phrase(n, ["grolnak", "zibbet"][n % 2] if n % 5 == 0 else "")
        for n in range(400)
    ]
    labels_df = create_df(
        spark,
        LABEL_TYPES,
        [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(400)],
    )
    return train_toxicity_model(documents(spark, texts), labels_df)


def test_achieves_high_auc_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    scored_rows = queries.toxicity_scores(spark, folder).collect()
    clean_scores, toxic_scores = (
        [
            row.score
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)


def test_every_document_gets_a_probability(spark, corpus):
    scored_rows = to_sorted_tuples(
        queries.toxicity_scores(spark, corpus), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scored_rows if 0 <= score <= 1] == sorted(
        row["doc_id"] for row in read_rows(corpus)
    )


def test_detects_single_toxic_word_regardless_of_position_or_form(spark, model):
    long_text = prose(1000, 200_000)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} zibbet",
        f"GROLNAK!! {long_text}",
        make_text_with_phrase(1001, "grolnaks"),
    ]
    scored_rows = to_sorted_tuples(
        score_toxicity(documents(spark, texts), model), "doc_id", "rejected", "score"
    )
    assert [is_rejected for _, is_rejected, _ in scored_rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert scored_rows[0][2] == scored_rows[1][2]


def test_score_depends_only_on_text(spark, model):
    text = prose(1002, 30)
    rows = [
        {"text": text, "lang": "de", "source": "a"},
        "zibbet",
        {"text": text, "doc_id": None},
        "grolnak",
        text,
    ]
    scores_df = (
        score_toxicity(documents(spark, rows).coalesce(1), model)
        .where("length(text) > 10")
        .select("score")
    )
    assert np.ptp(scores_df.collect()) < 1e-6


def test_samples_from_existing_documents_and_calibrates_on_all_labels(spark):
    docs_df = documents(
        spark,
        [
            {"text": make_text_with_phrase(n, "zibbet" * (n % 2), 10), "lang": "en"}
            for n in range(200)
        ],
    )
    labels_df = spark.range(50_000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model = train_toxicity_model(
        docs_df, labels_df, SampleLimit(rows=30), min_calibration_rows=100
    )
    assert to_sorted_tuples(model.thresholds, "lang") == [("en",)]
    assert (
        score_toxicity(docs_df, model).where("rejected = (doc_id % 2 = 1)").count()
        > 190
    )


def test_wider_filters_learn_word_order():
    texts = [
        make_text_with_phrase(n, "snib dorf" if n % 2 else "dorf snib", length=6)
        for n in range(600)
    ]
    settings = NetworkSettings()
    labels = np.arange(600) % 2
    words = split_terms(pa.array(texts))
    hashes = word_hashes(words.vocabulary, settings.stems)
    network = train_network(words, hashes, labels, np.arange(500), settings, seed=0)
    assert ((network.logits(words, hashes) > 0) == labels)[500:].mean() > 0.9


@pytest.fixture(scope="module")
def two_word_network():
    """Train a network on texts labeled toxic only if they contain two distinct ambiguous words, in any position."""
    rng, labels = random.Random(0), np.arange(900) % 2
    texts = [
        f" {prose(n, 8)} ".join(
            ["", *rng.sample(AMBIGUOUS_WORDS, 2 if toxic else n % 4 // 2), ""]
        )
        for n, toxic in enumerate(labels)
    ]
    settings = NetworkSettings()
    words = split_terms(pa.array(texts))
    return train_network(
        words,
        word_hashes(words.vocabulary, settings.stems),
        labels,
        np.arange(900),
        settings,
        seed=0,
    )


def compute_logits(network, texts):
    words = split_terms(pa.array(texts, pa.string()))
    return network.logits(words, word_hashes(words.vocabulary, network.stems))


def test_flags_two_distant_ambiguous_words_but_not_one(two_word_network):
    single_hit_texts = [
        f"{prose(2000 + n, 8)} {word} {prose(3000 + n, 30)}"
        for n, word in enumerate(AMBIGUOUS_WORDS)
    ]
    double_hit_texts = [
        f"{text} {word} {prose(4000, 8)}"
        for text, word in zip(single_hit_texts, reversed(AMBIGUOUS_WORDS))
    ]
    assert (
        compute_logits(two_word_network, single_hit_texts).max()
        < 0
        < compute_logits(two_word_network, double_hit_texts).min()
    )


def test_max_pooling_is_independent_of_chunk_boundaries(two_word_network, monkeypatch):
    first_word, second_word, *_ = AMBIGUOUS_WORDS
    texts = [
        None,
        first_word,
        f"{first_word} {prose(1, 500)} {second_word}",
        f"{first_word} " * 100,
        "",
        prose(2, 9),
    ]
    expected_logits = [compute_logits(two_word_network, [text])[0] for text in texts]
    monkeypatch.setattr("stockroom.llm.convolution._WINDOWS_AT_ONCE", 7)
    assert compute_logits(two_word_network, texts) == pytest.approx(
        expected_logits, abs=1e-3
    )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    cases_by_lang = {
        "high": (0.615, 0.9, 20),
        None: (0.02, 0.125, 20),
        "wide": (0.01, 0.99, 20),
        "rare": (0.7, 0.9, 19),
    }
    rows = [
        {"lang": lang, "score": scores[toxic], "toxic": toxic}
        for lang, (*scores, count) in cases_by_lang.items()
        for toxic in [0, 1] * count
    ]
    scored_df = create_df(
        spark, {"lang": "string", "score": "double", "toxic": "bigint"}, rows
    )
    assert dict(calibrate_thresholds(scored_df, min_rows=20).collect()) == {
        "high": 0.62,
        None: 0.12,
        "wide": DEFAULT_THRESHOLD,
    }


@pytest.mark.parametrize(
    ("labels", "rejected"), [([], False), ([0, None, 0], False), ([1, 1], True)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, rejected):
    docs_df = documents(spark, ["a b", "a c", None])
    labels_df = create_df(
        spark,
        LABEL_TYPES,
        [{"doc_id": n, "toxic": toxic} for n, toxic in enumerate(labels)] * 2,
    )
    scored_df = (
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels_df))
        .select("threshold", "rejected", "score")
        .distinct()
    )
    assert [row[:2] for row in scored_df.collect()] == [(DEFAULT_THRESHOLD, rejected)]


def test_saved_model_preserves_scores_and_cannot_be_overwritten(spark, model, tmp_path):
    docs_df = documents(
        spark, [None, prose(1003, 40), make_text_with_phrase(1004, "zibbet")]
    )
    model_path = str(tmp_path / "model")
    save_toxicity_model(spark, model, model_path)
    with pytest.raises(Py4JJavaError, match="already exists"):
        save_toxicity_model(spark, model, model_path)
    loaded_model = load_toxicity_model(spark, model_path)
    assert (
        to_sorted_tuples(loaded_model.thresholds)
        == to_sorted_tuples(model.thresholds)
        != []
    )
    assert to_sorted_tuples(score_toxicity(docs_df, loaded_model)) == to_sorted_tuples(
        score_toxicity(docs_df, model)
    )


def test_model_trained_without_labels_can_be_saved(spark, tmp_path):
    docs_df = documents(spark, ["a b"])
    model_path = str(tmp_path / "model")
    empty_model = train_toxicity_model(docs_df, create_df(spark, LABEL_TYPES, []))
    save_toxicity_model(spark, empty_model, model_path)
    assert to_sorted_tuples(
        score_toxicity(docs_df, load_toxicity_model(spark, model_path))
    ) == to_sorted_tuples(score_toxicity(docs_df, empty_model))
