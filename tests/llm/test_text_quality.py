import numpy as np
import pytest

from stockroom.llm import queries
from stockroom.llm.text_quality import (
    load_quality_model,
    save_quality_model,
    score_quality,
    train_quality_model,
)
from stockroom.llm.weak_labels import fit_label_model
from tests.llm.support import documents, prose, read_rows
from tests.support import get_data_folder, to_sorted_tuples


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.6, 0.55])
    true_labels = np.where(rng.random((200_000, 1)) < 0.8, 1, -1)
    is_correct = rng.random((200_000, 5)) < np.where(
        true_labels > 0, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((200_000, 5)) < 0.7
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [
        model.good_share,
        *model.right_on_good,
        *model.right_on_bad,
    ] == pytest.approx([0.8, *accuracy_on_good, *accuracy_on_bad], abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean() + 0.02


def test_predictions_match_unseen_labels(spark):
    folder = get_data_folder("sf0.01")
    predictions = dict(
        queries.quality_scores(spark, folder).select("doc_id", "kept").collect()
    )
    preds_on_bad, preds_on_good = (
        [
            predictions[row["doc_id"]]
            for row in read_rows(folder, "labels")
            if row["quality"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(preds_on_good) > 0.97 and np.mean(preds_on_bad) < 0.05


def test_every_document_gets_a_probability(spark, corpus):
    scored_rows = to_sorted_tuples(
        queries.quality_scores(spark, corpus), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scored_rows if 0 <= score <= 1] == sorted(
        row["doc_id"] for row in read_rows(corpus)
    )


def test_scores_unseen_documents_on_full_text(spark):
    # Generate synthetic low-quality text by deliberately corrupting prose.
    def make_corrupted_text(seed, word_count):
        return prose(seed, word_count).replace(" ", "$$$ ")

    model = train_quality_model(
        documents(
            spark,
            [
                (make_corrupted_text if n % 5 == 0 else prose)(n, 100)
                for n in range(200)
            ],
        )
    )
    texts = [
        prose(900, 200_000),
        f"{prose(901, 2000)} {make_corrupted_text(902, 200_000)}",
        make_corrupted_text(903, 4),
        None,
        " ",
    ]
    scored_rows = to_sorted_tuples(
        score_quality(documents(spark, texts), model), "doc_id", "kept", "score"
    )
    assert [is_kept for _, is_kept, _ in scored_rows] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert [score for _, _, score in scored_rows[3:]] == [0, 0]


def test_clean_corpus_has_no_rejected_documents(spark):
    docs_df = documents(spark, [prose(n % 150, 3 + 5 * (n % 150)) for n in range(200)])
    assert (
        score_quality(docs_df, train_quality_model(docs_df)).where("NOT kept").isEmpty()
    )


def test_model_round_trip_preserves_scores(spark, corpus, tmp_path):
    docs_df = queries.read_corpus_table(spark, corpus)
    model_path = str(tmp_path / "model")
    model = train_quality_model(docs_df)
    save_quality_model(spark, model, model_path)
    loaded_model = load_quality_model(spark, model_path)
    assert loaded_model.labellers == model.labellers
    np.testing.assert_equal(vars(loaded_model.label_model), vars(model.label_model))
    assert to_sorted_tuples(score_quality(docs_df, loaded_model)) == to_sorted_tuples(
        score_quality(docs_df, model)
    )
