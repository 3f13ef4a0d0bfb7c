import random

import pytest

from stockroom.llm import queries
from stockroom.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from stockroom.llm.licenses import find_licenses, scan_licenses
from tests.llm.support import (
    make_document_rows,
    assert_agrees_with_sql,
    documents,
    prose,
    write_corpus,
)
from tests.support import get_physical_plan, to_sorted_tuples


def test_base_phrases_match_reference_sql(spark, corpus):
    assert_agrees_with_sql(
        queries.license_labels(spark, corpus), queries.BASE_LICENSE_PHRASES_SQL, corpus
    )


def test_dense_phrases_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    words = [
        "MIT",
        "license",
        "License",
        "apache",
        "general public",
        "lesser",
        "public",
        "mİt",
        "licenseé",
    ]
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", "\n", "-_", ""])
            for _ in range(rng.choice([2, 3, 30, 3000]))
        )
        for _ in range(60)
    ]
    corpus_dir = write_corpus(tmp_path, make_document_rows(texts))
    labelled_df = queries.license_labels(spark, corpus_dir)
    assert_agrees_with_sql(labelled_df, queries.BASE_LICENSE_PHRASES_SQL, corpus_dir)
    assert not any(
        node in get_physical_plan(labelled_df)
        for node in ("Python", "Arrow", "ExistingRDD")
    )


def test_exact_template_outranks_similar_templates(spark):
    cases = [
        *LICENSE_NOTICES.items(),
        *((label, text) for label, texts in LICENSE_NAMES.items() for text in texts),
    ]
    docs_df = documents(
        spark,
        [f"{prose(n, 30)} {text} {prose(n, 5)}" for n, (_, text) in enumerate(cases)],
    )
    best_matches = to_sorted_tuples(
        find_licenses(docs_df).where("is_best"),
        "doc_id",
        "label",
        "start",
        "similarity",
    )
    assert best_matches == [(n, label, 30, 1) for n, (label, _) in enumerate(cases)]


def test_fuzzy_matching_tolerates_edits_that_shift_alignment(spark):
    words = [f"w{n}" for n in range(40)]
    texts = [
        words[:10] + ["x", "y"] + words[10:20] + words[23:30] + ["z"] + words[31:],
        words + words,
        words[:31],
        words[20:] + words[:20],
        ["pad"] * 1010 + words[:12] + ["x"] + words[12:],
    ]
    matches_df = find_licenses(
        documents(spark, map(" ".join, texts)),
        [LicenseTemplate("own", " ".join(words), edit_share=0.2)],
    )
    assert to_sorted_tuples(
        matches_df, "doc_id", "start", "stop", "edits", "similarity"
    ) == [
        (0, 0, 39, 6, 0.85),
        (1, 0, 40, 0, 1),
        (1, 40, 80, 0, 1),
        (4, 1010, 1051, 1, 0.975),
    ]


def test_scan_handles_long_texts_duplicate_rows_and_null_ids(spark):
    rows = [
        {
            "doc_id": None,
            "text": "GNU Lesser General Public License. All rights reserved.",
        },
        {"doc_id": None},
        *[{"doc_id": 1, "text": f"{prose(1, 100_000)} MIT license"}] * 2,
    ]
    columns = ("doc_id", "n_base", "last_word", "base_labels", "labels", "score")
    assert to_sorted_tuples(scan_licenses(documents(spark, rows)), *columns) == [
        (None, 0, None, "", "", 0),
        (None, 1, 2, "gpl", "all-rights-reserved,gpl,lgpl", 1),
        *[(1, 1, 100_000, "mit", "mit", 1)] * 2,
    ]


@pytest.mark.parametrize(
    "templates",
    [[], [LicenseTemplate("blank", "...")], [LicenseTemplate("huge", "w " * 600_000)]],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, ["a"]), templates)
