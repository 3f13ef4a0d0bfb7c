from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockroom.llm import queries
from stockroom.llm.repetition import RepetitionRules, judge_repetition
from stockroom.llm.suffix_arrays import find_maximal_repeats, build_suffix_array
from tests.llm.support import assert_agrees_with_sql, documents, prose
from tests.support import get_physical_plan, to_sorted_tuples


def all_maximal_repeats(symbols, min_length):
    """Map each maximal repeat to its start positions by enumerating every substring."""
    starts = defaultdict(list)
    for start in range(len(symbols)):
        for stop in range(start + min_length, len(symbols)):
            starts[tuple(symbols[start:stop])].append(start)
    return {
        repeat: positions
        for repeat, positions in starts.items()
        if len({symbols[pos - 1] for pos in positions}) > 1
        and len({symbols[pos + len(repeat)] for pos in positions}) > 1
    }


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(1, 3), max_size=45), st.integers(1, 4))
def test_maximal_repeats_match_brute_force(symbols, min_length):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    expected = all_maximal_repeats(symbols, min_length)
    actual = find_maximal_repeats(np.array(symbols), min_length)
    distinct_repeats = zip(
        actual.starts[actual.is_first], actual.lengths[actual.is_first]
    )
    assert sorted(
        tuple(symbols[pos : pos + length]) for pos, length in distinct_repeats
    ) == sorted(expected)
    covered = {
        pos + offset
        for repeat, positions in expected.items()
        for pos in positions
        for offset in range(len(repeat))
    }
    assert np.flatnonzero(actual.covered(len(symbols), min_length)).tolist() == sorted(
        covered
    )


def test_base_metrics_match_reference_sql(spark, corpus):
    assert_agrees_with_sql(
        queries.repetition_verdicts(spark, corpus),
        queries.BASE_QUALITY_MEASURES_SQL,
        corpus,
    )


def test_computes_repeat_spans_and_covered_fraction(spark):
    texts = ["a b c xxxx a b c d yyyy b c d", "a b c d", "a a a a a", None]
    result_df = judge_repetition(
        documents(spark, texts).coalesce(1), RepetitionRules(min_repeat=3)
    )
    assert to_sorted_tuples(
        result_df,
        "doc_id",
        "n_repeats",
        "longest_repeat",
        "repeat_spans",
        "covered_fraction",
    ) == [
        (0, 2, 3, [(0, 3), (4, 8), (9, 12)], 10 / 18),
        (1, 0, 0, [], 0),
        (2, 2, 4, [(0, 5)], 1),
        (3, 0, 0, [], 0),
    ]


@pytest.mark.parametrize(
    ("repeated", "others", "verdict"),
    [
        (0, 49, (True, False)),
        (0, 50, (False, True)),
        (20, 60, (False, True)),
        (21, 58, (False, False)),
        (26, 48, (True, False)),
        (200, 5000, (False, True)),
        (201, 5000, (False, False)),
    ],
)
def test_thresholds_are_inclusive(spark, repeated, others, verdict):
    passage, filler = (
        [f"{prefix}{n:04d}" for n in range(count)]
        for prefix, count in [("r", repeated), ("o", others)]
    )
    result_df = judge_repetition(
        documents(spark, [" ".join(passage + filler + passage)])
    )
    assert to_sorted_tuples(result_df, "base_failed", "kept") == [verdict]


def test_long_texts_are_fully_scanned_without_shuffle(spark):
    passage = " ".join(map(str, range(300)))
    result_df = judge_repetition(
        documents(spark, [f"{passage} {prose(1, 300_000)} {passage}", "la " * 200_000])
    )
    assert to_sorted_tuples(result_df, "doc_id", "longest_repeat", "kept") == [
        (0, 300, False),
        (1, 199_999, False),
    ]
    assert "Exchange" not in get_physical_plan(result_df)
