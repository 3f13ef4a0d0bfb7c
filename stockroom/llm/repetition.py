"""Quality rules that reject short or repetitive texts.

A suffix array over each text's words finds its maximal repeats, of any length and at any
distance. The rules limit the fraction of text covered by repeats and the length of the longest repeat.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, expr, lit, regexp_count, size, split

from stockroom.llm.columns import add_text_metrics, text_or_empty
from stockroom.llm.suffix_arrays import find_maximal_repeats
from stockroom.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_repeat_words long, n_repeats long, longest_repeat long,
    covered_fraction double, repeat_spans array<struct<start: long, stop: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. Lengths are in words.

    Base rules: a text needs at least ``min_words`` words, with at most ``max_window_percent`` of them
    in repeated n-grams of length ``window``. In addition, maximal repeats of at least ``min_repeat``
    words may cover at most ``max_covered_fraction`` of the characters in words, and none may be longer
    than ``max_repeat``.
    """

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_repeat: int = 5
    max_covered_fraction: float = 0.4
    max_repeat: int = 200


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document, in one pass without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Added columns:

    - ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the
      non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words in repeated n-grams;
    - ``n_repeats``, the distinct maximal repeats; ``longest_repeat``; ``repeat_spans``, their union
      as zero-based word ranges with exclusive ``stop``; and its ``covered_fraction``. First
      occurrences count, and occurrences may overlap;
    - ``base_failed`` and ``kept``. A text exactly at a threshold passes.

    A null or empty text has 0 for every metric and fails the minimum word count. Only ``text`` is read,
    without truncation, so nulls in other columns and duplicate rows pass through. Existing columns with
    the names above are overwritten. Empty input produces empty output.
    """
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    base_failed = expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_window_percent} * n_words"
    )
    in_limits = expr(
        f"covered_fraction <= {rules.max_covered_fraction} AND longest_repeat <= {rules.max_repeat}"
    )
    return add_text_metrics(
        docs, _METRICS_SCHEMA, partial(_compute_repetition_metrics, rules)
    ).withColumns(
        {
            "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).cast(
                "long"
            ),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & in_limits,
        }
    )


def _compute_repetition_metrics(rules: RepetitionRules, texts: pa.Array) -> dict:
    """Compute metrics with one shared suffix array. Per-text alphabets and sentinels prevent cross-text repeats."""
    words = split_words(texts)
    text_ids = np.arange(len(texts))
    word_text_ids = words.owners
    alphabet_size = len(words.vocabulary) + 1
    text_starts = words.offsets[:-1] + text_ids
    word_positions = np.arange(len(word_text_ids)) + word_text_ids
    symbols = np.repeat(text_ids * alphabet_size, words.counts + 1)
    symbols[word_positions] += words.ids + 1

    repeats = find_maximal_repeats(symbols, min(rules.window, rules.min_repeat))
    covered = repeats.covered(len(symbols), rules.min_repeat)
    is_counted = repeats.is_first & (repeats.lengths >= rules.min_repeat)
    repeat_text_ids = symbols[repeats.starts[is_counted]] // alphabet_size
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_lengths, repeat_text_ids, repeats.lengths[is_counted])

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    word_chars = words.total(word_lengths)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_repeat_words": words.total(
            repeats.covered(len(symbols), rules.window)[word_positions]
        ),
        "n_repeats": np.bincount(repeat_text_ids, minlength=len(texts)),
        "longest_repeat": max_lengths,
        "covered_fraction": words.total(word_lengths * covered[word_positions])
        / np.maximum(word_chars, 1),
        "repeat_spans": _find_covered_spans(covered, text_starts),
    }


def _find_covered_spans(covered: np.ndarray, text_starts: np.ndarray) -> pa.Array:
    """Return the contiguous spans of covered positions, as one list per text."""
    starts, stops = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    text_offsets = text_starts[np.searchsorted(text_starts, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, stops - text_offsets], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.append(np.searchsorted(starts, text_starts), len(starts)), spans
    )
