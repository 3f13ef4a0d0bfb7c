"""Text quality classifier trained with weak supervision.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from
their agreement across the whole corpus, and its posteriors are the soft labels for a linear classifier
over hashed features. The classifier can then score any text, even one on which all labelling functions abstain.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockroom.llm.columns import SLICE_BYTES, add_text_metrics
from stockroom.llm.learning import Adam, sigmoid
from stockroom.llm.model_files import read_weights, write_weights
from stockroom.llm.sampling import SampleLimit, bounded_sample
from stockroom.llm.weak_labels import LabelModel, fit_label_model
from stockroom.llm.words import (
    TokenizedTexts,
    chain_hashes,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slices_by_bytes,
    split_words,
    utf8_bytes,
)

# The driver collects one row per distinct vote pattern, and n labelling functions produce up to 3**n patterns.
MAX_LABELLING_FUNCTIONS = 12
FEATURE_BITS = 18

_SYMBOL_MASK = np.isin(
    np.arange(256), [ord(char) for char in string.punctuation if char not in ".,'-"]
)
_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode())) | (
    np.arange(256) >= 128
)
# Character class of each byte, for word shape features: one for letters, one for digits and one per punctuation mark.
_CHAR_CLASSES = np.where(
    _LETTER_MASK,
    256,
    np.where(
        np.isin(np.arange(256), list(string.digits.encode())), 257, np.arange(256)
    ),
)
_STEPS = 600
_BATCH_TEXTS = 128
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class LabellingFunction:
    """Threshold rule on the statistic named ``of``, a key returned by ``compute_text_statistics``.

    Votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad`` threshold.
    Abstains between the two and on texts with fewer than ``min_words`` words.
    """

    of: str
    good: float
    bad: float
    min_words: int = 1

    def votes(self, statistics: dict[str, np.ndarray]) -> np.ndarray:
        """Return 1 (good), -1 (bad) or 0 (abstain) for each text."""
        normalized = (statistics[self.of] - self.good) / (self.bad - self.good)
        return ((normalized <= 0).astype(np.int8) - (normalized >= 1)) * (
            statistics["words"] >= self.min_words
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols_per_char", good=0.03, bad=0.1),
    LabellingFunction("words_with_symbols", good=0.1, bad=0.3),
    LabellingFunction("words_without_letters", good=0.1, bad=0.3),
    LabellingFunction("upper_case_words", good=0.1, bad=0.4, min_words=5),
    LabellingFunction("plain_words", good=0.85, bad=0.65, min_words=5),
    LabellingFunction("stuttered_words", good=0.05, bad=0.25, min_words=10),
    LabellingFunction("repeated_trigrams", good=0.15, bad=0.4, min_words=10),
    LabellingFunction("commonest_word", good=0.12, bad=0.25, min_words=30),
    LabellingFunction("plain_short_words", good=0.12, bad=0.04, min_words=30),
    LabellingFunction("sentence_ends", good=0.03, bad=0.005, min_words=50),
)


@dataclass(frozen=True)
class QualityModel:
    """Labelling functions, their fitted label model, and the classifier weight for each hashed feature."""

    labellers: tuple[LabellingFunction, ...]
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good quality, or 0 for texts with no words."""
        words = split_words(texts)
        weight_sums = np.bincount(
            words.owners, self.weights[_hash_features(words)].sum(axis=0), len(texts)
        )
        return sigmoid(weight_sums / np.maximum(words.counts, 1)) * (words.counts > 0)


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_limit: SampleLimit = SampleLimit(text_bytes=24 << 20),
) -> QualityModel:
    """Fit the label model on the votes for all ``docs``, and the classifier on a sample capped by ``sample_limit``.

    Duplicate rows each contribute votes but are sampled only once. Texts with no words get no votes
    and provide no training signal. A model trained on empty input scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"There must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")

    def compute_votes(texts: pa.Array) -> np.ndarray:
        statistics = compute_text_statistics(split_words(texts))
        return np.column_stack([labeller.votes(statistics) for labeller in labellers])

    votes_df = add_text_metrics(
        docs.select("text"),
        "votes array<tinyint>",
        lambda texts: {"votes": list(compute_votes(texts))},
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(
        votes, np.array([count for _, count in pattern_counts]) * votes.any(axis=1)
    )

    sample = bounded_sample(docs.select("text"), sample_limit)["text"].combine_chunks()
    batches = [
        sample[batch_slice] for batch_slice in slices_by_bytes(sample, SLICE_BYTES)
    ]
    examples = [
        (
            label_model.posterior(compute_votes(texts)),
            *_build_feature_matrix(split_words(texts)),
        )
        for texts in batches
    ]
    weights = (
        _fit_scorer(*map(np.concatenate, zip(*examples)))
        if examples
        else np.zeros(1 << FEATURE_BITS)
    )
    return QualityModel(tuple(labellers), label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full text is good quality, and ``kept``, true if ``score >= threshold``.

    Null or empty text scores 0. Only ``text`` is read, so duplicate rows and nulls in other columns
    pass through. Existing ``score`` and ``kept`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    scored_df = add_text_metrics(
        docs, "score double", lambda texts: {"score": model.scores(texts)}
    )
    return scored_df.withColumn("kept", col("score") >= threshold)


def save_quality_model(
    spark: SparkSession, model: QualityModel, model_dir: str
) -> None:
    """Save a model to a new directory so later jobs can score documents consistently without retraining."""
    labellers_json = json.dumps([asdict(labeller) for labeller in model.labellers])
    write_weights(
        spark,
        model_dir,
        {
            "labellers": labellers_json,
            "weights": model.weights,
            **asdict(model.label_model),
        },
    )


def load_quality_model(spark: SparkSession, model_dir: str) -> QualityModel:
    """Load a model saved by ``save_quality_model``."""
    arrays = read_weights(spark, model_dir)
    labellers = tuple(
        LabellingFunction(**labeller)
        for labeller in json.loads(arrays["labellers"].item())
    )
    label_model = LabelModel(
        float(arrays["good_share"]), arrays["right_on_good"], arrays["right_on_bad"]
    )
    return QualityModel(labellers, label_model, arrays["weights"])


def compute_text_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the per-text statistics used by labelling functions.

    All except ``words`` and ``symbols_per_char`` are fractions of the text's word count.
    """
    data, offsets = utf8_bytes(words.vocabulary)
    symbol_counts, letter_counts = (
        np.diff(lengths_to_offsets(mask[data])[offsets])
        for mask in (_SYMBOL_MASK, _LETTER_MASK)
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        word_lengths > 1
    )
    is_plain = (symbol_counts == 0) & (letter_counts > 0) & ~is_upper
    text_word_keys, frequencies = np.unique(
        words.owners << 32 | words.ids, return_counts=True
    )
    max_frequencies = np.zeros_like(words.counts)
    np.maximum.at(max_frequencies, text_word_keys >> 32, frequencies)
    is_adjacent_repeat, is_trigram_repeat = _flag_repetitions(words)
    counts = {
        "words_with_symbols": words.total((symbol_counts > 0)[words.ids]),
        "words_without_letters": words.total((letter_counts == 0)[words.ids]),
        "upper_case_words": words.total(is_upper[words.ids]),
        "plain_words": words.total(is_plain[words.ids] & ~is_trigram_repeat),
        "plain_short_words": words.total(
            (is_plain & (word_lengths <= 3))[words.ids] & ~is_adjacent_repeat
        ),
        "sentence_ends": words.total(
            (is_plain & (data[offsets[1:] - 1] == ord(".")))[words.ids]
            & ~is_adjacent_repeat
        ),
        "stuttered_words": words.total(is_adjacent_repeat),
        "repeated_trigrams": words.total(is_trigram_repeat),
        "commonest_word": max_frequencies,
    }
    return {
        "words": words.counts,
        "symbols_per_char": words.total(symbol_counts[words.ids])
        / np.maximum(words.total(word_lengths[words.ids]), 1),
        **{name: count / np.maximum(words.counts, 1) for name, count in counts.items()},
    }


def _flag_repetitions(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: words equal to the previous word, and words that end a trigram repeated within their text."""
    text_word_keys = (words.owners << 32 | words.ids).astype(np.uint64)
    trigram_hashes = chain_hashes(
        chain_hashes(text_word_keys[:-2], text_word_keys[1:-1]), text_word_keys[2:]
    )
    order = np.argsort(trigram_hashes)
    duplicate_idx = np.flatnonzero(~run_start_mask(trigram_hashes[order]))
    is_trigram_repeat = np.zeros(len(text_word_keys), bool)
    is_trigram_repeat[2:][order[duplicate_idx]] = is_trigram_repeat[2:][
        order[duplicate_idx - 1]
    ] = True
    return ~run_start_mask(text_word_keys), is_trigram_repeat


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return a (4, num_words) array of hash buckets: word, word shape, last character class and repetition flags."""

    def hash_to_bucket(namespace: int, values: np.ndarray) -> np.ndarray:
        hashes = chain_hashes(chain_hashes(values.astype(np.uint64), namespace), 0)
        return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)

    data, offsets = utf8_bytes(words.vocabulary)
    first_class = _CHAR_CLASSES[data[offsets[:-1]]]
    last_class = _CHAR_CLASSES[data[offsets[1:] - 1]]
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    shapes = np.minimum(np.diff(offsets), 16) << 10 | first_class << 1 | is_upper
    vocab_buckets = [
        hash_to_bucket(namespace, values)
        for namespace, values in enumerate(
            (hash_strings(words.vocabulary), shapes, last_class), 1
        )
    ]
    is_adjacent_repeat, is_trigram_repeat = _flag_repetitions(words)
    return np.stack(
        [
            *(buckets[words.ids] for buckets in vocab_buckets),
            hash_to_bucket(4, np.arange(4))[2 * is_adjacent_repeat + is_trigram_repeat],
        ]
    )


def _build_feature_matrix(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix with one row per text, as (row lengths, buckets, counts normalized by word count)."""
    text_bucket_keys, counts = np.unique(
        words.owners << FEATURE_BITS | _hash_features(words), return_counts=True
    )
    text_idx, buckets = np.divmod(text_bucket_keys, 1 << FEATURE_BITS)
    values = (counts / words.counts[text_idx]).astype(np.float32)
    return (
        np.bincount(text_idx, minlength=len(words.counts)),
        buckets.astype(np.int32),
        values,
    )


def _fit_scorer(
    labels: np.ndarray, row_lengths: np.ndarray, buckets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels. Every word has one of the four repetition features, which act as the bias."""
    rng = np.random.default_rng(0)
    row_offsets = lengths_to_offsets(row_lengths)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    optimizer = Adam([weights])
    for step in range(_STEPS):
        batch = rng.integers(len(labels), size=_BATCH_TEXTS)
        entries = concat_ranges(row_offsets[batch], row_lengths[batch])
        rows = np.repeat(np.arange(len(batch)), row_lengths[batch])
        logits = np.bincount(
            rows, weights[buckets[entries]] * values[entries], len(batch)
        )
        errors = (sigmoid(logits) - labels[batch]) / len(batch)
        gradient = np.bincount(
            buckets[entries], errors[rows] * values[entries], len(weights)
        ).astype(np.float32)
        optimizer.step(
            [gradient + _WEIGHT_DECAY * weights], _LEARNING_RATE * (1 - step / _STEPS)
        )
    return weights
