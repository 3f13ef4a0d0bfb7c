"""Toxicity scoring with convolutional networks and per-language rejection thresholds.

Labelled texts are split into folds, and one network is trained with each fold held out. Documents
are scored by the ensemble of all networks. Thresholds are calibrated on out-of-fold predictions:
every labelled row is scored only by the network that held out its fold.
"""

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stockroom.llm.columns import SLICE_BYTES, add_text_metrics, text_or_empty
from stockroom.llm.convolution import (
    Network,
    NetworkSettings,
    train_network,
    word_hashes,
)
from stockroom.llm.learning import sigmoid
from stockroom.llm.model_files import read_weights, write_weights
from stockroom.llm.sampling import SampleLimit, bounded_sample
from stockroom.llm.sieve import split_by_bloom_filter
from stockroom.llm.words import concat_tokenized_texts, slices_by_bytes, split_terms
from stockroom.operators.frames import (
    broadcast_if_small,
    top_n_per_group,
    lookup_join,
    summarize,
)
from stockroom.session import checkpoint, checkpoint_and_measure

DEFAULT_THRESHOLD = 0.3
FOLDS = 3
# Candidate thresholds are multiples of 1 / _STEPS.
_STEPS = 100


@dataclass(frozen=True)
class Scorer:
    """Ensemble of one network per fold, with the prior log-odds of toxicity across all labelled documents."""

    networks: tuple[Network, ...]
    prior: float

    def scores(self, texts: pa.Array, folds: pa.Array | None = None) -> np.ndarray:
        """Return each text's toxicity probability from the ensemble, or out-of-fold if ``folds`` is given."""
        words = split_terms(texts)
        hashes = word_hashes(words.vocabulary, self.networks[0].stems)
        logits = np.stack([network.logits(words, hashes) for network in self.networks])
        text_logits = (
            logits.mean(axis=0)
            if folds is None
            else logits[folds.to_numpy(), np.arange(len(texts))]
        )
        return sigmoid(text_logits + self.prior)


@dataclass(frozen=True)
class ToxicityModel:
    """A scorer and the calibrated ``threshold`` for each ``lang`` with enough labels."""

    scorer: Scorer
    thresholds: DataFrame


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class_limit: SampleLimit = SampleLimit(rows=10_000, text_bytes=16 << 20),
    settings: NetworkSettings = NetworkSettings(),
    min_calibration_rows: int = 20,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    The networks train on text only, using a sample of each class capped by ``per_class_limit``. Null labels
    and null ids are ignored, and a document with conflicting labels counts as toxic. If either class has no
    examples, every text is scored with the smoothed fraction of toxic labels (about 1% if there are
    no labels at all). Only the sampled texts are shuffled or stored, regardless of the number of labels.
    """
    doc_labels = summarize(
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)"),
        ["doc_id"],
        toxic="int(max(toxic))",
    )
    doc_labels, class_counts = checkpoint_and_measure(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        toxic_docs="count_if(toxic = 1)",
        clean_docs="count_if(toxic = 0)",
    )
    docs = docs.select(
        "doc_id",
        "text",
        "lang",
        pmod(F.hash(text_or_empty()), lit(FOLDS)).alias("fold"),
    )
    networks = _train_networks(
        _sample_training_data(docs, doc_labels, per_class_limit), settings
    )
    scorer = Scorer(
        networks,
        math.log(
            (class_counts["toxic_docs"] + 0.01) / (class_counts["clean_docs"] + 1)
        ),
    )

    candidates = split_by_bloom_filter(
        docs, doc_labels.select("doc_id"), sum(class_counts.values())
    ).candidates
    scored_df = _with_scores(candidates, scorer, "fold").select(
        "doc_id", "lang", "score"
    )
    return ToxicityModel(
        scorer,
        calibrate_thresholds(
            lookup_join(scored_df, doc_labels, ["doc_id"], "inner"),
            min_calibration_rows,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, based only on the full text), the per-language ``threshold``, and ``rejected``.

    A document is rejected if ``score >= threshold``. Null or empty text scores the same as text with only
    out-of-vocabulary words. A null ``lang`` is treated as a separate language, and languages without a
    calibrated threshold use ``DEFAULT_THRESHOLD``. Duplicate rows and rows with null ids are scored normally.
    Existing columns with these three names are overwritten. Empty input returns an empty DataFrame.
    """
    # Score after the join. Otherwise, any filter on the result would make Spark score again below the join.
    scored_df = _with_scores(
        lookup_join(docs.drop("threshold"), model.thresholds, ["lang"]), model.scorer
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return scored_df.withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, model_dir: str
) -> None:
    """Save a model to a new directory so later jobs can score documents consistently without retraining."""
    arrays = {
        f"{name}_{fold}": value
        for fold, network in enumerate(model.scorer.networks)
        for name, value in vars(network).items()
    }
    write_weights(spark, model_dir, {"prior": model.scorer.prior, **arrays})
    model.thresholds.write.parquet(f"{model_dir}/thresholds")


def load_toxicity_model(spark: SparkSession, model_dir: str) -> ToxicityModel:
    """Load a model saved by ``save_toxicity_model``."""
    arrays = read_weights(spark, model_dir)
    thresholds = spark.read.parquet(f"{model_dir}/thresholds")

    def load_network(fold: int) -> Network:
        params = {
            field.name: arrays[f"{field.name}_{fold}"] for field in fields(Network)
        }
        return Network(**params | {"stems": tuple(params["stems"].tolist())})

    scorer = Scorer(tuple(map(load_network, range(FOLDS))), float(arrays["prior"]))
    return ToxicityModel(scorer, broadcast_if_small(thresholds, thresholds.count()))


def calibrate_thresholds(scored_df: DataFrame, min_rows: int) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang`` with at least ``min_rows`` rows per class.

    Ties go to the threshold closest to the default. Rows are aggregated into a score histogram
    before the shuffle, so skew is not a problem even if all rows have the same language.
    """
    histogram_df = summarize(
        scored_df,
        ["lang", f"least(int(score * {_STEPS}), {_STEPS - 1}) AS step"],
        toxic="count_if(toxic = 1)",
        clean="count_if(toxic = 0)",
    )
    threshold_grid_df = histogram_df.withColumn(
        "cut", explode(sequence(lit(1), lit(_STEPS - 1)))
    )
    f1_df = summarize(
        threshold_grid_df,
        ["lang", "cut"],
        fewest="least(sum(toxic), sum(clean))",
        f1="try_divide(2 * sum(toxic * int(step >= cut)), sum(toxic + (toxic + clean) * int(step >= cut)))",
    ).withColumn("threshold", col("cut") / _STEPS)
    order_by = [desc("f1"), F.abs(col("threshold") - DEFAULT_THRESHOLD), "cut"]
    best_df = top_n_per_group(f1_df.where(f"fewest >= {min_rows}"), ["lang"], order_by)
    thresholds, metrics = checkpoint_and_measure(
        best_df.select("lang", "threshold"), rows="count(*)"
    )
    return broadcast_if_small(thresholds, metrics["rows"])


def _sample_training_data(
    docs: DataFrame, doc_labels: DataFrame, per_class_limit: SampleLimit
) -> pa.Table:
    """Sample up to ``per_class_limit.rows`` ids per class, then fetch their texts with a broadcast join."""
    class_filters = [col("toxic") == label for label in (0, 1)]
    clean_df, toxic_df = (
        doc_labels.where(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(per_class_limit.rows)
        for condition in class_filters
    )
    sampled_df = checkpoint(
        docs.join(broadcast(clean_df.union(toxic_df)), "doc_id").select(
            "text", "toxic", "fold"
        )
    )
    return pa.concat_tables(
        [
            bounded_sample(sampled_df.where(condition), per_class_limit)
            for condition in class_filters
        ]
    )


def _train_networks(sample: pa.Table, settings: NetworkSettings) -> tuple[Network, ...]:
    chunks = sample["text"].chunks
    words = concat_tokenized_texts(
        split_terms(texts[batch_slice])
        for texts in chunks
        for batch_slice in slices_by_bytes(texts, SLICE_BYTES)
    )
    pa.default_memory_pool().release_unused()
    hashes = word_hashes(words.vocabulary, settings.stems)
    labels = sample["toxic"]
    folds = sample["fold"].to_numpy()
    return tuple(
        train_network(
            words,
            hashes,
            labels.to_numpy(),
            np.flatnonzero(folds != fold),
            settings,
            seed=fold,
        )
        for fold in range(FOLDS)
    )


def _with_scores(docs: DataFrame, scorer: Scorer, *extra_cols: str) -> DataFrame:
    """Add a ``score`` column.

    Spark broadcasts the scorer with the closure. ``max_embeddings`` caps its size at 2 MB per network.
    """
    return add_text_metrics(
        docs,
        "score double",
        lambda *arrays: {"score": scorer.scores(*arrays)},
        *extra_cols,
    )
