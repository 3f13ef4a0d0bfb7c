"""Mix sources to target weights by upsampling and downsampling documents, using only Spark SQL."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    get,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from stockroom.llm.columns import hash_to_uniform, word_count
from stockroom.operators.frames import (
    broadcast_if_small,
    derive,
    lookup_join,
    summarize,
)
from stockroom.operators.ordering import number_rows
from stockroom.session import checkpoint_and_measure

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float], default: float = 0) -> Weights:
    """Return a transform that assigns weights by source name, using ``default`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> Weights:
    """Return a transform that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            derive(sources, unnamed="source IS NULL"), ["unnamed", "source"], "turn"
        )
        weight_index = ((col("turn") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 3,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample ``docs`` to ``share`` times their total size, returning one row per document copy.

    Each document appears ``floor(rate)`` times, plus once more with probability equal to the fractional
    part of its source's ``rate``. Sampling hashes ``seed`` and ``doc_id`` (or the text if the id is
    null), so it is deterministic and treats duplicate rows identically. Adds the ``source_rates``
    columns, the document ``size`` (word count by default; null becomes 0) and a zero-based ``copy``
    index. With ``keep_unused``, each unsampled document is kept as one row with a null ``copy``.

    A null ``source`` is treated as a separate source. Documents are never split or truncated.
    Existing output columns are overwritten. Empty input yields empty output. Sizes are aggregated before
    the shuffle, and documents are shuffled only if there are too many sources to broadcast.
    """
    docs_with_size = docs.withColumn(
        "size", word_count() if size is None else coalesce(size.cast("long"), lit(0))
    )
    rates = source_rates(
        summarize(docs_with_size, ["source"], source_size="sum(size)"),
        weights,
        share,
        max_repeats,
    )
    docs_with_rate = lookup_join(
        docs_with_size.drop("source_size", "target", "rate"), rates, ["source"]
    )
    random_value = hash_to_uniform(
        lit(seed), "doc_id", when(isnull("doc_id"), col("text"))
    )
    num_copies = floor("rate") + (random_value < col("rate") % 1).cast("int")
    copy_indices = when(num_copies > 0, sequence(lit(0), num_copies.cast("int") - 1))
    return docs_with_rate.withColumn(
        "copy", explode_outer(copy_indices) if keep_unused else explode(copy_indices)
    )


def source_rates(
    sources: DataFrame, weights: Weights, share: float, max_repeats: float
) -> DataFrame:
    """Compute the ``target`` size and sampling ``rate`` for each ``source`` and ``source_size``.

    Targets are proportional to the weights but capped at ``max_repeats`` times the source size. Any
    excess is redistributed by weight until no source exceeds its cap. A source of size 0 has rate 0.
    If every weighted source reaches its cap, the mix is smaller than requested.
    """
    sources, metrics = checkpoint_and_measure(
        derive(weights(sources), most=f"{float(max_repeats)}D * source_size"),
        sources="count(*)",
        size="coalesce(sum(source_size), 0)",
        negative="count_if(weight < 0)",
    )
    if metrics["negative"] or share < 0 or max_repeats <= 0:
        raise ValueError(
            "Weights and share must not be negative, and max_repeats must be positive"
        )
    target = least(
        "most", col("weight") * _size_per_weight(sources, share * metrics["size"])
    )
    rate = least(coalesce(try_divide(target, "source_size"), lit(0)), lit(max_repeats))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return broadcast_if_small(rates, metrics["sources"])


def _size_per_weight(sources: DataFrame, total_size: float) -> float:
    """Compute the target size per unit weight for uncapped sources by water-filling. It grows as sources hit their caps."""
    unit_size = 0.0
    while True:
        is_capped = col("most") <= col("weight") * unit_size
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("most"))), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_unit_size = (
            (total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else unit_size
        )
        if next_unit_size <= unit_size:
            return unit_size
        unit_size = next_unit_size
