"""Bin-pack document pieces into sequences and report lower bounds on the sequence count.

Pieces are hash-partitioned into bounded partitions, and each is packed with best-fit decreasing.
Partitions that meet their lower bound are optimal and left unchanged. The rest are paired: each
pair pools the pieces of its underfilled sequences, repacks them and redistributes the result.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from stockroom.llm.bins import best_fit_decreasing, lower_bound
from stockroom.llm.columns import temp_column_name
from stockroom.session import checkpoint_and_measure

# A sequence's id is the key of its first piece. Every row carries its partition's sequence count and lower bound.
_PLACEMENT_SCHEMA = "key long, length long, partition long, sequence_id long, offset long, sequences long, lower_bound long"


@dataclass(frozen=True)
class PackingResult:
    """Packed ``pieces``, plus ``certificates`` with each partition's number of ``sequences`` and ``lower_bound``.

    Pieces that fill an entire sequence belong to no partition. ``sequence_counts`` holds the total
    number of sequences after the initial packing and after each repacking round.
    """

    pieces: DataFrame
    certificates: DataFrame
    sequence_counts: tuple[int, ...]


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 20_000,
    max_rounds: int = 4,
) -> PackingResult:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are contiguous from offset 0. Duplicate rows are separate pieces, and ties in length are
    broken by row order. Rows with a null or zero length get null outputs; a length above ``capacity``
    raises ``ValueError``. Packing uses only keys and lengths, so other columns are shuffled just
    once. Existing output columns are overwritten. Empty input yields empty output.
    """
    key_col = temp_column_name("key")
    pieces, piece_counts = checkpoint_and_measure(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, monotonically_increasing_id()
        ),
        loose=f"count_if(length BETWEEN 1 AND {capacity - 1})",
        full=f"count_if(length = {capacity})",
        too_long=f"count_if(length > {capacity})",
    )
    if piece_counts["too_long"]:
        raise ValueError(
            f"{piece_counts['too_long']} pieces are longer than a sequence of {capacity}"
        )
    num_partitions = max(1, -(-piece_counts["loose"] // pieces_per_partition))
    short_pieces = pieces.where(f"length BETWEEN 1 AND {capacity - 1}").selectExpr(
        f"{key_col} AS key",
        "bigint(length) AS length",
        f"pmod(xxhash64({key_col}), {num_partitions}) AS partition",
    )

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        return _add_packing_stats(_pack_best_fit(pdf, capacity), capacity)

    def repack(pdf: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition_pair(pdf, capacity)

    agg_exprs = {
        "sequences": "count_if(offset = 0)",
        "in_doubt": "count_if(sequences > lower_bound)",
    }
    packed, metrics = checkpoint_and_measure(
        short_pieces.groupBy("partition").applyInPandas(pack, _PLACEMENT_SCHEMA),
        **agg_exprs,
    )
    sequence_counts = [metrics["sequences"]]
    # Each round pairs partitions whose ids differ only in the current bit, so no partition lookup table is needed.
    for bit in range(min(max_rounds, (num_partitions - 1).bit_length())):
        if not metrics["in_doubt"]:
            break
        pairs = packed.where("sequences > lower_bound").groupBy(
            col("partition").bitwiseOR(1 << bit).alias("pair")
        )
        repacked = packed.where("sequences = lower_bound").unionByName(
            pairs.applyInPandas(repack, _PLACEMENT_SCHEMA)
        )
        packed, metrics = checkpoint_and_measure(
            repacked.hint("rebalance", "partition"), **agg_exprs
        )
        sequence_counts.append(metrics["sequences"])

    is_full = col("length") == capacity
    assigned = pieces.join(
        packed.select(col("key").alias(key_col), "sequence_id", "offset"),
        key_col,
        "left",
    ).withColumns(
        {
            "sequence_id": when(is_full, col(key_col)).otherwise(col("sequence_id")),
            "offset": when(is_full, 0).otherwise(col("offset")),
        }
    )
    partition_stats = packed.select("partition", "sequences", "lower_bound").distinct()
    return PackingResult(
        assigned.drop(key_col),
        partition_stats,
        tuple(n + piece_counts["full"] for n in sequence_counts),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated binary ``ids`` and piece ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _pack_best_fit(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pdf = pdf.sort_values("key")
    bins, offsets = best_fit_decreasing(pdf["length"].to_numpy(), capacity)
    sequence_ids = np.empty(len(pdf), np.int64)
    sequence_ids[bins[offsets == 0]] = pdf["key"].to_numpy()[offsets == 0]
    return pdf.assign(sequence_id=sequence_ids[bins], offset=offsets)


def _add_packing_stats(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    bound = lower_bound(pdf["length"].to_numpy(), capacity)
    return pdf.assign(sequences=pdf["sequence_id"].nunique(), lower_bound=bound)


def _repack_partition_pair(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the underfilled sequences of two partitions together.

    Return the input unchanged if it has only one partition or repacking doesn't reduce the sequence count.
    """
    partition_ids = np.unique(pdf["partition"])
    is_underfilled = pdf.groupby("sequence_id")["length"].transform("sum") < capacity
    repacked = _pack_best_fit(pdf[is_underfilled], capacity)
    sequence_indices, sequence_ids = pd.factorize(repacked["sequence_id"])
    if (
        len(partition_ids) < 2
        or len(sequence_ids) >= pdf["sequence_id"][is_underfilled].nunique()
    ):
        return pdf
    redistributed = pd.concat(
        [
            pdf[~is_underfilled],
            repacked.assign(partition=partition_ids[sequence_indices % 2]),
        ]
    )
    return pd.concat(
        _add_packing_stats(group, capacity)
        for _, group in redistributed.groupby("partition")
    )
