"""Range-partition a table into shards of nearly equal byte size using histogram sort. Uses only Spark SQL.

See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each pass counts
the exact bytes and rows between candidate split points (the paper's *probes*), and adds more where a
shard boundary is still too far from its target. The passes read only keys and sizes; the full rows
are shuffled once, at the end.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from stockroom.llm.columns import numeric_array_literal, temp_column_name, text_or_empty
from stockroom.operators.frames import summarize
from stockroom.session import checkpoint_and_measure

# Rows are sorted by *position*: key * _POSITIONS_PER_KEY + a hash of the id. This salt lets hot keys be split.
_POSITIONS_PER_KEY = 10**18
_POSITION_TYPE = "decimal(38, 0)"
_SPLIT_POINTS_PER_BIN = 32
_BINS_PER_TASK = 4


@dataclass(frozen=True)
class HistogramBin:
    """Min and max position, row count and total bytes of the rows between two adjacent split points."""

    low: int
    high: int
    rows: int
    bytes: int


@dataclass(frozen=True)
class _TaskRange:
    """Adjacent bins of one shard assigned to one task, with their min position and the slot of their first row."""

    low: int
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    cell_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each row's ``size`` (UTF-8 bytes of its text, 0 for null, plus 1), ``shard`` and ``slot``.

    Shards are consecutive ranges of ``key``, a bigint that defaults to a hash of the text, with null
    treated as 0. ``slot`` is the zero-based row number within a shard, ordered by key and then by a hash of
    ``doc_id``. Each boundary is within ``tolerance`` times the shard size of its target, or within half
    the largest document. Rows with the same key are split only when needed to meet that bound, and rows with
    the same key and id (including null) never are. Very few rows or one huge text can leave some shards
    empty. Empty input produces empty output. Existing columns with the three names above are overwritten.

    No task sorts an entire large shard: each receives one range of at most about ``cell_bytes``, whose
    first slot is derived from the histogram. The result is sorted by shard and slot across its partitions.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    key = (
        xxhash64(text_or_empty()) if key is None else coalesce(key.cast("long"), lit(0))
    )
    position_col = temp_column_name("place")
    range_col = temp_column_name("run")
    salt = pmod(xxhash64("doc_id"), lit(_POSITIONS_PER_KEY))
    with_position = docs.withColumns(
        {
            position_col: (key.cast("decimal(19, 0)") * _POSITIONS_PER_KEY + salt).cast(
                _POSITION_TYPE
            ),
            "size": octet_length(text_or_empty()).cast("long") + 1,
        }
    )
    bins = build_histogram(
        with_position.select(col(position_col).alias("place"), "size"),
        shards,
        tolerance,
        cell_bytes,
    )
    ranges = _runs(
        bins,
        shards,
        min(
            cell_bytes,
            sum(bin_.bytes for bin_ in bins) // _get_shuffle_partitions(docs),
        ),
    )

    with_range = with_position.withColumn(
        range_col, _search_boundaries([r.low for r in ranges], col(position_col))
    )
    shuffled = with_range.repartitionById(max(len(ranges), 1), range_col)
    shard = get(numeric_array_literal((r.shard for r in ranges), "int"), range_col)
    first_slot = get(
        numeric_array_literal((r.first_slot for r in ranges), "long"), range_col
    )
    row_offset = (
        row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    return shuffled.withColumns({"shard": shard, "slot": first_slot + row_offset}).drop(
        position_col, range_col
    )


def write_shards(sharded: DataFrame, output_path: str) -> DataFrame:
    """Write the result of ``assign_shards`` as Parquet to a new directory, without another shuffle.

    Each shard gets a partition directory ``shard=N``, whose files contain its rows in slot order when
    read by part number. Returns the ``rows``, ``bytes`` and ``files`` of each ``shard``, read back from
    the output. Empty shards have no directory or summary row.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
    written = sharded.sparkSession.read.schema("size long, shard int").parquet(
        output_path
    )
    file_count_expr = "count(DISTINCT _metadata.file_path)"
    return summarize(
        written, ["shard"], rows="count(*)", bytes="sum(size)", files=file_count_expr
    )


def build_histogram(
    sizes: DataFrame, shards: int, tolerance: float, cell_bytes: int
) -> list[HistogramBin]:
    """Build a histogram of ``size`` by ``place``, refining it to meet the boundary tolerance and bin size limit."""
    sizes, metrics = checkpoint_and_measure(
        sizes,
        low="min(place)",
        high="max(place)",
        rows="count(*)",
        bytes="sum(size)",
        largest="max(size)",
    )
    if not metrics["rows"]:
        return []
    bins = [
        HistogramBin(
            int(metrics["low"]), int(metrics["high"]), metrics["rows"], metrics["bytes"]
        )
    ]
    max_bin_bytes = max(
        min(
            cell_bytes,
            metrics["bytes"] // (_get_shuffle_partitions(sizes) * _BINS_PER_TASK),
        ),
        2 * metrics["largest"],
    )
    max_error = tolerance * metrics["bytes"] / shards
    while True:
        to_split = {bin_ for bin_ in bins if bin_.bytes > max_bin_bytes}
        for bin_, _, error in _find_shard_boundaries(bins, shards):
            has_one_key = (
                bin_.low // _POSITIONS_PER_KEY == bin_.high // _POSITIONS_PER_KEY
            )
            if error > max(max_error, metrics["largest"] / 2 if has_one_key else 0):
                to_split.add(bin_)
        split_points = {
            point
            for bin_ in to_split
            for point in _get_split_points(bin_, 2 * bin_.bytes // max_bin_bytes)
        }
        if not split_points:
            return bins
        bins = _aggregate_bins(
            sizes, sorted(split_points | {bin_.low for bin_ in bins})
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _runs(
    bins: Sequence[HistogramBin], shards: int, max_range_bytes: int
) -> list[_TaskRange]:
    """Group bins into task ranges, starting a new one at each shard or when ``max_range_bytes`` would be exceeded."""
    boundaries = [nearest for _, nearest, _ in _find_shard_boundaries(bins, shards)]
    ranges = []
    next_slots = [0] * shards
    range_bytes = 0
    for bin_index, bin_ in enumerate(bins):
        shard = bisect_right(boundaries, bin_index)
        if not next_slots[shard] or range_bytes + bin_.bytes > max_range_bytes:
            ranges.append(_TaskRange(bin_.low, shard, next_slots[shard]))
            range_bytes = 0
        next_slots[shard] += bin_.rows
        range_bytes += bin_.bytes
    return ranges


def _find_shard_boundaries(
    bins: Sequence[HistogramBin], shards: int
) -> list[tuple[HistogramBin, int, float]]:
    """For each target shard boundary, return its containing bin, nearest bin edge index and error in bytes."""
    cumulative_bytes = list(accumulate((bin_.bytes for bin_ in bins), initial=0))
    boundaries = []
    for shard in range(1, shards if bins else 0):
        target = cumulative_bytes[-1] * shard / shards
        upper_edge = bisect_left(cumulative_bytes, target)
        error, nearest = min(
            (abs(cumulative_bytes[edge] - target), edge)
            for edge in (upper_edge - 1, upper_edge)
        )
        boundaries.append((bins[upper_edge - 1], nearest, error))
    return boundaries


def _get_split_points(bin_: HistogramBin, num_parts: int) -> range:
    """Return evenly spaced split points within a bin, or an empty range if all its rows share one position."""
    step = (bin_.high - bin_.low) // max(num_parts, _SPLIT_POINTS_PER_BIN) + 1
    return range(bin_.low + step, bin_.high + 1, step)


def _aggregate_bins(
    sizes: DataFrame, split_points: Sequence[int]
) -> list[HistogramBin]:
    """Compute bin statistics with map-side aggregation, collecting at most one row per split point."""
    grouped = sizes.groupBy(
        _search_boundaries(split_points, col("place")).alias("probe")
    )
    bin_stats = grouped.agg(
        F.min("place"), F.max("place"), count("*"), F.sum("size")
    ).collect()
    return [HistogramBin(*map(int, values)) for _, *values in sorted(bin_stats)]


def _search_boundaries(boundaries: Sequence[int], position: Column) -> Column:
    """Binary-search the sorted ``boundaries`` for the index of the last one at or below ``position``."""
    bounds = numeric_array_literal(boundaries, _POSITION_TYPE)
    steps = numeric_array_literal(
        (1 << bit for bit in reversed(range(len(boundaries).bit_length()))), "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda i, step: when(get(bounds, i + step) <= position, i + step).otherwise(i),
    )
