"""Detect overlapping runs of the same job without enumerating pairs.

With a job's runs indexed by start time, the later runs that a run overlaps form an index range: from
the next run to the last one that started before it ended. Overlap counts come from running totals. To
find the lowest overlapping ID, each range is decomposed into aligned power-of-two blocks; a run overlaps
every run inside the blocks it covers, and every run that covers a block containing it. As a result,
n mutually overlapping runs produce O(n log n) rows rather than O(n^2).
"""

from pyspark.sql import DataFrame

from stockroom.operators.frames import derive, lookup_join, summarize
from stockroom.operators.ordering import group_ordered, sum_before
from stockroom.session import checkpoint_and_measure

_BLOCK_KEYS = ("job_name", "level", "block")


def find_overlapping_runs(runs_df: DataFrame) -> DataFrame:
    """Return overlapping runs of each job, with ``other_runs`` and ``lowest_other_id``. End times are exclusive."""
    intervals_df, metrics = checkpoint_and_measure(
        _build_overlap_intervals(runs_df), widest="coalesce(max(stop - place - 1), 1)"
    )
    blocks_df = _decompose_into_blocks(
        intervals_df, levels=metrics["widest"].bit_length()
    )
    min_ids_df = summarize(
        blocks_df,
        _BLOCK_KEYS,
        lowest_covering="min(run_id) FILTER (WHERE covers)",
        lowest_inside="min(run_id) FILTER (WHERE NOT covers)",
    )
    return summarize(
        lookup_join(
            blocks_df,
            min_ids_df.where("lowest_covering IS NOT NULL"),
            _BLOCK_KEYS,
            "inner",
        ),
        ["run_id", "job_name", "other_runs"],
        lowest_other_id="min(CASE WHEN covers THEN lowest_inside ELSE lowest_covering END)",
    )


def _build_overlap_intervals(runs_df: DataFrame) -> DataFrame:
    """Return overlapping runs with their index (``place``) and the exclusive end of their overlap range (``stop``)."""
    events_df = runs_df.where(
        "job_name IS NOT NULL AND end_time > start_time"
    ).selectExpr(
        "job_name",
        "id AS run_id",
        "stack(2, start_time, 1, end_time, 0) AS (moment, opens)",
    )
    running_counts = group_ordered(
        events_df, ["job_name"], ["moment", "opens", "run_id"], rescan=True
    ).add(started=sum_before("opens"), ended=sum_before("1 - opens"))
    return summarize(
        running_counts.rows,
        ["job_name", "run_id"],
        place="min(started)",
        stop="max(started)",
        other_runs="max(started) - min(ended) - 1",
    ).where("other_runs > 0")


def _decompose_into_blocks(intervals_df: DataFrame, levels: int) -> DataFrame:
    """For each run and level, emit the block containing the run and the maximal blocks its range covers."""
    block_bounds_df = derive(
        derive(intervals_df, level=f"explode(sequence(0, {levels - 1}))"),
        inside="shiftright(place, level)",
        first_whole="shiftright(place, level) + 1",
        last_whole="shiftright(stop, level) - 1",
    )
    return block_bounds_df.selectExpr(
        "run_id",
        "other_runs",
        "job_name",
        "level",
        """stack(
            3,
            false, inside,
            true, CASE WHEN first_whole <= last_whole AND first_whole % 2 = 1 THEN first_whole END,
            true, CASE WHEN first_whole <= last_whole AND last_whole % 2 = 0 THEN last_whole END
        ) AS (covers, block)""",
    ).where("block IS NOT NULL")
