"""Watermarks that advance only over contiguous IDs, so late-arriving rows are never skipped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.id_words import bitmap_bit_mask, bits_above, bitmap_word_index
from stockroom.operators.completeness import pack_ids, get_last_contiguous_id
from stockroom.operators.frames import derive, lookup_join, summarize
from stockroom.operators.watermarks import with_watermarks
from stockroom.session import checkpoint
from stockroom.sources.warehouse import Change, Warehouse
from stockroom.streaming.plumbing import start_batch_writer

SAFE_WATERMARKS = "control.safe_watermarks"
WAITING_IDS = "control.waiting_ids"

_WATERMARK_TYPES = {
    "table_name": "string",
    "start_watermark": "bigint",
    "safe_watermark": "bigint",
}
_BITMAP_WORD_TYPES = {"table_name": "string", "word": "bigint", "bits": "bigint"}


def advance_safe_watermarks(
    extracts_df: DataFrame,
    control_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Advance each source's watermark over the contiguous IDs received, starting from its value in ``control_df``.

    Pending IDs beyond a gap are stored as bitmaps in a table rather than in per-source state, so a
    source with a large backlog is distributed across many tasks. Each batch updates only the
    sources it contains. For ``every``, see ``start_batch_writer``.
    """

    def update_watermarks(change: Change, batch_df: DataFrame) -> None:
        incoming_df = checkpoint(pack_ids(batch_df))
        watermarks_df = checkpoint(
            _get_current_watermarks(
                incoming_df,
                change.read(SAFE_WATERMARKS, if_absent=_WATERMARK_TYPES),
                control_df,
            )
        )
        pending_df = change.read(WAITING_IDS, if_absent=_BITMAP_WORD_TYPES)
        bitmap_df = summarize(
            _filter_above_watermarks(pending_df.union(incoming_df), watermarks_df),
            ["table_name", "word"],
            bits="bit_or(bits)",
        )
        # Seed each source with its watermark as the lowest ID, so its first contiguous run ends at the new watermark.
        seeds_df = watermarks_df.selectExpr(
            "table_name",
            bitmap_word_index("safe_watermark"),
            bitmap_bit_mask("safe_watermark"),
        )
        bitmap_df = checkpoint(bitmap_df.where("bits != 0").union(seeds_df))
        advanced_df = derive(
            watermarks_df.join(get_last_contiguous_id(bitmap_df), "table_name"),
            safe_watermark="last_id",
        )
        new_watermarks_df = checkpoint(advanced_df.select(*_WATERMARK_TYPES))
        change.upsert(SAFE_WATERMARKS, new_watermarks_df, ["table_name"])
        # Add an empty bitmap word per source so the upsert also clears sources with no pending IDs left.
        remaining_df = (
            _filter_above_watermarks(bitmap_df, new_watermarks_df)
            .where("bits != 0")
            .union(new_watermarks_df.selectExpr("table_name", "0L", "0L"))
        )
        change.upsert(WAITING_IDS, remaining_df, ["table_name"])

    return start_batch_writer(
        extracts_df.select("table_name", "id"),
        warehouse,
        SAFE_WATERMARKS,
        update_watermarks,
        every=every,
    )


def safe_watermarks(warehouse: Warehouse) -> DataFrame:
    """Return each source's ``start_watermark``, ``safe_watermark`` and count of ``waiting_ids`` above the latter."""
    snapshot = warehouse.begin()
    pending_counts_df = summarize(
        snapshot.read(WAITING_IDS, _BITMAP_WORD_TYPES),
        ["table_name"],
        waiting_ids="sum(bit_count(bits))",
    )
    watermarks_df = snapshot.read(SAFE_WATERMARKS, _WATERMARK_TYPES).join(
        pending_counts_df, "table_name", "left"
    )
    return derive(watermarks_df, waiting_ids="coalesce(waiting_ids, 0)")


def _get_current_watermarks(
    incoming_df: DataFrame, stored_df: DataFrame, control_df: DataFrame
) -> DataFrame:
    """Return the stored watermarks for each source in ``incoming_df``, using ``control_df`` for new sources."""
    sources_df = with_watermarks(
        incoming_df.select("table_name").distinct(), control_df
    ).join(stored_df, "table_name", "left")
    return sources_df.selectExpr(
        "table_name",
        *(
            f"coalesce({name}, watermark) AS {name}"
            for name in ("start_watermark", "safe_watermark")
        ),
    )


def _filter_above_watermarks(
    bitmap_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return the bitmap words for the sources in ``watermarks_df``, clearing IDs at or below the safe watermark."""
    joined_df = lookup_join(bitmap_df, watermarks_df, ["table_name"], "inner")
    return derive(joined_df, bits=bits_above("word", "bits", "safe_watermark")).select(
        *_BITMAP_WORD_TYPES
    )
