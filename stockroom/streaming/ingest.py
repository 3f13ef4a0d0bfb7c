"""Streaming ingestion into the raw and curated tables. For ``every``, see ``start_batch_writer``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.times import month_start, time_literal, utc_now
from stockroom.operators.cleaning import coerce_types, curate_untyped
from stockroom.operators.days import with_day_partition, checkpoint_with_day_filter
from stockroom.operators.frames import derive, top_n_per_group, lookup_join
from stockroom.operators.gate import check_ids, enforce_ids
from stockroom.operators.watermarks import with_watermarks
from stockroom.plans.loads import (
    CURATED_TYPES,
    ORDER_ACROSS_SOURCES,
    to_raw_schema,
    read_curated_table,
    get_curated_types,
    read_raw_table,
    update_curated,
)
from stockroom.schema import EXTRACT_TYPES
from stockroom.session import checkpoint, checkpoint_and_measure
from stockroom.sources.warehouse import Change, Warehouse
from stockroom.streaming.plumbing import (
    read_file_stream,
    read_csv_batch,
    start_batch_writer,
)

STREAMED_EXTRACTS = "raw.streamed_extracts"
EXTRACTS_WITHOUT_ID = "quarantine.extracts_without_id"
REJECTED_DELIVERIES = "control.refused_deliveries"
_STORED_EXTRACT_TYPES = {**EXTRACT_TYPES, "day": "date"}


def ingest_raw(
    input_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream CSV files with an ``id`` column from ``input_dir`` into the raw and curated tables.

    A malformed file, or a batch with null or duplicate ids, fails the stream before anything is
    written; the same files are reprocessed once they are corrected. Existing ids are skipped.
    Stream progress replaces the load watermark, so a source must be streamed or batch-loaded, not both.
    """

    def append_batch(change: Change, files_df: DataFrame) -> None:
        batch_df = read_csv_batch(files_df)
        if not enforce_ids(batch_df).row_count:
            return
        df = derive(
            coerce_types(_exclude_existing_rows(change, batch_df, ["id"])),
            inserted_at=time_literal(utc_now()),
        )
        update_curated(
            change, change.append(change.layout.raw, to_raw_schema(df)), in_order=False
        )

    return start_batch_writer(
        read_file_stream(warehouse.spark, input_dir),
        warehouse,
        warehouse.layout.raw,
        append_batch,
        every=every,
    )


def ingest_deliveries(
    extracts_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream extracts from multiple sources into the raw and curated tables, validating each delivery separately.

    A delivery is one source's rows for one calendar month, and must arrive in a single micro-batch.
    A delivery with null or duplicate ids is logged to ``REJECTED_DELIVERIES`` with the validation message,
    without blocking the others. Accepted rows are deduplicated by source and id, keeping the first.
    """

    def load_batch(change: Change, batch_df: DataFrame) -> None:
        delivery_keys = ["table_name", "month"]
        dedup_keys = ["table_name", "id"]
        batch_df = derive(
            batch_df,
            month=month_start("extracted_at"),
            inserted_at=time_literal(utc_now()),
        )
        checks_df, counts = checkpoint_and_measure(
            check_ids(batch_df, delivery_keys),
            accepted="count_if(passed)",
            refused="count_if(NOT passed)",
        )
        if counts["refused"]:
            change.append(
                REJECTED_DELIVERIES,
                checks_df.where("NOT passed").select(
                    *delivery_keys, "row_count", "message"
                ),
            )
        if counts["accepted"]:
            valid_df = lookup_join(
                batch_df,
                checks_df.where("passed").select(*delivery_keys),
                delivery_keys,
                "left_semi",
            )
            deduped_df = checkpoint(top_n_per_group(valid_df, dedup_keys, ["month"]))
            new_df = change.append(
                change.layout.raw,
                to_raw_schema(_exclude_existing_rows(change, deduped_df, dedup_keys)),
            )
            update_curated(change, new_df, ORDER_ACROSS_SOURCES, in_order=False)

    warehouse.apply(
        lambda change: change.create(
            change.layout.curated, get_curated_types(ORDER_ACROSS_SOURCES)
        )
    )
    return start_batch_writer(
        extracts_df,
        warehouse,
        f"{warehouse.layout.raw}.deliveries",
        load_batch,
        every=every,
    )


def maintain_curated(
    feed_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the highest-id record for each SKU into the curated table, regardless of arrival order."""

    def upsert_batch(change: Change, batch_df: DataFrame) -> None:
        incoming_df = curate_untyped(batch_df)
        joined_df = incoming_df.join(
            read_curated_table(change).selectExpr("sku", "id AS stored_id"),
            "sku",
            "left",
        )
        updates_df = joined_df.where("stored_id IS NULL OR id > stored_id").selectExpr(
            *CURATED_TYPES
        )
        change.upsert(change.layout.curated, checkpoint(updates_df), ["sku"])

    return start_batch_writer(
        feed_df, warehouse, warehouse.layout.curated, upsert_batch, every=every
    )


def ingest_extracts(
    extracts_df: DataFrame,
    control_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and store extract rows above their source's watermark, and quarantine rows with a null id.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Rows are
    deduplicated against the target tables instead. Duplicates share the same ``extracted_at``, so a
    micro-batch reads only the stored rows for the days it covers.
    """

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        filtered_df = (
            with_watermarks(batch_df, control_df)
            .where("id > watermark OR id IS NULL")
            .drop("watermark")
        )
        deduped_df, day_filter = checkpoint_with_day_filter(
            filtered_df.distinct(), "extracted_at"
        )
        for table, condition in [
            (STREAMED_EXTRACTS, "id IS NOT NULL"),
            (EXTRACTS_WITHOUT_ID, "id IS NULL"),
        ]:
            existing_df = change.read(table, if_absent=_STORED_EXTRACT_TYPES).where(
                day_filter
            )
            new_df = lookup_join(
                deduped_df.where(condition),
                existing_df,
                list(EXTRACT_TYPES),
                "left_anti",
            )
            change.append(table, with_day_partition(new_df, "extracted_at"))

    return start_batch_writer(
        extracts_df, warehouse, STREAMED_EXTRACTS, write_batch, every=every
    )


def streamed_extracts(warehouse: Warehouse) -> DataFrame:
    """Read the rows written by ``ingest_extracts``."""
    return warehouse.read(STREAMED_EXTRACTS, if_absent=_STORED_EXTRACT_TYPES).drop(
        "day"
    )


def _exclude_existing_rows(change: Change, df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose keys are not in the raw table, scanning only the id range of ``df``."""
    if not change.parts(change.layout.raw):
        return df
    min_id, max_id = df.selectExpr("min(id)", "max(id)").first()
    existing_df = (
        read_raw_table(change)
        .where(f"id BETWEEN {min_id:d} AND {max_id:d}")
        .select(*keys)
    )
    return df if existing_df.isEmpty() else df.join(existing_df, keys, "left_anti")
