"""Helpers for reading directories as streams and applying each micro-batch to the warehouse exactly once."""

import re
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stockroom.plans.maintenance import compact
from stockroom.schema import FEED_TYPES, to_ddl, empty_table_sql
from stockroom.sources import csv_files
from stockroom.sources.warehouse import Change, Warehouse

# Approximate size limit per micro-batch, regardless of the size of the backlog.
BATCH_BYTES = 64 * 1024**3

_FILE_TYPES = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    column_types: Mapping[str, str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive under ``source_dir``."""
    return _create_stream_reader(spark, column_types, batch_bytes).parquet(source_dir)


def read_file_stream(
    spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the paths of files arriving under ``source_dir`` as a ``file`` column, without reading their content."""
    files_df = (
        _create_stream_reader(spark, _FILE_TYPES, batch_bytes)
        .format("binaryFile")
        .load(source_dir)
    )
    return files_df.selectExpr("_metadata.file_path AS file")


def read_csv_batch(files_df: DataFrame) -> DataFrame:
    """Read the CSV files in a ``read_file_stream`` micro-batch into ``id`` and 24 untyped columns.

    This uses the same parser as the batch loads, so a large file is split across tasks and a
    malformed file raises an error. All files in a batch must have the same header.
    """
    paths = [
        re.sub(r"([][{}*?\\])", r"\\\1", unquote(file))
        for (file,) in files_df.collect()
    ]
    if not paths:
        return files_df.sparkSession.sql(empty_table_sql(FEED_TYPES))
    lines, _ = csv_files.store_lines(csv_files.scan_text(files_df.sparkSession, paths))
    return csv_files.parse(lines).cells(has_ids=True)


def start_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Change, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch, in one warehouse transaction per batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    (such as ``"1 minute"``). Progress is checkpointed in the warehouse under ``name``. The batch ID
    is committed with the batch's writes, so a batch that Spark replays after a failure is not
    applied twice. Small parts written by the batches are compacted as they accumulate.
    """
    progress_key = f"last batch of {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_once(change: Change) -> list[str]:
            last_batch_id = change.note(progress_key)
            if last_batch_id is None or batch_id > last_batch_id:
                apply_batch(change, batch_df)
                change.set_note(progress_key, batch_id)
            elif batch_id == last_batch_id:
                # Force evaluation: stateful operators only commit their state when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"Stream {name} is at batch {batch_id}, but the warehouse has batch {last_batch_id}"
                )
            return change.written_tables()

        compact(warehouse, warehouse.apply(apply_once))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.start(
        checkpointLocation=f"{warehouse.root}/_streams/{name}"
    )


def _create_stream_reader(
    spark: SparkSession, column_types: Mapping[str, str], batch_bytes: int
) -> DataStreamReader:
    return spark.readStream.schema(to_ddl(column_types)).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
