"""Size-limited sampling of classifier training data."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from stockroom.llm.columns import hash_to_uniform, text_or_empty


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text bytes of a sample."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


def bounded_sample(df: DataFrame, limit: SampleLimit) -> pa.Table:
    """Return a uniform sample of distinct rows that fits within ``limit``, without truncating texts.

    Sampling uses a hash of the text, so it is independent of partitioning, and duplicated texts are
    no more likely to be selected. If the table is within the limit, all distinct rows are returned.
    """
    text_bytes = octet_length("text")
    df = df.withColumn("text", text_or_empty()).where(text_bytes <= limit.text_bytes)
    row_count, total_bytes = df.agg(count("*"), F.sum(text_bytes)).first()
    fraction = min(limit.rows / (row_count or 1), limit.text_bytes / (total_bytes or 1))
    sampled = (
        df.withColumn("draw", hash_to_uniform("text"))
        .where(col("draw") < fraction)
        .distinct()
    )
    sort_cols = ["draw", *df.columns]
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, 0)
    )
    limited = (
        sampled.orderBy(*sort_cols)
        .limit(limit.rows)
        .withColumn("so_far", cumulative_bytes)
    )
    return (
        limited.where(col("so_far") <= limit.text_bytes).select(*df.columns).toArrow()
    )
