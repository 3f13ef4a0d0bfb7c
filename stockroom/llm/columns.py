"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    from_json,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockroom.llm.words import WORD_PATTERN, slices_by_bytes

# Bytes of text a task processes at a time, which keeps its arrays small enough for the CPU cache.
SLICE_BYTES = 1 << 20


def add_text_metrics(
    df: DataFrame,
    schema_ddl: str,
    metrics_fn: Callable[..., Mapping[str, Any]],
    *input_cols: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by ``metrics_fn`` from an Arrow array of texts.

    ``metrics_fn`` also receives ``input_cols`` and returns one array per field. Texts are sent to the
    Python workers and only the results are returned; no shuffle is needed.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_slice_metrics(*arrays: pa.Array) -> pa.Array:
        metrics = metrics_fn(*arrays)
        results = [pa.array(metrics[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(results, fields=arrow_fields)

    @arrow_udf(schema)
    def metrics_udf(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        arrays = (texts.fill_null(""), *extra_arrays)
        slices = slices_by_bytes(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [
                compute_slice_metrics(*(array[row_slice] for array in arrays))
                for row_slice in slices
            ]
        )

    result = metrics_udf("text", *input_cols)
    return df.withColumns({name: result[name] for name in schema.names})


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` delimited by ``offsets``, without copying the values."""
    buffers = [(offsets * values.itemsize).astype(np.int32), values]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def numeric_array_literal(values: Iterable[int], element_type: str) -> Column:
    """Build a constant array of the SQL type ``element_type``, sent as one string so its length doesn't slow planning."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), f"array<{element_type}>")


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"
