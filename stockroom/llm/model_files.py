"""Read and write model weights as NumPy arrays on any Spark-supported file system. Loading never executes code."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from stockroom.sources.storage import Storage

_WEIGHTS_FILE = "weights.npz"


def write_weights(
    spark: SparkSession, model_dir: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write named arrays to ``model_dir``, which must not already contain a weights file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Storage(spark, model_dir).write_new(
        f"{model_dir}/{_WEIGHTS_FILE}", buffer.getvalue()
    )


def read_weights(spark: SparkSession, model_dir: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by ``write_weights``."""
    return dict(
        np.load(
            io.BytesIO(Storage(spark, model_dir).read(f"{model_dir}/{_WEIGHTS_FILE}")),
            allow_pickle=False,
        )
    )
