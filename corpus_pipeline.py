"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns, regardless of their names. All stages return an
empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from stockroom.llm import mixing, near_duplicates, queries, repetition, toxicity
from stockroom.session import new_scratch_path


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are treated alike."""
    return _apply_preserving_schema(
        docs, ["text"], lambda df: repetition.judge_repetition(df).where("kept")
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic for their language by a classifier trained on the tables in ``sf_dir``.

    Null text is scored as empty, and null is treated as a separate language. Duplicate rows are treated alike.
    """
    model = queries.toxicity_model(spark, sf_dir)
    input_cols = ["text", "lang"]
    return _apply_preserving_schema(
        docs,
        input_cols,
        lambda df: toxicity.score_toxicity(df, model).where("NOT rejected"),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with no id or no words are retained."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, treating null as a source. Upsampled copies keep their id."""
    weights = mixing.round_robin_weights(*queries.SOURCE_WEIGHTS)
    return _apply_preserving_schema(
        docs, ["doc_id", "text", "source"], lambda df: mixing.mix_sources(df, weights)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Every copy of a document is packed, and null text is treated as empty."""
    return queries.packed_layout(docs)


STAGES = [
    ("quality_rules", keep_unrepetitive),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _apply_preserving_schema(
    docs: DataFrame, input_cols: list[str], operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters or duplicates rows based on ``input_cols``, returning only the original columns."""
    return operator(docs.select(*input_cols, struct("*").alias("original"))).select(
        "original.*"
    )
