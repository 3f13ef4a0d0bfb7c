"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, assert_same_rows, create_df

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_TYPES = {"doc_id": "bigint", "toxic": "bigint"}
PAGE_TYPES = {"page_id": "bigint", "url": "string", "html": "string"}

_SYLLABLES = "ba ke li mo nu ra se ti vo wü ça é".split()


def prose(seed: int, count: int) -> str:
    """Generate ``count`` synthetic words, grouped into sentences with very few repeated phrases."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 4])))
        for _ in range(count)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two words",
    "a b c d e",
    "no\u00a0break\u2003space \x1c \x00 \u0085 stays",
    "ÄÖÜ İ \u212a 😀😀 漢字\n\n# * $ % & | < >\n# * $ % & | < >\n \n \n",
    "same line\nsame line\r\nsame line\nMIT License",
    "ha " * 3000,
    "x" * 70_000,
    prose(1, 60),
    prose(1, 60),
    f"  {prose(1, 60).upper()}\n",
    prose(2, 3000),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Iterable[str | None | Mapping]) -> list[dict]:
    """Build document rows from texts or partial column mappings. IDs default to the zero-based position."""
    return [
        {"doc_id": n, **(text if isinstance(text, Mapping) else {"text": text})}
        for n, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None | Mapping]) -> DataFrame:
    return create_df(spark, DOCUMENT_TYPES, make_document_rows(texts))


def add_placeholder_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Add literal string columns, each with its column name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def write_corpus(
    corpus_dir, docs: list[dict], labels: list[dict] = (), pages: list[dict] = ()
) -> str:
    tables = {
        "documents": (DOCUMENT_TYPES, docs),
        "labels": (LABEL_TYPES, labels),
        "pages": (PAGE_TYPES, pages),
    }
    for name, (column_types, rows) in tables.items():
        pq.write_table(
            create_arrow_table(column_types, rows), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def assert_agrees_with_sql(actual_df: DataFrame, sql: str, corpus_dir: str) -> None:
    """Assert that ``actual_df`` matches a DuckDB query over ``documents``, on the columns the query returns."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        assert_same_rows(actual_df.select(*expected.columns), expected.fetchall())
