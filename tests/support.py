"""Test helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockroom.operators.ordering import SLICE_ROWS_SETTING
from stockroom.schema import to_ddl
from stockroom.sources.tables import TABLE_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Force even small inputs to span multiple slices and shuffle partitions.
MANY_SLICES_CONF = {
    SLICE_ROWS_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[Mapping]
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def create_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        create_arrow_table(column_types, rows), to_ddl(column_types)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        repr(float(f"{value + 0:.6g}")) for value in row if isinstance(value, float)
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            path = f"{folder}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    columns, rows = run_sql(sql, folder)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
