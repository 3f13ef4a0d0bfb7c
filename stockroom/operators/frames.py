"""Aggregation and join helpers shared by the other operators."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from stockroom.functions.times import month_start

# Large enough for a few numeric values per input split of a 100 TB scan.
BROADCAST_LIMIT_BYTES = 48 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000
SALTS = 64

_FIXED_SIZE_TYPES = (
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
)


def summarize(rows: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the SQL expressions ``by`` and compute the named SQL aggregates."""
    return rows.groupBy(*map(expr, by)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions over the existing ones."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def scalar_aggregate(rows: DataFrame, agg_expr: str) -> Column:
    """Return a SQL aggregate over all ``rows`` as a scalar subquery."""
    return rows.selectExpr(agg_expr).scalar()


def create_single_row_df(
    spark: SparkSession, types: Mapping[str, str], values: Mapping[str, Any]
) -> DataFrame:
    """Build one row of ``values`` with schema ``types``. Datetimes are passed as strings to avoid time zone shifts."""
    args = {
        name: value.isoformat() if isinstance(value, datetime) else value
        for name, value in values.items()
    }
    return spark.sql(
        f"SELECT {', '.join(f'CAST(:{name} AS {dtype}) AS {name}' for name, dtype in types.items())}",
        args,
    )


def collect_distinct_months(rows: DataFrame, time: str) -> list[date]:
    """Return the sorted start dates of the distinct calendar months in the ``time`` column."""
    months_df = (
        rows.where(f"{time} IS NOT NULL").selectExpr(month_start(time)).distinct()
    )
    return sorted(month for (month,) in months_df.collect())


def pad_with_labels(rows: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Append a null-filled placeholder row per label, so grouping by ``column`` includes labels with no data."""
    values = ", ".join(f"('{label}')" for label in labels)
    return rows.unionByName(
        rows.sparkSession.sql(f"VALUES {values} AS labels({column})"),
        allowMissingColumns=True,
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in a new ``place`` column.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so a skewed
    group shuffles only ``n`` rows per task and no single task receives the entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).where(f"place <= {n}")


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise leave it for a shuffle join.

    ``row_count`` is an upper bound on its rows. The size of variable-width columns, such as strings, is measured.
    """
    if row_count > BROADCAST_LIMIT_ROWS:
        return keys
    var_width_cols = [
        name for name, dtype in keys.dtypes if dtype not in _FIXED_SIZE_TYPES
    ]
    size = 8 * (1 + len(keys.columns)) * row_count + (
        _size_in_bytes(keys.select(*var_width_cols)) if var_width_cols else 0
    )
    return broadcast(keys) if size <= BROADCAST_LIMIT_BYTES else keys


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one row per join key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise
    splits the skewed partition across tasks. AQE skips that split when an adjacent aggregate shares
    the join's partitioning; null-safe keys give the join a distinct partitioning, so the split
    always applies. If AQE skew handling is disabled, this function broadcasts the table if it
    passes a size check and salts the join otherwise.
    """
    # Random suffixes prevent temporary columns from colliding with input columns.
    prefix, salt_col = (
        f"_{purpose}_{uuid.uuid4().hex[:8]}" for purpose in ("found", "salt")
    )
    table = table.withColumnsRenamed({key: f"{prefix}_{key}" for key in keys})
    if not _is_skew_join_enabled(rows):
        if _size_in_bytes(table) <= BROADCAST_LIMIT_BYTES:
            table = broadcast(table)
        else:
            rows = rows.withColumn(salt_col, spark_partition_id() % SALTS)
            table = table.selectExpr(
                "*", f"explode(sequence(0, {SALTS - 1})) AS {prefix}_{salt_col}"
            ).hint("merge")
            keys = [*keys, salt_col]
    join_condition = expr(" AND ".join(f"{key} <=> {prefix}_{key}" for key in keys))
    return rows.join(table, join_condition, how).drop(
        salt_col, *(f"{prefix}_{key}" for key in keys)
    )


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``stored``, replacing rows with matching keys and inserting the rest."""
    return lookup_join(
        stored, updates.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(updates)


def _is_skew_join_enabled(rows: DataFrame) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(rows.sparkSession.conf.get(key).lower() == "true" for key in config_keys)


def _size_in_bytes(table: DataFrame) -> int:
    return table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
