"""Convert source data to typed records, then clean and deduplicate them for the curated layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stockroom.functions import cells
from stockroom.operators.frames import derive, top_n_per_group, summarize
from stockroom.schema import (
    NUMERIC_COLUMNS,
    RECORD_TYPES,
    TEXT_COLUMNS,
    UNKNOWN,
    locate_columns,
)

_DEFAULTS = {
    **dict.fromkeys(NUMERIC_COLUMNS, "0"),
    **dict.fromkeys(TEXT_COLUMNS, f"'{UNKNOWN}'"),
}
_COMPARED_COLUMNS = ("product_type", "price", "supplier_name", "location")


def conform_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the 24 record columns with their canonical names and order.

    Source headers are renamed and all other columns dropped. Raises ``MissingColumnsError``
    listing every missing record column.
    """
    header = df.columns
    column_indices = {
        **{name: header.index(name) for name in keep},
        **locate_columns(header),
    }
    positional_df = df.toDF(*(f"_{index}" for index in range(len(header))))
    return positional_df.selectExpr(
        *(f"_{index} AS `{name}`" for name, index in column_indices.items())
    )


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast the record columns present in ``df`` to their declared types; missing and invalid values become null.

    Non-string columns are cast to string first, so the same parsing rules apply to them.
    """
    cast_exprs = {
        name: cells.cast_cell(
            name if dtype == "string" else f"CAST({name} AS STRING)", RECORD_TYPES[name]
        )
        for name, dtype in df.dtypes
        if name in RECORD_TYPES
    }
    return derive(df, **cast_exprs)


def find_invalid_numbers(feed: DataFrame) -> DataFrame:
    """Return ``id``, ``column_name``, ``cell`` and ``reason`` for each numeric cell that casts to null.

    The reason is ``missing``, ``not_a_number``, or ``not_a_bigint`` for a fraction, an infinity
    or a 64-bit overflow in an integer column.
    """
    numeric_types = {name: RECORD_TYPES[name] for name in NUMERIC_COLUMNS}
    candidates = feed.where(f"NOT {cells.are_plain_numbers(numeric_types)}")
    invalid_cells_sql = ", ".join(
        f"CASE WHEN {cells.cast_cell(name, dtype)} IS NULL THEN struct('{name}' AS column_name, {name} AS cell) END"
        for name, dtype in numeric_types.items()
    )
    return derive(
        candidates.selectExpr(
            "id", f"inline(array_compact(array({invalid_cells_sql})))"
        ),
        reason=f"""CASE
            WHEN {cells.is_missing("cell")} THEN 'missing'
            WHEN {cells.is_number("cell")} THEN 'not_a_bigint'
            ELSE 'not_a_number'
        END""",
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in the record columns present in ``df``, with 0 for numbers and ``UNKNOWN`` for text."""
    fill_exprs = {
        name: f"coalesce({name}, {default}) AS {name}"
        for name, default in _DEFAULTS.items()
    }
    return df.selectExpr(*(fill_exprs.get(name, f"`{name}`") for name in df.columns))


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str] = ("sku",), order: Sequence[str] = ("id",)
) -> DataFrame:
    """Keep the last row per key, sorted by ``order`` with nulls first. Null keys form a single group."""
    return top_n_per_group(df, keys, [desc(name) for name in order]).drop("place")


def curate(df: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Fill defaults in typed rows, then keep the last row per SKU.

    Defaults are filled first, so rows with a null SKU are deduplicated together with those whose SKU is ``UNKNOWN``.
    """
    return deduplicate_keep_last(fill_defaults(df), order=order)


def curate_untyped(feed: DataFrame) -> DataFrame:
    """Return the same result as ``curate(coerce_types(feed))``, but deduplicate first to cast fewer rows."""
    keyed_df = derive(feed, sku=f"coalesce({cells.as_text('sku')}, {_DEFAULTS['sku']})")
    return fill_defaults(coerce_types(deduplicate_keep_last(keyed_df)))


def merge_delivery(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert one curated table into another; ``action`` marks each SKU as ``inserted``, ``updated`` or ``kept``."""
    columns = ", ".join(source_df.columns)
    old_df = target_df.selectExpr("sku", f"struct({columns}) AS old")
    new_df = source_df.selectExpr("sku", f"struct({columns}) AS new")
    merged_df = old_df.join(new_df, "sku", "full").selectExpr(
        "coalesce(new, old) AS record",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END AS action",
    )
    return merged_df.select("record.*", "action")


def snapshot_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return SKUs that were added or removed, or whose latest record changed in type, price, supplier or location."""

    def get_latest_records(df: DataFrame, alias: str) -> DataFrame:
        latest_sql = f"max_by(struct({', '.join(_COMPARED_COLUMNS)}), id)"
        return summarize(df.where("sku IS NOT NULL"), ["sku"], **{alias: latest_sql})

    changes_sql = ", ".join(
        f"CASE WHEN NOT old.{name} <=> new.{name} THEN '{name}' END"
        for name in _COMPARED_COLUMNS
    )
    joined_df = get_latest_records(old_df, "old").join(
        get_latest_records(new_df, "new"), "sku", "full"
    )
    return joined_df.where("NOT old <=> new").selectExpr(
        "sku",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"CASE WHEN change_type = 'changed' THEN concat_ws(',', {changes_sql}) END AS changed_columns",
        "old.price AS old_price",
        "new.price AS new_price",
    )
