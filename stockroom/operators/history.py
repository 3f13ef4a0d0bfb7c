"""SCD Type 2 history of SKUs and point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockroom.operators.frames import derive, summarize
from stockroom.operators.ordering import (
    first_after,
    group_ordered,
    last_before,
    sum_before,
)


def get_sku_observations(raw_df: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Return the ``id`` and ``tracked_cols`` of the latest row per SKU and load."""
    valid_df = raw_df.where("sku IS NOT NULL AND inserted_at IS NOT NULL")
    return summarize(
        valid_df,
        ["sku", "inserted_at"],
        id="max(id)",
        **{name: f"max_by({name}, id)" for name in tracked_cols},
    )


def versions(
    observations_df: DataFrame, tracked_cols: Sequence[str], rescan: bool = False
) -> DataFrame:
    """Convert observations, one per SKU and timestamp, into numbered versions that start when a tracked value changes.

    For ``rescan``, see ``group_ordered``.
    """
    states_df = observations_df.selectExpr(
        "sku",
        "inserted_at AS valid_from",
        f"struct({', '.join(tracked_cols)}) AS state",
    )
    changes = (
        group_ordered(states_df, ["sku"], ["valid_from"], rescan)
        .add(previous=last_before("state"))
        .where("NOT state <=> previous")
        .add(earlier=sum_before("1"), valid_to=first_after("valid_from"))
    )
    return changes.rows.selectExpr(
        "sku",
        "earlier + 1 AS version",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def sku_history(
    raw_df: DataFrame, tracked_cols: Sequence[str] = ("product_type", "price")
) -> DataFrame:
    """Build the SCD Type 2 history of ``tracked_cols`` for every SKU."""
    return versions(get_sku_observations(raw_df, tracked_cols), tracked_cols)


def price_as_of(df: DataFrame, raw_df: DataFrame, time: str) -> DataFrame:
    """As-of join each row to its SKU's latest valid raw price at ``time``, adding ``known_price`` and ``known_at``.

    Prices and lookup rows are unioned into one timeline per SKU and the price is forward-filled,
    so the cost per SKU grows with the sum of the two row counts rather than their product.
    """
    prices_df = raw_df.where(
        "sku IS NOT NULL AND inserted_at IS NOT NULL AND price >= 0"
    ).selectExpr(
        "sku",
        "inserted_at AS moment",
        "false AS is_question",
        "id AS turn",
        "struct(price AS known_price, inserted_at AS known_at) AS quote",
    )
    # For lookup rows, the `turn` tiebreaker only spreads rows with the same SKU and timestamp across slices.
    lookups_df = derive(
        df.selectExpr(
            "sku", f"{time} AS moment", "true AS is_question", "struct(*) AS asked"
        ),
        turn="CAST(spark_partition_id() AS BIGINT)",
    )
    events_df = lookups_df.unionByName(prices_df, allowMissingColumns=True)
    timeline = group_ordered(
        events_df, ["sku"], ["moment", "is_question", "turn"], rescan=True
    )
    return (
        timeline.add(known=last_before("quote"))
        .rows.where("is_question")
        .select("asked.*", "known.*")
    )
