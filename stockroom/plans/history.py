"""Incremental maintenance of an SCD Type 2 history table, with support for late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockroom.operators.days import with_day_partition
from stockroom.operators.frames import lookup_join, summarize
from stockroom.operators.history import get_sku_observations, versions
from stockroom.session import checkpoint, checkpoint_and_measure
from stockroom.sources.warehouse import Change, Warehouse

SUPPLIER_HISTORY = "analytics.sku_supplier_history"


def merge_history(
    warehouse: Warehouse,
    raw: DataFrame,
    table: str = SUPPLIER_HISTORY,
    tracked_columns: Sequence[str] = ("supplier_name",),
) -> None:
    """Merge a batch of raw rows into the history table, producing the same result as a full rebuild.

    A late-arriving row can split a version, and rebuilding the rest of that version requires its
    original observations, so they are retained in ``<table>_observations``. A merge reads them from
    the batch's earliest day onward and rebuilds only SKUs with new observations. Replaying a batch
    adds none and is a no-op.
    """
    observations_table = f"{table}_observations"
    first_day_sql = "CAST(CAST(min(inserted_at) AS DATE) AS STRING)"
    batch, metrics = checkpoint_and_measure(
        get_sku_observations(raw, tracked_columns), first_day=first_day_sql
    )
    partition_filter = (
        f"day >= DATE '{metrics['first_day']}'" if metrics["first_day"] else "false"
    )

    def merge(txn: Change) -> None:
        if not txn.parts(table):
            initial_observations = txn.append(
                observations_table, with_day_partition(batch, "inserted_at")
            )
            txn.replace(
                table, versions(initial_observations, tracked_columns, rescan=True)
            )
            return
        existing = get_sku_observations(
            txn.read(observations_table).where(partition_filter), []
        ).withColumnRenamed("id", "known_id")
        joined = batch.join(existing, ["sku", "inserted_at"], "left")
        new_observations, new_metrics = checkpoint_and_measure(
            joined.where("known_id IS NULL OR id > known_id").drop("known_id"),
            rows="count(*)",
        )
        if new_metrics["rows"]:
            txn.append(
                observations_table, with_day_partition(new_observations, "inserted_at")
            )
            recent_observations = get_sku_observations(
                txn.read(observations_table).where(partition_filter), tracked_columns
            )
            txn.upsert(
                table,
                checkpoint(
                    _rebuild_affected_history(
                        txn.read(table),
                        recent_observations,
                        new_observations,
                        tracked_columns,
                    )
                ),
                ["sku"],
            )

    warehouse.apply(merge)


def _rebuild_affected_history(
    history: DataFrame,
    recent_observations: DataFrame,
    new_observations: DataFrame,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Rebuild all versions of the SKUs that have new observations.

    Versions that start before a SKU's earliest new observation are reused in place of their source observations.
    """
    affected_skus = summarize(new_observations, ["sku"], since="min(inserted_at)")
    existing_versions = lookup_join(history, affected_skus, ["sku"], "inner")
    retained = existing_versions.where("valid_from < since").selectExpr(
        "sku", "valid_from AS inserted_at", *tracked_columns
    )
    to_reprocess = (
        lookup_join(recent_observations, affected_skus, ["sku"], "inner")
        .where("inserted_at >= since")
        .select(*retained.columns)
    )
    return versions(retained.union(to_reprocess), tracked_columns)
