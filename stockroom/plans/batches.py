"""Batch tracking that applies each named batch to a table exactly once, even if it is redelivered."""

from pyspark.sql.functions import col

from stockroom.operators.frames import create_single_row_df
from stockroom.sources.warehouse import Change

_LEDGER_TYPES = {"batch": "string"}


def claim_batch(txn: Change, table: str, batch_id: str) -> bool:
    """Record ``batch_id`` as applied to ``table`` in this transaction. Return False if it was already applied.

    Batch IDs are stored in the ``<table>_batches`` table so that they don't grow the manifest.
    """
    ledger_table = f"{table}_batches"
    applied_batches = txn.read(ledger_table, if_absent=_LEDGER_TYPES)
    is_new = applied_batches.where(col("batch") == batch_id).isEmpty()
    if is_new:
        txn.replace(
            ledger_table,
            applied_batches.union(
                create_single_row_df(txn.spark, _LEDGER_TYPES, {"batch": batch_id})
            ).coalesce(1),
        )
    return is_new
