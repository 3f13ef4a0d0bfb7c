import pytest

from stockroom.plans.batches import claim_batch
from stockroom.sources.warehouse import ConcurrentChangeError


def apply_batch_claim(warehouse, batch_id, table="star.facts"):
    return warehouse.apply(lambda txn: claim_batch(txn, table, batch_id))


def test_batch_is_claimed_once_per_table_without_growing_manifest(warehouse):
    assert [
        apply_batch_claim(warehouse, batch_id)
        for batch_id in ("a", "it's", "A", "a", "it's")
    ] == [True, True, True, False, False]
    _, entries = warehouse.manifests.latest()
    assert [len(entry["parts"]) for entry in entries.values()] == [1]
    assert apply_batch_claim(warehouse, "a", table="star.other")


def test_claim_takes_effect_only_after_commit(warehouse):
    pending_txn = warehouse.begin()
    assert claim_batch(pending_txn, "star.facts", "a")
    assert apply_batch_claim(warehouse, "a")
    with pytest.raises(ConcurrentChangeError):
        pending_txn.publish()
    assert not apply_batch_claim(warehouse, "a")
