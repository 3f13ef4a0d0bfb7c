from datetime import timedelta

from stockroom.plans.maintenance import compact, find_orphan_folders
from tests.support import to_sorted_tuples


def test_compaction_merges_small_parts_per_source_and_preserves_rows(spark, warehouse):
    def append_small_parts(txn):
        for id_, source in enumerate("aabaa"):
            txn.append(
                "raw.rows",
                spark.range(id_, id_ + 1, numPartitions=1),
                source=source,
                max_id=id_,
            )

    warehouse.apply(append_small_parts)
    assert compact(warehouse, merge_count=5) == 0
    assert compact(warehouse, merge_count=4) == 4
    assert [
        (part["source"], part["max_id"]) for part in warehouse.begin().parts("raw.rows")
    ] == [("b", 2), ("a", 4)]
    assert to_sorted_tuples(warehouse.read("raw.rows")) == [(n,) for n in range(5)]


def test_replaced_and_uncommitted_folders_are_listed_as_orphans_after_min_age(
    spark, warehouse
):
    warehouse.replace("a.one", spark.range(1))
    (replaced_part,) = warehouse.begin().parts("a.one")
    warehouse.replace("a.one", spark.range(2))
    uncommitted_part = warehouse.write_part("a.two", spark.range(3))

    assert find_orphan_folders(warehouse).isEmpty()
    orphans_df = find_orphan_folders(warehouse, min_age=timedelta(0)).selectExpr(
        "substring_index(folder, '/', -2)"
    )
    assert to_sorted_tuples(orphans_df) == [
        (f"one/{replaced_part['folder']}",),
        (f"two/{uncommitted_part['folder']}",),
    ]
