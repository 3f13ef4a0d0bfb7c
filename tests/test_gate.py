import pytest

from stockroom.operators.gate import QualityGateError, enforce_ids
from tests.support import create_df


def with_ids(spark, ids):
    return create_df(spark, {"id": "bigint"}, [{"id": id_} for id_ in ids])


def test_distinct_ids_pass(spark):
    assert enforce_ids(
        with_ids(spark, [-(2**63), -64, -1, 0, 63, 64, 2**63 - 1])
    ) == (7, 2**63 - 1)


@pytest.mark.parametrize("types", [{"id": "bigint"}, {"sku": "string"}])
def test_empty_batch_passes_even_without_id_column(spark, types):
    assert enforce_ids(create_df(spark, types, [])) == (0, None)


def test_rows_without_id_column_are_rejected(spark):
    with pytest.raises(QualityGateError, match="^Required column 'id' missing$"):
        enforce_ids(create_df(spark, {"sku": "string"}, [{"sku": "a"}]))


@pytest.mark.parametrize(
    ("ids", "message"),
    [
        ([1, None, 3], "Null values found in 'id' column"),
        ([1, 1, None], "Null values found in 'id' column"),
        ([1, 2, 2, 3], "Found 1 duplicate IDs"),
        ([-1] * 1001 + [63, 63], "Found 1001 duplicate IDs"),
    ],
)
def test_null_and_duplicate_ids_are_rejected(spark, ids, message):
    with pytest.raises(QualityGateError, match=f"^{message}$"):
        enforce_ids(with_ids(spark, ids))
