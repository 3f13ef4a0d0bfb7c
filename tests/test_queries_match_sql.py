"""Check that queries match their reference SQL in DuckDB, with no Cartesian or nested loop joins or row-wise Python UDFs."""

import re
import sys

import pytest

from stockroom.cli import available_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = available_queries()
SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name, sql in SQL.items() if sql])
def test_query_matches_reference_sql(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, SQL[name], folder)
