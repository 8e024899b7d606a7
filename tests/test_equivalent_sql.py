"""Tests that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

import pytest

from flaresight.queries.catalog import all_queries, has_equivalent_sql
from tests.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in all_queries() if has_equivalent_sql(name)]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, results, name, folder):
    expected = run_sql(name, request.getfixturevalue(folder))
    assert expected.num_rows > 0
    assert_same_rows(results[name, folder].result(), expected)
