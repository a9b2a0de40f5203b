"""Tests that each named query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from fareline.named_queries import discover_queries
from fareline.statements import statement, find_statement_files
from tests.comparing import assert_matches_sql, run_concurrently

QUERIES_WITH_SQL = sorted(discover_queries().keys() & find_statement_files().keys())
QUERIES_WITHOUT_SQL = sorted(discover_queries().keys() - set(QUERIES_WITH_SQL))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def compare(name):
        assert_matches_sql(
            discover_queries()[name](spark, data_dir), statement(name), data_dir
        )

    return run_concurrently(compare, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def results_from_nothing(spark, empty_dir):
    return run_concurrently(
        lambda name: discover_queries()[name](spark, empty_dir).collect(),
        QUERIES_WITHOUT_SQL,
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(
    results_from_nothing, name
):
    assert results_from_nothing[name].result() == []
