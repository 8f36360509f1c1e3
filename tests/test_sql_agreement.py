"""Tests that queries with a SQL equivalent return the same columns and rows on Spark and DuckDB."""

from newsloom.plans import catalog
from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.running import parametrize_queries

STATEMENTS = catalog.sql_statements()


@parametrize_queries(*STATEMENTS, on=("odd", "medium", "empty"))
def test_query_matches_reference_sql(answer, folders, query, folder):
    actual = answer(query, folder)
    expected = run_sql(STATEMENTS[query], folders[folder])
    assert actual.column_names == expected.column_names
    assert_same_rows(to_tuples(actual), to_tuples(expected))
    assert actual.num_rows or folder == "empty"
