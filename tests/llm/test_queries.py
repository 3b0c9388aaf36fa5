"""Tests that queries with a SQL equivalent return the same results as that SQL in DuckDB."""

import duckdb
import pytest

from markroute.llm import queries
from tests.support import to_multiset

SQL_BY_QUERY = {
    queries.near_copy_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.exact_copy_groups: queries.EXACT_DUPLICATE_GROUPS_SQL,
    queries.words_left_by_passage_removal: queries.REMAINING_WORDS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        actual = connection.from_arrow(result.toArrow())
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())
