"""Check that every query with reference SQL matches it in columns, types and rows."""

import pytest

from starsift.queries import all_queries, get_reference_sql
from tests.helpers import assert_matches_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, empty_dir), get_reference_sql(query), empty_dir)
