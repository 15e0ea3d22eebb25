import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture
def odd(spark):
    """Corpus with nulls, empty and long texts, duplicate rows and IDs, and conflicting columns."""
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def empty(spark):
    return documents(spark, [])
