import pytest

from modelmill.runtime import create_local_dataframe
from tests.llm.texts import DOCUMENTS_SCHEMA, edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, edge-case texts, duplicates and column name clashes."""
    return create_local_dataframe(spark, edge_case_rows(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_dataframe(spark, [], DOCUMENTS_SCHEMA)
