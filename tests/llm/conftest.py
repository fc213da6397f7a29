import pytest

from tests.llm.corpus import (
    make_dataframe,
    generate_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return with_conflicting_columns(make_dataframe(spark, "documents", odd_rows))
