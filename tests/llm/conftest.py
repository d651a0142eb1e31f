import pytest

from ganttry.common.workspace import stage
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return documents with nulls, blank and huge texts, ties, duplicates and conflicting column names."""
    return stage(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return stage(documents(spark, []))
