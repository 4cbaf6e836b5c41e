import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(spark):
    """Return a factory for (doc_id, text) DataFrames, with optional columns for collision tests."""

    def build(rows, colliding_cols=()):
        df = spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(3)
        return df.selectExpr("*", *(f"'mine' AS {name}" for name in colliding_cols))

    return build
