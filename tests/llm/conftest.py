import pytest


@pytest.fixture
def table(spark):
    """Build documents from (doc_id, text) pairs or (doc_id, text, source, lang) rows."""

    def build(rows):
        full = [(*r, None, None)[:4] for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, lang string")

    return build
