import pytest


@pytest.fixture(scope="session")
def texts_df(spark):
    """A document table from (doc_id, text) pairs, with the columns of a corpus table."""
    def build(pairs):
        rows = [(i, t, "en", "web", len(t or "")) for i, t in pairs]
        return spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    return build
