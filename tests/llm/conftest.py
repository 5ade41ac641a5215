import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(k, r, "en", "web") if r is None or isinstance(r, str) else r for k, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCS)
    return build
