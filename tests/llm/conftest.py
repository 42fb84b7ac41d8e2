import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text[, lang, source])`` rows, with columns whose names could clash."""

    def build(rows):
        full = [(*r, *[None] * (4 - len(r)), 1, "x", 2.0) for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, id int, words string, score double"
        )

    return build
