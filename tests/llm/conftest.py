"""Small frames with the columns of the corpus tables."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, run int"


@pytest.fixture
def corpus(spark):
    """Builds documents from (doc_id, text, lang, source); the last columns only have names that the operators use too."""

    def build(rows):
        return spark.createDataFrame([(*row, len(row[1] or ""), "x", 1) for row in rows], SCHEMA).repartition(3)

    return build
