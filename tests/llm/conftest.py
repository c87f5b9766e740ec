"""Small tables for the corpus operators."""

import pytest


@pytest.fixture
def docs(spark):
    def make(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in columns)]))
    return make
