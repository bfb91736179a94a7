"""Small made-up tables with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, Score double"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated, very long and non-Latin texts, a null id, and an extra column. Made up for the tests."""
    texts = [None, "", " \n\t ", "one", "one", "Ünïcode 漢字 😀 text", "word " * 30_000, "x" * 50_000, "12 34\n12 34\n", "\x00\x1f odd"]
    rows = [(i, text, "en" if i % 3 else None, "s", None, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "one", "de", None, 3, None)], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
