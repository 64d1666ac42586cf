"""Builders of small document tables."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from ``(id, text[, lang[, source]])`` rows, with an extra column whose name operators also use."""

    def build(*rows):
        full = [(*row, *(None, None)[len(row) - 2 :]) for row in rows]
        return spark.createDataFrame([(i, text, lang, source, len(text or ""), 0.5) for i, text, lang, source in full], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def odd(documents):
    """Null ids and texts, empty and blank texts, repeated rows, and a very long text."""
    long = "lorem ipsum dolor " * 20_000
    return documents((None, None), (None, "alone with no id"), (1, None), (2, ""), (3, " \n\t "), (4, "same words here"), (4, "same words here"), (5, long), (6, "x" * 100_000))


def fetched(df, *columns):
    return sorted((tuple(row[c] for c in columns) for row in df.collect()), key=str)
