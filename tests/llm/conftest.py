from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make(spark):
    """Documents from texts, numbered from 1, or from (doc_id, text) pairs."""

    def build(texts, lang="en", source="a"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], SCHEMA)

    return build
