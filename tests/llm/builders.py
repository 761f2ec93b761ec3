"""Small document tables. All texts are made up for the tests."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, ids=None):
    """One document per text; ids count from 0 unless given."""
    rows = [
        ((ids or range(len(texts)))[i], t, "en", (sources or ["web"] * len(texts))[i], None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)
