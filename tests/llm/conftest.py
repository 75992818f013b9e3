"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

#: Columns whose names clash with those that operators add or use inside.
DOCS = (
    "doc_id long, text string, lang string, source string, n_chars long, id string, hash int, kept string, stats int,"
    " score string, copies int, c0 int, mix_slot string, group_size int"
)


@pytest.fixture
def docs(spark):
    def make(rows):
        """Rows of (doc_id, text) or (doc_id, text, lang, source)."""
        full = [(*r, *("en", "a")[len(r) - 2 :])[:4] for r in rows]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), "x", 1, "y", 2, "z", 3, 4, "m", 5) for r in full], DOCS)

    return make
