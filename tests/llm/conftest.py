from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text[, lang, source]) rows, over several partitions."""

    def build(rows, extra: str = ""):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "a", len(r[1] or "")) for r in rows]
        if extra:
            full = [(*r, "extra") for r in full]
        schema = DOCUMENT + (f", `{extra}` string" if extra else "")
        return spark.createDataFrame(full, schema).repartition(3)

    return build
